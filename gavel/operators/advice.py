"""Matching vehicle listings to the ranking lists in force.

A listing message carries a UTF-8 JSON object in ``value``; only
``vehicle_id`` and ``category`` are read, without validation. A listing is
advised once per newest-snapshot row whose category equals its category
exactly (case and spaces matter, null matches nothing). The same functions
serve the batch queries and every micro-batch of the advice stream.

Message frames use the columns ``kafka_partition, msg_offset, topic, msg_ts,
msg_key, value`` (see :mod:`gavel.sources.vehicle_stream`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.columns import list_items
from gavel.functions.json_fields import with_json_fields
from gavel.operators.cleaning import BID_KEY
from gavel.operators.ranking import vehicle_categories
from gavel.operators.snapshots import exploded_lists

VEHICLE_FIELDS = ("vehicle_id", "category")
MESSAGE_ID = ["kafka_partition", "msg_offset"]


def parse_vehicles(messages: DataFrame, keep=("kafka_partition", "msg_offset"), with_status: bool = False) -> DataFrame:
    """Decode ``value`` and lift out ``vehicle_id`` and ``category`` as strings.

    A null, empty, malformed or non-object payload gives both fields null. With
    ``with_status`` a boolean ``parsed`` column tells whether the payload was
    one JSON object.
    """
    flag = "parsed" if with_status else None
    return with_json_fields(messages, VEHICLE_FIELDS, F.col("value").cast("string"), keep, flag)


def match_latest(vehicles: DataFrame, latest: DataFrame) -> DataFrame:
    """Inner equi-join of parsed listings with the newest snapshot rows on ``category``."""
    return vehicles.join(latest.select("category", "category_top_traders"), "category")


def vehicle_advice(vehicles: DataFrame, latest: DataFrame) -> DataFrame:
    """``vehicle_id, category_top_traders``: one row per listing and matching newest row."""
    return match_latest(vehicles, latest).select("vehicle_id", "category_top_traders")


def advice_messages(advice: DataFrame) -> DataFrame:
    """Render advice rows as compact JSON ``value`` strings, keys in order.

    ``to_json`` leaves out a null ``vehicle_id``; the list stays a string.
    """
    return advice.select(F.to_json(F.struct("vehicle_id", "category_top_traders")).alias("value"))


def unadvised(vehicles_with_status: DataFrame, latest: DataFrame) -> DataFrame:
    """Listings matching no newest-snapshot row, with the first ``reason`` that applies."""
    ranked = latest.select("category")
    reason = (
        F.when(~F.col("parsed"), "unparsed")
        .when(F.col("category").isNull(), "no_category")
        .otherwise("unranked_category")
    )
    return vehicles_with_status.join(ranked, "category", "left_anti").select(
        "kafka_partition", "msg_offset", "vehicle_id", "category", reason.alias("reason")
    )


def invitations(vehicles: DataFrame, latest: DataFrame) -> DataFrame:
    """One row per listing, matching newest row and listed trader, with its 1-based ``position``."""
    return match_latest(vehicles, latest).select(
        "kafka_partition",
        "msg_offset",
        "vehicle_id",
        "category",
        F.posexplode(list_items("category_top_traders")).alias("_pos", "trader_id"),
    ).select(
        "kafka_partition",
        "msg_offset",
        "vehicle_id",
        "category",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "trader_id",
    )


def invitation_counts(vehicles: DataFrame, latest: DataFrame) -> DataFrame:
    """Per trader: invitation rows, distinct listings and distinct categories.

    Equal to counting the rows of :func:`invitations`, for listings that each
    occur once. Listings are counted per category before the lists are joined
    to them, so the rows that are shuffled do not grow with the listings.
    """
    listed = vehicles.groupBy("category").agg(F.count(F.lit(1)).alias("listings"))
    places = latest.select("category", F.explode(list_items("category_top_traders")).alias("trader_id"))
    return (
        places.groupBy("category", "trader_id").agg(F.count(F.lit(1)).alias("places"))
        .join(listed, "category")
        .groupBy("trader_id")
        .agg(
            F.sum(F.col("places") * F.col("listings")).alias("invitations"),
            F.sum("listings").alias("listings"),
            F.count(F.lit(1)).alias("categories"),
        )
    )


def advice_counts_by_category(vehicles: DataFrame, latest: DataFrame) -> DataFrame:
    """Per parsed category (null as one group): listings, advised listings and advice rows.

    Listings are counted per category first; the join with the per-category
    row counts of the newest snapshot happens on the aggregate.
    """
    rows_per_category = latest.groupBy("category").agg(F.count(F.lit(1)).alias("_rows"))
    per_category = vehicles.groupBy("category").agg(F.count(F.lit(1)).alias("messages"))
    rows = F.coalesce(F.col("_rows"), F.lit(0))
    return per_category.join(rows_per_category, "category", "left").select(
        "category",
        "messages",
        F.when(rows > 0, F.col("messages")).otherwise(F.lit(0)).cast("bigint").alias("advised_messages"),
        (F.col("messages") * rows).cast("bigint").alias("advice_rows"),
    )


def message_resends(messages: DataFrame) -> DataFrame:
    """Payloads delivered two or more times, with copies, first and last time and partitions."""
    return (
        messages.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("msg_ts").alias("first_ts"),
            F.max("msg_ts").alias("last_ts"),
            F.countDistinct("kafka_partition").alias("partitions"),
        )
        .where(F.col("copies") >= 2)
        .select(F.col("value").cast("string").alias("value"), "copies", "first_ts", "last_ts", "partitions")
    )


def snapshot_intervals(history: DataFrame) -> DataFrame:
    """``processed_timestamp, valid_until``: each run time and the next one (null for the newest).

    One row per run, so the window over the whole table runs over the number of
    publishing runs, not over data volume.
    """
    runs = history.select("processed_timestamp").distinct()
    nxt = F.lead("processed_timestamp").over(Window.partitionBy(F.lit(0)).orderBy("processed_timestamp"))
    return runs.select("processed_timestamp", nxt.alias("valid_until"))


def with_snapshot_in_force(rows: DataFrame, history: DataFrame, time_col: str) -> DataFrame:
    """Add ``processed_timestamp``, the newest run time not later than ``time_col``; earlier rows drop out.

    An as-of join bucketed by day, in one pass over the rows: every run
    interval ``[run, next run)`` is expanded to the days it touches (the open
    newest interval to its first day only), and a row joins the intervals
    of its own day on equality, then keeps the one containing its time.
    Rows after the newest run's day are bucketed on that day, found with a
    scalar subquery. No row is compared with more than one day's intervals.
    """
    intervals = snapshot_intervals(history)
    last_day = intervals.select(F.max(F.to_date("processed_timestamp"))).scalar()
    expanded = intervals.select(
        "processed_timestamp",
        "valid_until",
        F.explode(
            F.sequence(
                F.to_date("processed_timestamp"),
                F.to_date(F.coalesce("valid_until", "processed_timestamp")),
                F.expr("INTERVAL 1 DAY"),
            )
        ).alias("_day"),
    )
    in_force = (F.col("processed_timestamp") <= F.col(time_col)) & (
        F.col("valid_until").isNull() | (F.col(time_col) < F.col("valid_until"))
    )
    return (
        rows.withColumn("_day", F.least(F.to_date(time_col), last_day))
        .join(expanded, "_day")
        .where(in_force)
        .select(*rows.columns, "processed_timestamp")
    )


def as_of_advice(vehicles: DataFrame, history: DataFrame) -> DataFrame:
    """Each listing with the rows of the newest snapshot not later than its ``msg_ts``."""
    return with_snapshot_in_force(vehicles, history, "msg_ts").join(
        history.select("processed_timestamp", "category", "category_top_traders"),
        ["processed_timestamp", "category"],
    )


def advice_staleness(as_of_rows: DataFrame) -> DataFrame:
    """Per message partition: advised listings and how old the lists in force were.

    ``as_of_rows`` are :func:`as_of_advice` rows (with ``msg_ts``). A listing's
    lag is its message time minus the run time of the snapshot that advised it,
    in whole seconds; a listing counts once however many rows matched it.
    """
    lag = F.unix_seconds("msg_ts") - F.unix_seconds("processed_timestamp")
    per_listing = as_of_rows.select("kafka_partition", "msg_offset", lag.alias("lag")).distinct()
    return per_listing.groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("advised_messages"),
        F.max("lag").alias("max_lag_seconds"),
        F.sum("lag").alias("total_lag_seconds"),
    )


def invitation_backtest(valid: DataFrame, vehicles: DataFrame, history: DataFrame) -> DataFrame:
    """Bids per snapshot in force and vehicle category, and how many came from the traders it named.

    ``valid`` are valid bids, copies allowed; ``vehicles`` holds ``vehicle_id,
    category`` records. A bid counts once in each category of its vehicle. Bids
    older than the history drop out before the others are deduplicated, and
    they are counted per trader before they meet the lists.
    """
    run = ["processed_timestamp", "category"]
    timed = valid.select(*BID_KEY, F.timestamp_seconds("bid_ts").alias("bid_time"))
    bids = with_snapshot_in_force(timed, history, "bid_time").select(*BID_KEY, "processed_timestamp").distinct()
    counts = bids.join(vehicle_categories(vehicles), "vehicle_id").groupBy(*run, "trader_id").agg(F.count("*").alias("bids"))
    named = exploded_lists(history).select(*run, "trader_id").distinct()
    found = counts.join(named.withColumn("named", F.lit(True)), [*run, "trader_id"], "left").groupBy(*run).agg(
        F.sum("bids").alias("bid_count"),
        F.sum(F.when(F.col("named"), F.col("bids")).otherwise(0)).alias("invited_bid_count"),
        F.count("named").alias("active_invited_traders"),
    )
    return found.join(named.groupBy(*run).agg(F.count("*").alias("listed")), run, "left").select(
        *run, "bid_count", "invited_bid_count", F.coalesce("listed", F.lit(0)).cast("long").alias("invited_traders"), "active_invited_traders"
    )
