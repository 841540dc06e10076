"""Scoring and ranking of traders per vehicle category.

A trader's score in a category is its *total* number of distinct valid bids:
bids carry no category, so the same value is repeated in each of the trader's
categories. Ranks run 1, 2, 3 without gaps, by score descending and then by
trader id descending (code-point order), which makes every ranking
deterministic.

Plan shape at scale:

* Bids are aggregated to one row per trader *before* the join with the
  trader-category bridge, so the join and everything after it grow with the
  number of traders, not with the number of bids.
* The top-N cut is a ``row_number() <= N`` filter, which Spark plans as a
  ``WindowGroupLimit`` on both sides of the shuffle: each map task sends at
  most N rows per category, so a category with millions of traders never
  lands whole in one task.
* The uncut ranking (:func:`rank_all_within_category`) uses range partitioning
  over the whole sort key and per-bucket offsets instead of a window
  partitioned by category.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.columns import render_list
from gavel.operators.cleaning import bridge_from_raw, distinct_bids_from_raw
from gavel.sources.workspace import ensure_checkpoint_dir

DEFAULT_TOP_N = 20
#: Of a row of past runs, every so many are ranked in full.
STRIDE = 16

RANKED_COLUMNS = ["trader_id", "category", "category_value", "trader_rank"]


def score_order() -> list[Column]:
    """Ranking order within a category: score descending, then trader id descending."""
    return [F.col("category_value").desc_nulls_last(), F.col("trader_id").desc()]


def trader_bid_counts(distinct: DataFrame) -> DataFrame:
    """``trader_id, bid_count``: distinct bids per trader (partial aggregate map-side)."""
    return distinct.groupBy("trader_id").agg(F.count(F.lit(1)).alias("bid_count"))


def bids_by_category(distinct: DataFrame, pairs: DataFrame) -> DataFrame:
    """Fan each distinct bid out to every category of its trader: ``trader_id, category, bid_value``.

    Bids of traders without a bridge row, and traders without bids, drop out.
    This row-level join is keyed on the trader, so a trader with a large share
    of the bids makes one join partition large; adaptive execution splits such
    a partition (``spark.sql.adaptive.skewJoin.enabled``). The scoring path
    does not use it: see :func:`category_scores`.
    """
    return (
        distinct.select("trader_id", "bid_value")
        .join(pairs.select("trader_id", "category"), "trader_id")
        .select("trader_id", "category", "bid_value")
    )


def category_scores(distinct: DataFrame, pairs: DataFrame) -> DataFrame:
    """``trader_id, category, category_value`` for every bridge pair whose trader has bids.

    Equal to summing :func:`bids_by_category` per pair, because bridge pairs are
    distinct; aggregating first keeps the join at one row per trader.
    """
    counts = trader_bid_counts(distinct)
    return pairs.select("trader_id", "category").join(counts, "trader_id").select(
        "trader_id", "category", F.col("bid_count").alias("category_value")
    )


def rank_top_n(scores: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The best ``n`` traders of each category with their ``trader_rank``.

    Ties at the cut are not extended: exactly ``min(n, traders)`` rows per
    category, the greater trader id winning a tie. ``n <= 0`` gives no rows.
    """
    if n <= 0:
        return scores.select(*RANKED_COLUMNS[:3], F.lit(None).cast("int").alias("trader_rank")).limit(0)
    w = Window.partitionBy("category").orderBy(*score_order())
    return (
        scores.withColumn("trader_rank", F.row_number().over(w))
        .where(F.col("trader_rank") <= F.lit(int(n)))
        .select(*RANKED_COLUMNS)
    )


def number_within_groups(
    df: DataFrame,
    group_col: str,
    order: Sequence[Column],
    out_col: str,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``out_col`` = 1, 2, 3 ... within each ``group_col`` value in ``order``.

    Same result as ``row_number()`` over a window partitioned by ``group_col``,
    without sending a whole group to one task:

    1. range-partition on the group and the full order, so every bucket holds a
       contiguous slice of the sorted data and a large group spans many buckets;
    2. materialise the bucket ids with a reliable ``checkpoint()`` (into the
       session's checkpoint directory) so both uses below see the same rows;
    3. number rows within (bucket, group) and add the sizes of the group's
       earlier buckets, computed from a table of at most buckets + groups rows.

    ``order`` must be a total order within a group (here the trader id breaks
    every tie), otherwise the numbering of equal rows is arbitrary.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucketed = (
        df.repartitionByRange(buckets, F.col(group_col), *order)
        .withColumn("_bucket", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = bucketed.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_bucket", group_col).orderBy(*order))
    )
    before = Window.partitionBy(group_col).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        bucketed.groupBy("_bucket", group_col)
        .agg(F.count(F.lit(1)).alias("_size"))
        .withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
        .select("_bucket", group_col, "_offset")
    )
    return (
        local.join(offsets, ["_bucket", group_col])
        .withColumn(out_col, (F.col("_local") + F.col("_offset")).cast("int"))
        .drop("_bucket", "_local", "_offset")
    )


def rank_all_within_category(scores: DataFrame, buckets: int | None = None) -> DataFrame:
    """Every scored pair with its ``trader_rank``, no cut; ranks are a gapless 1..k per category."""
    return number_within_groups(
        scores.select("trader_id", "category", "category_value"),
        "category",
        score_order(),
        "trader_rank",
        buckets,
    ).select(*RANKED_COLUMNS)


def category_lists(top: DataFrame) -> DataFrame:
    """One row per category: its ranked trader ids rendered as ``[id1, id2, ...]``, rank 1 first.

    ``collect_list`` keeps no order, so the ranks travel with the ids and the
    array is sorted by rank before rendering. A group holds at most N rows.
    """
    ordered = F.array_sort(F.collect_list(F.struct("trader_rank", "trader_id")))
    return top.groupBy("category").agg(
        render_list(F.transform(ordered, lambda s: s.getField("trader_id"))).alias("category_top_traders")
    )


def top_category_traders(raw_bids: DataFrame, raw_traders: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The whole ranking job: raw bid and trader records to the top ``n`` per category."""
    return rank_top_n(category_scores(distinct_bids_from_raw(raw_bids), bridge_from_raw(raw_traders)), n)


def top_traders_overall(distinct: DataFrame, pairs: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Top ``n`` traders by total distinct bids among traders with a bridge row.

    ``orderBy().limit()`` plans as a per-partition top-k merged on one task, so
    no more than ``n`` rows per partition ever move. The join is an inner one:
    Spark moves a semi join ahead of the counting, where all bids of a busy
    trader would meet in one task.
    """
    known = pairs.select("trader_id").distinct()
    top = (
        trader_bid_counts(distinct)
        .join(known, "trader_id")
        .orderBy(F.col("bid_count").desc(), F.col("trader_id").desc())
        .limit(max(int(n), 0))
    )
    rank = F.row_number().over(Window.orderBy(F.col("bid_count").desc(), F.col("trader_id").desc()))
    return top.select("trader_id", "bid_count", rank.alias("overall_rank"))


def busiest_trader(distinct: DataFrame, pairs: DataFrame) -> DataFrame:
    """A one-row frame holding the trader with the most distinct bids (ties: greatest id)."""
    return top_traders_overall(distinct, pairs, 1).select("trader_id")


def rank_without_busiest(scores: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The top ``n`` per category once the trader with the highest score (ties: greatest id) is withdrawn.

    ``scores`` are those of :func:`category_scores`; a trader's score is the same in all its categories.
    """
    order = F.struct("category_value", "trader_id")
    busiest = scores.agg(F.max(order).alias("busiest")).select(F.col("busiest.trader_id").alias("trader_id"))
    return rank_top_n(scores.join(F.broadcast(busiest), "trader_id", "left_anti"), n)


def ties_at_cut(ranked: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Categories where the cut at ``n`` splits a tie, with the tied traders kept.

    ``ranked`` needs ranks up to ``n + 1`` only, e.g. ``rank_top_n(scores, n + 1)``.
    """
    boundary = (
        ranked.where(F.col("trader_rank").isin(n, n + 1))
        .groupBy("category")
        .agg(
            F.max(F.when(F.col("trader_rank") == n, F.col("category_value"))).alias("at_n"),
            F.max(F.when(F.col("trader_rank") == n + 1, F.col("category_value"))).alias("after_n"),
        )
        .where(F.col("at_n") == F.col("after_n"))
        .select("category", F.col("at_n").alias("tied_value"))
    )
    return (
        ranked.where(F.col("trader_rank") <= n)
        .join(boundary, "category")
        .where(F.col("category_value") == F.col("tied_value"))
        .select("category", "tied_value", "trader_id", "trader_rank")
    )


def trader_bid_totals(distinct: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per trader with distinct bids: ``bid_count`` and ``category_count`` (0 without a record)."""
    per_trader = pairs.groupBy("trader_id").agg(F.count(F.lit(1)).alias("category_count"))
    return (
        trader_bid_counts(distinct)
        .join(per_trader, "trader_id", "left")
        .select("trader_id", "bid_count", F.coalesce("category_count", F.lit(0)).cast("bigint").alias("category_count"))
    )


def traders_without_bids(distinct: DataFrame, pairs: DataFrame) -> DataFrame:
    """Bridge traders with no distinct bid, and how many categories they hold."""
    bidders = distinct.select("trader_id").distinct()
    return (
        pairs.groupBy("trader_id")
        .agg(F.count(F.lit(1)).alias("category_count"))
        .join(bidders, "trader_id", "left_anti")
    )


def bids_unknown_trader(distinct: DataFrame, pairs: DataFrame) -> DataFrame:
    """Distinct bids whose trader has no bridge row, so they never reach a ranking."""
    # Without distinct() the bridge side is a plain shuffle, so a busy trader's join partition can be split.
    known = pairs.select("trader_id")
    return distinct.join(known, "trader_id", "left_anti").select("bid_ts", "trader_id", "vehicle_id", "bid_value")


def category_summary(distinct: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per bridge category: traders, traders with bids, total and best score."""
    counts = trader_bid_counts(distinct)
    return (
        pairs.join(counts, "trader_id", "left")
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("trader_count"),
            F.count("bid_count").alias("scored_count"),
            F.coalesce(F.sum("bid_count"), F.lit(0)).cast("bigint").alias("score_total"),
            F.max("bid_count").alias("top_value"),
        )
    )


def trader_category_sets(valid: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per bridge trader: its sorted distinct categories and its number of valid records."""
    records = valid.groupBy("trader_id").agg(F.count(F.lit(1)).alias("record_count"))
    sets = pairs.groupBy("trader_id").agg(F.array_sort(F.collect_set("category")).alias("categories"))
    return sets.join(records, "trader_id").select("trader_id", "categories", "record_count")


def without_traders(raw_traders: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Raw trader rows minus every row whose id equals one in ``withdrawn``; null ids stay."""
    return raw_traders.join(withdrawn.select("trader_id"), "trader_id", "left_anti").select(*raw_traders.columns)


def bid_activity_by_day(distinct: DataFrame) -> DataFrame:
    """``trader_id, bid_day, bid_count, running_total`` of distinct bids per UTC day.

    Days are counted from the epoch, so the session's time zone has no part in them.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("bid_ts") / 86400).cast("int"))
    days = distinct.groupBy("trader_id", day.alias("bid_day")).agg(F.count(F.lit(1)).alias("bid_count"))
    so_far = Window.partitionBy("trader_id").orderBy("bid_day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("running_total", F.sum("bid_count").over(so_far))


def rankings_over_time(
    distinct: DataFrame, pairs: DataFrame, first_run: int, last_run: int, every: int, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """The lists that runs from ``first_run`` to ``last_run``, ``every`` so many seconds, would have published.

    Returns ``category, category_top_traders, processed_timestamp``. A run
    counts the distinct bids before its time (epoch seconds). Bids are counted
    per trader and run first; a running total then holds until the trader's next
    bid.

    Scores never fall, so whoever is behind the last listed trader of an earlier
    run is not listed with the same score later. Every ``STRIDE``-th run is
    therefore ranked first, and the runs up to the next one only rank the traders
    who have reached its last place.
    """
    run = F.greatest(F.floor((F.col("bid_ts") - first_run) / every) + 1, F.lit(0)).cast("int")
    counts = distinct.where(F.col("bid_ts") < last_run).groupBy("trader_id", run.alias("run")).agg(F.count("*").alias("bids"))
    in_order = Window.partitionBy("trader_id").orderBy("run")
    totals = counts.select(
        "trader_id",
        F.sum("bids").over(in_order).alias("category_value"),
        F.col("run").alias("from_run"),
        (F.lead("run", 1, (last_run - first_run) // every + 1).over(in_order) - 1).alias("to_run"),
    )
    scores = pairs.join(totals, "trader_id")
    stride = F.explode(F.expr(f"sequence(from_run div {STRIDE}, to_run div {STRIDE})")).alias("stride")
    by_stride = scores.select("trader_id", "category", "category_value", "from_run", "to_run", stride)
    at_start = by_stride.where(F.col("from_run") <= F.col("stride") * STRIDE)
    last_places = (
        rank_top_n(at_start.withColumn("category", F.struct("category", "stride")), n).where(F.col("trader_rank") == n)
        .select("category.category", "category.stride", F.struct("category_value", "trader_id").alias("last_place"))
    )
    reached = F.col("last_place").isNull() | (F.struct("category_value", "trader_id") >= F.col("last_place"))
    in_reach = by_stride.join(F.broadcast(last_places), ["category", "stride"], "left").where(reached)
    first, last = F.greatest("from_run", F.col("stride") * STRIDE), F.least("to_run", F.col("stride") * STRIDE + STRIDE - 1)
    runs = in_reach.select("trader_id", "category", "category_value", F.explode(F.sequence(first, last)).alias("run"))
    run_time = F.timestamp_seconds(F.col("run").cast("long") * every + first_run).alias("processed_timestamp")
    lists = category_lists(rank_top_n(runs.withColumn("category", F.struct("category", run_time)), n))
    return lists.select("category.category", "category_top_traders", "category.processed_timestamp")


def vehicle_categories(vehicles: DataFrame) -> DataFrame:
    """Distinct ``vehicle_id, category`` pairs of vehicle records, without nulls."""
    return vehicles.select("vehicle_id", "category").where("vehicle_id is not null and category is not null").distinct()


def vehicle_category_scores(distinct: DataFrame, pairs: DataFrame, vehicles: DataFrame) -> DataFrame:
    """``trader_id, category, category_value``: a trader's distinct bids on vehicles of a category it specialises in.

    ``vehicles`` holds ``vehicle_id, category`` records, repeats allowed. Bids are
    counted per trader and vehicle category before the join with the traders' own
    categories, so no busy trader's bids meet in one task. (A semi join would be
    moved ahead of the counting.)
    """
    counts = (
        distinct.select("trader_id", "vehicle_id").join(vehicle_categories(vehicles), "vehicle_id")
        .groupBy("trader_id", "category").agg(F.count(F.lit(1)).alias("category_value"))
    )
    return counts.join(pairs.select("trader_id", "category").distinct(), ["trader_id", "category"])
