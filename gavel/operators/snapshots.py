"""Reading the ranking-snapshot history.

The history holds ``category, category_top_traders, processed_timestamp``
rows appended by publishing runs; all rows of one run share the run time. It
grows by one row per category per run, so it stays small next to the bid and
vehicle data, but nothing here assumes that: the newest-snapshot lookup is a
semi-join against a one-row aggregate, which is the only side broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.columns import list_items

HISTORY_COLUMNS = ["category", "category_top_traders", "processed_timestamp"]


def newest_time(history: DataFrame) -> DataFrame:
    """One row, ``processed_timestamp``: the greatest run time of the whole table (no row when empty)."""
    return (
        history.agg(F.max("processed_timestamp").alias("processed_timestamp"))
        .where(F.col("processed_timestamp").isNotNull())
    )


def latest_snapshot(history: DataFrame) -> DataFrame:
    """Every history row of the newest run time, chosen table-wide, repeats kept.

    A category absent from the newest run is absent here even when older runs
    hold it. The broadcast side is a one-row aggregate.
    """
    return history.join(F.broadcast(newest_time(history)), "processed_timestamp", "left_semi").select(
        *HISTORY_COLUMNS
    )


def readiness(history: DataFrame) -> DataFrame:
    """One row: ``row_count``, ``snapshot_count`` and ``latest_processed_timestamp``."""
    return history.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("processed_timestamp").alias("snapshot_count"),
        F.max("processed_timestamp").alias("latest_processed_timestamp"),
    )


class EmptyHistoryError(RuntimeError):
    """The snapshot history holds no rows, so there is nothing to advise from."""


def require_history(history: DataFrame) -> None:
    """Raise :class:`EmptyHistoryError` when the history has no rows (reads at most one row)."""
    if history.isEmpty():
        raise EmptyHistoryError("the ranking snapshot history is empty: publish a ranking before advising")


def exploded_lists(history: DataFrame) -> DataFrame:
    """One row per history row and listed trader, with its 1-based ``position``.

    ``[]`` gives no rows; repeated history rows give repeated output rows.
    """
    return history.select(
        "processed_timestamp",
        "category",
        F.posexplode(list_items("category_top_traders")).alias("_pos", "trader_id"),
    ).select(
        "processed_timestamp",
        "category",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "trader_id",
    )


def two_newest_times(history: DataFrame) -> DataFrame:
    """``processed_timestamp, which``: the newest (``new``) and second-newest (``old``) run times.

    Empty unless the history holds at least two distinct run times. At most two
    rows, so the windows here run over two rows.
    """
    top2 = history.select("processed_timestamp").distinct().orderBy(F.col("processed_timestamp").desc()).limit(2)
    whole = Window.partitionBy(F.lit(0))
    order = F.row_number().over(whole.orderBy(F.col("processed_timestamp").desc()))
    return (
        top2.select(
            "processed_timestamp",
            F.when(order == 1, "new").otherwise("old").alias("which"),
            F.count(F.lit(1)).over(whole).alias("_times"),
        )
        .where(F.col("_times") == 2)
        .drop("_times")
    )


def _change(old: str, new: str):
    return (
        F.when(F.col(old).isNull(), "entered")
        .when(F.col(new).isNull(), "left")
        .when(F.col(old) == F.col(new), "same")
        .otherwise("moved")
    )


def diff_latest(history: DataFrame) -> DataFrame:
    """Per category and trader, the list position in the two newest snapshots.

    Fewer than two run times give no rows. With two rows of one category in a
    snapshot, the smaller position counts. One aggregation, no join between
    the two snapshots.
    """
    times = two_newest_times(history)
    both = exploded_lists(history).join(F.broadcast(times), "processed_timestamp")
    return both.groupBy("category", "trader_id").agg(
        F.min(F.when(F.col("which") == "old", F.col("position"))).alias("old_position"),
        F.min(F.when(F.col("which") == "new", F.col("position"))).alias("new_position"),
    ).select("category", "trader_id", "old_position", "new_position", _change("old_position", "new_position").alias("change"))


def presence(history: DataFrame) -> DataFrame:
    """Per trader and category: snapshots listed in, best position, first and last time."""
    return exploded_lists(history).groupBy("trader_id", "category").agg(
        F.countDistinct("processed_timestamp").alias("snapshots"),
        F.min("position").alias("best_position"),
        F.min("processed_timestamp").alias("first_seen"),
        F.max("processed_timestamp").alias("last_seen"),
    )


def categories_missing_latest(history: DataFrame) -> DataFrame:
    """Categories held by an earlier run but absent from the newest one, with ``last_seen``."""
    current = latest_snapshot(history).select("category").distinct()
    return (
        history.groupBy("category")
        .agg(F.max("processed_timestamp").alias("last_seen"))
        .join(current, "category", "left_anti")
    )


def duplicate_categories(history: DataFrame) -> DataFrame:
    """Run times holding a category more than once, with the number of distinct lists."""
    return (
        history.groupBy("processed_timestamp", "category")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct("category_top_traders").alias("distinct_lists"),
        )
        .where(F.col("row_count") > 1)
    )


def rank_trend(history: DataFrame) -> DataFrame:
    """Position of every listed trader in each snapshot beside its position in the snapshot before.

    Returns ``category, trader_id, processed_timestamp, position,
    previous_position, change``; a trader that is no longer listed gives one row
    without a position. Snapshots are numbered table-wide, one row for each run
    time, and every position also goes to the next snapshot as its previous one.
    """
    runs = history.select("processed_timestamp").distinct()
    in_order = Window.orderBy("processed_timestamp")
    runs = runs.withColumn("next_timestamp", F.lead("processed_timestamp").over(in_order))
    listed = exploded_lists(history).groupBy("category", "trader_id", "processed_timestamp").agg(F.min("position").alias("at"))
    now = F.struct("processed_timestamp", F.col("at").alias("position"), F.lit(None).cast("int").alias("previous"))
    then = F.struct(F.col("next_timestamp").alias("processed_timestamp"), F.lit(None).cast("int").alias("position"), F.col("at").alias("previous"))
    both = listed.join(F.broadcast(runs), "processed_timestamp").select("category", "trader_id", F.explode(F.array(now, then)).alias("run"))
    rows = both.where("run.processed_timestamp is not null").groupBy("category", "trader_id", "run.processed_timestamp").agg(
        F.max("run.position").alias("position"), F.max("run.previous").alias("previous_position")
    )
    change = (
        F.when(F.col("previous_position").isNull(), "entered")
        .when(F.col("position").isNull(), "left")
        .when(F.col("position") < F.col("previous_position"), "up")
        .when(F.col("position") > F.col("previous_position"), "down")
        .otherwise("same")
    )
    return rows.withColumn("change", change)
