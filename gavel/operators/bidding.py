"""When and how widely traders bid: sessions without a long pause, and reach over any period.

Both work on distinct bids ``bid_ts`` (epoch seconds), ``trader_id``,
``vehicle_id``. No task sorts or holds all bids of one trader: a trader may hold
a large share of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86400
SESSION_PAUSE = 300
# Registers of a reach summary, as a power of two: a standard error of 0.8 %.
SUMMARY_PRECISION = 14


def bidding_sessions(bids: DataFrame, pause: int = SESSION_PAUSE) -> DataFrame:
    """Runs of a trader's bids in which each comes less than ``pause`` seconds after the one before.

    Returns ``trader_id, session_start, session_end, bid_count, vehicle_count``.

    Sessions are first found within each trader's day, from the different seconds
    in it (86,400 at most). A day's first session may go on from the day before;
    these are joined over one row for each trader and day.
    """
    day = F.floor(F.col("bid_ts") / DAY)
    in_day = Window.partitionBy("trader_id", "day").orderBy("bid_ts")
    opens = F.coalesce(F.col("bid_ts") - F.lag("bid_ts").over(in_day) >= pause, F.lit(True))
    seconds = (
        bids.select("trader_id", "bid_ts").distinct()
        .withColumn("day", day)
        .withColumn("opened", F.when(opens, F.col("bid_ts")))
        .withColumn("part_start", F.max("opened").over(in_day))
        .select("trader_id", "day", "bid_ts", "part_start")
    )
    by_day = Window.partitionBy("trader_id").orderBy("day")
    goes_on = F.coalesce(F.col("first_part") - F.lag("last_bid").over(by_day) < pause, F.lit(False))
    # The start of the session that is open when the day ends, unless that one began on an earlier day.
    opened_today = F.when(~F.col("goes_on") | (F.col("first_part") < F.col("last_part")), F.col("last_part"))
    continued = (
        seconds.groupBy("trader_id", "day")
        .agg(F.min("part_start").alias("first_part"), F.max("part_start").alias("last_part"), F.max("bid_ts").alias("last_bid"))
        .withColumn("goes_on", goes_on)
        .withColumn("began", F.last(opened_today, ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1)))
        .where("goes_on")
        .select("trader_id", F.col("first_part").alias("part_start"), "began")
    )
    starts = seconds.join(continued, ["trader_id", "part_start"], "left").select(
        "trader_id", "bid_ts", F.coalesce("began", "part_start").alias("session_start")
    )
    return (
        bids.join(starts, ["trader_id", "bid_ts"])
        .groupBy("trader_id", "session_start")
        .agg(
            F.timestamp_seconds(F.max("bid_ts")).alias("session_end"),
            F.count(F.lit(1)).alias("bid_count"),
            F.countDistinct("vehicle_id").alias("vehicle_count"),
        )
        .withColumn("session_start", F.timestamp_seconds("session_start"))
    )


def daily_reach(bids: DataFrame) -> DataFrame:
    """One summary of the vehicles bid on per trader and UTC day: ``trader_id, bid_day, vehicles``.

    ``vehicles`` is a distinct-count sketch of bounded size. Repeated bids change
    nothing, so the raw valid bids serve as well as the distinct ones.
    """
    bid_day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("bid_ts") / DAY).cast("int"))
    return bids.groupBy("trader_id", bid_day.alias("bid_day")).agg(
        F.hll_sketch_agg("vehicle_id", SUMMARY_PRECISION).alias("vehicles")
    )


def reach(summaries: DataFrame, end_day: str, periods: Sequence[int]) -> DataFrame:
    """Estimated different vehicles per trader in the last ``periods`` days before ``end_day``, from daily summaries.

    Returns ``trader_id, period_days, vehicle_count`` for traders with a bid in the period.
    """
    end = F.lit(end_day).cast("date")
    recent = summaries.where((F.col("bid_day") < end) & (F.col("bid_day") >= F.date_sub(end, max(periods))))
    holding = F.filter(F.array(*map(F.lit, periods)), lambda days: F.datediff(end, "bid_day") <= days)
    return (
        recent.select("trader_id", "vehicles", F.explode(holding).alias("period_days"))
        .groupBy("trader_id", "period_days")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("vehicles")).cast("double").alias("vehicle_count"))
    )
