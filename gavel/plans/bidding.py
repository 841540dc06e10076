"""How traders bid over time, from the bid history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel.operators import bidding
from gavel.operators import cleaning as cl
from gavel.plans.rankings import DISTINCT_BIDS_SQL
from gavel.sources.tables import read_table
from gavel.sources.workspace import new_run_folder

REACH_END = "2024-07-01"
REACH_PERIODS = (7, 30, 90)


def bidding_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trader's bids in sessions without a pause of five minutes, to see bursts."""
    return bidding.bidding_sessions(cl.distinct_bids_from_raw(read_table(spark, tables_dir, "bids")))


def trader_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different vehicles per trader in the last 7, 30 and 90 days, answered from a stored table of daily summaries."""
    summaries = f"{new_run_folder(spark, 'reach')}/daily"
    bidding.daily_reach(cl.valid_bids(read_table(spark, tables_dir, "bids"))).write.parquet(summaries)
    return bidding.reach(spark.read.parquet(summaries), REACH_END, REACH_PERIODS)


# Reference SQL (DuckDB dialect).

BIDDING_SESSIONS_SQL = f"""
WITH gaps AS (SELECT *, bid_ts - lag(bid_ts) OVER (PARTITION BY trader_id ORDER BY bid_ts) AS gap FROM ({DISTINCT_BIDS_SQL})),
numbered AS (SELECT *, count(CASE WHEN gap >= 300 THEN 1 END) OVER (PARTITION BY trader_id ORDER BY bid_ts) AS session FROM gaps)
SELECT trader_id, to_timestamp(min(bid_ts)) AS session_start, to_timestamp(max(bid_ts)) AS session_end,
       count(*) AS bid_count, count(DISTINCT vehicle_id) AS vehicle_count
FROM numbered GROUP BY trader_id, session
"""

# The exact numbers that the estimates of trader_reach stand for.
EXACT_REACH_SQL = f"""
SELECT trader_id, period_days, count(DISTINCT vehicle_id) AS vehicle_count
FROM ({DISTINCT_BIDS_SQL}), (VALUES (7), (30), (90)) periods(period_days)
WHERE bid_ts < epoch(TIMESTAMP '2024-07-01') AND bid_ts >= epoch(TIMESTAMP '2024-07-01') - 86400 * period_days
GROUP BY ALL
"""
