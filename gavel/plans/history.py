"""Reports over the ranking-snapshot history table (``ranked_traders``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel.operators import snapshots as sn
from gavel.sources.tables import read_table


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ranked_traders").select(*sn.HISTORY_COLUMNS)


def snapshot_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lists in force: every row of the newest run time."""
    return sn.latest_snapshot(_history(spark, tables_dir))


def snapshot_ready(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, snapshot count and newest run time; raises when the history is empty."""
    history = _history(spark, tables_dir)
    sn.require_history(history)
    return sn.readiness(history)


def history_lists_exploded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored list as one row per listed trader and position."""
    return sn.exploded_lists(_history(spark, tables_dir))


def snapshot_diff_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position changes between the two newest snapshots."""
    return sn.diff_latest(_history(spark, tables_dir))


def trader_rank_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trader's list position in each snapshot, and whether it rose or fell since the one before."""
    return sn.rank_trend(_history(spark, tables_dir))


def trader_snapshot_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trader and category: how often and how high it was listed."""
    return sn.presence(_history(spark, tables_dir))


def categories_missing_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories absent from the newest snapshot but held earlier."""
    return sn.categories_missing_latest(_history(spark, tables_dir))


def snapshot_duplicate_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run times holding a category more than once."""
    return sn.duplicate_categories(_history(spark, tables_dir))


# Reference SQL (DuckDB dialect) over the ``ranked_traders`` view.

SNAPSHOT_LATEST_SQL = """
SELECT category, category_top_traders, processed_timestamp FROM ranked_traders
WHERE processed_timestamp = (SELECT max(processed_timestamp) FROM ranked_traders)
"""

SNAPSHOT_READY_SQL = """
SELECT count(*) AS row_count, count(DISTINCT processed_timestamp) AS snapshot_count,
       max(processed_timestamp) AS latest_processed_timestamp
FROM ranked_traders
"""

HISTORY_LISTS_EXPLODED_SQL = """
SELECT processed_timestamp, category, CAST(generate_subscripts(items, 1) AS INTEGER) AS position,
       unnest(items) AS trader_id
FROM (SELECT processed_timestamp, category,
             CASE WHEN category_top_traders = '[]' THEN []
                  ELSE string_split(category_top_traders[2:-2], ', ') END AS items
      FROM ranked_traders)
"""

SNAPSHOT_DIFF_LATEST_SQL = f"""
WITH t AS (SELECT DISTINCT processed_timestamp FROM ranked_traders ORDER BY 1 DESC LIMIT 2),
e AS ({HISTORY_LISTS_EXPLODED_SQL}),
o AS (SELECT category, trader_id, min(position) AS p FROM e
      WHERE processed_timestamp = (SELECT min(processed_timestamp) FROM t) AND (SELECT count(*) FROM t) = 2
      GROUP BY ALL),
n AS (SELECT category, trader_id, min(position) AS p FROM e
      WHERE processed_timestamp = (SELECT max(processed_timestamp) FROM t) AND (SELECT count(*) FROM t) = 2
      GROUP BY ALL)
SELECT coalesce(o.category, n.category) AS category, coalesce(o.trader_id, n.trader_id) AS trader_id,
       o.p AS old_position, n.p AS new_position,
       CASE WHEN o.p IS NULL THEN 'entered' WHEN n.p IS NULL THEN 'left' WHEN o.p = n.p THEN 'same'
            ELSE 'moved' END AS change
FROM o FULL OUTER JOIN n ON o.category = n.category AND o.trader_id = n.trader_id
"""

TRADER_SNAPSHOT_PRESENCE_SQL = f"""
SELECT trader_id, category, count(DISTINCT processed_timestamp) AS snapshots, min(position) AS best_position,
       min(processed_timestamp) AS first_seen, max(processed_timestamp) AS last_seen
FROM ({HISTORY_LISTS_EXPLODED_SQL}) GROUP BY trader_id, category
"""

CATEGORIES_MISSING_LATEST_SQL = f"""
SELECT category, max(processed_timestamp) AS last_seen FROM ranked_traders
WHERE category NOT IN (SELECT category FROM ({SNAPSHOT_LATEST_SQL}))
GROUP BY category
"""

SNAPSHOT_DUPLICATE_CATEGORIES_SQL = """
SELECT processed_timestamp, category, count(*) AS row_count, count(DISTINCT category_top_traders) AS distinct_lists
FROM ranked_traders GROUP BY processed_timestamp, category HAVING count(*) > 1
"""

TRADER_RANK_TREND_SQL = f"""
WITH r AS (SELECT processed_timestamp, lead(processed_timestamp) OVER (ORDER BY processed_timestamp) AS next_run
           FROM (SELECT DISTINCT processed_timestamp FROM ranked_traders)),
e AS (SELECT category, trader_id, processed_timestamp, min(position) AS position
      FROM ({HISTORY_LISTS_EXPLODED_SQL}) GROUP BY ALL),
b AS (SELECT e.category, e.trader_id, r.next_run AS processed_timestamp, e.position AS previous_position
      FROM e JOIN r ON r.processed_timestamp = e.processed_timestamp WHERE r.next_run IS NOT NULL)
SELECT category, trader_id, processed_timestamp, position, previous_position,
       CASE WHEN previous_position IS NULL THEN 'entered' WHEN position IS NULL THEN 'left'
            WHEN position < previous_position THEN 'up' WHEN position > previous_position THEN 'down' ELSE 'same' END AS change
FROM e FULL JOIN b USING (category, trader_id, processed_timestamp)
"""
