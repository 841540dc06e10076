"""The publishing job: rank, collapse to one list per category, stage, append a snapshot.

Steps of one run:

1. create the history table if it is absent;
2. refuse a run time that is not later than the newest stored one;
3. rank the top N per category and render one list per category;
4. replace the staging table with those lists;
5. append the staged rows to the history under the run time, as one file, so
   the snapshot becomes visible whole or not at all. An empty ranking appends
   nothing and leaves the previous snapshot in force.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gavel.operators import ranking as rk
from gavel.plans.rankings import TOP_N, _bids, _traders
from gavel.sources import history_store as hs
from gavel.sources.workspace import new_run_folder


def publish_lists(
    spark: SparkSession,
    lists: DataFrame,
    history_path: str,
    staging_path: str,
    run_time: datetime | int,
    fmt: str = hs.DEFAULT_FORMAT,
) -> bool:
    """Stage ``category, category_top_traders`` rows and append them as one snapshot.

    Returns whether a snapshot was appended; raises
    :class:`gavel.sources.history_store.StaleRunTimeError` before writing
    anything when ``run_time`` is not later than the newest stored run time.
    """
    hs.create_history_if_absent(spark, history_path, fmt)
    hs.check_run_time(hs.read_history(spark, history_path, fmt), hs.run_time_seconds(run_time))
    hs.replace_staging(lists, staging_path, fmt)
    return hs.append_snapshot(spark, staging_path, history_path, run_time, fmt)


def publish_rankings(
    spark: SparkSession,
    raw_bids: DataFrame,
    raw_traders: DataFrame,
    history_path: str,
    staging_path: str,
    run_time: datetime | int,
    n: int = TOP_N,
    fmt: str = hs.DEFAULT_FORMAT,
) -> bool:
    """Rank the top ``n`` from raw bid and trader records and publish the lists."""
    lists = rk.category_lists(rk.top_category_traders(raw_bids, raw_traders, n))
    return publish_lists(spark, lists, history_path, staging_path, run_time, fmt)


def publish_from_tables(
    spark: SparkSession,
    tables_dir: str,
    history_path: str,
    staging_path: str,
    run_time: datetime | int,
    n: int = TOP_N,
    fmt: str = hs.DEFAULT_FORMAT,
) -> bool:
    """:func:`publish_rankings` over the ``bids`` and ``traders`` tables of ``tables_dir``."""
    return publish_rankings(
        spark, _bids(spark, tables_dir), _traders(spark, tables_dir), history_path, staging_path, run_time, n, fmt
    )


def snapshot_stage(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """Write this run's category lists to a staging table, replacing it, and read it back."""
    staging = new_run_folder(spark, "staging")
    hs.replace_staging(rk.category_lists(rk.top_category_traders(_bids(spark, tables_dir), _traders(spark, tables_dir), n)), staging)
    return hs.read_staging(spark, staging)
