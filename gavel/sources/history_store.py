"""The staging table and the append-only snapshot history, stored as file tables.

Both live at paths (shared storage), so the publishing job and the advice
stream can run as separate applications. The history is append-only: each
publishing run adds one snapshot, all rows under one run time.

Atomic visibility: a snapshot holds one row per category, so it is written as
a single file; the output committer moves that file into the table folder with
one rename, and readers never see part of a snapshot. This assumes one
publishing job at a time (the run-time check below is not a lock).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

HISTORY_SCHEMA = "category STRING, category_top_traders STRING, processed_timestamp TIMESTAMP"
STAGING_SCHEMA = "category STRING, category_top_traders STRING"
DEFAULT_FORMAT = "parquet"


class StaleRunTimeError(ValueError):
    """The run time is not later than the newest snapshot already stored."""


def _exists(spark: SparkSession, path: str, fmt: str) -> bool:
    try:
        spark.read.format(fmt).load(path).schema
        return True
    except AnalysisException:
        return False


def create_history_if_absent(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Create an empty history table at ``path`` unless one is already there."""
    if not _exists(spark, path, fmt):
        spark.createDataFrame([], HISTORY_SCHEMA).write.mode("ignore").format(fmt).save(path)


def read_history(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """The history as stored now. Each call lists the folder again, so new snapshots show up."""
    return spark.read.schema(HISTORY_SCHEMA).format(fmt).load(path)


def read_staging(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    return spark.read.schema(STAGING_SCHEMA).format(fmt).load(path)


def replace_staging(lists: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Overwrite the staging table with this run's ``category, category_top_traders`` rows."""
    lists.select("category", "category_top_traders").write.mode("overwrite").format(fmt).save(path)


def run_time_seconds(run_time: datetime | int) -> int:
    """A run time as whole epoch seconds; naive datetimes are taken as UTC."""
    if isinstance(run_time, int):
        return run_time
    if run_time.tzinfo is None:
        run_time = run_time.replace(tzinfo=timezone.utc)
    return int(run_time.timestamp())


def check_run_time(history: DataFrame, run_seconds: int) -> None:
    """Raise :class:`StaleRunTimeError` unless ``run_seconds`` is later than every stored run time."""
    newest = history.agg(F.max(F.unix_seconds("processed_timestamp")).alias("s")).first()["s"]
    if newest is not None and run_seconds <= newest:
        raise StaleRunTimeError(
            f"run time {run_seconds} is not later than the newest stored snapshot {newest} (epoch seconds)"
        )


def append_snapshot(
    spark: SparkSession,
    staging_path: str,
    history_path: str,
    run_time: datetime | int,
    fmt: str = DEFAULT_FORMAT,
) -> bool:
    """Append every staged row to the history under ``run_time`` as one snapshot.

    Fails with :class:`StaleRunTimeError` and appends nothing when ``run_time``
    is not later than the newest stored run time. An empty staging table
    appends nothing and leaves the previous snapshot in force. Returns whether
    a snapshot was written.
    """
    seconds = run_time_seconds(run_time)
    check_run_time(read_history(spark, history_path, fmt), seconds)
    staged = read_staging(spark, staging_path, fmt)
    if staged.isEmpty():
        return False
    (
        staged.withColumn("processed_timestamp", F.timestamp_seconds(F.lit(seconds)))
        .coalesce(1)
        .write.mode("append")
        .format(fmt)
        .save(history_path)
    )
    return True
