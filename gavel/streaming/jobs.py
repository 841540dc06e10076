"""The streaming jobs run to completion over a folder of message files.

Each job streams the ``vehicle_msgs`` table of ``tables_dir`` through the same
code as a long-running deployment, with ``availableNow`` so it stops once all
present input is processed, and returns what its sink holds. Sinks and
checkpoints go to a fresh folder under the session's shared checkpoint folder.
For a long-running service, call :func:`gavel.streaming.advice_stream.start_advice_stream`
with a Kafka source and writer instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel import launch
from gavel.operators.advice import parse_vehicles
from gavel.operators.snapshots import EmptyHistoryError
from gavel.plans.advice import ADVICE_MESSAGES_SQL
from gavel.plans.batch_files import RANK_FROM_JSON_FILES_SQL
from gavel.sources.history_store import read_history
from gavel.sources.tables import table_path
from gavel.sources.vehicle_stream import file_vehicle_stream
from gavel.sources.workspace import new_run_folder
from gavel.streaming.advice_stream import running_advice_counts, start_advice_count_stream, start_advice_stream
from gavel.streaming.sinks import parquet_batch_writer

AVAILABLE_NOW = {"availableNow": True}
DEPLOYED = "2024-07-16 00:00:00+00:00"


def _message_files(tables_dir: str) -> str:
    """Where the messages lie, be it one file or a folder of files: as a pattern, the path may name either."""
    return table_path(tables_dir, "vehicle_msgs")[:-1] + "[t]"


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_vehicle_stream(spark, _message_files(tables_dir))


def read_sink_values(spark: SparkSession, sink_path: str) -> DataFrame:
    """The ``value`` column of a batch-partitioned advice sink."""
    return spark.read.schema("value STRING, batch_id BIGINT").parquet(sink_path).select("value")


def stream_vehicle_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the listing messages, parse them, and return what the file sink received."""
    run = new_run_folder(spark, "vehicle-source")
    parsed = parse_vehicles(_messages(spark, tables_dir))
    query = (
        parsed.writeStream.format("parquet")
        .option("path", f"{run}/out")
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(**AVAILABLE_NOW)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{run}/out")


def stream_advice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the advice stream over the listing messages against the stored history."""
    run = new_run_folder(spark, "advice")
    history = table_path(tables_dir, "ranked_traders")
    query = start_advice_stream(
        _messages(spark, tables_dir),
        lambda: read_history(spark, history),
        parquet_batch_writer(f"{run}/sink"),
        f"{run}/checkpoint",
        trigger=AVAILABLE_NOW,
    )
    query.awaitTermination()
    return read_sink_values(spark, f"{run}/sink")


def stream_advice_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the per-category advice counter over the listing messages."""
    run = new_run_folder(spark, "advice-counts")
    history = table_path(tables_dir, "ranked_traders")
    query = start_advice_count_stream(
        _messages(spark, tables_dir),
        lambda: read_history(spark, history),
        f"{run}/counts",
        f"{run}/checkpoint",
        trigger=AVAILABLE_NOW,
    )
    query.awaitTermination()
    return running_advice_counts(spark, f"{run}/counts")


def launch_rank_then_advise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A first deployment by command line: publish the batch files' ranking, then answer all listings from it.

    The two applications share only the history. When the files rank nobody,
    the second refuses to start and there are no answers.
    """
    run = new_run_folder(spark, "deployment")
    history = f"--history={run}/history"
    lines = [f"--{name}s={table_path(tables_dir, name + '_lines')}" for name in ("bid", "trader")]
    launch.main(
        ["rank", *lines, "--format=parquet", history, f"--staging={run}/staging", "--top=20", f"--run-time={DEPLOYED}"], spark
    )
    answers = [f"--messages={_message_files(tables_dir)}", f"--sink={run}/sink", f"--checkpoint={run}/checkpoint"]
    try:
        launch.main(["advise", history, *answers, "--once"], spark)
    except EmptyHistoryError:
        return spark.createDataFrame([], "value STRING")
    return read_sink_values(spark, f"{run}/sink")


# Reference SQL (DuckDB dialect).

LAUNCH_RANK_THEN_ADVISE_SQL = f"""
WITH ranked_traders AS (
    SELECT category, '[' || string_agg(trader_id, ', ' ORDER BY trader_rank) || ']' AS category_top_traders,
           TIMESTAMPTZ '{DEPLOYED}' AS processed_timestamp
    FROM ({RANK_FROM_JSON_FILES_SQL}) GROUP BY category)
SELECT * FROM ({ADVICE_MESSAGES_SQL})
"""

STREAM_ADVICE_COUNTS_SQL = """
WITH v AS (SELECT json_extract_string(CASE WHEN coalesce(json_type(CASE WHEN json_valid(decode(value)) THEN decode(value) END) = 'OBJECT', false)
                       THEN decode(value) END, '$."category"') AS category FROM vehicle_msgs),
l AS (SELECT category FROM ranked_traders WHERE processed_timestamp = (SELECT max(processed_timestamp) FROM ranked_traders))
SELECT v.category, count(*) AS advice_count FROM v JOIN l ON v.category = l.category GROUP BY v.category
"""
