"""The advice stream: vehicle listings in, one JSON advice message per match out.

Each micro-batch re-reads the snapshot history and joins its listings with
the newest snapshot, so a ranking published while the stream runs is used
from the next micro-batch on, without a restart. A static history frame joined
to the stream would keep serving the snapshot it listed at start.

Progress is kept in the checkpoint folder; with an idempotent batch writer a
restart neither skips nor repeats output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gavel.operators.advice import advice_messages, parse_vehicles, vehicle_advice
from gavel.operators.snapshots import latest_snapshot, require_history
from gavel.streaming.sinks import BatchWriter

HistoryReader = Callable[[], DataFrame]


def advise_batch(vehicles: DataFrame, history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Advice ``value`` messages for one batch of parsed listings against the newest snapshot.

    ``history`` should be freshly read. The newest snapshot is cached for the
    batch, so its size in bytes is known when the join is planned; the caller
    unpersists the returned snapshot frame once the messages are written.
    """
    latest = latest_snapshot(history).cache()
    latest.count()
    return advice_messages(vehicle_advice(vehicles, latest)), latest


def start_advice_stream(
    messages: DataFrame,
    read_history: HistoryReader,
    write_batch: BatchWriter,
    checkpoint_location: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the advice stream over a message frame (see :mod:`gavel.sources.vehicle_stream`).

    Refuses to start, raising :class:`gavel.operators.snapshots.EmptyHistoryError`,
    when the history holds no rows. ``trigger`` is passed to
    ``DataStreamWriter.trigger`` (default: micro-batches as fast as input comes).
    """
    require_history(read_history())
    vehicles = parse_vehicles(messages, keep=("kafka_partition", "msg_offset"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        out, latest = advise_batch(batch, read_history())
        try:
            write_batch(out, batch_id)
        finally:
            latest.unpersist()

    writer = vehicles.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_location)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.outputMode("append").start()


COUNT_SCHEMA = "category STRING, advice_count BIGINT, upto BIGINT"


def advice_count_writer(path: str, read_history: HistoryReader):
    """A batch writer keeping the advice messages per category in ``path``, which belongs to one checkpoint.

    Two slots take turns: a batch adds its counts to the totals up to the batch
    before it and overwrites the other slot. The table stays two rows per
    category at most, and a replayed batch starts from the same totals again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = (
            batch.join(latest_snapshot(read_history()).select("category"), "category")
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("advice_count"))
        )
        if batch_id > 0:
            before = spark.read.schema(COUNT_SCHEMA).parquet(f"{path}/slot={(batch_id - 1) % 2}")
            counts = counts.unionByName(before.select("category", "advice_count"))
        totals = counts.groupBy("category").agg(F.sum("advice_count").alias("advice_count"))
        totals.withColumn("upto", F.lit(int(batch_id)).cast("long")).write.mode("overwrite").parquet(
            f"{path}/slot={batch_id % 2}"
        )

    return write


def start_advice_count_stream(
    messages: DataFrame,
    read_history: HistoryReader,
    counts_path: str,
    checkpoint_location: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the per-category advice counter; read its table with :func:`running_advice_counts`."""
    require_history(read_history())
    vehicles = parse_vehicles(messages, keep=("kafka_partition", "msg_offset"))
    writer = (
        vehicles.writeStream.foreachBatch(advice_count_writer(counts_path, read_history))
        .option("checkpointLocation", checkpoint_location)
        .outputMode("append")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def running_advice_counts(spark, counts_path: str) -> DataFrame:
    """``category, advice_count``: advice messages per category over all batches so far."""
    totals = spark.read.schema(COUNT_SCHEMA).parquet(counts_path)
    return totals.groupBy("category").agg(F.max_by("advice_count", "upto").alias("advice_count"))
