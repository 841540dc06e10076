"""Per-micro-batch writers for the advice stream.

``foreachBatch`` runs a batch again after a failure, so every writer here is
idempotent per batch id or relies on the sink's own delivery rules:

* :func:`parquet_batch_writer` overwrites the batch's own folder, so a
  replayed batch replaces its earlier output, also when it now has no rows;
* :func:`kafka_batch_writer` produces unkeyed messages to a topic; Kafka
  delivery is at-least-once, as with any Kafka sink.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from gavel.sources.vehicle_stream import ADVICE_TOPIC

BatchWriter = Callable[[DataFrame, int], None]


def parquet_batch_writer(path: str) -> BatchWriter:
    """Write each batch to ``path/batch_id=<id>``, replacing that partition on replay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={int(batch_id)}")

    return write


def kafka_sink_options(bootstrap_servers: str, topic: str = ADVICE_TOPIC) -> dict[str, str]:
    """Options producing to ``topic``."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}


def kafka_batch_writer(bootstrap_servers: str, topic: str = ADVICE_TOPIC, **extra) -> BatchWriter:
    """Produce each batch's ``value`` column to ``topic`` without a message key."""

    def write(batch: DataFrame, batch_id: int) -> None:
        options = {**kafka_sink_options(bootstrap_servers, topic), **extra}
        batch.select("value").write.format("kafka").options(**options).save()

    return write
