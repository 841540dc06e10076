"""Vehicle listing messages as a stream, from Kafka or from files.

Every source returns the same message frame:
``kafka_partition INT, msg_offset BIGINT, topic STRING, msg_ts TIMESTAMP,
msg_key BINARY, value BINARY``. The advice logic only needs ``value``; the
other columns identify and time the message.

The Kafka source needs the ``spark-sql-kafka`` package on the classpath. The
file source reads Parquet files holding the same columns (for example messages
landed by a connector) and picks up new files as they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VEHICLE_TOPIC = "vehicle.auction"
ADVICE_TOPIC = "vehicle.auction.traders.advice"

MESSAGE_SCHEMA = (
    "msg_offset BIGINT, kafka_partition INT, topic STRING, msg_ts TIMESTAMP, msg_key BINARY, value BINARY"
)
MESSAGE_COLUMNS = ["kafka_partition", "msg_offset", "topic", "msg_ts", "msg_key", "value"]


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Rename Kafka source columns (``partition``, ``offset`` ...) to the message frame."""
    return records.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("msg_offset"),
        "topic",
        F.col("timestamp").alias("msg_ts"),
        F.col("key").alias("msg_key"),
        "value",
    )


def kafka_options(bootstrap_servers: str, topic: str = VEHICLE_TOPIC, starting_offsets: str = "latest") -> dict:
    """Options subscribing to ``topic``; new queries start at the latest offsets, restarts at the checkpoint."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }


def kafka_vehicle_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str = VEHICLE_TOPIC, starting_offsets: str = "latest", **extra
) -> DataFrame:
    """Subscribe to the listing topic on Kafka."""
    opts = {**kafka_options(bootstrap_servers, topic, starting_offsets), **extra}
    return from_kafka_columns(spark.readStream.format("kafka").options(**opts).load())


def file_vehicle_stream(
    spark: SparkSession,
    folder: str,
    topic: str = VEHICLE_TOPIC,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet message files landing in ``folder``, keeping messages of ``topic``.

    ``folder`` may be a path pattern; new matching files are picked up by later
    micro-batches.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).where(F.col("topic") == topic).select(*MESSAGE_COLUMNS)
