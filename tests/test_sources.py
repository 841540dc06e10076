"""Source adapters and snapshot-history edge cases on made-up rows."""

from datetime import datetime, timezone

from gavel.operators import snapshots as sn
from gavel.sources.vehicle_stream import MESSAGE_COLUMNS, from_kafka_columns, kafka_options

HISTORY_SCHEMA = "category STRING, category_top_traders STRING, processed_timestamp TIMESTAMP"
T1 = datetime(2024, 7, 1, tzinfo=timezone.utc)
T2 = datetime(2024, 7, 2, tzinfo=timezone.utc)


def test_kafka_options_subscribe_to_the_listing_topic():
    assert kafka_options("broker:9092") == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "vehicle.auction",
        "startingOffsets": "latest",
    }


def test_kafka_columns_map_to_the_message_frame(spark):
    records = spark.createDataFrame(
        [(b"k", b'{"vehicle_id":"v","category":"Van"}', "vehicle.auction", 3, 42, T1, 0)],
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT",
    )
    frame = from_kafka_columns(records)
    assert frame.columns == MESSAGE_COLUMNS
    row = frame.first()
    assert (row.kafka_partition, row.msg_offset, row.msg_key) == (3, 42, b"k")


def test_diff_needs_two_runs(spark):
    one = spark.createDataFrame([("Van", "[a, b]", T1)], HISTORY_SCHEMA)
    assert sn.diff_latest(one).count() == 0
    two = one.unionByName(spark.createDataFrame([("Van", "[b, c]", T2), ("Van", "[c]", T2)], HISTORY_SCHEMA))
    got = sorted((r.trader_id, r.old_position, r.new_position, r.change) for r in sn.diff_latest(two).collect())
    assert got == [("a", 1, None, "left"), ("b", 2, 1, "moved"), ("c", None, 1, "entered")]


def test_empty_list_and_duplicate_rows(spark):
    history = spark.createDataFrame(
        [("Van", "[]", T1), ("SUV", "[x]", T1), ("SUV", "[x]", T1), ("SUV", "[y]", T1)], HISTORY_SCHEMA
    )
    assert sn.exploded_lists(history).where("category = 'Van'").count() == 0
    dup = sn.duplicate_categories(history).collect()
    assert [(r.category, r.row_count, r.distinct_lists) for r in dup] == [("SUV", 3, 2)]
    assert sn.readiness(history).first()["snapshot_count"] == 1
