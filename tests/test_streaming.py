"""The advice stream: same output as the batch join, live refresh, restart without repeats."""

import uuid
from datetime import datetime, timezone

import pytest

from gavel.operators import advice as adv
from gavel.operators import snapshots as sn
from gavel.plans import publishing as pub
from gavel.sources import history_store as hs
from gavel.sources.vehicle_stream import MESSAGE_SCHEMA, file_vehicle_stream
from gavel.sources.workspace import new_run_folder
from gavel.streaming.advice_stream import (
    running_advice_counts,
    start_advice_count_stream,
    start_advice_stream,
)
from gavel.streaming.jobs import read_sink_values, stream_advice, stream_advice_counts, stream_vehicle_source
from gavel.streaming.sinks import kafka_sink_options, parquet_batch_writer
from tests.helpers import BUSY, QUIET, bids, bids_on, traders

T0 = datetime(2024, 7, 1, tzinfo=timezone.utc)
T1 = datetime(2024, 7, 2, tzinfo=timezone.utc)


def _message(spark, offset, payload):
    return (offset, 0, "vehicle.auction", T0, None, payload.encode() if payload is not None else None)


def _land(spark, folder, rows):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _setup(spark):
    run = new_run_folder(spark, f"stream-{uuid.uuid4().hex[:6]}")
    history, staging = f"{run}/history", f"{run}/staging"
    b = bids(spark, bids_on(BUSY, 6) + bids_on(QUIET, 3))
    t = traders(spark, [(QUIET, "Pickup"), (BUSY, "Estate/Pickup")])
    pub.publish_rankings(spark, b, t, history, staging, T0)
    return run, history, staging, b


# Made-up listing payloads: good ones, broken ones and a resend.
PAYLOADS = [
    '{"vehicle_id":"v1","category":"Pickup","year":"2001"}',
    '{"vehicle_id":"v2","category":"Estate"}',
    '{"category":"Pickup"}',
    '{"vehicle_id":"v4","category":"Truck"}',
    '{"vehicle_id":"v5","category":"pickup"}',
    "not json",
    None,
    "",
    '[{"vehicle_id":"v6","category":"Estate"}]',
    '{"vehicle_id":"v1","category":"Pickup","year":"2001"}',
]


def _run(spark, landing, history, sink, checkpoint, trigger=None):
    return start_advice_stream(
        file_vehicle_stream(spark, landing),
        lambda: hs.read_history(spark, history),
        parquet_batch_writer(sink),
        checkpoint,
        trigger=trigger or {"availableNow": True},
    )


def test_stream_equals_batch(spark):
    run, history, _, _ = _setup(spark)
    rows = [_message(spark, i, p) for i, p in enumerate(PAYLOADS)]
    _land(spark, f"{run}/landing", rows)
    _run(spark, f"{run}/landing", history, f"{run}/sink", f"{run}/ckpt").awaitTermination()
    streamed = sorted(r.value for r in read_sink_values(spark, f"{run}/sink").collect())
    msgs = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    latest = sn.latest_snapshot(hs.read_history(spark, history))
    batch = sorted(r.value for r in adv.advice_messages(adv.vehicle_advice(adv.parse_vehicles(msgs), latest)).collect())
    assert streamed == batch
    assert streamed == sorted([
        f'{{"vehicle_id":"v1","category_top_traders":"[{BUSY}, {QUIET}]"}}',
        f'{{"vehicle_id":"v1","category_top_traders":"[{BUSY}, {QUIET}]"}}',
        f'{{"vehicle_id":"v2","category_top_traders":"[{BUSY}]"}}',
        f'{{"category_top_traders":"[{BUSY}, {QUIET}]"}}',
    ])


def test_empty_history_refuses_to_start(spark):
    run = new_run_folder(spark, "empty")
    hs.create_history_if_absent(spark, f"{run}/history")
    _land(spark, f"{run}/landing", [_message(spark, 0, PAYLOADS[0])])
    with pytest.raises(sn.EmptyHistoryError):
        _run(spark, f"{run}/landing", f"{run}/history", f"{run}/sink", f"{run}/ckpt")


def test_new_snapshot_is_picked_up_without_restart(spark):
    run, history, staging, b = _setup(spark)
    landing = f"{run}/landing"
    _land(spark, landing, [_message(spark, 0, PAYLOADS[0])])
    query = _run(spark, landing, history, f"{run}/sink", f"{run}/ckpt", {"processingTime": "100 milliseconds"})
    try:
        query.processAllAvailable()
        # withdraw the busier trader and republish while the stream keeps running
        pub.publish_rankings(spark, b, traders(spark, [(QUIET, "Pickup")]), history, staging, T1)
        _land(spark, landing, [_message(spark, 1, PAYLOADS[0])])
        query.processAllAvailable()
    finally:
        query.stop()
    values = sorted(r.value for r in read_sink_values(spark, f"{run}/sink").collect())
    assert values == sorted([
        f'{{"vehicle_id":"v1","category_top_traders":"[{BUSY}, {QUIET}]"}}',
        f'{{"vehicle_id":"v1","category_top_traders":"[{QUIET}]"}}',
    ])


def test_restart_processes_only_new_input(spark):
    run, history, _, _ = _setup(spark)
    landing = f"{run}/landing"
    _land(spark, landing, [_message(spark, 0, PAYLOADS[0])])
    _run(spark, landing, history, f"{run}/sink", f"{run}/ckpt").awaitTermination()
    _land(spark, landing, [_message(spark, 1, PAYLOADS[1])])
    _run(spark, landing, history, f"{run}/sink", f"{run}/ckpt").awaitTermination()
    values = sorted(r.value for r in read_sink_values(spark, f"{run}/sink").collect())
    assert values == sorted([
        f'{{"vehicle_id":"v1","category_top_traders":"[{BUSY}, {QUIET}]"}}',
        f'{{"vehicle_id":"v2","category_top_traders":"[{BUSY}]"}}',
    ])


def test_replayed_batch_replaces_its_output(spark):
    run = new_run_folder(spark, "replay")
    write = parquet_batch_writer(f"{run}/sink")
    batch = spark.createDataFrame([("x",), ("y",)], "value STRING")
    write(batch, 0)
    write(batch, 0)
    write(batch.limit(1), 1)
    assert read_sink_values(spark, f"{run}/sink").count() == 3
    write(batch.limit(0), 0)
    assert [r.value for r in read_sink_values(spark, f"{run}/sink").collect()] == ["x"]


def test_kafka_sink_names_topic_and_no_key():
    assert kafka_sink_options("broker:9092", "advice") == {"kafka.bootstrap.servers": "broker:9092", "topic": "advice"}


def test_stop_between_sink_write_and_commit_repeats_nothing(spark):
    run, history, _, _ = _setup(spark)
    landing, write = f"{run}/landing", parquet_batch_writer(f"{run}/sink")
    _land(spark, landing, [_message(spark, i, p) for i, p in enumerate(PAYLOADS[:2])])

    def write_and_fail(batch, batch_id):
        write(batch, batch_id)
        raise OSError("stopped after the write")

    start = {"checkpoint_location": f"{run}/ckpt", "trigger": {"availableNow": True}}
    stored = lambda: hs.read_history(spark, history)
    with pytest.raises(Exception, match="stopped after the write"):
        start_advice_stream(file_vehicle_stream(spark, landing), stored, write_and_fail, **start).awaitTermination()
    start_advice_stream(file_vehicle_stream(spark, landing), stored, write, **start).awaitTermination()
    assert read_sink_values(spark, f"{run}/sink").count() == 2


def test_tables_may_be_files_or_folders(spark, sf0001):
    run = new_run_folder(spark, "folders")
    for name in ("vehicle_msgs", "ranked_traders"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{run}/{name}.parquet")
    for job in (stream_vehicle_source, stream_advice, stream_advice_counts):
        rows = job(spark, sf0001).count()
        assert rows > 0 and job(spark, run).count() == rows


def test_running_counts(spark):
    run, history, _, _ = _setup(spark)
    landing = f"{run}/landing"
    _land(spark, landing, [_message(spark, i, p) for i, p in enumerate(PAYLOADS[:5])])
    start_advice_count_stream(
        file_vehicle_stream(spark, landing),
        lambda: hs.read_history(spark, history),
        f"{run}/counts",
        f"{run}/ckpt",
        trigger={"availableNow": True},
    ).awaitTermination()
    _land(spark, landing, [_message(spark, 9, PAYLOADS[0])])
    start_advice_count_stream(
        file_vehicle_stream(spark, landing),
        lambda: hs.read_history(spark, history),
        f"{run}/counts",
        f"{run}/ckpt",
        trigger={"availableNow": True},
    ).awaitTermination()
    counts = {r.category: r.advice_count for r in running_advice_counts(spark, f"{run}/counts").collect()}
    assert counts == {"Pickup": 3, "Estate": 1}
