"""Advice operators on made-up listings and a made-up snapshot history."""

from datetime import datetime, timezone

from gavel.operators import advice as adv
from gavel.sources.vehicle_stream import MESSAGE_SCHEMA

HISTORY_SCHEMA = "category STRING, category_top_traders STRING, processed_timestamp TIMESTAMP"


def _ts(day, hour=0):
    return datetime(2024, 7, day, hour, tzinfo=timezone.utc)


def test_as_of_matches_the_run_in_force(spark):
    history = spark.createDataFrame(
        [
            ("Van", "[a]", _ts(1)),
            ("Van", "[b]", _ts(1, 12)),
            ("Van", "[c]", _ts(5)),
            ("SUV", "[d]", _ts(5)),
        ],
        HISTORY_SCHEMA,
    )
    payload = b'{"vehicle_id":"v","category":"Van"}'
    times = {
        0: datetime(2024, 6, 30, tzinfo=timezone.utc),  # before every run
        1: _ts(1),  # exactly at the first run
        2: _ts(1, 13),  # after the second run, same day
        3: _ts(3),  # a day with no run
        4: _ts(5),  # exactly at the newest run
        5: _ts(9),  # days after the newest run
    }
    msgs = spark.createDataFrame(
        [(o, 0, "vehicle.auction", t, None, payload) for o, t in times.items()], MESSAGE_SCHEMA
    )
    vehicles = adv.parse_vehicles(msgs, keep=("kafka_partition", "msg_offset", "msg_ts"))
    got = sorted((r.msg_offset, r.category_top_traders) for r in adv.as_of_advice(vehicles, history).collect())
    assert got == [(1, "[a]"), (2, "[b]"), (3, "[b]"), (4, "[c]"), (5, "[c]")]


def test_messages_render_without_null_vehicle(spark):
    advice = spark.createDataFrame([(None, "[a, b]"), ('v"1', "[a]")], "vehicle_id STRING, category_top_traders STRING")
    assert sorted(r.value for r in adv.advice_messages(advice).collect()) == [
        '{"category_top_traders":"[a, b]"}',
        '{"vehicle_id":"v\\"1","category_top_traders":"[a]"}',
    ]
