"""Bidding sessions and reach per trader. All ids and bids are made up for the tests."""

import random

import pytest

from gavel.operators.bidding import bidding_sessions, daily_reach, reach
from gavel.plans import bidding as plans
from tests.compare import duck
from tests.helpers import BUSY, QUIET

SCHEMA = "bid_ts BIGINT, trader_id STRING, vehicle_id STRING"
DAY = 86400


def sessions(spark, rows):
    found = bidding_sessions(spark.createDataFrame(rows, SCHEMA)).selectExpr(
        "trader_id", "unix_seconds(session_start) AS a", "unix_seconds(session_end) AS b", "bid_count", "vehicle_count"
    )
    return sorted(map(tuple, found.collect()))


def test_a_pause_of_five_minutes_ends_a_session(spark):
    rows = [(1000, QUIET, "a"), (1299, QUIET, "b"), (1299, QUIET, "a"), (1599, QUIET, "a"), (1100, BUSY, "a")]
    assert sessions(spark, rows) == [(QUIET, 1000, 1299, 3, 2), (QUIET, 1599, 1599, 1, 1), (BUSY, 1100, 1100, 1, 1)]
    assert sessions(spark, []) == []


def test_sessions_run_on_over_several_midnights_and_before_1970(spark):
    times = range(-DAY - 200, 2 * DAY, 290)
    rows = [(t, BUSY, "a") for t in times]
    assert sessions(spark, [*rows, (times[-1] + 300, BUSY, "b")]) == [
        (BUSY, times[0], times[-1], len(times), 1), (BUSY, times[-1] + 300, times[-1] + 300, 1, 1)
    ]


def test_sessions_equal_a_plain_scan(spark):
    rng = random.Random(5)
    rows = {(rng.randrange(DAY - 4000, DAY + 4000) + DAY * rng.randrange(3), rng.choice("xyz"), rng.choice("ab")) for _ in range(300)}
    expected = []
    for trader in "xyz":
        run = []
        for bid in [*sorted(r for r in rows if r[1] == trader), (10**9, "", "")]:
            if run and bid[0] - run[-1][0] >= 300:
                expected.append((trader, run[0][0], run[-1][0], len(run), len({r[2] for r in run})))
                run = []
            run.append(bid)
    assert sessions(spark, sorted(rows)) == sorted(expected)


def test_reach_counts_a_vehicle_once_over_days(spark):
    rows = [(0, QUIET, "a"), (DAY, QUIET, "a"), (DAY, QUIET, "b"), (2 * DAY - 1, BUSY, "c"), (2 * DAY, BUSY, "d")]
    found = reach(daily_reach(spark.createDataFrame(rows, SCHEMA)), "1970-01-03", [1, 2]).collect()
    assert sorted(map(tuple, found)) == [(QUIET, 1, 2.0), (QUIET, 2, 2.0), (BUSY, 1, 1.0), (BUSY, 2, 1.0)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reach_is_close_to_exact_counts(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    exact = {(t, days): n for t, days, n in duck(tables_dir).execute(plans.EXACT_REACH_SQL).fetchall()}
    found = {(r.trader_id, r.period_days): r.vehicle_count for r in plans.trader_reach(spark, tables_dir).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[key] - n) <= 0.05 * n for key, n in exact.items())


def test_reach_of_many_vehicles(spark):
    bids = spark.range(200_000).selectExpr("id % 5 * 86400 AS bid_ts", "'x' AS trader_id", "CAST(id DIV 2 AS STRING) AS vehicle_id")
    (row,) = reach(daily_reach(bids), "1970-01-06", [5]).collect()
    assert abs(row.vehicle_count - 100_000) < 5_000
