"""Publishing snapshots: staging replaced, history appended whole, run times enforced."""

import uuid
from datetime import datetime, timezone

import pytest

from gavel.operators import snapshots as sn
from gavel.plans import publishing as pub
from gavel.sources import history_store as hs
from gavel.sources.workspace import new_run_folder
from tests.helpers import BUSY, STEADY, bids, bids_on, traders

T1 = datetime(2024, 7, 1, tzinfo=timezone.utc)
T2 = datetime(2024, 7, 1, 12, tzinfo=timezone.utc)


def _paths(spark):
    run = new_run_folder(spark, f"test-{uuid.uuid4().hex[:6]}")
    return f"{run}/history", f"{run}/staging"


def _inputs(spark):
    b = bids(spark, bids_on(STEADY, 1) + bids_on(BUSY, 4))
    t = traders(spark, [(STEADY, "Cabrio/SUV/Pickup"), (BUSY, "SUV")])
    return b, t


def test_two_publishes_leave_two_snapshots_and_only_the_second_is_served(spark):
    history, staging = _paths(spark)
    b, t = _inputs(spark)
    assert pub.publish_rankings(spark, b, t, history, staging, T1)
    t2 = traders(spark, [(STEADY, "Cabrio"), (BUSY, "SUV")])
    assert pub.publish_rankings(spark, b, t2, history, staging, T2)
    stored = hs.read_history(spark, history)
    assert stored.count() == 5
    assert sn.readiness(stored).first()["snapshot_count"] == 2
    latest = sorted((r.category, r.category_top_traders) for r in sn.latest_snapshot(stored).collect())
    assert latest == [("Cabrio", f"[{STEADY}]"), ("SUV", f"[{BUSY}]")]
    assert [r.category for r in sn.categories_missing_latest(stored).collect()] == ["Pickup"]
    assert sorted(r.category for r in hs.read_staging(spark, staging).collect()) == ["Cabrio", "SUV"]


def test_run_time_not_later_than_stored_fails_and_appends_nothing(spark):
    history, staging = _paths(spark)
    b, t = _inputs(spark)
    pub.publish_rankings(spark, b, t, history, staging, T2)
    with pytest.raises(hs.StaleRunTimeError):
        pub.publish_rankings(spark, b, t, history, staging, T2)
    with pytest.raises(hs.StaleRunTimeError):
        pub.publish_rankings(spark, b, t, history, staging, T1)
    assert hs.read_history(spark, history).count() == 3


def test_empty_ranking_appends_nothing(spark):
    history, staging = _paths(spark)
    b, t = _inputs(spark)
    pub.publish_rankings(spark, b, t, history, staging, T1)
    empty_traders = traders(spark, [(BUSY, None)])
    assert not pub.publish_rankings(spark, b, empty_traders, history, staging, T2)
    stored = hs.read_history(spark, history)
    assert stored.count() == 3
    assert sn.latest_snapshot(stored).count() == 3


def test_staging_is_replaced_not_added_to(spark):
    _, staging = _paths(spark)
    lists = spark.createDataFrame([("Van", "[x]")], "category STRING, category_top_traders STRING")
    hs.replace_staging(lists, staging)
    hs.replace_staging(lists, staging)
    assert hs.read_staging(spark, staging).count() == 1


def test_history_is_created_when_absent(spark):
    history, _ = _paths(spark)
    hs.create_history_if_absent(spark, history)
    hs.create_history_if_absent(spark, history)
    stored = hs.read_history(spark, history)
    assert stored.count() == 0
    with pytest.raises(sn.EmptyHistoryError):
        sn.require_history(stored)


def test_each_snapshot_adds_one_file(spark):
    history, staging = _paths(spark)
    b, t = _inputs(spark)
    hs.create_history_if_absent(spark, history)
    before = set(spark.read.parquet(history).inputFiles())
    pub.publish_rankings(spark, b, t, history, staging, T1)
    added = set(spark.read.parquet(history).inputFiles()) - before
    assert len(added) == 1


def test_trend_follows_positions_over_all_snapshots(spark):
    times = [datetime(2024, 7, day, tzinfo=timezone.utc) for day in (1, 2, 3)]
    rows = [("SUV", "[p, q]", times[0]), ("SUV", "[q, p]", times[1]), ("Van", "[p]", times[1]), ("Van", "[p]", times[2])]
    history = spark.createDataFrame(rows, hs.HISTORY_SCHEMA)
    trend = sn.rank_trend(history).orderBy("category", "trader_id", "processed_timestamp").collect()
    assert [(r.category, r.trader_id, r.position, r.previous_position, r.change) for r in trend] == [
        ("SUV", "p", 1, None, "entered"),
        ("SUV", "p", 2, 1, "down"),
        ("SUV", "p", None, 2, "left"),
        ("SUV", "q", 2, None, "entered"),
        ("SUV", "q", 1, 2, "up"),
        ("SUV", "q", None, 1, "left"),
        ("Van", "p", 1, None, "entered"),
        ("Van", "p", 1, 1, "same"),
    ]
