"""Ranking steps on large tables: what is shuffled, and how many rows are ranked."""

import random
from collections import Counter

import pytest

from gavel.operators import cleaning as cl
from gavel.operators import ranking as rk
from tests.helpers import uid

BIDS = "bid_ts BIGINT, trader_id STRING, vehicle_id STRING"
PAIRS = "trader_id STRING, category STRING"


@pytest.fixture
def large_tables(spark):
    """Joins are planned as for tables that are too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _plan(frame, capsys):
    capsys.readouterr()
    frame.explain()
    return capsys.readouterr().out


def test_a_busy_traders_bids_are_counted_before_they_meet(spark, large_tables, capsys):
    bids = cl.distinct_bids(spark.createDataFrame([(1, uid(1), "a"), (2, uid(1), "a"), (2, uid(2), "a")], BIDS))
    pairs = spark.createDataFrame([(uid(1), "SUV"), (uid(1), "Van")], PAIRS)
    top = rk.top_traders_overall(bids, pairs)
    assert "hashpartitioning(bid_ts" in _plan(top, capsys)
    assert [tuple(row) for row in top.collect()] == [(uid(1), 2, 1)]


@pytest.mark.parametrize("bits", [cl.MAP_BITS, 128])
def test_missing_rows_without_a_shuffle_of_the_held_ones(spark, monkeypatch, large_tables, capsys, bits):
    monkeypatch.setattr(cl, "MAP_BITS", bits)  # with the small map many held rows meet a mark by chance
    held = spark.createDataFrame([(i, uid(i % 7), "a") for i in range(300)], BIDS)
    rows = spark.createDataFrame([(i, uid(i % 7), "b" if i % 3 else "a") for i in range(250, 350)], BIDS)
    missing = cl.missing_rows(rows, held, cl.BID_KEY)
    assert "BroadcastHashJoin [_word" in _plan(missing, capsys)
    assert sorted(row.bid_ts for row in missing.collect()) == [i for i in range(250, 350) if i % 3 or i >= 300]


def test_past_runs_rank_only_traders_within_reach(spark, monkeypatch):
    pick, traders, runs = random.Random(5), 60, 50
    rows = {(pick.randrange(-20, runs * 10), uid(int(traders * pick.random() ** 3)), "a") for _ in range(3000)}
    pairs = [(uid(i), category) for i in range(traders) for category in ("SUV", "Van")[: 1 + i % 2]]
    ranked, rank_top_n = [], rk.rank_top_n

    def counted(scores, n):
        ranked.append(scores.count())
        return rank_top_n(scores, n)

    monkeypatch.setattr(rk, "rank_top_n", counted)
    found = rk.rankings_over_time(spark.createDataFrame(list(rows), BIDS), spark.createDataFrame(pairs, PAIRS), 0, (runs - 1) * 10, 10, n=3)
    wanted = {}
    for run in range(runs):
        scores = Counter(trader for at, trader, _ in rows if at < run * 10)
        for category in ("SUV", "Van"):
            best = sorted(((scores[t], t) for t, c in pairs if c == category and t in scores), reverse=True)[:3]
            wanted[run * 10, category] = "[" + ", ".join(t for _, t in best) + "]"
    assert {(int(r.processed_timestamp.timestamp()), r.category): r.category_top_traders for r in found.collect()} == wanted
    assert sum(ranked) < len(pairs) * runs / 3
