"""Properties of the ranking over generated inputs (all generated data is made up)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from gavel.operators import cleaning as cl
from gavel.operators import ranking as rk
from tests.helpers import bids, traders, uid

TRADER_IDS = [uid(i) for i in range(8)]
VEHICLES = [uid(i, "aaaaaaaa") for i in range(4)]

bid_rows = st.lists(
    st.tuples(st.integers(1700000000, 1700000005).map(str), st.sampled_from(TRADER_IDS), st.sampled_from(VEHICLES)),
    min_size=1,
    max_size=40,
)
trader_rows = st.lists(
    st.tuples(st.sampled_from(TRADER_IDS), st.sampled_from(["Van", "SUV/Van", "Coupe/", "/SUV", "SUV//Van"])),
    min_size=1,
    max_size=12,
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _rank(spark, b, t, n):
    return sorted(
        (r.trader_id, r.category, r.category_value, r.trader_rank)
        for r in rk.top_category_traders(bids(spark, b), traders(spark, t), n).collect()
    )


def _rows(df):
    return sorted(tuple(r) for r in df.select(*rk.RANKED_COLUMNS).collect())


@SETTINGS
@given(b=bid_rows, t=trader_rows)
def test_duplicating_and_reordering_inputs_changes_nothing(spark, b, t):
    assert _rank(spark, b, t, 3) == _rank(spark, list(reversed(b + b)), t + t[:2], 3)


@SETTINGS
@given(b=bid_rows, t=trader_rows)
def test_ranks_are_gapless_and_top_n_is_a_prefix(spark, b, t):
    top3 = _rank(spark, b, t, 3)
    top4 = _rank(spark, b, t, 4)
    assert set(top3) <= set(top4)
    by_cat = {}
    for _, cat, _, r in top4:
        by_cat.setdefault(cat, []).append(r)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in by_cat.values())


@SETTINGS
@given(b=bid_rows, t=trader_rows, buckets=st.integers(1, 5))
def test_bucketed_numbering_equals_a_window(spark, b, t, buckets):
    scores = rk.category_scores(cl.distinct_bids_from_raw(bids(spark, b)), cl.bridge_from_raw(traders(spark, t)))
    ranked = rk.rank_all_within_category(scores, buckets)
    window = scores.withColumn(
        "trader_rank", F.row_number().over(Window.partitionBy("category").orderBy(*rk.score_order()))
    )
    assert _rows(ranked) == _rows(window)
