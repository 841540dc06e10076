"""The ranking job on small made-up auctions, and the rules for dirty records."""

from gavel.operators import cleaning as cl
from gavel.operators import ranking as rk
from tests.helpers import BUSY, CARS, NEW, QUIET, STEADY, bids, bids_on, ranking_rows, traders, uid

# Five bids of one trader and two each of two others, who are tied where they meet.
AUCTION_BIDS = bids_on(BUSY, 5) + bids_on(STEADY, 2) + bids_on(QUIET, 2)
AUCTION_TRADERS = [(QUIET, "Cabrio"), (STEADY, "SUV/Cabrio"), (BUSY, "SUV/Pickup")]
AUCTION_RANKING = [
    (QUIET, "Cabrio", 2, 2),
    (STEADY, "Cabrio", 2, 1),
    (STEADY, "SUV", 2, 2),
    (BUSY, "Pickup", 5, 1),
    (BUSY, "SUV", 5, 1),
]


def _ranking(spark, bid_rows, trader_rows):
    return ranking_rows(rk.top_category_traders(bids(spark, bid_rows), traders(spark, trader_rows)))


def test_ranks_follow_scores_and_ties_go_to_the_greater_id(spark):
    assert _ranking(spark, AUCTION_BIDS, AUCTION_TRADERS) == AUCTION_RANKING


def test_repeated_records_change_nothing(spark):
    repeated_bids = AUCTION_BIDS + AUCTION_BIDS[3:8] + AUCTION_BIDS[:1] * 4
    repeated_traders = AUCTION_TRADERS + AUCTION_TRADERS[1:] * 2
    assert cl.distinct_bids_from_raw(bids(spark, repeated_bids)).count() == 9
    assert cl.bridge_from_raw(traders(spark, repeated_traders)).count() == 5
    assert _ranking(spark, repeated_bids, repeated_traders) == AUCTION_RANKING


def test_records_with_missing_fields_are_left_out(spark):
    holes = [(None, BUSY, CARS[6]), ("1710009000", None, CARS[6]), ("1710009000", BUSY, None), (None, None, None)]
    nameless = [(NEW, None), (None, "SUV"), (None, None)]
    assert cl.distinct_bids_from_raw(bids(spark, holes)).count() == 0
    assert cl.bridge_from_raw(traders(spark, nameless)).count() == 0
    assert _ranking(spark, AUCTION_BIDS + holes, AUCTION_TRADERS + nameless) == AUCTION_RANKING
    assert _ranking(spark, AUCTION_BIDS, nameless) == []


def test_bids_per_day_and_running_total(spark):
    rows = [(str(t), BUSY, CARS[0]) for t in (1710028799, 1710028800, 1710028801, 1710201600)] + [("-000000001", QUIET, CARS[1])]
    days = rk.bid_activity_by_day(cl.distinct_bids_from_raw(bids(spark, rows))).orderBy("trader_id", "bid_day").collect()
    assert [(r.trader_id, str(r.bid_day), r.bid_count, r.running_total) for r in days] == [
        (QUIET, "1969-12-31", 1, 1),
        (BUSY, "2024-03-09", 1, 1),
        (BUSY, "2024-03-10", 2, 3),
        (BUSY, "2024-03-12", 1, 4),
    ]


def test_scores_by_vehicle_category_need_a_bid_in_that_category(spark):
    vehicles = [(CARS[0], "SUV"), (CARS[0], "SUV"), (CARS[1], "SUV"), (CARS[1], "Pickup"), (CARS[2], None), (CARS[3], "Cabrio")]
    scores = rk.vehicle_category_scores(
        cl.distinct_bids_from_raw(bids(spark, AUCTION_BIDS)),
        cl.bridge_from_raw(traders(spark, AUCTION_TRADERS)),
        spark.createDataFrame(vehicles, "vehicle_id STRING, category STRING"),
    )
    assert sorted(map(tuple, scores.collect())) == [(STEADY, "SUV", 2), (BUSY, "Pickup", 1), (BUSY, "SUV", 2)]


def test_timestamp_rules(spark):
    rows = [
        ("123456789", BUSY, CARS[0]),  # nine digits
        ("1234567890123", BUSY, CARS[0]),  # milliseconds
        ("abcdefghij", BUSY, CARS[0]),
        ("1234567.89", BUSY, CARS[0]),
        (" 712345678", BUSY, CARS[0]),  # a space before nine digits
        ("712345678\n", BUSY, CARS[0]),  # a trailing line break
        ("+712345678", BUSY, CARS[0]),
        ("0712345678", BUSY, CARS[1]),
        ("-712345678", BUSY, CARS[2]),
        ("1700000000", BUSY[:-1], CARS[0]),  # 35-character id
        ("1700000000", BUSY + "x", CARS[0]),  # 37-character id
    ]
    valid = cl.valid_bids(bids(spark, rows)).collect()
    assert sorted((r.bid_ts, r.vehicle_id) for r in valid) == sorted(
        [(712345678, CARS[0]), (712345678, CARS[1]), (-712345678, CARS[2])]
    )
    reasons = [r.reason for r in cl.rejected_bids(bids(spark, rows)).collect()]
    assert reasons.count("timestamp") == 6 and reasons.count("trader_id") == 2


def test_signed_and_zero_padded_times_are_one_bid(spark):
    rows = [("+712345678", BUSY, CARS[0]), ("0712345678", BUSY, CARS[0])]
    assert cl.distinct_bids_from_raw(bids(spark, rows)).count() == 1
    assert [r.copies for r in cl.duplicate_bids(cl.valid_bids(bids(spark, rows))).collect()] == [2]


def test_same_trader_and_vehicle_in_different_seconds_are_two_bids(spark):
    rows = [("1700000000", BUSY, CARS[0]), ("1700000001", BUSY, CARS[0])]
    assert cl.distinct_bids_from_raw(bids(spark, rows)).count() == 2


def test_non_uuid_id_of_right_length_is_kept(spark):
    odd_id = "x" * 36
    assert cl.valid_bids(bids(spark, [("1700000000", odd_id, CARS[0])])).count() == 1


def test_emoji_counts_as_one_character(spark):
    emoji_id = BUSY[:-1] + "\U0001F600"
    assert cl.valid_bids(bids(spark, [("1700000000", emoji_id, CARS[0])])).count() == 1


def _categories(spark, text):
    return sorted(r.category for r in cl.trader_categories(cl.valid_traders(traders(spark, [(BUSY, text)]))).collect())


def test_category_splitting(spark):
    assert _categories(spark, "X/X") == ["X"]
    assert _categories(spark, "X/") == ["X"]
    assert _categories(spark, "X//") == ["X"]
    assert _categories(spark, "/X") == ["", "X"]
    assert _categories(spark, "X//Y") == ["", "X", "Y"]
    assert _categories(spark, "/") == []
    assert _categories(spark, "") == []
    assert _categories(spark, "X / Y") == [" Y", "X "]
    assert _categories(spark, "x/X") == ["X", "x"]
    assert _categories(spark, " ") == [" "]


def test_categories_union_across_records(spark):
    pairs = cl.bridge_from_raw(traders(spark, [(BUSY, "X"), (BUSY, "Y")]))
    assert sorted(r.category for r in pairs.collect()) == ["X", "Y"]


def test_highest_score_first_and_exact_cut(spark):
    # ten made-up traders with 1..10 bids each, all in one category
    rows, trs = [], []
    for i in range(1, 11):
        t = uid(i)
        trs.append((t, "Van"))
        rows += [(str(1700000000 + k), t, CARS[0]) for k in range(i)]
    top = rk.top_category_traders(bids(spark, rows), traders(spark, trs), 3).orderBy("trader_rank").collect()
    assert [(r.trader_id, r.category_value, r.trader_rank) for r in top] == [
        (uid(10), 10, 1),
        (uid(9), 9, 2),
        (uid(8), 8, 3),
    ]


def test_tie_across_the_cut_keeps_exactly_n_and_greater_ids(spark):
    rows = [("1700000000", uid(i), CARS[0]) for i in range(5)]
    trs = [(uid(i), "Van") for i in range(5)]
    top = rk.top_category_traders(bids(spark, rows), traders(spark, trs), 2).collect()
    assert sorted(r.trader_id for r in top) == [uid(3), uid(4)]
    ties = rk.ties_at_cut(rk.rank_top_n(rk.category_scores(
        cl.distinct_bids_from_raw(bids(spark, rows)), cl.bridge_from_raw(traders(spark, trs))), 3), 2).collect()
    assert sorted((r.trader_id, r.trader_rank, r.tied_value) for r in ties) == [(uid(3), 2, 1), (uid(4), 1, 1)]


def test_zero_depth_gives_nothing(spark):
    assert rk.top_category_traders(bids(spark, AUCTION_BIDS), traders(spark, AUCTION_TRADERS), 0).count() == 0


def test_traders_without_bids_and_unknown_bidders_drop_out(spark):
    distinct = cl.distinct_bids_from_raw(bids(spark, AUCTION_BIDS + bids_on(NEW, 2)))
    pairs = cl.bridge_from_raw(traders(spark, AUCTION_TRADERS + [(uid(99), "Cabrio")]))
    ranked = rk.rank_top_n(rk.category_scores(distinct, pairs))
    assert {r.trader_id for r in ranked.collect()} == {QUIET, STEADY, BUSY}
    assert [r.trader_id for r in rk.bids_unknown_trader(distinct, pairs).collect()] == [NEW, NEW]
    assert [r.trader_id for r in rk.traders_without_bids(distinct, pairs).collect()] == [uid(99)]


def test_withdrawing_the_busiest_trader(spark):
    scores = rk.category_scores(
        cl.distinct_bids_from_raw(bids(spark, AUCTION_BIDS)), cl.bridge_from_raw(traders(spark, AUCTION_TRADERS))
    )
    assert ranking_rows(rk.rank_without_busiest(scores)) == [(QUIET, "Cabrio", 2, 2), (STEADY, "Cabrio", 2, 1), (STEADY, "SUV", 2, 1)]


def test_lists_are_rendered_in_rank_order(spark):
    rows = [("1700000000", uid(i), CARS[0]) for i in range(3)] + [("1700000001", uid(0), CARS[0])]
    trs = [(uid(i), "Van") for i in range(3)]
    lists = rk.category_lists(rk.top_category_traders(bids(spark, rows), traders(spark, trs))).collect()
    assert [(r.category, r.category_top_traders) for r in lists] == [
        ("Van", f"[{uid(0)}, {uid(2)}, {uid(1)}]")
    ]
