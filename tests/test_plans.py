"""Physical plans: the shapes that keep the jobs scalable are really there."""

from gavel.plans import advice as adv
from gavel.plans import rankings as rk


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_n_is_limited_on_both_sides_of_the_shuffle(spark, sf001):
    plan = _plan(rk.top_category_traders(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2


def test_bids_are_deduplicated_on_the_whole_bid(spark, sf001):
    plan = _plan(rk.top_category_traders(spark, sf001))
    assert "hashpartitioning(bid_ts" in plan and "trader_id" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    df = rk.top_category_traders(spark, sf001)
    scans = [line for line in df._jdf.queryExecution().sparkPlan().toString().split("\n") if "FileScan" in line]
    trader_scans = [line for line in scans if "traders.parquet" in line]
    assert trader_scans and all("ReadSchema: struct<trader_id:string,specialised_categories:string>" in s for s in trader_scans)


def test_no_python_evaluation_in_query_plans(spark, sf001):
    for df in [rk.top_category_traders(spark, sf001), adv.advice_messages(spark, sf001), rk.traders_ranked(spark, sf001)]:
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan
