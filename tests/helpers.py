"""Small frames built inside tests. All ids and records here are made up for the tests."""

from __future__ import annotations

BID_SCHEMA = "bidding_timestamp STRING, trader_id STRING, vehicle_id STRING"
TRADER_SCHEMA = "trader_id STRING, name STRING, specialised_categories STRING"

def bids(spark, rows):
    return spark.createDataFrame(rows, BID_SCHEMA)


def traders(spark, rows):
    return spark.createDataFrame([(t, "made-up name", c) for t, c in rows], TRADER_SCHEMA)


def ranking_rows(df):
    return sorted((r.trader_id, r.category, r.category_value, r.trader_rank) for r in df.collect())


def uid(i: int, prefix: str = "00000000") -> str:
    return f"{prefix}-0000-4000-8000-{i:012d}"


# Made-up bidders, in ascending order of their ids, and vehicles.
QUIET, STEADY, BUSY, NEW = (uid(i) for i in (310, 420, 530, 640))
CARS = [uid(i, "cafe0000") for i in range(8)]


def bids_on(trader: str, cars: int, first: int = 1710000000) -> list[tuple[str, str, str]]:
    """One bid of ``trader`` on each of the first ``cars`` vehicles, a minute apart."""
    return [(str(first + 60 * i), trader, CARS[i]) for i in range(cars)]
