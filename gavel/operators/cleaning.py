"""Validation, typing and deduplication of raw bid and trader records.

Raw inputs are all-string tables (``bidding_timestamp``, ``trader_id``,
``vehicle_id`` for bids; ``trader_id``, ``name``, ``specialised_categories``
for traders), whether they come from JSON-lines files or from a table.
Nothing is trimmed or case-folded: ids and categories compare as exact strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.columns import (
    ID_LENGTH,
    category_array,
    epoch_seconds,
    has_length,
    is_epoch_text,
    is_non_empty,
)

BID_KEY = ["bid_ts", "trader_id", "vehicle_id"]
#: Bits of the map that stands for the keys of new rows.
MAP_BITS = 1 << 26


def bid_is_valid(ts_col: str, trader_col: str, vehicle_col: str, id_length: int = ID_LENGTH):
    """True for a signed-digit 10-character time and two ids of ``id_length`` code points."""
    return is_epoch_text(ts_col) & has_length(trader_col, id_length) & has_length(vehicle_col, id_length)


def valid_bids(
    raw: DataFrame,
    ts_col: str = "bidding_timestamp",
    trader_col: str = "trader_id",
    vehicle_col: str = "vehicle_id",
    id_length: int = ID_LENGTH,
) -> DataFrame:
    """Keep bids with a 10-character signed-digit time and two ids of ``id_length``.

    Output ``bid_ts BIGINT, trader_id, vehicle_id, bid_value INT`` (always 1),
    one row per valid input row, repeats kept. Invalid rows are dropped without
    error; :func:`rejected_bids` holds them.
    """
    return raw.where(bid_is_valid(ts_col, trader_col, vehicle_col, id_length)).select(
        epoch_seconds(ts_col).alias("bid_ts"),
        F.col(trader_col).alias("trader_id"),
        F.col(vehicle_col).alias("vehicle_id"),
        F.lit(1).cast("int").alias("bid_value"),
    )


def rejected_bids(
    raw: DataFrame,
    ts_col: str = "bidding_timestamp",
    trader_col: str = "trader_id",
    vehicle_col: str = "vehicle_id",
    id_length: int = ID_LENGTH,
) -> DataFrame:
    """The raw rows :func:`valid_bids` drops, with the first rule each one breaks.

    ``reason`` is ``timestamp``, ``trader_id`` or ``vehicle_id``, checked in that
    order. Every raw row lands in exactly one of the two outputs.
    """
    reason = (
        F.when(~is_epoch_text(ts_col), F.lit("timestamp"))
        .when(~has_length(trader_col, id_length), F.lit("trader_id"))
        .when(~has_length(vehicle_col, id_length), F.lit("vehicle_id"))
    )
    return (
        raw.select(
            F.col(ts_col).alias("bidding_timestamp"),
            F.col(trader_col).alias("trader_id"),
            F.col(vehicle_col).alias("vehicle_id"),
            reason.alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def distinct_bids(valid: DataFrame) -> DataFrame:
    """One row per distinct ``(bid_ts, trader_id, vehicle_id)``.

    The shuffle is hashed on the whole bid, not on the trader, so a trader
    holding a large share of all bids is still spread over every task; the
    partial aggregate before the shuffle already drops copies map-side.
    """
    return valid.select(*BID_KEY).distinct().select(*BID_KEY, F.lit(1).cast("int").alias("bid_value"))


def bid_values(distinct: DataFrame) -> DataFrame:
    """Trader and weight of each distinct bid; time and vehicle dropped, rows repeat."""
    return distinct.select("trader_id", "bid_value")


def duplicate_bids(valid: DataFrame) -> DataFrame:
    """Valid bids present more than once, with their number of ``copies``.

    Texts that differ but parse to the same time fall in one group.
    """
    return (
        valid.groupBy(*BID_KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def valid_traders(
    raw: DataFrame,
    trader_col: str = "trader_id",
    categories_col: str = "specialised_categories",
    id_length: int = ID_LENGTH,
) -> DataFrame:
    """Trader rows with an id of ``id_length`` code points and a non-empty category string.

    A lone space or ``/`` passes here; columns are copied unchanged.
    """
    return raw.where(has_length(trader_col, id_length) & is_non_empty(categories_col))


def trader_categories(
    valid: DataFrame,
    trader_col: str = "trader_id",
    categories_col: str = "specialised_categories",
    delimiter: str = "/",
) -> DataFrame:
    """One ``(trader_id, category)`` row per distinct category of each valid record.

    A record repeated in the input gives its rows again; use
    :func:`distinct_trader_categories` for the bridge table.
    """
    return valid.select(
        F.col(trader_col).alias("trader_id"),
        F.explode(category_array(categories_col, delimiter)).alias("category"),
    )


def distinct_trader_categories(categories: DataFrame) -> DataFrame:
    """The trader-to-category bridge: distinct pairs, the union over a trader's records."""
    return categories.select("trader_id", "category").distinct()


def trader_ids(pairs: DataFrame) -> DataFrame:
    """The trader id of every bridge row, without deduplication."""
    return pairs.select("trader_id")


def bridge_from_raw(raw_traders: DataFrame) -> DataFrame:
    """Raw trader records straight to the distinct trader-category bridge."""
    return distinct_trader_categories(trader_categories(valid_traders(raw_traders)))


def distinct_bids_from_raw(raw_bids: DataFrame) -> DataFrame:
    """Raw bid records straight to the distinct valid bids."""
    return distinct_bids(valid_bids(raw_bids))


def missing_rows(rows: DataFrame, held: DataFrame, key: list[str]) -> DataFrame:
    """The ``rows`` whose ``key`` the large table ``held`` lacks.

    The keys of ``rows`` are marked in a bitmap of limited size, 64 bits a row,
    which every task gets. Only held rows that meet a mark are shuffled: those
    that ``rows`` repeats, and a few by chance.
    """
    place = F.pmod(F.xxhash64(*key), F.lit(MAP_BITS))
    word, bit = F.shiftright(place, 6).alias("_word"), F.expr("shiftleft(1L, cast(_place & 63 as int))")
    marks = rows.select(word, place.alias("_place")).groupBy("_word").agg(F.bit_or(bit).alias("_marks"))
    met = held.select(*key, word, place.alias("_place")).join(F.broadcast(marks), "_word").where(F.col("_marks").bitwiseAND(bit) != 0)
    return rows.join(met.select(*key), key, "left_anti")
