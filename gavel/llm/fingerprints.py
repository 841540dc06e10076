"""Short fingerprints of whole texts whose likeness estimates the similarity of the texts.

One-permutation MinHash on five-word shingles, in column expressions only. Every
shingle is hashed once; the top bits of the hash choose one of 128 bins and each
bin keeps its least hash. An empty bin borrows from an occupied one, chosen by a
pseudo-random order of its own, so that two texts borrow alike exactly as often
as they should (optimal densification). Of each bin only the four low-order bits
are stored, one hexadecimal digit; as unequal hashes share a digit by chance once
in sixteen, the likeness of two fingerprints is corrected for that.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BINS = 128
BIN_SHIFT = 64 - BINS.bit_length() + 1
DIGIT = 15
CHANCE = 1 / (DIGIT + 1)
SHINGLE_WORDS = 5


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text: 128 hexadecimal digits, or an empty string if it is null or has no words.

    Words are runs of anything but white space, in lower case. A text of fewer
    than five words has one shingle, all its words.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x09-\x0D ]+"), lambda word: word != "")
    return _bound(words, lambda found: F.when(F.size(found) > 0, _digits(_least(found))).otherwise(""))


def _least(words: Column) -> Column:
    """The least shingle hash of every occupied bin, in the order of the bins."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1)))
    hashes = F.sort_array(F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, SHINGLE_WORDS))))
    return _bound(
        hashes,
        lambda found: F.filter(found, lambda value, i: (i == 0) | (_bin(value) != _bin(F.get(found, i - 1)))),
    )


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, BIN_SHIFT)


def _digits(least: Column) -> Column:
    """The stored digit of every bin, from the least hashes of the occupied ones."""

    def digits(values: Column) -> Column:
        def digit(number: Column, places: Column) -> Column:
            own = F.array_position(places, number)
            order = F.transform(
                values,
                lambda value: F.xxhash64(number, _bin(value)).bitwiseAND(F.lit(~DIGIT)).bitwiseOR(value.bitwiseAND(DIGIT)),
            )
            return F.when(own > 0, F.get(values, (own - 1).cast("int"))).otherwise(F.array_min(order)).bitwiseAND(DIGIT)

        numbers = F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long"))
        return _bound(
            F.transform(values, _bin),
            lambda places: F.array_join(F.transform(numbers, lambda number: F.lower(F.hex(digit(number, places)))), ""),
        )

    return _bound(least, digits)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity, from 0 to 1, of the shingles behind two fingerprints.

    Two empty fingerprints are alike, an empty and a filled one are not.
    """
    same = F.size(F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda at: F.substring(a, at, 1) == F.substring(b, at, 1)))
    estimate = F.greatest(F.lit(0.0), (same / BINS - CHANCE) / (1 - CHANCE))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(estimate)
