"""Groups of spelling variants: words that differ by one letter from a more frequent word.

Comparing all words is out of reach, and so is listing every word one edit away
over a full alphabet. So letters are first hashed to a few symbols. An edit of a
word is then at most one edit of its reduced word, whose whole one-edit
neighbourhood is short enough to be written out and joined with the reduced
vocabulary. The words that meet this way are verified on their original letters.

A reduced word is an integer, four bits for each of its last 15 letters.

Tables of words are joined by sorting both sides. They are small when stored, and
Spark would otherwise gather whole vocabularies in the driver to broadcast them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.staging import staged

#: Symbols that letters are reduced to, numbered from 1.
SYMBOLS = 15
BITS = 4
#: Letters at the end of a word that its code holds.
CODED = 15
#: Bits of the map of existing codes, a prime number; it takes 8 MB.
MAP_BITS = (1 << 26) - 5
LETTERS = "[A-Za-zÀ-ÿ]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``word``: every word of every row of ``docs`` (``doc_id``, ``text``), repeats included.

    Words are the longest runs of Latin letters in the whole text, with A to Z in
    lower case. Null texts have none.
    """
    lower = F.translate("text", _CAPITALS, _CAPITALS.lower())
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))


def vocabulary_of(words: DataFrame, shortest: int = 5, rarest: int = 3) -> DataFrame:
    """``word``, ``n``: the words of at least ``shortest`` letters with at least ``rarest`` occurrences among ``words``."""
    long_enough = words.where(F.length("word") >= shortest)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= rarest)


def _symbols(words: Sequence[str]) -> np.ndarray:
    """For each word its symbols from the last letter backwards, up to one more than a code holds, then zeros."""
    sizes = np.array([len(word) for word in words], np.int64)
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    reduced = ((letters * np.uint32(0x9E3779B1)) >> np.uint32(16)) % np.uint32(SYMBOLS) + np.uint32(1)
    at = np.cumsum(sizes)[:, None] - 1 - np.arange(CODED + 1)
    real = np.arange(CODED + 1) < sizes[:, None]
    return np.where(real, np.append(reduced, 0)[np.where(real, at, -1)], 0).astype(np.uint64)


def _codes(symbols: np.ndarray) -> np.ndarray:
    return (symbols[:, :CODED] << (np.arange(CODED, dtype=np.uint64) * np.uint64(BITS))).sum(axis=1, dtype=np.uint64)


def reduced_codes(words: Sequence[str]) -> np.ndarray:
    """The reduced word of each of ``words``."""
    return _codes(_symbols(words)).astype(np.int64)


def neighbourhoods(words: Sequence[str], present: np.ndarray) -> list[np.ndarray]:
    """For each word the reduced words at most one edit from its own, without those that the map ``present`` rules out."""
    symbols = _symbols(words)
    codes, used = _codes(symbols), (symbols[:, :CODED] > 0).sum(axis=1)
    all_bits, extra = np.uint64((1 << BITS * CODED) - 1), symbols[:, CODED]
    rows, found = [], []

    def keep(own: np.ndarray, near: np.ndarray) -> None:
        place = near % np.uint64(MAP_BITS)
        there = (present[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
        rows.append(own[there])
        found.append(near[there])

    keep(np.arange(len(words)), codes)
    for place in range(CODED):
        low, next_ = np.uint64(BITS * place), np.uint64(BITS * (place + 1))
        tail = codes & np.uint64((1 << BITS * place) - 1)
        own = np.flatnonzero(used > place)
        without = ((codes >> next_) << low) | tail | (extra << np.uint64(BITS * (CODED - 1)))
        keep(own, without[own])
        blank = codes & ~np.uint64(SYMBOLS << BITS * place)
        wider = np.flatnonzero(used >= place)
        spread = ((codes >> low) << next_ & all_bits) | tail
        for symbol in range(1, SYMBOLS + 1):
            keep(own, blank[own] | np.uint64(symbol << BITS * place))
            keep(wider, spread[wider] | np.uint64(symbol << BITS * place))
    rows, found = np.concatenate(rows), np.concatenate(found)
    order = np.lexsort((found, rows))
    rows, found = rows[order], found[order]
    new = np.append(True, (np.diff(rows) != 0) | (np.diff(found) != 0))[: len(rows)]
    return np.split(found[new].astype(np.int64), np.searchsorted(rows[new], np.arange(1, len(words))))


def _map_of(codes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size of the values in ``codes.code``."""
    place = F.pmod("code", F.lit(MAP_BITS)) + 1
    parts = codes.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    present = np.zeros((MAP_BITS >> 3) + (1 << 12), np.uint8)
    for row in parts.toLocalIterator():
        bits = np.frombuffer(row["bits"], np.uint8)
        present[(row["part"] - 1) * len(bits) :][: len(bits)] = bits
    return present


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``near``, ``near_n``: every ordered pair of words one edit apart in ``vocabulary`` (``word``, ``n``).

    Each word occurs once in ``vocabulary``. An edit inserts, deletes or replaces one code point.
    """
    code = F.pandas_udf(lambda words: pd.Series(reduced_codes(words.tolist())), "long")
    tasks = int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # words are short, but their neighbourhoods are not
    coded = staged(vocabulary.repartition(tasks, "word").select("word", "n", code("word").alias("code")), "reduced-words")
    shared = vocabulary.sparkSession.sparkContext.broadcast(_map_of(coded))
    around = F.pandas_udf(lambda words: pd.Series(neighbourhoods(words.tolist(), shared.value)), "array<long>")
    reached = coded.select("word", F.explode(around("word")).alias("code"))
    met = reached.hint("merge").join(coded.select("code", F.col("word").alias("near"), F.col("n").alias("near_n")), "code")
    return met.where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def spelling_variants(vocabulary: DataFrame, ratio: int = 2) -> DataFrame:
    """The likely standard form of every word of ``vocabulary`` (``word`` unique, ``n`` its occurrences).

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. A
    word's ``form`` is its most frequent near word (on a tie the first in
    code-point order) if that is at least ``ratio`` times as frequent, else null;
    ``root`` is where following the forms ends, the word itself without a form.
    ``n_near`` counts its near words. An empty vocabulary gives no rows.
    """
    vocabulary = staged(vocabulary.select("word", "n"), "vocabulary")
    best = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    likely = -F.col("best.less") >= ratio * F.col("n")
    formed = staged(
        vocabulary.hint("merge").join(best, "word", "left").select(
            "word", F.when(likely, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(likely, -F.col("best.less")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _roots(formed.where("form is not null").select("word", F.col("form").alias("root")))
    return formed.hint("merge").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(steps: DataFrame) -> DataFrame:
    """Follow every word's steps (``word``, ``root``) to their end, twice as far in each turn.

    Every step leads to a more frequent word, so none returns to where it began.
    """
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = staged(steps.hint("merge").join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        steps = moved.select("word", "root")
        if moved.where("next is not null").isEmpty():
            return steps
