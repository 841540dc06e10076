"""Similarity self-join of texts on five-word shingles, giving groups of near copies.

Two texts link when their shingle sets have a Jaccard similarity of at least
the threshold. The join runs in four steps:

1. **Sets.** Every text becomes its set size, a 128-bit hash of its set and a
   sketch, the 64 smallest shingle hashes. Texts with equal sets form one class
   and go on as one row, however many there are.
2. **Blocks.** Linked sets share a number of sketch values that follows from the
   threshold (30 at 80 %) but for a chance of one in a billion; sets whose
   partners fit into a sketch always do. So a set goes on only if that many of
   its sketch values occur elsewhere, and by the prefix principle two linked
   sets meet in the rarest few of those. Sets that share
   such a value, directly or through others, form a block.
3. **Signature trees.** Small blocks are packed into bins of bounded size, a
   large block is cut into chunks of which every two meet in a bin, and each bin
   is joined exactly through a tree of bitmaps (:mod:`gavel.llm.signature_tree`).
4. **Components.** The links and classes give every text its group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.components import connected_components
from gavel.llm.shingles import shingle_sets
from gavel.llm.signature_tree import spanning_links
from gavel.llm.staging import staged

SKETCH = 64
MISSED = 1e-9
BIN_SHINGLES = 1 << 18
FILTER_BITS = 1 << 23

_SET_SCHEMA = "n long, high long, low long, sketch array<long>"


def _described(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Size, 128-bit hash and smallest values of each text's shingle set."""
    for batch in texts:
        rows = []
        for shingles in shingle_sets(batch.tolist()):
            digest = np.frombuffer(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), np.int64)
            rows.append((len(shingles), digest[0], digest[1], shingles[:SKETCH].view(np.int64)))
        yield pd.DataFrame(rows, columns=["n", "high", "low", "sketch"])


def _shared_values(percent: int) -> int:
    """The number of sketch values that two linked sets share at least, but for the chance ``MISSED``."""
    share, fewer = percent / 100, 0.0
    for count in range(SKETCH + 1):
        fewer += comb(SKETCH, count) * share**count * (1 - share) ** (SKETCH - count)
        if fewer > MISSED:
            break
    if not count:
        raise ValueError(f"sets of {percent} % similarity may share none of {SKETCH} sketch values")
    return count


def near_copy_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group of near copies of every row of ``docs`` (``doc_id`` BIGINT, ``text``).

    Returns ``doc_id``, ``n_shingles`` (set size) and ``component_id``, the
    smallest ``doc_id`` that links of at least ``percent`` / 100 similarity reach.
    A null, empty or white text has no shingles and is alone in its group. Rows
    that repeat a ``doc_id`` each give a row. Other columns are ignored. A
    ``percent`` below 28 is refused: such texts may have no sketch value in common.
    """
    shared = _shared_values(percent)
    described = F.pandas_udf(_described, _SET_SCHEMA)
    sets = staged(docs.select("doc_id", described("text").alias("set")).select("doc_id", "set.*"), "shingle-sets")
    classes = staged(
        sets.where("n > 0").groupBy("high", "low").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("copies"), F.first("n").alias("n"),
            F.min_by("sketch", "doc_id").alias("sketch"),
        ),
        "shingle-classes",
    )
    bins = _bins(classes, _blocks(classes, percent, shared))
    links = (
        _likely_rows(docs.select("doc_id", "text"), bins).join(bins, F.col("doc_id") == F.col("first")).select("bin", "block", "doc_id", "text")
        .groupBy("bin").applyInPandas(lambda rows: _joined(rows, percent), "a long, b long")
    )
    groups = connected_components(links)
    copied = classes.where("copies > 1").select("high", "low", "first")
    return (
        sets.select("doc_id", F.col("n").alias("n_shingles"), "high", "low")
        .join(copied, ["high", "low"], "left")
        .withColumn("node", F.coalesce("first", "doc_id"))
        .join(groups, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    )


def _blocks(classes: DataFrame, percent: int, most: int) -> DataFrame:
    """``node`` and ``component`` of the sets that may have a partner, with which they share up to ``most`` values or more."""
    values = classes.select("first", F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("sets")).where("sets > 1")
    least = F.least(F.ceil(F.col("n") * percent / 100), F.lit(most)).cast("int")
    shared = (
        values.join(common, "value")
        .groupBy("first").agg(F.array_sort(F.collect_list(F.struct("sets", "value"))).alias("rarest"))
        .join(classes.select("first", "n"), "first")
        .withColumn("spare", F.size("rarest") - least)
        .where("spare >= 0")
        .select("first", F.explode(F.slice("rarest", F.lit(1), F.col("spare") + 1)).alias("met"))
        .select("first", F.col("met.value").alias("value"))
    )
    shared = staged(shared, "shared-values")
    least_first = shared.groupBy("value").agg(F.min("first").alias("b"))
    return connected_components(shared.join(least_first, "value").select(F.col("first").alias("a"), "b"))


def _bins(classes: DataFrame, blocks: DataFrame) -> DataFrame:
    """The bins in which each set of a block is joined: ``first``, ``block``, ``bin``.

    No bin is expected to hold many more than ``2 * BIN_SHINGLES`` shingles, unless single texts do.
    """
    members = blocks.unionByName(blocks.select(F.col("component").alias("node"), "component").distinct())
    members = staged(
        classes.select("first", "n").join(members, F.col("first") == F.col("node")).select(
            "first", "n", F.col("component").alias("block")
        ),
        "block-members",
    )
    total = members.agg(F.sum("n")).first()[0] or 0
    bins = total // BIN_SHINGLES + 1
    weights = members.groupBy("block").agg(F.sum("n").alias("weight"))
    chunks = F.ceil(F.col("weight") / BIN_SHINGLES).cast("int")
    placed = members.join(weights, "block").withColumn("chunks", chunks)
    whole = placed.where("chunks = 1").withColumn(
        "bin", F.struct(F.pmod(F.xxhash64("block"), F.lit(bins)).alias("of"), F.lit(-1).alias("i"), F.lit(-1).alias("j"))
    )
    own = F.pmod(F.xxhash64("first"), F.col("chunks")).cast("int")
    cut = (
        placed.where("chunks > 1").withColumn("own", own)
        .withColumn("other", F.explode(F.expr("filter(sequence(0, chunks - 1), x -> x != own)")))
        .withColumn("bin", F.struct(F.col("block").alias("of"), F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    )
    return whole.select("first", "block", "bin").unionByName(cut.select("first", "block", "bin"))


def _likely_rows(docs: DataFrame, members: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is in ``members.first``, and few others, found without moving a text.

    The ids set bits in a bitmap of fixed size that is sent to every task; the
    more members there are, the more other rows pass.
    """
    place = F.pmod(F.xxhash64("first"), F.lit(FILTER_BITS)) + 1
    parts = members.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts.toLocalIterator():
        bits = np.frombuffer(row["bits"], np.uint8)
        bitmap[(row["part"] - 1) * len(bits) :][: len(bits)] = bits
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def likely(places: pd.Series) -> pd.Series:
        return pd.Series((shared.value[places // 8] >> (places % 8).to_numpy()) & 1 == 1)

    return docs.where(F.pandas_udf(likely, "boolean")(F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))))


def _joined(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that connect the similar texts of one bin."""
    sets = list(shingle_sets(rows["text"].tolist()))
    order = np.lexsort(([len(s) for s in sets], rows["block"].to_numpy()))
    ids = rows["doc_id"].to_numpy()[order]
    links = spanning_links([sets[i] for i in order], percent)
    return pd.DataFrame([(ids[x], ids[y]) for x, y in links], columns=["a", "b"], dtype="int64")
