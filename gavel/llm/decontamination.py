"""Search of short test items inside long texts: MinHash containment search with exact verification.

A short item inside a long text has a tiny Jaccard similarity to the whole text,
so texts are searched in windows that fit the items. Items are partitioned by
size; for items of up to ``m`` shingles, windows are ``2 * m`` shingles long and
start every ``m``, so a copied item lies whole in some window and makes up a
quarter of it or more. A window and an item that agree in at least one of 64
MinHash values are candidates (a whole copy is missed with a chance below one in
ten million). Items of up to four shingles are looked up exactly instead: every
text with one of their shingles is a candidate. A candidate is kept if the text
as a whole really holds the wanted share of the item's shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.shingles import shingle_hashes, shingle_sets, text_slices

HASHES = 64
LOOKED_UP = 4
ITEMS_AT_ONCE = 20_000
SHINGLES_AT_ONCE = 1 << 21

_FACTORS = np.random.default_rng(7).integers(1 << 31, size=HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


@dataclass
class _SizePartition:
    """Items of similar size: the MinHash values of all, sorted per hash function, with their items."""

    unit: int
    values: np.ndarray
    items: np.ndarray


class ItemIndex:
    """Test items partitioned by size, small enough to be sent to every task."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        found = [(i, s) for i, s in zip(ids, shingle_sets(texts), strict=True) if len(s)]
        self.ids = [i for i, _ in found]
        self.shingles = [s for _, s in found]
        sizes = np.array([len(s) for s in self.shingles], int)
        short = np.flatnonzero(sizes <= LOOKED_UP)
        values = np.concatenate([np.zeros(0, np.uint64), *(self.shingles[i] for i in short)])
        order = np.argsort(values)
        self.short_values, self.short_items = values[order], np.repeat(short, sizes[short])[order]
        units = np.array([1 << (size - 1).bit_length() if size > LOOKED_UP else 0 for size in sizes.tolist()], int)
        self.partitions = []
        for unit in np.unique(units[units > 0]).tolist():
            own = np.flatnonzero(units == unit)
            hashes = np.stack([_min_hashes(self.shingles[i], np.zeros(1, int))[:, 0] for i in own], axis=1)
            order = np.argsort(hashes, axis=1)
            self.partitions.append(_SizePartition(unit, np.take_along_axis(hashes, order, 1), own[order]))

    def matches(self, hashes: np.ndarray, offsets: np.ndarray, least: float) -> Iterator[tuple[int, int, float, int]]:
        """Text position, item id, share of the item's shingles found and their number, for each match."""
        candidates = set()
        if len(self.short_items):
            owners = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            candidates |= _agreeing(hashes, owners, self.short_values, self.short_items)
        for part in self.partitions:
            candidates |= _candidates(part, hashes, offsets)
        for text, item in sorted(candidates):
            wanted = self.shingles[item]
            share = float(np.isin(wanted, hashes[offsets[text] : offsets[text + 1]]).mean())
            if share >= least:
                yield text, self.ids[item], share, len(wanted)


def _min_hashes(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For every hash function, the least value in each run of ``shingles`` that begins at ``starts``."""
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(folded * factor, starts) for factor in _FACTORS])


def _agreeing(found: np.ndarray, owners: np.ndarray, values: np.ndarray, items: np.ndarray) -> set[tuple[int, int]]:
    """Owner and item of every value that is both in ``found`` and in the sorted ``values``."""
    first = np.searchsorted(values, found)
    last = np.searchsorted(values, found, "right")
    return {(int(owners[at]), int(item)) for at in np.flatnonzero(last > first).tolist() for item in items[first[at] : last[at]]}


def _candidates(part: _SizePartition, hashes: np.ndarray, offsets: np.ndarray) -> set[tuple[int, int]]:
    """Text and item positions that agree in a MinHash value of some window."""
    sizes = np.diff(offsets)
    texts = np.flatnonzero(sizes)
    if not len(texts):
        return set()
    units = -(-sizes[texts] // part.unit)
    owners = np.repeat(texts, units)
    within = np.arange(len(owners)) - np.repeat(np.cumsum(units) - units, units)
    minima = _min_hashes(hashes, offsets[owners] + within * part.unit)
    joined = owners[1:] == owners[:-1]
    minima[:, :-1][:, joined] = np.minimum(minima[:, :-1], minima[:, 1:])[:, joined]
    found = set()
    for window, values, items in zip(minima, part.values, part.items, strict=True):
        found |= _agreeing(window, owners, values, items)
    return found


def item_indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """The rows of ``items`` (``item_id`` BIGINT, ``text``) as indexes of bounded size, one after the other."""
    ids, texts, size = [], [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"] or "")
        if len(ids) >= ITEMS_AT_ONCE or size >= 4 * SHINGLES_AT_ONCE:
            yield ItemIndex(ids, texts)
            ids, texts, size = [], [], 0
    yield ItemIndex(ids, texts)


def benchmark_matches(docs: DataFrame, items: DataFrame, least: float = 0.8) -> DataFrame:
    """Texts of ``docs`` (``doc_id`` BIGINT, ``text``) that hold a test item of ``items`` (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id``, ``containment`` (the share of the item's
    distinct shingles found anywhere in the text, at least ``least``) and
    ``item_shingles``, one row for each row of ``docs`` and matching row of
    ``items``. Texts and items that are null or have no words match nothing. An
    item of fewer than five words matches only a text of just these words.
    Other columns are ignored.

    Items reach the tasks as broadcasts of at most ``ITEMS_AT_ONCE`` items; a
    larger set takes one pass over ``docs`` for each such block.
    """
    spark = docs.sparkSession
    found = None
    for index in item_indexes(items):
        shared = spark.sparkContext.broadcast(index)

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                ids, rows = batch["doc_id"].tolist(), []
                for first, texts in text_slices(batch["text"].tolist()):
                    for text, *match in shared.value.matches(*shingle_hashes(texts), least):
                        rows.append((ids[first + text], *match))
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "containment", "item_shingles"])

        part = docs.select("doc_id", "text").mapInPandas(
            search, "doc_id long, item_id long, containment double, item_shingles long"
        )
        found = part if found is None else found.unionByName(part)
    return found


def without_benchmark_texts(docs: DataFrame, items: DataFrame, least: float = 0.8) -> DataFrame:
    """The rows of ``docs``, all columns kept, whose text holds no item of ``items`` as :func:`benchmark_matches` finds them."""
    for index in item_indexes(items):
        docs = docs.where(F.pandas_udf(_free_of(docs.sparkSession.sparkContext.broadcast(index), least), "boolean")("text"))
    return docs


def _free_of(shared: Broadcast[ItemIndex], least: float) -> Callable[[Iterator[pd.Series]], Iterator[pd.Series]]:
    """A function that tells for each text whether it holds none of the items."""

    def free(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            kept = np.ones(len(batch), bool)
            for first, texts in text_slices(batch.tolist()):
                for text, *_ in shared.value.matches(*shingle_hashes(texts), least):
                    kept[first + text] = False
            yield pd.Series(kept)

    return free
