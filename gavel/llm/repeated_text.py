"""Removal of long passages that occur earlier in the corpus, byte by byte and across all texts.

Every string of 100 bytes that also starts earlier is removed. Such strings are
found through merged Burrows-Wheeler transforms, in four steps:

1. **Stretches.** Each string of 100 bytes is assigned to its *seed*, the
   32 bytes in it with the least hash. Neighbouring strings mostly share a seed
   and form a stretch. Equal strings have equal seeds, so only stretches whose
   seed occurs again can hold a repeat; all others stay in their text.
2. **Copies.** Stretches that are equal as a whole are counted once, by the first.
3. **Transforms.** Different stretches with a seed in common meet in a bin of
   bounded size. Its parts are transformed separately and merged
   (:mod:`gavel.llm.transform_merge`), and every interval of suffixes with a
   common prefix of 100 bytes gives the first occurrence of one string.
4. **Removal.** What no first occurrence covers is cut out of the texts.

A seed with very many different surroundings would overfill a bin; the strings of
its stretches are looked up one by one instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.llm.shingles import stretch_hasher, text_slices
from gavel.llm.staging import staged
from gavel.llm.transform_merge import first_occurrences

LENGTH = 100
SEED = 32
#: Bytes of the stretches that meet in one bin, about.
BIN_BYTES = 1 << 18
#: A seed with more different stretches than this has its strings looked up one by one.
CROWDED = 1 << 15
#: Bits of the maps of seeds, places and strings, a prime number; such a map takes 16 MB.
MAP_BITS = (1 << 27) - 39
#: Maps of many values take the first of these sizes with room for them, at most 128 MB.
LARGER_MAPS = ((1 << 28) - 57, (1 << 29) - 3, (1 << 30) - 35)
#: Bits for each value, so that few others are found in a map by chance.
SPREAD = 16


@dataclass
class Stretches:
    """Runs of neighbouring strings with the same seed: text number, first start, number of strings, seed, its offset and own hash."""

    owners: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    seeds: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    def chosen(self, kept: np.ndarray) -> Stretches:
        return Stretches(*(column[kept] for column in vars(self).values()))


def stretches_of(texts: Sequence[bytes]) -> Stretches:
    """The stretches of all ``texts``; a text of fewer than ``LENGTH`` bytes has none."""
    data = np.frombuffer(b"".join(texts) + bytes(LENGTH), np.uint8)
    hashed = stretch_hasher(data)
    least = (hashed(slice(0, -SEED), slice(SEED, None)) & np.uint64(0xFFFFFFFF << 32)) | np.arange(len(data) - SEED + 1, dtype=np.uint64)
    width, all_ = 1, LENGTH - SEED + 1
    while width < all_:  # the least of each run of places, by doubling
        step = min(width, all_ - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    sizes = np.array([len(text) for text in texts], np.int64)
    ends = np.cumsum(sizes)
    long = np.flatnonzero(sizes >= LENGTH)
    counts = sizes[long] - LENGTH + 1
    starts = np.arange(counts.sum()) + np.repeat((ends - sizes)[long] - np.cumsum(counts) + counts, counts)
    at = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
    counts = np.diff(np.append(new, len(starts)))
    first = starts[new]
    of = np.searchsorted(ends, first, "right")
    whole = hashed(first, first + counts + LENGTH - 1)
    at = at[new]
    return Stretches(of, first - (ends - sizes)[of], counts, hashed(at, at + SEED).view(np.int64), at - first, whole.view(np.int64))


@dataclass
class BitMap:
    """A set of numbers as a bitmap: holds all of them, and by chance a few others."""

    size: int
    bits: np.ndarray

    def holds(self, values: np.ndarray) -> np.ndarray:
        place = values % self.size
        return (self.bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def _map_of(values: DataFrame, value: Column) -> Broadcast[BitMap]:
    """A bitmap of every ``value`` of the rows, sent to all tasks. The rows are read twice."""
    wanted = SPREAD * values.count()
    size = next((size for size in (MAP_BITS, *LARGER_MAPS) if size >= wanted), LARGER_MAPS[-1])
    place = F.pmod(value, F.lit(size)) + 1
    parts = values.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    present = np.zeros((size >> 3) + (1 << 12), np.uint8)
    for row in parts.toLocalIterator():
        bits = np.frombuffer(row["bits"], np.uint8)
        present[(row["part"] - 1) * len(bits) :][: len(bits)] = bits
    return values.sparkSession.sparkContext.broadcast(BitMap(size, present))


def _recurring(values: DataFrame, name: str) -> Broadcast[BitMap]:
    """A map of the numbers in column ``name`` that occur in several rows."""
    several = values.groupBy(name).agg(F.count("*").alias("n")).where("n > 1").select(name)
    return _map_of(staged(several, f"recurring-{name}s"), F.col(name))


def _place_keys(doc_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return doc_ids ^ (starts << 40)


def _place_key() -> Column:
    return F.col("doc_id").bitwiseXOR(F.shiftleft(F.col("start"), 40))


def _scanned(docs: DataFrame, rows_of: Callable[[list[bytes], Stretches, np.ndarray], dict[str, Sequence]], schema: str) -> DataFrame:
    """``doc_id``, ``version`` and the columns ``schema`` that ``rows_of`` makes of the texts, their stretches and ids.

    ``rows_of`` also gives ``of``, the number of the text that each row belongs to.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, versions = batch["doc_id"].to_numpy(), batch["version"].to_numpy()
            for first, texts in text_slices(batch["text"].tolist()):
                rows = rows_of(texts, stretches_of(texts), ids[first : first + len(texts)])
                of = rows.pop("of") + first
                yield pd.DataFrame({"doc_id": ids[of], "version": versions[of], **rows})

    return docs.mapInPandas(scan, f"doc_id long, version int, {schema}")


def _first_copies(docs: DataFrame, seeds: Broadcast[BitMap]) -> DataFrame:
    """The first of every kind of equal stretches whose seed occurs again: ``doc_id, version, start, count, seed, n``.

    ``n`` is the number of different stretches with that seed, null if there is no other.
    """

    def rows(texts: list[bytes], found: Stretches, ids: np.ndarray) -> dict[str, np.ndarray]:
        found = found.chosen(seeds.value.holds(found.seeds))
        return {"of": found.owners, "start": found.starts, "count": found.counts, "seed": found.seeds, "hash": found.hashes}

    repeated = _scanned(docs, rows, "start long, count long, seed long, hash long")
    order = F.struct("doc_id", "version", "start", "count")
    firsts = staged(repeated.groupBy("seed", "hash").agg(F.min(order).alias("first")).select("seed", "first.*"), "first-stretches")
    several = staged(firsts.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1"), "shared-seeds")
    return staged(firsts.join(several, "seed", "left").select("doc_id", "version", "start", "count", "seed", "n"), "stretches")


def _merged_firsts(docs: DataFrame, compared: DataFrame, seeds_again: Broadcast[BitMap]) -> DataFrame:
    """``doc_id, version, start, count``: runs of strings that the stretches ``compared`` hold for the first time.

    The map of places also lets some other stretches through. They do no harm
    beside the first copies with their seed; those whose seed is not compared here
    are left out. The seed's own bytes are the same in all stretches that could
    be equal, so its hash stands for them.
    """
    places = _map_of(compared, _place_key())
    bins = (compared.agg(F.sum(F.col("count") + LENGTH - 1)).first()[0] or 0) // BIN_BYTES + 1

    def rows(texts: list[bytes], found: Stretches, ids: np.ndarray) -> dict[str, Sequence]:
        found = found.chosen(seeds_again.value.holds(found.seeds))
        found = found.chosen(places.value.holds(_place_keys(ids[found.owners], found.starts)))
        ends = (found.starts + found.counts + LENGTH - 1).tolist()
        seeds = (found.starts + found.offsets).tolist()
        cuts = zip(found.owners.tolist(), found.starts.tolist(), seeds, ends, strict=True)
        parts = [texts[of][a:at] + texts[of][at + SEED : b] for of, a, at, b in cuts]
        return {"of": found.owners, "start": found.starts, "seed": found.seeds, "offset": found.offsets, "part": parts}

    def merge(stretches: pd.DataFrame, seeds: pd.DataFrame) -> pd.DataFrame:
        stretches = stretches[stretches["seed"].isin(seeds["seed"])].sort_values(["doc_id", "version", "start"])
        if stretches.empty:
            return pd.DataFrame({"doc_id": [], "version": [], "start": [], "count": []}, dtype="int64")
        marks = np.repeat(stretches["seed"].to_numpy(), SEED // 8).tobytes()
        cuts = zip(stretches["part"].tolist(), stretches["offset"].tolist(), range(0, len(marks), SEED), strict=True)
        parts = [part[:at] + marks[i : i + SEED] + part[at:] for part, at, i in cuts]
        sizes = np.array([len(part) for part in parts])
        begins = np.cumsum(sizes) - sizes
        firsts = first_occurrences(parts, LENGTH)
        runs = np.flatnonzero(np.diff(firsts, prepend=-2) != 1)
        rows = np.searchsorted(begins, firsts[runs], "right") - 1
        own = stretches[["doc_id", "version", "start"]].iloc[rows]
        return own.assign(start=own["start"] + firsts[runs] - begins[rows], count=np.diff(np.append(runs, len(firsts))))

    stretches = _scanned(docs, rows, "start long, seed long, offset int, part binary")
    tasks = min(bins, 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))  # bins are small but take long
    binned, seeds = (
        rows.withColumn("bin", F.pmod(F.xxhash64("seed"), F.lit(bins))).repartition(tasks, "bin").groupBy("bin")
        for rows in (stretches, compared.select("seed").distinct())
    )
    return binned.cogroup(seeds).applyInPandas(merge, "doc_id long, version int, start long, count long")


def _single_firsts(docs: DataFrame, crowded: DataFrame) -> DataFrame:
    """As :func:`_merged_firsts`, for stretches whose strings are looked up one by one.

    Most of these strings occur nowhere else. Only their hashes are counted;
    neighbours among them go on as one run.
    """
    places = _map_of(crowded, _place_key())
    seeds = np.array([row["seed"] for row in crowded.select("seed").distinct().toLocalIterator()], np.int64)  # each has many stretches

    def strings(texts: list[bytes], found: Stretches, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, Callable]:
        """Text number, start in the text and start in all ``texts`` of each string, and the hasher of their bytes."""
        found = found.chosen(np.isin(found.seeds, seeds))
        found = found.chosen(places.value.holds(_place_keys(ids[found.owners], found.starts)))
        of = np.repeat(found.owners, found.counts)
        start = np.repeat(found.starts - np.cumsum(found.counts) + found.counts, found.counts) + np.arange(len(of))
        sizes = np.array([len(text) for text in texts])
        return of, start, start + (np.cumsum(sizes) - sizes)[of], stretch_hasher(np.frombuffer(b"".join(texts), np.uint8))

    def hashes(texts: list[bytes], found: Stretches, ids: np.ndarray) -> dict[str, np.ndarray]:
        of, _, at, hashed = strings(texts, found, ids)
        return {"of": of, "string": hashed(at, at + LENGTH).view(np.int64)}

    recurring = _recurring(_scanned(docs, hashes, "string long"), "string")

    def rows(texts: list[bytes], found: Stretches, ids: np.ndarray) -> dict[str, np.ndarray]:
        of, start, at, hashed = strings(texts, found, ids)
        alone = ~recurring.value.holds(hashed(at, at + LENGTH).view(np.int64))
        runs = np.flatnonzero(~alone | ~np.append(False, alone[:-1])[: len(at)] | (np.diff(at, prepend=-2) != 1))
        of, start, at, half = of[runs], start[runs], at[runs], LENGTH // 2
        head, tail = hashed(at, at + half).view(np.int64), hashed(at + half, at + LENGTH).view(np.int64)
        return {"of": of, "start": start, "count": np.diff(np.append(runs, len(alone))), "head": head, "tail": tail}

    found = _scanned(docs, rows, "start long, count long, head long, tail long")
    firsts = found.groupBy("head", "tail", "count").agg(F.min(F.struct("doc_id", "version", "start")).alias("first"))
    return firsts.select("first.*", "count")


def without_repeats(docs: DataFrame) -> DataFrame:
    """Cut from every row of ``docs`` (``doc_id`` BIGINT, ``text``) the bytes that strings of 100 bytes cover which start earlier, too.

    Earlier means in a row with a smaller ``doc_id``, or further ahead in the same
    text. Returns ``doc_id``, ``n_bytes`` (UTF-8), ``kept`` (the remaining bytes,
    BINARY) and the removed runs as ``removed_starts`` and ``removed_ends``
    (byte offsets). A null text counts as empty, a null ``doc_id`` as the smallest.
    Different texts with the same ``doc_id`` follow each other in a fixed order;
    rows that are equal in both are all treated like the first of them. Other
    columns are ignored.
    """
    smallest = F.lit(-(1 << 63))
    docs = docs.select(F.coalesce("doc_id", smallest).alias("doc_id"), F.hash("text").alias("version"), "text")
    all_seeds = _scanned(docs, lambda texts, found, ids: {"of": found.owners, "seed": found.seeds}, "seed long")
    seeds = _recurring(all_seeds, "seed")
    firsts = _first_copies(docs, seeds)
    kept = firsts.where("n is null").select("doc_id", "version", "start", "count")
    kept = kept.unionByName(_merged_firsts(docs, firsts.where(F.col("n") <= CROWDED), seeds))
    crowded = firsts.where(F.col("n") > CROWDED)
    if not crowded.isEmpty():
        kept = kept.unionByName(_single_firsts(docs, crowded))
    kept = kept.groupBy("doc_id", "version").agg(F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in text_slices(batch["text"].tolist()):
                rows = batch.iloc[first : first + len(texts)]
                yield _cut(texts, rows["starts"].tolist(), rows["counts"].tolist(), seeds.value).assign(doc_id=rows["doc_id"].to_numpy())

    texts = docs.join(kept, ["doc_id", "version"], "left").select("doc_id", "text", "starts", "counts")
    schema = "doc_id long, n_bytes long, kept binary, removed_starts array<long>, removed_ends array<long>"
    return texts.mapInPandas(cut, schema).withColumn("doc_id", F.nullif("doc_id", smallest))


def _cut(texts: list[bytes], starts: list[np.ndarray | None], counts: list[np.ndarray | None], seeds: BitMap) -> pd.DataFrame:
    """The texts without their repeats: strings that are not in ``starts`` although their seed occurs again."""
    sizes = np.array([len(text) for text in texts], np.int64)
    begins = np.cumsum(sizes) - sizes
    change = np.zeros(int(sizes.sum()) + 1, np.int64)
    found = stretches_of(texts)
    found = found.chosen(seeds.holds(found.seeds))
    first = begins[found.owners] + found.starts
    np.add.at(change, first, 1)
    np.add.at(change, first + found.counts, -1)
    repeated = np.cumsum(change)[:-1] > 0
    for begin, own, many in zip(begins.tolist(), starts, counts, strict=True):
        for a, n in zip(own, many, strict=True) if own is not None else ():
            repeated[begin + a : begin + a + n] = False
    edges = np.flatnonzero(np.diff(repeated, prepend=False, append=False))
    heads, tails = edges[::2], edges[1::2] + LENGTH - 1
    of = np.searchsorted(begins + sizes, heads, "right")
    rows = []
    heads, tails = (heads - begins[of]).tolist(), (tails - begins[of]).tolist()
    bounds = np.searchsorted(of, np.arange(len(texts) + 1)).tolist()
    for i, text in enumerate(texts):
        runs: list[list[int]] = []
        for a, b in zip(heads[bounds[i] : bounds[i + 1]], tails[bounds[i] : bounds[i + 1]], strict=True):
            if runs and a <= runs[-1][1]:
                runs[-1][1] = b
            else:
                runs.append([a, b])
        stays = zip([0, *(b for _, b in runs)], [*(a for a, _ in runs), len(text)], strict=True)
        rows.append((len(text), b"".join(text[a:b] for a, b in stays), [a for a, _ in runs], [b for _, b in runs]))
    return pd.DataFrame(rows, columns=["n_bytes", "kept", "removed_starts", "removed_ends"])
