"""Alignment of the tokens that two vocabularies cut the same texts into.

Both vocabularies spell a text's bytes, so a token is the byte range up to its
end. Where a token of either kind ends at the same byte, the text falls apart
into groups that hold the same bytes in both. The common ends are found by a
galloping intersection: every end of the shorter list starts at its likely place
in the longer one, doubles its stride until it has passed the wanted value, and
halves the stretch between. The ranks found that way also tell which tokens
overlap.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gavel.llm.shingles import text_slices
from gavel.llm.staging import staged

SPACE = "▁"
#: A pair of tokens is frequent if it holds this share of all links, so there are at most a million such pairs.
FREQUENT = 1 / (1 << 20)
#: Longer runs without a break go to the plain encoder, which needs no backtracking.
LONGEST_RUN = 50_000
#: How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"


def gallop(wanted: np.ndarray, ends: np.ndarray, guess: np.ndarray) -> np.ndarray:
    """The number of values in the ascending ``ends`` below each of ``wanted``, searched outwards from ``guess``."""
    if not len(ends):
        return np.zeros(len(wanted), np.int64)
    low, high = guess.copy(), guess.copy()
    open_, step = np.arange(len(wanted)), 1
    while len(open_ := open_[(low[open_] > 0) & (ends[low[open_] - 1] >= wanted[open_])]):
        low[open_] = np.maximum(low[open_] - step, 0)
        step *= 2
    open_, step = np.arange(len(wanted)), 1
    while len(open_ := open_[(high[open_] < len(ends)) & (ends[np.minimum(high[open_], len(ends) - 1)] < wanted[open_])]):
        high[open_] = np.minimum(high[open_] + step, len(ends))
        step *= 2
    open_ = np.arange(len(wanted))
    while len(open_ := open_[low[open_] < high[open_]]):
        middle = (low[open_] + high[open_]) // 2
        below = ends[middle] < wanted[open_]
        low[open_[below]] = middle[below] + 1
        high[open_[~below]] = middle[~below]
    return low


@dataclass
class Alignment:
    """Groups and links of the tokens A and B of many texts in a row.

    ``last_a`` and ``last_b`` are the last token of every group. Link ``i`` joins
    the tokens ``link_a[i]`` and ``link_b[i]``, whose byte ranges overlap.
    """

    last_a: np.ndarray
    last_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray


def align(ends_a: np.ndarray, ends_b: np.ndarray, texts_a: np.ndarray, texts_b: np.ndarray) -> Alignment:
    """Align two ascending lists of token ends over the same bytes.

    ``texts_a`` and ``texts_b`` give the number of tokens in each text. Ends count
    from the first text on, and both lists have an end at the end of every text.
    """
    if len(ends_a) > len(ends_b):
        turned = align(ends_b, ends_a, texts_b, texts_a)
        return Alignment(turned.last_b, turned.last_a, turned.link_b, turned.link_a)
    ratio = np.repeat(texts_b / np.maximum(texts_a, 1), texts_a)
    within = np.arange(len(ends_a)) - np.repeat(np.cumsum(texts_a) - texts_a, texts_a)
    guess = np.repeat(np.cumsum(texts_b) - texts_b, texts_a) + (within * ratio).astype(np.int64)
    ranks = gallop(ends_a, ends_b, guess)
    common = ends_b[ranks] == ends_a
    first = np.concatenate([[0], ranks[:-1] + common[:-1]]) if len(ranks) else ranks
    overlaps = ranks - first + 1
    link_a = np.repeat(np.arange(len(ends_a)), overlaps)
    link_b = np.arange(len(link_a)) - np.repeat(np.cumsum(overlaps) - overlaps - first, overlaps)
    return Alignment(np.flatnonzero(common), ranks[common], link_a, link_b)


def _byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: itself if printable, else the next free one."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class TokenPair:
    """Encodes texts with a byte-level ``tokenizers`` file (A) and a sentencepiece file (B)."""

    def __init__(self, path_a: str, path_b: str):
        self._plain = Tokenizer.from_file(path_a)
        self._plain.encode_special_tokens = True
        byte = _byte_characters()
        ranks = {
            bytes(byte[c] for c in token): i for token, i in self._plain.get_vocab(with_added_tokens=False).items()
        }
        self._encode_a = tiktoken.Encoding(os.path.basename(path_a), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._size_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self._size_a[list(ranks.values())] = [len(token) for token in ranks]
        self._encode_b = SentencePieceProcessor(model_file=path_b)
        count = self._encode_b.get_piece_size()
        self._bytes_b = [
            bytes([int(piece[3:5], 16)]) if self._encode_b.is_byte(i) else piece.replace(SPACE, " ").encode()
            for i, piece in enumerate(map(self._encode_b.id_to_piece, range(count)))
        ]
        self._size_b = np.array([len(token) for token in self._bytes_b], np.int64)
        written = [b"%d" % i for i in range(max(len(self._size_a), count))]
        self._written = np.array([token + mark for mark in (b",", b"|", b";") for token in written], object)
        self.pieces = count

    def _ids_a(self, text: bytes) -> np.ndarray:
        spaced = " " + text.decode()
        if max(map(len, text.split(b" "))) > LONGEST_RUN or b" " * LONGEST_RUN in text:
            return np.array(self._plain.encode(spaced, add_special_tokens=False).ids, np.int64)
        return self._encode_a.encode_to_numpy(spaced, disallowed_special=()).astype(np.int64)

    def aligned(self, texts: Sequence[bytes]) -> dict[str, np.ndarray | list]:
        """Columns of :func:`align_tokens` for ``texts``, with ``pairs`` and ``times`` as values and their offsets."""
        pieces = self._encode_b.encode([text.decode() for text in texts], num_threads=1)
        ids_a, ids_b = [], []
        for text, own_b in zip(texts, pieces, strict=True):
            own_a = self._ids_a(text) if text and b"".join(map(self._bytes_b.__getitem__, own_b)) == b" " + text else []
            same = len(own_a) > 0 and int(self._size_a[own_a].sum()) == len(text) + 1
            ids_a.append(own_a if same else np.zeros(0, np.int64))
            ids_b.append(own_b if same else [])
        n_a, n_b = np.array([len(x) for x in ids_a]), np.array([len(x) for x in ids_b])
        a, b = np.concatenate(ids_a), np.array([i for own in ids_b for i in own], np.int64)
        found = align(np.cumsum(self._size_a[a]), np.cumsum(self._size_b[b]), n_a, n_b)
        of_a = np.repeat(np.arange(len(texts)), n_a)
        owners = of_a[found.link_a]
        pairs, times = np.unique((owners << 40) + a[found.link_a] * self.pieces + b[found.link_b], return_counts=True)
        return {
            "n_a": n_a, "n_b": n_b,
            "n_groups": np.bincount(of_a[found.last_a], minlength=len(texts)),
            "n_links": np.bincount(owners, minlength=len(texts)),
            "groups": self._written_groups(a, b, found, n_a + n_b),
            "pairs": pairs & ((1 << 40) - 1), "times": times,
            "offsets": np.searchsorted(pairs >> 40, np.arange(len(texts) + 1)),
        }

    def _written_groups(self, a: np.ndarray, b: np.ndarray, found: Alignment, sizes: np.ndarray) -> list[bytes]:
        """The groups of each text, ``a1,a2|b1;a3|b2,b3``."""
        marks, step = np.empty(len(a) + len(b), np.int64), len(self._written) // 3
        group_a = np.searchsorted(found.last_a, np.arange(len(a)))
        group_b = np.searchsorted(found.last_b, np.arange(len(b)))
        own_a, own_b = a.copy(), b.copy()
        own_a[found.last_a] += step
        own_b[found.last_b] += 2 * step
        marks[np.arange(len(a)) + np.concatenate([[0], found.last_b + 1])[group_a]] = own_a
        marks[np.arange(len(b)) + found.last_a[group_b] + 1] = own_b
        written, ends = self._written[marks].tolist(), np.cumsum(sizes)
        return [b"".join(written[end - size : end])[:-1] for end, size in zip(ends.tolist(), sizes.tolist(), strict=True)]


@lru_cache(maxsize=1)
def _token_pair(path_a: str, path_b: str) -> TokenPair:
    """The two vocabularies, loaded once in each worker process."""
    return TokenPair(path_a, path_b)


def align_tokens(docs: DataFrame, tokenizer_a: str, tokenizer_b: str) -> DataFrame:
    """Align the tokens of every row of ``docs`` (``doc_id`` BIGINT, ``text``) under two vocabulary files.

    ``tokenizer_a`` is a byte-level ``tokenizers`` file that encodes a space and
    the text, ``tokenizer_b`` a sentencepiece file that adds this space itself;
    special strings are plain text. Returns ``doc_id``, ``n_a``, ``n_b`` (tokens),
    ``n_groups``, ``n_links`` (overlapping token pairs), ``groups`` (their ids,
    written ``a1,a2|b1;a3|b2,b3``), and the distinct linked id pairs: ``pairs``
    (A id times the size of vocabulary B, plus B id) with ``times``, how often
    each is linked. A text that is null or empty, or that one of the vocabularies
    does not spell byte by byte, has no tokens.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _token_pair(tokenizer_a, tokenizer_b)
        for batch in batches:
            for first, texts in text_slices(batch.column("text").to_pylist()):
                found = both.aligned(texts)
                offsets = pa.array(found.pop("offsets"), pa.int32())
                found["pairs"] = pa.ListArray.from_arrays(offsets, pa.array(found["pairs"], pa.int64()))
                found["times"] = pa.ListArray.from_arrays(offsets, pa.array(found["times"], pa.int32()))
                found["groups"] = pa.array(found["groups"], pa.string())
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").slice(first, len(texts)), **found})

    return docs.select("doc_id", "text").mapInArrow(encode, _SCHEMA)


def alignment_scores(docs: DataFrame, tokenizer_a: str, tokenizer_b: str) -> DataFrame:
    """How well the tokens of each row of ``docs`` (``doc_id``, ``text``) agree with the whole corpus.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``
    (links whose id pair is the most frequent one for its B id, ties included),
    ``count_sum`` (how often the pairs behind its links are linked in the corpus,
    summed) and ``groups_sha256`` (empty without tokens). Rows that repeat a
    ``doc_id`` each give a row and all count. Other columns are ignored.

    Frequent pairs, which nearly every text holds, are few and looked up from a
    broadcast; only links of rare pairs are moved.
    """
    aligned = align_tokens(docs, tokenizer_a, tokenizer_b)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    stored = staged(
        aligned.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times"
        ),
        "aligned-tokens",
    )
    links = stored.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("of")).select("row", "of.pairs", "of.times")
    pieces = SentencePieceProcessor(model_file=tokenizer_b).get_piece_size()
    counts = links.groupBy("pairs").agg(F.sum("times").alias("n")).withColumn("b", F.col("pairs") % pieces)
    counts = staged(counts, "pair-counts")
    highest = counts.groupBy("b").agg(F.max("n").alias("highest"))  # one row for each B token
    counts = counts.join(F.broadcast(highest), "b").select("pairs", "n", (F.col("n") == F.col("highest")).alias("best"))
    least = (counts.agg(F.sum("n")).first()[0] or 0) * FREQUENT
    looked_up = links.join(F.broadcast(counts.where(F.col("n") >= least)), "pairs", "left")
    rare = looked_up.where("n is null").select("pairs", "row", "times").join(counts.where(F.col("n") < least), "pairs")
    sums = (
        looked_up.where("n is not null").unionByName(rare).groupBy("row")
        .agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    )
    none = F.lit(0).cast("long")
    return stored.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256",
    )
