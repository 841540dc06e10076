"""Packing of tokenised texts into training sequences of fixed length with little padding.

Texts are cut into full sequences and one remainder. The pieces are dealt at
random into groups of bounded size, and every group is packed on its own by
first-fit decreasing: each piece, longest first, goes to the first sequence with
room for it. A tournament tree over the sequences' free room finds that sequence
in logarithmic time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.shingles import text_slices
from gavel.llm.staging import staged
from gavel.llm.word_tokens import word_tokenizer

GROUP_PIECES = 16_384
_PIECES = "array<struct<start: long, length: long, ids_crc32: long, doc_tokens: long>>"


def first_fit(lengths: list[int], room: int) -> tuple[list[int], list[int]]:
    """Sequence and offset of each piece, taken in the given order, in sequences of ``room`` tokens.

    ``best`` is the tournament tree: the leaves are the sequences' free room and
    every node holds the most of its two children.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    best = [room] * (2 * leaves)
    sequences, offsets = [], []
    for length in lengths:
        node = 1
        while node < leaves:
            node *= 2
            if best[node] < length:
                node += 1
        sequences.append(node - leaves)
        offsets.append(room - best[node])
        best[node] -= length
        while node > 1:
            node //= 2
            best[node] = max(best[2 * node], best[2 * node + 1])
    return sequences, offsets


def packed_sequences(docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048) -> DataFrame:
    """Place every token of every row of ``docs`` (``doc_id`` BIGINT, ``text``) in a sequence of ``length`` tokens.

    ``tokenizer`` is the path of a ``tokenizers`` file; a text's ids are followed
    by ``end_id``, so a null or empty text still takes one token. Returns one
    row for each piece of a text: ``doc_id``, ``start`` (ids of the text before
    the piece), ``length``, ``ids_crc32`` (of its ids as little-endian unsigned
    32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in that
    sequence. Pieces of a sequence follow each other without gaps from offset 0;
    what is left to ``length`` is padding. Rows that repeat a ``doc_id`` are
    packed as texts of their own. Other columns are ignored.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = word_tokenizer(tokenizer)
        for batch in batches:
            rows = []
            for _, texts in text_slices(batch.tolist()):
                for ids in encoder.encode(texts):
                    ids += end
                    total = len(ids) // 4
                    starts = range(0, total, length)
                    rows.append(
                        [(s, min(length, total - s), zlib.crc32(ids[4 * s : 4 * (s + length)]), total) for s in starts]
                    )
            yield pd.Series(rows)
        encoder.forget()  # the worker process goes on to other steps

    cut_up = docs.select("doc_id", F.explode(F.pandas_udf(cut, _PIECES)("text")).alias("piece"))
    pieces = staged(cut_up.select("doc_id", "piece.*"), "pieces")
    groups = pieces.count() // GROUP_PIECES + 1

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
        sequences, offsets = first_fit(rows["length"].tolist(), length)
        first = int(rows["of"].iloc[0]) << 32
        return rows.drop(columns="of").assign(sequence_id=[first + s for s in sequences], offset=offsets)

    return (
        pieces.withColumn("of", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
        .groupBy("of")
        .applyInPandas(pack, f"{_columns(pieces)}, sequence_id long, offset long")
    )


def _columns(frame: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in frame.dtypes)
