"""Token ids of a corpus in Parquet files that allow selective reads.

Texts are stored in ascending ``doc_id`` order, a range of ids per file. Every
row holds its text's ids as a list column, dictionary encoded (delta encoded
where a dictionary grows too large), beside short metadata columns. Small row
groups and the page index let a reader fetch the metadata alone, or the ids of a
few texts, without touching the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gavel.llm.shingles import text_slices
from gavel.llm.word_tokens import word_tokenizer

WRITE_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of every row of ``docs`` (``doc_id`` BIGINT, ``text``), each followed by ``end_id``.

    ``tokenizer`` is the path of a ``tokenizers`` file and ``path`` a folder
    that does not exist yet. A null or empty text is stored as ``end_id`` alone.
    Rows that repeat a ``doc_id`` are all stored, ordered by text. Other columns
    are ignored. Columns: ``doc_id``, ``file_no``, ``file_start`` (ids before
    the text in its file), ``n_tokens``, ``ids``.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, start = word_tokenizer(tokenizer), 0
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            for first, texts in text_slices(batch["text"].tolist()):
                ids = [np.frombuffer(x + end, "<i4") for x in encoder.encode(texts)]
                sizes = np.array([len(x) for x in ids])
                starts = start + np.cumsum(sizes) - sizes
                start += int(sizes.sum())
                own = doc_ids[first : first + len(texts)]
                yield pd.DataFrame({"doc_id": own, "file_start": starts, "n_tokens": sizes, "ids": ids})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows = ordered.mapInPandas(encode, "doc_id long, file_start long, n_tokens long, ids array<int>")
    rows.select("doc_id", F.spark_partition_id().alias("file_no"), "file_start", "n_tokens", "ids").write.options(
        **WRITE_OPTIONS
    ).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of :func:`write_token_files`: ``doc_id``, ``start`` (ids of all texts before), ``n_tokens``, ``ids``.

    The places of the files are summed from the metadata columns, one row for each file.
    """
    rows = spark.read.parquet(path)
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file_no").agg(F.sum("n_tokens").alias("size"))
    places = files.select("file_no", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("place"))
    return rows.join(F.broadcast(places), "file_no").select(
        "doc_id", (F.col("place") + F.col("file_start")).alias("start"), "n_tokens", "ids"
    )


def ids_checksum(ids: pd.Series) -> pd.Series:
    """Unsigned crc32 of each list of ids as little-endian unsigned 32-bit integers."""
    return ids.map(lambda x: zlib.crc32(np.asarray(x, "<u4").tobytes()))
