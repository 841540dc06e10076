"""Bounded random samples of labelled rows for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def bounded_sample_of_each(rows: DataFrame, kind: str, most: int) -> DataFrame:
    """About ``most`` rows of each value of the column ``kind`` that has more, and all rows of the others.

    Rows are drawn as in :func:`bounded_sample`; those with a null ``kind`` are left out.
    """
    sizes = rows.groupBy(kind).agg(F.count("*").alias("size"))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(_STEPS)) < F.lit(float(_STEPS * most)) / F.col("size")
    return rows.join(F.broadcast(sizes), kind).where(drawn).select(rows.columns)


def bounded_sample(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows of ``rows`` (with ``doc_id``) if it has more, else all of them.

    Rows are drawn by a hash of ``doc_id``, so the same table always gives the
    same sample and no row needs to be sorted or moved.
    """
    share = int(_STEPS * min(1.0, most / max(1, rows.count())))
    return rows.where(F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(_STEPS)) < share)
