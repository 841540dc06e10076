"""From raw documents to packed training sequences, in stages that can each be rerun on its own.

Every stage takes ``(spark, docs, sf_dir)``, the rows its predecessor kept and
the folder of the other tables, and returns a DataFrame. All but the last return
the columns of ``docs`` unchanged, without the rows they reject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.decontamination import without_benchmark_texts
from gavel.llm.jaccard_join import near_copy_groups
from gavel.llm.jobs import GOOD_QUALITY, vocabulary
from gavel.llm.language_id import UNDETERMINED, learn_languages, with_language
from gavel.llm.packing import packed_sequences
from gavel.llm.quality_cnn import learn_quality, with_quality
from gavel.llm.staging import staged
from gavel.sources.tables import read_table

UNKNOWN_LANGUAGE_SHARE = 0.2


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter, and texts that read like none of the known languages.

    The share of a text's letter groups that its best language knows is uncertain
    by up to one over the square root of their number; a text goes if the share
    is too low even so. If no document names its language, all stay.
    """
    languages = learn_languages(docs)
    if not languages.languages:
        return docs
    judged = with_language(docs.select(F.struct("*").alias("doc"), "text"), languages)
    most = F.col("language.score") + 1 / F.sqrt(F.greatest(F.length("text"), F.lit(1)))
    return judged.where((F.col("language.lang_pred") != UNDETERMINED) & (most >= UNKNOWN_LANGUAGE_SHARE)).select("doc.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that the quality network, fitted to the labelled documents, scores below 0.3."""
    network = learn_quality(docs, read_table(spark, sf_dir, "labels"))
    scored = with_quality(docs.select(F.struct("*").alias("doc"), "text"), network)
    return scored.where(F.col("quality_score") >= GOOD_QUALITY).select("doc.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near copies, the one with the smallest ``doc_id``.

    Rows are numbered first, so that rows with the same ``doc_id`` are judged one by one.
    """
    rows = staged(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered-rows")
    groups = near_copy_groups(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    members = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc.doc_id"), "row")
    kept = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "row")).alias("least")).select("least.row")
    surplus = staged(rows.select("row").join(kept, "row", "left_anti"), "near-copies")
    return rows.join(surplus, "row", "left_anti").select("doc.*")


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_benchmark_texts(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences of 2,048 tokens."""
    return packed_sequences(docs, vocabulary("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("language_id", identify_language),
    ("quality_classifier", keep_good_quality),
    ("near_copies", keep_one_of_near_copies),
    ("decontamination", remove_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents, writing each result before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace("_", "-"))
    return docs
