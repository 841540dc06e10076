"""The operations of this package applied to the stored tables.

Each function takes a session and the folder of the tables. Classifiers learn
from four fifths of the labelled texts; ``held_out`` marks the fifth that they
never see, so that their accuracy can be measured on it. Vocabulary files are
read from the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.decontamination import benchmark_matches
from gavel.llm.html_extraction import learn_page_layouts, main_texts
from gavel.llm.jaccard_join import near_copy_groups
from gavel.llm.language_id import learn_languages, with_language
from gavel.llm.packing import packed_sequences
from gavel.llm.quality_cnn import learn_quality, with_quality
from gavel.llm.repeated_text import without_repeats
from gavel.llm.token_alignment import alignment_scores
from gavel.llm.token_counts import token_counts
from gavel.llm.token_files import ids_checksum, read_token_files, write_token_files
from gavel.sources.tables import read_table
from gavel.sources.workspace import new_run_folder

HELD_OUT = "pmod(crc32(cast(doc_id as string)), 5) = 0"
GOOD_QUALITY = 0.3


def vocabulary(name: str) -> str:
    """Path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share of it found."""
    return benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document: ``doc_id``, ``held_out``, ``lang_pred``, ``score``."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", F.expr(HELD_OUT))
    languages = learn_languages(docs.where("not held_out"))
    return with_language(docs.select("doc_id", "held_out", "text"), languages).select("doc_id", "held_out", "language.*")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text``, ``n_chars``."""
    return main_texts(read_table(spark, tables_dir, "pages"), learn_page_layouts())


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in tokens: ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``."""
    return token_counts(read_table(spark, tables_dir, "documents"), vocabulary("piece_bpe_32k.model"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens, one row for each piece of a document."""
    return packed_sequences(read_table(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json"), end_id=1)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id``, ``held_out``, ``score``, ``predicted`` (1 from a score of 0.3)."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(f"not ({HELD_OUT})")
    scored = with_quality(docs.select("doc_id", "text"), learn_quality(docs, labels))
    return scored.select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD_QUALITY).cast("int").alias("predicted"),
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near copies of every document: ``doc_id``, ``n_shingles``, ``component_id``."""
    return near_copy_groups(read_table(spark, tables_dir, "documents"))


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and read them back: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``."""
    path = new_run_folder(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, vocabulary("word_bpe_49k.json"), end_id=2)
    checksum = F.pandas_udf(ids_checksum, "long")
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32"))


def token_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two vocabularies cut every document: groups of tokens over the same bytes, and how usual the links are."""
    docs = read_table(spark, tables_dir, "documents")
    return alignment_scores(docs, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document once long passages that occur earlier are cut out: sizes, runs and a digest."""
    cut = without_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return cut.select(
        "doc_id", "n_bytes", removed.cast("long").alias("n_removed"), F.size("removed_starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
