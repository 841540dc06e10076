"""The corpus pipeline as a whole, and columns that its stages must leave alone."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gavel.sources.tables import read_table


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")
def test_all_stages_run_in_order(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    ids = read_table(spark, sf0001, "documents").select("doc_id")
    assert packed.join(ids, "doc_id", "left_anti").count() == 0
    assert 0.3 * ids.count() < packed.select("doc_id").distinct().count() < ids.count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0


def test_stages_keep_columns_named_like_their_own(spark, sf0001):
    docs = read_table(spark, sf0001, "documents").withColumns({"language": F.lit("own"), "quality_score": F.lit(7), "doc": F.lit("x")})
    for stage in (corpus_pipeline.identify_language, corpus_pipeline.keep_good_quality):
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns and kept.count() > 0
        assert kept.where("language != 'own' or quality_score != 7 or doc != 'x'").count() == 0


def test_without_known_languages_and_texts(spark, sf0001):
    docs = spark.createDataFrame([(1, "text", None), (2, None, None)], "doc_id BIGINT, text STRING, lang STRING")
    assert corpus_pipeline.identify_language(spark, docs, sf0001).count() == 2
    for _, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs.limit(0), sf0001).count() == 0
