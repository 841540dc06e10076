"""Benchmark search against exact containment; held-out accuracy of the language and quality classifiers."""

import random

import numpy as np
from pyspark.sql import functions as F

from gavel.llm.decontamination import ItemIndex, benchmark_matches, without_benchmark_texts
from gavel.llm.jobs import document_languages, document_quality
from gavel.llm.language_id import LanguageFilter, learn_languages, with_language
from gavel.llm.quality_cnn import BLOCK, WIDTH, QualityNetwork, learn_quality, with_quality
from gavel.llm.shingles import shingle_hashes
from gavel.sources.tables import read_table


def _words(pick, count):
    return [f"w{pick.randrange(10**5)}" for _ in range(count)]


def test_items_are_found_anywhere_in_long_texts(spark):
    pick = random.Random(5)
    items = [(i, " ".join(_words(pick, pick.choice([5, 9, 30, 120])))) for i in range(40)] + [(90, None), (91, ""), (92, "a b")]
    docs, wanted = [], set()
    for i in range(120):
        words = _words(pick, pick.choice([0, 50, 3000]))
        if i % 3 == 0:
            item, text = items[i // 3]
            at = pick.randrange(len(words) + 1)
            words[at:at] = text.upper().split()
            wanted.add((i, item))
        docs.append((i, " ".join(words), "x"))
    docs += [(500, None, "x"), (501, "", "x"), (502, "a b", "x"), (503, "a b c", "x")]
    wanted.add((502, 92))
    docs = spark.createDataFrame(docs, "doc_id BIGINT, text STRING, item_id STRING")
    items = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    assert {(r.doc_id, r.item_id) for r in benchmark_matches(docs, items).collect()} == wanted
    kept = without_benchmark_texts(docs, items)
    assert kept.columns == docs.columns and kept.count() == 124 - len(wanted)
    assert benchmark_matches(docs, items.limit(0)).count() == 0


def test_no_short_item_is_missed():
    pick = random.Random(8)
    items = [_words(pick, 5) for _ in range(2000)]
    texts = [" ".join(item + _words(pick, 15)).encode() for item in items]
    found = ItemIndex(list(range(2000)), [" ".join(item) for item in items]).matches(*shingle_hashes(texts), 0.8)
    assert [(text, item) for text, item, *_ in found] == [(i, i) for i in range(2000)]


def test_partial_copies_count_by_their_share(spark):
    words = [f"p{i}" for i in range(54)]  # 50 shingles
    docs = [(1, " ".join(words[:45])), (2, " ".join(words[:40]))]  # 41 and 36 of them
    docs = spark.createDataFrame(docs, "doc_id BIGINT, text STRING")
    found = benchmark_matches(docs, spark.createDataFrame([(7, " ".join(words))], "item_id BIGINT, text STRING")).collect()
    assert [(r.doc_id, r.containment, r.item_shingles) for r in found] == [(1, 0.82, 50)]


def test_languages_of_held_out_texts(spark, sf001):
    found = document_languages(spark, sf001).where("held_out").join(read_table(spark, sf001, "documents"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_a_rare_language_is_learned_from_a_large_table(spark):
    rows = [(i, "the cat and the dog", "en") for i in range(5000)] + [(5000 + i, "der Hund und die Katze", "de") for i in range(3)]
    languages = learn_languages(spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING"), texts=20)
    assert sorted(languages.languages) == ["de", "en"]
    assert languages.identify(["die Katze", "the dog"])["lang_pred"].tolist() == ["de", "en"]


def test_more_languages_than_a_slot_has_bits():
    words = [f"{a}{b}{a}{b}" for a in "bcdfghjklm" for b in "aeiouvwxy"]
    grams = {word: np.array([int.from_bytes(f" {word} ".encode()[i : i + 4]) for i in range(3)]) for word in words}
    assert LanguageFilter(grams).identify(words)["lang_pred"].tolist() == words


def test_texts_without_letters_have_no_language(spark):
    labelled = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "x", None)]
    languages = learn_languages(spark.createDataFrame(labelled, "doc_id BIGINT, text STRING, lang STRING"))
    texts = [(None,), ("",), ("12 !?",), ("the dog",), ("die Katze",), ("你好",)]
    found = with_language(spark.createDataFrame(texts, "text STRING"), languages).select("language.*").collect()
    assert [r.lang_pred for r in found[:5]] == ["und", "und", "und", "en", "de"]
    assert found[5].lang_pred in ("en", "de") and all(0 <= r.score <= 1 for r in found)


def test_quality_of_held_out_texts(spark, sf001):
    found = document_quality(spark, sf001).where("held_out").join(read_table(spark, sf001, "labels"), "doc_id")
    assert found.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.93


def test_quality_scores_do_not_depend_on_neighbours(spark):
    network = QualityNetwork()
    texts = [None, "", "short", "a" * 128, "b" * 129, "long text " * 5000]
    rows = with_quality(spark.createDataFrame([(t,) for t in texts], "text STRING"), network).collect()
    alone = [float(network.scores([(t or "").encode()])[0]) for t in texts]
    assert [round(r.quality_score, 5) for r in rows] == [round(s, 5) for s in alone] and rows[0][1] == rows[1][1]


def test_filter_contains_what_plain_sets_contain():
    values = np.random.default_rng(3)
    sets = {name: values.choice(1 << 32, 3000, replace=False).astype(np.uint32) for name in "abcde"}
    languages = LanguageFilter(sets)
    asked = np.concatenate([*sets.values(), values.integers(1 << 32, size=20_000).astype(np.uint32)])
    found = np.bitwise_and.reduce([languages.slots[0][at] for at in languages._places(asked)])
    for bit, own in enumerate(sets.values()):
        truly, said = np.isin(asked, own), (found >> bit) & 1 == 1
        assert said[truly].all() and said[~truly].mean() < 0.001


def test_scores_equal_a_plain_convolution():
    network = QualityNetwork(seed=1)
    network.bias += 0.1
    for text in (b"", b"abc", bytes(range(256)) * 3 + b"end", b"word " * 60):
        blocks = max(1, -(-(len(text) + WIDTH - 1) // BLOCK))
        padded = text.ljust(blocks * BLOCK, b"\0")
        response = [sum(network.kernel[k][padded[at + k]] for k in range(WIDTH)) for at in range(len(padded) - WIDTH + 1)]
        chunks = [range(at * BLOCK, min((at + 2) * BLOCK, len(response))) for at in range(max(1, blocks - 1))]
        pooled = np.mean([np.maximum(np.max([response[at] for at in chunk], axis=0) + network.bias, 0) for chunk in chunks], axis=0)
        assert abs(network.scores([text])[0] - 1 / (1 + np.exp(-(pooled @ network.weights)))) < 1e-5


def test_nothing_learned_gives_defined_results(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id BIGINT, text STRING, lang STRING")
    assert [tuple(r.language) for r in with_language(docs, learn_languages(docs)).collect()] == [("und", 0.0)] * 2
    labels = spark.createDataFrame([(1, None)], "doc_id BIGINT, quality INT")
    assert [r.quality_score for r in with_quality(docs, learn_quality(docs, labels)).collect()] == [0.5, 0.5]
