"""Near-copy groups and signature trees against a comparison of all pairs."""

import random

import numpy as np
import pytest

from corpus_pipeline import keep_one_of_near_copies
from gavel.llm.components import connected_components
from gavel.llm.jaccard_join import near_copy_groups
from gavel.llm.shingles import shingle_sets
from gavel.llm.signature_tree import spanning_links

SCHEMA = "doc_id BIGINT, text STRING, node STRING, first INT"


def groups_of(count, links):
    """Smallest member of each node's group."""
    parent = list(range(count))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return [root(x) for x in range(count)]


def words_of(text):
    words = text.encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def edited(random_, words, share):
    return " ".join(str(random_.random()) if random_.random() < share else word for word in words)


def test_tree_connects_what_all_pairs_connect():
    values = np.random.default_rng(1)
    base = [values.choice(1 << 40, values.integers(1, 300), replace=False) for _ in range(5)]
    sets = []
    for _ in range(200):
        own = base[values.integers(5)]
        changed = values.random(len(own)) < values.choice([0.03, 0.1, 0.3])
        sets.append(np.unique(np.where(changed, values.integers(1 << 40, size=len(own)), own)).astype(np.uint64))
    plain = [set(s.tolist()) for s in sets]
    pairs = [(i, j) for i in range(200) for j in range(i) if 100 * len(plain[i] & plain[j]) >= 80 * len(plain[i] | plain[j])]
    links = spanning_links(sets, 80)
    assert len(links) < 200 and groups_of(200, links) == groups_of(200, pairs)


@pytest.mark.parametrize("bin_shingles", [1 << 20, 2000])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, bin_shingles):
    monkeypatch.setattr("gavel.llm.jaccard_join.BIN_SHINGLES", bin_shingles)  # the small size cuts large blocks
    pick = random.Random(3)
    originals = [[f"w{pick.randrange(10**6)}" for _ in range(size)] for size in (4, 12, 60, 200, 200)]
    texts = [edited(pick, pick.choice(originals), pick.choice([0, 0.005, 0.02, 0.05])) for _ in range(150)]
    texts += [None, "", " \t\n", "Two words", "two  WORDS", "two word"]
    rows = [(i, text, "clash", 0) for i, text in enumerate(texts)]
    sets = [words_of(text or "") for text in texts]
    pairs = [
        (i, j) for i in range(len(sets)) for j in range(i)
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])
    ]
    found = near_copy_groups(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == groups_of(len(sets), pairs)
    assert [r.n_shingles for r in found] == [len(s) for s in sets]


def test_low_thresholds_miss_no_link(spark):
    pick = random.Random(6)
    rows = []
    for i in range(0, 200, 2):
        words = [f"w{pick.randrange(10**9)}" for _ in range(404)]
        rows += [(i, " ".join(words)), (i + 1, " ".join(words[:274] + [f"v{word}" for word in words[274:]]))]  # 270 of 530 shingles
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    found = near_copy_groups(docs, percent=50).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == [i - i % 2 for i in range(200)]
    with pytest.raises(ValueError, match="sketch"):
        near_copy_groups(docs, percent=20)


def test_near_copies_are_dropped_row_by_row(spark):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (3, "A b c d e f"), (3, "own text"), (5, "one more"), (7, "one more"), (8, None), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").repartition(3)
    kept = keep_one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == [(3, "A b c d e f"), (3, "own text"), (5, "one more"), (8, None), (8, None)]


def test_empty_table_gives_no_groups(spark):
    assert near_copy_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40, 60)] + [(7, i) for i in range(20, 30)] + [(3, 3), (2, 1), (1, 2), (None, 5)]
    found = connected_components(spark.createDataFrame(links, "a BIGINT, b BIGINT")).collect()
    assert {r.node: r.component for r in found} == (
        {i: 40 for i in range(41, 61)} | {i: 7 for i in range(20, 30)} | {2: 1}
    )


def test_shingles_ignore_case_and_kind_of_white_space():
    a, b, short, empty = shingle_sets(["One two\tthree four five six", "one  TWO three\nfour five SIX ", "é", None])
    assert np.array_equal(a, b) and len(a) == 2 and len(short) == 1 and len(empty) == 0
