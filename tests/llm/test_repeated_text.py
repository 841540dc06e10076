"""Removal of repeated passages against a plain look at every string; merged transforms against a sorted list."""

import random

import numpy as np
import pytest

from gavel.llm import repeated_text, transform_merge
from gavel.llm.repeated_text import without_repeats


def _plain(rows, length):
    """For every row in order of id and text: the text without repeats, and the number of removed runs."""
    seen, cut = set(), []
    for data in rows:
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            string = data[i : i + length]
            if string in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(string)
        runs = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(gone)))
        cut.append((bytes(b for b, g in zip(data, gone, strict=True) if not g), runs))
    return cut


@pytest.mark.parametrize("shard", [40, 1 << 16])
def test_first_occurrences_over_many_shards(monkeypatch, shard):
    monkeypatch.setattr(transform_merge, "SHARD_LETTERS", shard)
    pick = random.Random(1)
    for length in (2, 4, 10):
        for _ in range(100):
            strings = [bytes(pick.choices(b"ab\0\xff", [5, 5, 1, 1], k=pick.randint(1, 30))) for _ in range(pick.randint(1, 12))]
            seen, wanted, before = set(), [], 0
            for string in strings:
                for i in range(len(string) - length + 1):
                    if string[i : i + length] not in seen:
                        seen.add(string[i : i + length])
                        wanted.append(before + i)
                before += len(string)
            assert transform_merge.first_occurrences(strings, length).tolist() == wanted


@pytest.mark.parametrize("crowded", [2000, 2])
def test_removal_equals_a_plain_look_at_every_string(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeated_text, "CROWDED", crowded)  # the small number looks most strings up one by one
    pick = random.Random(7)
    words = [f"w{pick.randrange(10**6)}é" for _ in range(300)]
    passages = [" ".join(pick.choices(words, k=pick.choice([5, 9, 14, 40]))) for _ in range(12)]
    texts = []
    for _ in range(60):
        parts = [pick.choice([*passages, " ".join(pick.choices(words, k=20)), "ab" * 90, "x" * 130]) for _ in range(pick.randint(0, 6))]
        texts.append(" ".join(parts))
    texts += [texts[3], texts[4], None, "", "y" * 99, "y" * 99, "z" * 100, "z" * 100]
    ids = pick.sample(range(-500, 500), len(texts))
    rows = [(i, text, "clash", 1) for i, text in zip(ids, texts, strict=True)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, version STRING, start INT").repartition(3)
    found = without_repeats(docs).orderBy("doc_id").collect()
    ordered = [(text or "").encode() for _, text, *_ in sorted(rows, key=lambda row: row[0])]
    assert [(bytes(r.kept), len(r.removed_starts)) for r in found] == _plain(ordered, 100)
    assert [r.n_bytes for r in found] == [len(text) for text in ordered]


def test_rows_with_one_id(spark):
    long, other = "abcdefghij" * 12, "klmnopqrst" * 5 + "uvwxyzabcd" * 6
    rows = [(None, long), (4, long), (4, other), (4, other), (9, other)]
    found = without_repeats(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    kept = sorted((r.doc_id or 0, len(r.kept)) for r in found)
    # the text repeats itself after ten bytes, so its first 110 bytes hold no earlier string but the rest do
    assert kept[0][0] == 0 and kept[1:] == [(4, 0), (4, len(other)), (4, len(other)), (9, 0)]
    assert without_repeats(spark.createDataFrame([], "doc_id BIGINT, text STRING")).count() == 0


@pytest.mark.parametrize("crowded", [2000, 1])
def test_copies_that_share_a_place_in_the_map_with_other_stretches(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeated_text, "CROWDED", crowded)
    pick = random.Random(3)
    rows = {}
    for i in range(10):
        own, shared = ("".join(pick.choices("abcdefghijklmnop", k=150)) for _ in range(2))
        rows |= {i: own, 100 + i: "y" + shared, 200 + i: "z" + shared, 100 + i + repeated_text.MAP_BITS: own}
    found = without_repeats(spark.createDataFrame(list(rows.items()), "doc_id BIGINT, text STRING")).orderBy("doc_id").collect()
    assert [(bytes(r.kept), len(r.removed_starts)) for r in found] == _plain([text.encode() for _, text in sorted(rows.items())], 100)


def test_stretches_of_neighbouring_documents_have_places_of_their_own():
    ids, starts = (part.ravel() for part in np.meshgrid(np.arange(3000), np.arange(200)))
    places = repeated_text._place_keys(ids, starts) % repeated_text.MAP_BITS
    assert len(np.unique(places)) > 0.99 * len(places)


def test_maps_grow_with_their_values(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "MAP_BITS", 4999)
    monkeypatch.setattr(repeated_text, "LARGER_MAPS", (39989, 79999))
    values = spark.range(-1000, 1000)
    found = repeated_text._map_of(values, values["id"] * 7919).value
    assert found.holds(np.arange(-1000, 1000) * 7919).all()
    assert found.holds(np.random.default_rng(5).integers(10**9, 10**12, 10_000)).mean() < 0.1


def test_single_strings_that_occur_once_stay_in_runs(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "CROWDED", 1)
    found = []
    look_up = repeated_text._single_firsts
    monkeypatch.setattr(repeated_text, "_single_firsts", lambda *rest: found.append(look_up(*rest)) or found[0])
    pick = random.Random(4)
    common = "".join(pick.choices("abcdefghijklmnop", k=60))
    texts = ["".join(pick.choices("qrstuvwxyz", k=70)) + common + "".join(pick.choices("qrstuvwxyz", k=70)) for _ in range(30)]
    kept = without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING").coalesce(1)).collect()
    assert sorted(bytes(r.kept).decode() for r in kept) == sorted(texts)
    runs = found[0].collect()
    assert sum(r["count"] for r in runs) > 10 * len(runs) > 0
