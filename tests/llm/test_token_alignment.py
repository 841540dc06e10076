"""Token alignment against a plain comparison of byte ranges."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gavel.llm.jobs import vocabulary
from gavel.llm.token_alignment import align, alignment_scores, gallop
from tests.llm.test_tokens import made_up_texts

needs_vocabularies = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")


def test_gallop_finds_ranks_from_any_guess():
    values = np.random.default_rng(2)
    for size in (0, 1, 7, 400):
        ends = np.unique(values.integers(0, 1000, size))
        wanted = np.unique(values.integers(-5, 1010, 100))
        guess = values.integers(0, len(ends) + 1, len(wanted))
        assert gallop(wanted, ends, guess).tolist() == np.searchsorted(ends, wanted).tolist()


def test_links_are_the_overlapping_ranges():
    pick = random.Random(4)
    for _ in range(300):
        sizes = [pick.randint(1, 30) for _ in range(pick.randint(0, 4))]
        a, b = ([sorted({*pick.choices(range(1, n + 1), k=pick.randint(0, n)), n}) for n in sizes] for _ in "ab")
        starts = [sum(sizes[:i]) for i in range(len(sizes))]
        flat_a, flat_b = ([s + e for s, ends in zip(starts, x, strict=True) for e in ends] for x in (a, b))
        found = align(*(np.array(x, np.int64) for x in (flat_a, flat_b, [len(x) for x in a], [len(x) for x in b])))
        before_a, before_b = [0, *flat_a[:-1]], [0, *flat_b[:-1]]
        links = {
            (i, j) for i, end in enumerate(flat_a) for j, other in enumerate(flat_b)
            if before_a[i] < other and before_b[j] < end
        }
        assert sorted(zip(found.link_a.tolist(), found.link_b.tolist(), strict=True)) == sorted(links)
        assert [flat_a[i] for i in found.last_a] == [flat_b[i] for i in found.last_b] == sorted({*flat_a} & {*flat_b})


def _token_bytes(path_a, path_b):
    """Bytes of each token of both vocabularies, as their libraries decode them."""
    library_a, library_b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    characters = {chr(b): b for b in printable}
    characters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}

    def piece(i):
        text = library_b.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if library_b.is_byte(i) else text.replace("▁", " ").encode()

    return lambda i: bytes(characters[c] for c in library_a.id_to_token(i)), piece


@needs_vocabularies
def test_scores_equal_a_plain_alignment(spark):
    paths = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    texts = [None, "", " ", *made_up_texts(150), "unlike words " * 9000, "x" * 60_000, " " * 60_000 + "end", "same", "same"]
    rows = [(i - i % 2 if i > 155 else i, text, "clash", 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, groups STRING, n INT")
    library_a, library_b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    library_a.encode_special_tokens = True
    bytes_a, bytes_b = _token_bytes(*paths)
    wanted, corpus = [], Counter()
    for doc_id, text, *_ in rows:
        a = library_a.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = library_b.encode(text) if text else []
        if not text or b"".join(map(bytes_b, b)) != f" {text}".encode():
            a, b = [], []
        groups, links, i, j, at_a, at_b, own = [], [], 0, 0, 0, 0, ([], [])
        while i < len(a) or j < len(b):
            if i < len(a) and at_a <= at_b:
                own[0].append(a[i])
                at_a, i = at_a + len(bytes_a(a[i])), i + 1
            else:
                own[1].append(b[j])
                at_b, j = at_b + len(bytes_b(b[j])), j + 1
            if i and j and own[0] and own[1]:
                links.append((a[i - 1], b[j - 1]))
            if at_a == at_b and own[1]:
                groups.append("|".join(",".join(map(str, ids)) for ids in own))
                own = ([], [])
        corpus.update(links)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
        wanted.append((doc_id, len(a), len(b), len(groups), links, digest))
    highest = Counter()
    for (_, b), n in corpus.items():
        highest[b] = max(highest[b], n)
    wanted = [
        (doc_id, n_a, n_b, n_groups, len(links), sum(corpus[x] == highest[x[1]] for x in links), sum(corpus[x] for x in links), digest)
        for doc_id, n_a, n_b, n_groups, links, digest in wanted
    ]
    assert sorted(map(tuple, alignment_scores(docs, *paths).collect())) == sorted(wanted)
    assert alignment_scores(docs.limit(0), *paths).count() == 0
