"""Token counts, packing and token files against the tokenizer libraries."""

import os
import random
import string
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gavel.llm.jobs import vocabulary
from gavel.llm.packing import first_fit, packed_sequences
from gavel.llm.token_counts import TokenCounter, token_counts
from gavel.llm.token_files import read_token_files, write_token_files
from gavel.llm.word_tokens import WordTokenizer
from gavel.sources.workspace import new_run_folder

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")

PARTS = [*"aAbé'.,!<|>_ \n\t\x1c\x85Σσ1٣中ß​ﬁİ-sS▁", "  ", "<|endoftext|>", "</s>", "'ll", "don't", " the", "ing"]


def made_up_texts(count):
    pick = random.Random(1)
    return ["".join(pick.choices(PARTS, k=pick.randint(0, 14))) for _ in range(count)]


def _rows(spark):
    texts = [None, "", "  ", *made_up_texts(60), "word and another " * 2500]
    return texts, spark.createDataFrame([(7 * i, t, 1) for i, t in enumerate(texts)], "doc_id BIGINT, text STRING, start INT")


def _library_ids(texts):
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    return [library.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_word_ids_equal_the_library():
    texts = made_up_texts(5000)
    own = WordTokenizer(vocabulary("word_bpe_49k.json")).encode([t.encode() for t in texts])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in own] == _library_ids(texts)


def test_capitals_with_combining_marks_equal_the_library():
    texts = [f"{letter}{chr(mark)}x Word" for letter in string.ascii_uppercase for mark in range(0x300, 0x370)]
    own = WordTokenizer(vocabulary("word_bpe_49k.json")).encode([t.encode() for t in texts])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in own] == _library_ids(texts)


def test_counts_equal_the_library(spark):
    texts, path = made_up_texts(5000), vocabulary("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    assert TokenCounter(path).count(texts) == [len(library.encode(t)) for t in texts]
    texts, docs = _rows(spark)
    found = token_counts(docs, path).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_bytes) for r in found] == [(len(library.encode(t or "")), len((t or "").encode())) for t in texts]
    assert [r.over_limit for r in found][-1] and not found[0].over_limit


def test_first_fit_takes_the_first_sequence_with_room():
    assert first_fit([7, 6, 4, 3, 3, 1], 10) == ([0, 1, 1, 0, 2, 2], [0, 0, 6, 7, 0, 3])


def test_first_fit_equals_a_plain_scan_and_pads_little():
    pick = random.Random(3)
    lengths = sorted((min(2048, int(pick.expovariate(1 / 600)) + 1) for _ in range(3000)), reverse=True)
    used: list[int] = []
    wanted = []
    for length in lengths:
        at = next((i for i, held in enumerate(used) if held + length <= 2048), len(used))
        used[at : at + 1] = [(used[at] if at < len(used) else 0) + length]
        wanted.append(at)
    assert first_fit(lengths, 2048)[0] == wanted
    assert sum(lengths) > 0.98 * 2048 * len(used)


def test_every_token_lies_in_one_sequence(spark):
    texts, docs = _rows(spark)
    pieces = packed_sequences(docs, vocabulary("word_bpe_49k.json"), end_id=1, length=64).collect()
    wanted = {7 * i: [*ids, 1] for i, ids in enumerate(_library_ids(texts))}
    for doc_id, ids in wanted.items():
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert [p.start for p in own] == list(range(0, len(ids), 64)) and sum(p.length for p in own) == len(ids)
        assert all(zlib.crc32(np.array(ids[p.start :][: p.length], "<u4").tobytes()) == p.ids_crc32 for p in own)
    sequences = {}
    for piece in sorted(pieces, key=lambda p: p.offset):
        assert sequences.get(piece.sequence_id, 0) == piece.offset
        sequences[piece.sequence_id] = piece.offset + piece.length
    assert max(sequences.values()) <= 64


def test_token_files_read_back_in_order(spark):
    texts, docs = _rows(spark)
    path = new_run_folder(spark, "token-test")
    write_token_files(docs, path, vocabulary("word_bpe_49k.json"), end_id=2)
    start = 0
    for row, ids in zip(read_token_files(spark, path).orderBy("doc_id").collect(), _library_ids(texts), strict=True):
        assert row.ids == [*ids, 2] and (row.start, row.n_tokens) == (start, len(ids) + 1)
        start += row.n_tokens
    stored = spark.read.parquet(path)
    plan = stored.where("doc_id = 70").select("n_tokens")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,70)" in plan and "ids" not in plan.split("ReadSchema")[1].splitlines()[0]  # one text's size, no ids
