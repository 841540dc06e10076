"""Page extraction, chat format and fingerprints on made-up texts."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from gavel.llm.chat_format import conversation_digests, format_turns, formatted_conversations, parse, unescaped
from gavel.llm.fingerprints import fingerprint, likeness
from gavel.llm.html_extraction import PageField, learn_page_layouts, main_texts, page_blocks
from gavel.llm.page_layouts import _Page


def test_blocks_decode_references_and_skip_hidden_text():
    html = "<title>no</title><script>'<p>no</p>'</script><p>a &amp;  b<br>c<p>d <b>e</b>f<ul><li>g<li>h</ul><!-- no --><p hidden>no"
    assert [block[0] for block in page_blocks(html)] == ["a & b c", "d ef", "g", "h"]


def test_class_names_do_not_hide_text():
    html = '<body class="overflow-hidden"><div id="hidden-xs"><p>a</div><p class="hidden" hidden>no<p style="display: none">no<p>b'
    assert [block[0] for block in page_blocks(html)] == ["a", "b"]


def test_an_open_head_ends_where_the_body_starts():
    head = "<html><head><title>no</title><noscript><img><p>no</p></noscript><meta name=x>\n"
    for start in ("<body>", "<body><p>", "<div>", "<a href=x>", "", "</head><body>", "<noscript>no<body>"):
        assert [block[0] for block in page_blocks(f"{head}{start}a<p>b")] == ["a", "b"]


def test_unseen_layouts_are_read_right(spark):
    pages = [_Page(seed) for seed in range(9000, 9100)]
    rows = [(i, "u", page.html(), "x") for i, page in enumerate(pages)] + [(200, None, None, "x"), (201, "u", "", "x")]
    docs = spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING, text STRING")
    found = main_texts(docs, learn_page_layouts()).orderBy("page_id").collect()
    right = sum(
        row.text == " ".join(block[0] for block in page_blocks(html) if block[0] in page.main)
        for row, page, (_, _, html, _) in zip(found, pages, rows, strict=False)
    )
    assert right >= 90 and [(r.text, r.n_chars) for r in found[100:]] == [("", 0), ("", 0)]


def test_decoding_finds_the_best_of_all_labellings():
    values = np.random.default_rng(5)
    for size in range(1, 8):
        field = PageField()
        field.weights = {str(i): values.normal(size=2) for i in range(size)}
        field.moves = values.normal(size=(2, 2))

        def total(labels, field=field):
            steps = sum(field.moves[a, b] for a, b in zip(labels, labels[1:], strict=False))
            return steps + sum(field.weights[str(i)][label] for i, label in enumerate(labels))

        assert field.labels([[str(i)] for i in range(size)]) == list(max(itertools.product((0, 1), repeat=size), key=total))


def test_odd_pages_are_read():
    assert [block[0] for block in page_blocks("<p>a<![foo[ x ]]><p>b<![endif]--><!x><p>c")] == ["a", "b", "c"]
    deep = "<div class=x>a" * 100_000 + "</section>" * 100_000 + "<b>" * 1000
    assert len(page_blocks(deep)) == 100_000


def test_any_conversation_reads_back():
    # made-up turns full of control strings and escapes
    pick = random.Random(2)
    parts = ["[INST]", "[/INST]", "</s>", "<s>", "<<SYS>>", "<</SYS>>", "[ROLE]", "[TEXT]", "[/TEXT]", "\\", "[\\INST]", "<", "[", "/", "s>", "a"]
    for _ in range(5000):
        turns = [
            (pick.choice(["user", "assistant", "system", "tool", "", "[ROLE]"]), "".join(pick.choices(parts, k=pick.randint(0, 7))))
            for _ in range(pick.randint(0, 3))
        ]
        text, spans = format_turns(turns)
        assert parse(text) == turns
        assert [unescaped(text[a:b]) for a, b in spans] == [said for role, said in turns if role == "assistant"]


def test_conversations_keep_null_and_repeated_turns(spark):
    rows = [(1, 1, "assistant", "é😀"), (1, 0, "user", None), (1, 0, "user", None), (2, None, None, "x")]
    turns = spark.createDataFrame(rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING")
    found = conversation_digests(formatted_conversations(turns)).orderBy("conv_id").collect()
    assert [(r.n_turns, r.loss_chars) for r in found] == [(3, 2), (1, 0)]


def test_likeness_follows_true_similarity(spark):
    pick = random.Random(4)
    rows = []
    for size in (40, 150, 1000):
        for share in (0.0, 0.3, 0.6, 1.0):
            words = [f"w{pick.randrange(10**6)}" for _ in range(size)]
            kept = int(size * share)
            other = words[:kept] + [f"v{pick.randrange(10**6)}" for _ in range(size - kept)]
            a, b = ({tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (words, other))
            rows.append((" ".join(words), " ".join(other), len(a & b) / len(a | b)))
    pairs = spark.createDataFrame(rows, "a STRING, b STRING, true DOUBLE")
    near = pairs.select("true", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("near")).collect()
    assert max(abs(r.near - r.true) for r in near) < 0.2 and [r.near for r in near if r.true == 1] == [1.0] * 3


def test_fingerprints_of_odd_texts(spark):
    texts = spark.createDataFrame([(None,), (" \t",), ("one",), ("ONE ",), ("one two",)], "text STRING")
    found = [r[0] for r in texts.select(fingerprint(F.col("text"))).collect()]
    assert found[:2] == ["", ""] and found[2] == found[3] != found[4] and len(found[4]) == 128
