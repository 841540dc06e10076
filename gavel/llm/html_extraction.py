"""Main text of web pages: a linear-chain conditional random field over the leaf blocks of a page.

A page is cut into its leaf blocks, the runs of text between block-level tags.
Each block is described by its ancestors (tag names and the words of their
``class``, ``id`` and ``role``) and by its text (length, link share, sentence
marks). The field scores every block by these features and every pair of
neighbours by their labels; Viterbi decoding picks the best labelling of the
whole page, so that a short paragraph amid an article stays part of it.

The field is trained on labelled pages that :mod:`gavel.llm.page_layouts` lays
out in many ways.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.page_layouts import labelled_pages

TRAINING_PAGES = 600
EPOCHS = 8

#: Elements whose text flows on in the surrounding block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
#: Elements without content, which are never closed.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as part of a page.
HIDDEN = frozenset("head title script style noscript template svg iframe object select option textarea button".split())
#: Elements that a page's head may hold; any other one, and text, starts the body.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements that end an open paragraph when they start.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol"
    " p pre section table ul".split()
)
#: Elements that end an open element of the same kind when they start, with the elements that keep it open.
ENDS_SAME = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}

_WORDS = re.compile("[a-z]+")
_CAMEL = re.compile("(?<=[a-z])(?=[A-Z])")


class _Blocks(HTMLParser):
    """Collects the leaf blocks of a page: their text, ancestor features and share of linked text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, frozenset[str], str, float]] = []
        #: Open elements: tag, whether hidden, nearest block-level tag, marks of all block-level elements so far.
        self._open: list[tuple[str, bool, str, frozenset[str]]] = []
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._linked = self._hidden = self._links = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or (tag not in IN_HEAD and self._in_head()):
            self._close("head", frozenset())
        if tag not in INLINE:
            self._end_block()
            if tag in ENDS_PARAGRAPH:
                self._close("p", ENDS_PARAGRAPH - {"p"})
            elif tag in ENDS_SAME:
                self._close(tag, ENDS_SAME[tag])
        elif tag == "br":
            self._text.append("\n")
        if tag in VOID:
            return
        marks, hidden = {f"<{tag}>"}, tag in HIDDEN
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                marks.update(_WORDS.findall(_CAMEL.sub(" ", value).lower()))
            elif name == "hidden" or (name == "style" and value and "display:none" in value.replace(" ", "").lower()):
                hidden = True
        block, outer = self._open[-1][2:] if self._open else ("", frozenset())
        if tag not in INLINE:
            block, outer = tag, outer if marks <= outer else outer | marks
        self._open.append((tag, hidden, block, outer))
        self._open_tags[tag] += 1
        self._hidden += hidden
        self._links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        self._close(tag, frozenset() if tag not in INLINE else ENDS_PARAGRAPH)

    def handle_data(self, data: str) -> None:
        if self._in_head() and data.strip():
            self._close("head", frozenset())
        if not self._hidden:
            self._text.append(data)
            if self._links:
                self._linked += len(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` like a comment, whatever it says."""
        return self.rawdata.find(">", i) + 1 or -1

    def close(self) -> None:
        super().close()
        self._end_block()

    def _in_head(self) -> bool:
        return bool(self._open) and self._open[-1][0] == "head"

    def _close(self, tag: str, within: frozenset[str] | set[str]) -> None:
        """Close the innermost open ``tag`` and all inside it, unless an element of ``within`` encloses it more closely."""
        if not self._open_tags[tag]:
            return
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at][0] == tag:
                for name, hidden, *_ in self._open[at:]:
                    self._hidden -= hidden
                    self._links -= name == "a"
                    self._open_tags[name] -= 1
                del self._open[at:]
                return
            if self._open[at][0] in within:
                return

    def _end_block(self) -> None:
        raw = "".join(self._text)
        text = " ".join(raw.split())
        if text:
            tag, outer = self._open[-1][2:] if self._open else ("", frozenset())
            self.blocks.append((text, outer, tag, min(1.0, self._linked / len(raw))))
        self._text, self._linked = [], 0


def page_blocks(html: str) -> list[tuple[str, frozenset[str], str, float]]:
    """Leaf blocks of a page in order: text, ancestor marks, own tag, share of text inside links."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    return parser.blocks


def _features(blocks: list[tuple[str, frozenset[str], str, float]]) -> list[list[str]]:
    """Names of the features of each block."""
    rows = []
    for text, marks, tag, linked in blocks:
        size = min(6, len(text).bit_length() // 2 + (len(text) > 300))
        row = [f"under {mark}" for mark in marks]
        row += ["always", f"is {tag}", f"size {size}", f"linked {round(linked * 3)}", f"{tag} size {size}"]
        row += [f"ends {text[-1] in '.!?…:;»”\"'}", f"copyright {'©' in text}"]
        rows.append(row)
    return rows


class PageField:
    """Linear-chain conditional random field with two labels, 1 for main text."""

    def __init__(self) -> None:
        self.weights: dict[str, np.ndarray] = {}
        self.moves = np.zeros((2, 2))
        self._none = np.zeros(2)

    def _scores(self, rows: list[list[str]]) -> np.ndarray:
        get = self.weights.get
        return np.array([sum((get(name, self._none) for name in row), self._none) for row in rows])

    def labels(self, rows: list[list[str]]) -> list[int]:
        """The most probable labelling of a page, by Viterbi decoding."""
        if not rows:
            return []
        scores = self._scores(rows).tolist()
        (stay0, to1), (to0, stay1) = self.moves.tolist()
        none, main = scores[0]
        came = []
        for own0, own1 in scores[1:]:
            from0, from1 = main + to0 > none + stay0, main + stay1 > none + to1
            none, main = own0 + max(none + stay0, main + to0), own1 + max(none + to1, main + stay1)
            came.append((int(from0), int(from1)))
        path = [int(main > none)]
        for step in reversed(came):
            path.append(step[path[-1]])
        return path[::-1]

    def fit(self, pages: list[tuple[list[list[str]], list[int]]], seed: int = 11) -> PageField:
        """Maximise the likelihood of labelled pages by stochastic gradient ascent (AdaGrad)."""
        random = np.random.default_rng(seed)
        squares: dict[str, np.ndarray] = {}
        move_squares = np.full((2, 2), 1e-6)
        for _ in range(EPOCHS):
            for at in random.permutation(len(pages)):
                rows, labels = pages[at]
                single, pairs = self._expected(self._scores(rows))
                change = np.eye(2)[labels] - single
                for row, own in zip(rows, change, strict=True):
                    if abs(own[0]) > 1e-3:
                        for name in row:
                            square = squares.setdefault(name, np.full(2, 1e-6))
                            square += own**2
                            weight = self.weights.setdefault(name, np.zeros(2))
                            weight += 0.2 * (own - 1e-3 * weight) / np.sqrt(square)
                seen = np.zeros((2, 2))
                np.add.at(seen, (labels[:-1], labels[1:]), 1)
                move_squares += (seen - pairs) ** 2
                self.moves += 0.2 * (seen - pairs - 1e-3 * self.moves) / np.sqrt(move_squares)
        return self

    def _expected(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities of each block and expected label changes, by the forward-backward algorithm."""
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for i in range(1, len(scores)):
            ahead[i] = scores[i] + np.logaddexp(*(ahead[i - 1][:, None] + self.moves))
        for i in range(len(scores) - 2, -1, -1):
            behind[i] = np.logaddexp(*(self.moves + scores[i + 1] + behind[i + 1]).T)
        total = np.logaddexp(*ahead[-1])
        pairs = ahead[:-1, :, None] + self.moves + (scores + behind)[1:, None, :] - total
        return np.exp(ahead + behind - total), np.exp(pairs).sum(axis=0)


@lru_cache(maxsize=4)
def learn_page_layouts(pages: int = TRAINING_PAGES) -> PageField:
    """Train a field on ``pages`` labelled pages."""
    examples = []
    for html, main in labelled_pages(pages):
        blocks = page_blocks(html)
        examples.append((_features(blocks), [int(text in main) for text, *_ in blocks]))
    return PageField().fit(examples)


def main_text(html: str | None, field: PageField) -> str:
    """The main text of one page: the blocks labelled as such, joined by single spaces; empty for null."""
    blocks = page_blocks(html or "")
    labels = field.labels(_features(blocks))
    return " ".join(block[0] for block, label in zip(blocks, labels, strict=True) if label)


def main_texts(pages: DataFrame, field: PageField) -> DataFrame:
    """Main text of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` and ``n_chars`` (code points). A null
    or empty page, and one without main text, gives an empty text. Character
    references are decoded and white space within a block becomes one space.
    Repeated rows each give a row; other columns are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(field)

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(html, shared.value) for html in batch.tolist()], dtype=object)

    text = F.pandas_udf(extract, "string")("html").alias("text")
    return pages.select("page_id", "url", text).withColumn("n_chars", F.length("text").cast("long"))
