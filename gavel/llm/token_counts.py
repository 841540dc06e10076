"""Token counts of whole texts for a sentencepiece vocabulary, mostly without tokenising.

In such a vocabulary a space belongs to the word behind it and no token reaches
from a word into the next space, so a text's count is the sum over its words.
When a worker starts, every vocabulary string that is a word is encoded once:
those that come out as a single token count 1 wherever they occur. Only other
words are merged, once each while they stay in memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
WORDS_HELD = 500_000
TEXTS_AT_ONCE = 256

_WORD_WITH_SPACES = re.compile(" *[^ ]+| +")


class TokenCounter:
    """Counts the tokens of texts as the vocabulary file ``path`` encodes them, special strings as plain text."""

    def __init__(self, path: str):
        self._encoder = SentencePieceProcessor(model_file=path)
        pieces = [self._encoder.id_to_piece(i) for i in range(self._encoder.get_piece_size())]
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError(f"{path} has tokens that reach across words")
        words = [piece[1:] for piece in pieces if piece[:1] == SPACE and piece[1:] and piece[1] != SPACE]
        self._single = {w: 1 for w, n in zip(words, self._merged(words), strict=True) if n == 1}
        self._counts = dict(self._single)

    def _merged(self, words: list[str]) -> list[int]:
        return [len(ids) for ids in self._encoder.encode(words, num_threads=1)]

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each whole text; 0 for a null or empty text."""
        split = [self._words(text or "") for text in texts]
        new = {word for words in split for word in words if word not in self._counts}
        if len(self._counts) + len(new) > WORDS_HELD:
            self._counts = dict(self._single)
            new = {word for words in split for word in words if word not in self._counts}
        rest = list(new)
        self._counts.update(zip(rest, self._merged(rest), strict=True))
        return [sum(map(self._counts.__getitem__, words)) for words in split]

    @staticmethod
    def _words(text: str) -> list[str]:
        """Words without the space before them; further spaces stay with the word that they precede."""
        text = text.replace(SPACE, " ")
        if "  " in text or text[:1] == " " or text[-1:] == " ":
            return [word[1:] or SPACE for word in _WORD_WITH_SPACES.findall(" " + text)]
        return text.split(" ") if text else []


@lru_cache(maxsize=1)
def _counter(path: str) -> TokenCounter:
    """The counter of ``path``, loaded once in each worker process."""
    return TokenCounter(path)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 4096) -> DataFrame:
    """Size of every row of ``docs`` (``doc_id``, ``text``) in tokens of the sentencepiece file ``tokenizer``.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens). A null text counts as empty: no bytes, no
    tokens. Repeated rows each give a row; other columns are ignored.
    """

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(tokenizer)
        for batch in batches:
            texts = batch.tolist()
            parts = (texts[i : i + TEXTS_AT_ONCE] for i in range(0, len(texts), TEXTS_AT_ONCE))
            yield pd.Series([n for part in parts for n in counter.count(part)], dtype="int64")

    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.pandas_udf(count, "long")("text").alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
