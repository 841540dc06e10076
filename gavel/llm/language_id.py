"""Language identification with a bit-sliced Bloom filter of character n-grams.

Every language has a set of typical n-grams. The sets of up to 64 languages share
one array in which each language has its own bit of every slot: looking an n-gram
up in a few slots and combining them with AND returns the languages that contain
it, all at once. A text's language is the one that contains most of its n-grams, after the
count of each language is corrected for the false positives that its share of
set bits leads to.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gavel.llm.sampling import bounded_sample_of_each
from gavel.llm.shingles import text_slices

GRAM_BYTES = 4
GRAMS_PER_LANGUAGE = 8_000
SLOTS = 1 << 19
LOOKUPS = 3
SLOT_BITS = 64
TRAINING_TEXTS = 20_000
UNDETERMINED = "und"

_SPACE = 32
#: Every ASCII byte that is no letter separates words.
_LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256))
_SPACE_OR_NOT_ASCII = bytes([_SPACE, *range(128, 256)])
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def _framed(texts: Sequence[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Lower-cased texts as words between single spaces at either end."""
    for first, part in text_slices([t.lower() if isinstance(t, str) else None for t in texts]):
        yield first, [b" " + text.translate(_LETTERS_ONLY) + b" " for text in part]


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of ``texts`` as integers, and each one's text. None reaches over two spaces or two texts."""
    data = np.frombuffer(b"".join(texts) + bytes([_SPACE]) * GRAM_BYTES, np.uint8)
    count = len(data) - GRAM_BYTES
    grams = np.zeros(count, np.uint32)
    for k in range(GRAM_BYTES):
        grams = (grams << np.uint32(8)) | data[k : k + count]
    gap = (data[:-1] == _SPACE) & (data[1:] == _SPACE)
    whole = ~np.logical_or.reduce([gap[k : k + count] for k in range(GRAM_BYTES - 1)])
    owners = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    return grams[whole], owners[whole]


class LanguageFilter:
    """Typical n-grams of any number of languages, the one with most training text first."""

    def __init__(self, grams: dict[str, np.ndarray]):
        self.languages = list(grams)
        kind = np.min_scalar_type((1 << min(SLOT_BITS, max(1, len(grams)))) - 1)
        self.slots = [np.zeros(SLOTS, kind) for _ in range(0, len(grams), SLOT_BITS)]
        for language, own in enumerate(grams.values()):
            slots = self.slots[language // SLOT_BITS]
            for at in self._places(np.asarray(own, np.uint32)):
                slots[at] |= kind.type(1 << language % SLOT_BITS)
        self.false_positives = np.array([self._has(self.slots, language).mean() ** LOOKUPS for language in range(len(grams))])

    @staticmethod
    def _places(grams: np.ndarray) -> Iterator[np.ndarray]:
        for factor in _FACTORS[:LOOKUPS]:
            hashed = grams * factor
            yield ((hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - SLOTS.bit_length() + 1)

    @staticmethod
    def _has(masks: list[np.ndarray], language: int) -> np.ndarray:
        own = masks[language // SLOT_BITS]
        return (own >> own.dtype.type(language % SLOT_BITS)) & own.dtype.type(1)

    def shares(self, texts: list[bytes]) -> np.ndarray:
        """For each framed text and language, the estimated share of the text's n-grams that the language contains."""
        grams, owners = _grams(texts)
        places = list(self._places(grams))
        masks = [np.bitwise_and.reduce([slots[at] for at in places]) for slots in self.slots]
        totals = np.maximum(np.bincount(owners, minlength=len(texts)), 1)
        found = [np.bincount(owners, self._has(masks, language), len(texts)) for language in range(len(self.languages))]
        raw = np.stack(found, axis=1) / totals[:, None]
        return np.clip((raw - self.false_positives) / (1 - self.false_positives), 0, 1)

    def identify(self, texts: Sequence[str | None]) -> pd.DataFrame:
        """``lang_pred`` and ``score`` of each whole text."""
        if not self.languages:
            return pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0}, index=range(len(texts)))
        languages, scores = [], []
        for first, part in _framed(texts):
            shares = self.shares(part)
            best = shares.argmax(axis=1)
            for i, text in enumerate(part):
                known = text.strip(_SPACE_OR_NOT_ASCII) or any(map(str.isalpha, texts[first + i] or ""))
                languages.append(self.languages[best[i]] if known else UNDETERMINED)
                scores.append(float(shares[i, best[i]]) if known else 0.0)
        return pd.DataFrame({"lang_pred": languages, "score": scores})


def learn_languages(labelled: DataFrame, texts: int = TRAINING_TEXTS) -> LanguageFilter:
    """Fit a filter to ``labelled`` (``doc_id``, ``text``, ``lang``); null languages are left out.

    About ``texts`` rows of each language are learned from, or all if it has
    fewer, so a rare language is learned however large the table is.

    An n-gram is typical of a language if it is among its most frequent ones
    and at least a third as frequent there as in any other language.
    """
    known = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sample = bounded_sample_of_each(known, "lang", texts)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                for _, part in _framed(rows["text"].tolist()):
                    grams, counts = np.unique(_grams(part)[0], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": grams.astype(np.int64), "n": counts})

    counts = sample.select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rates = counts.join(F.broadcast(totals), "lang").withColumn("rate", F.col("n") / F.col("total"))
    per_gram = rates.groupBy("gram").agg(F.collect_list(F.struct("lang", "rate", "total")).alias("all"), F.max("rate").alias("most"))
    typical = per_gram.select("gram", "most", F.explode("all").alias("of")).where("of.rate * 3 >= most")
    order = Window.partitionBy("of.lang").orderBy(F.desc("of.rate"), "gram")
    top = typical.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= GRAMS_PER_LANGUAGE)
    rows = top.groupBy("of.lang").agg(F.max("of.total").alias("total"), F.collect_list("gram").alias("grams")).collect()
    rows.sort(key=lambda row: (-row["total"], row["lang"]))
    return LanguageFilter({row["lang"]: np.array(row["grams"]) for row in rows})


def with_language(docs: DataFrame, languages: LanguageFilter) -> DataFrame:
    """``docs`` with a struct column ``language`` (``lang_pred``, ``score``) from each row's whole ``text``.

    ``lang_pred`` is a learned language, or ``und`` with score 0 if the text is
    null or has no letter, or if no language was learned; ``score`` is the share of the text's n-grams that the
    language contains. Equal shares go to the language with more training text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield shared.value.identify(batch.tolist())

    return docs.withColumn("language", F.pandas_udf(identify, "lang_pred string, score double")("text"))
