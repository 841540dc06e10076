"""Text quality from a small convolutional network over raw bytes, in numpy.

Learned filters slide over the bytes of a whole text. Within each of many
overlapping chunks only a filter's strongest response counts (max pooling); the
chunks' responses are averaged and combined into one probability. A chunk is two
neighbouring blocks, so every byte is seen and none is weighed by its position.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.sampling import bounded_sample
from gavel.llm.shingles import text_slices

FILTERS = 16
WIDTH = 6
BLOCK = 128
TRAINING_TEXTS = 4_000
TRAINING_CHUNKS = 12
EPOCHS = 12
BATCH = 64
POSITIONS_AT_ONCE = 1 << 15


class QualityNetwork:
    """Filters ``kernel[offset, byte, filter]``, their biases, and the weights that combine them."""

    def __init__(self, seed: int = 3):
        random = np.random.default_rng(seed)
        self.kernel = random.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.bias = np.zeros(FILTERS, np.float32)
        self.weights = random.normal(0, 0.3, FILTERS).astype(np.float32)
        self.intercept = np.zeros(1, np.float32)
        self._pairs: list[np.ndarray] | None = None

    def _parameters(self) -> list[np.ndarray]:
        return [self.kernel, self.bias, self.weights, self.intercept]

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Probability that each whole text is of good quality."""
        if self._pairs is None:  # responses to every pair of neighbouring bytes halve the look-ups
            low, high = np.arange(1 << 16) & 255, np.arange(1 << 16) >> 8
            self._pairs = [self.kernel[k][low] + self.kernel[k + 1][high] for k in range(0, WIDTH, 2)]
        blocks = np.array([max(1, -(-(len(text) + WIDTH - 1) // BLOCK)) for text in texts])
        last = np.cumsum(blocks) - 1
        data = b"".join(t.ljust(n * BLOCK, b"\0") for t, n in zip(texts, blocks.tolist(), strict=True))
        data = np.frombuffer(data + bytes(WIDTH), np.uint8).astype(np.uint16)
        codes = data[:-1] | (data[1:] << np.uint16(8))
        strongest = np.empty((int(blocks.sum()), FILTERS), np.float32)
        for start in range(0, len(strongest) * BLOCK, POSITIONS_AT_ONCE):
            stop = min(start + POSITIONS_AT_ONCE, len(strongest) * BLOCK)
            response = self._pairs[0][codes[start:stop]]
            for k, pairs in enumerate(self._pairs[1:], 1):
                response += pairs[codes[start + 2 * k : stop + 2 * k]]
            response = response.reshape(-1, BLOCK, FILTERS)
            first, end = np.searchsorted(last, [start // BLOCK, stop // BLOCK])
            response[last[first:end] - start // BLOCK, 1 - WIDTH :] = -np.inf  # would reach into the next text
            strongest[start // BLOCK : stop // BLOCK] = response.max(axis=1)
        chunks = strongest.copy()
        chunks[:-1] = np.maximum(strongest[:-1], strongest[1:])
        chunks[last] = strongest[last]
        counted = np.ones(len(chunks), np.float32)
        counted[last[blocks > 1]] = 0  # a text's last block is part of the chunk before it
        pooled = np.maximum(chunks + self.bias, 0) * counted[:, None]
        means = np.add.reduceat(pooled, last - blocks + 1) / np.maximum(blocks - 1, 1)[:, None]
        return 1 / (1 + np.exp(-(means @ self.weights + self.intercept[0]).astype(np.float64)))

    def fit(self, texts: Sequence[bytes], labels: Sequence[int], seed: int = 5) -> QualityNetwork:
        """Train with Adam on up to ``TRAINING_CHUNKS`` random chunks of each text in each epoch.

        Without texts, every text scores 0.5 from then on.
        """
        if not len(texts):
            self.weights[:] = 0
        return self.fit_chunks([_chunks_of(text, np.random.default_rng(i)) for i, text in enumerate(texts)], labels, seed)

    def fit_chunks(self, texts: Sequence[np.ndarray], labels: Sequence[int], seed: int = 5) -> QualityNetwork:
        """As :meth:`fit`, from the chunks of each text."""
        random, labels = np.random.default_rng(seed), np.asarray(labels, np.float32)
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in self._parameters()]
        step, rounds = 0, max(EPOCHS, -(-EPOCHS * 1500 // max(1, len(texts))))
        for epoch in range(rounds if len(texts) else 0):
            rate = 0.02 * (1 - epoch / rounds)
            order = random.permutation(len(texts))
            for first in range(0, len(order), BATCH):
                own = order[first : first + BATCH]
                step += 1
                gradients = self._gradients(*_drawn([texts[i] for i in own], random), labels[own])
                for parameter, gradient, (mean, square) in zip(self._parameters(), gradients, moments, strict=True):
                    mean += 0.1 * (gradient - mean)
                    square += 0.01 * (gradient**2 - square)
                    parameter -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        self._pairs = None
        return self

    def _gradients(self, chunks: np.ndarray, owners: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the log loss; max pooling passes them to each filter's strongest position only."""
        size = 2 * BLOCK
        response = self.kernel[0][chunks[:, :size]]
        for k in range(1, WIDTH):
            response += self.kernel[k][chunks[:, k : k + size]]
        at = response.argmax(axis=1)
        strongest = np.take_along_axis(response, at[:, None], 1)[:, 0] + self.bias
        share = 1 / np.bincount(owners, minlength=len(labels))[owners]
        means = np.zeros((len(labels), FILTERS), np.float32)
        np.add.at(means, owners, np.maximum(strongest, 0) * share[:, None].astype(np.float32))
        error = (1 / (1 + np.exp(-(means @ self.weights + self.intercept))) - labels) / len(labels)
        back = (error[owners] * share)[:, None] * self.weights * (strongest > 0)
        kernel = np.zeros_like(self.kernel)
        rows, filters = np.arange(len(chunks))[:, None], np.arange(FILTERS)
        for k in range(WIDTH):
            np.add.at(kernel[k], (chunks[rows, at + k], filters), back)
        decay = 1e-4
        return [kernel + decay * self.kernel / len(labels), back.sum(0), means.T @ error + decay * self.weights, error.sum(keepdims=True)]


def _chunks_of(text: bytes, random: np.random.Generator) -> np.ndarray:
    """The chunks of a text, padded like whole texts are; of more than a training reads, as many drawn from all over it."""
    count = max(1, -(-len(text) // BLOCK) - 1)
    blocks = random.choice(count, min(count, EPOCHS * TRAINING_CHUNKS), replace=False)
    parts = [text[at * BLOCK : (at + 2) * BLOCK + WIDTH].ljust(2 * BLOCK + WIDTH, b"\0") for at in blocks.tolist()]
    return np.frombuffer(b"".join(parts), np.uint8).reshape(len(parts), -1)


def _drawn(texts: list[np.ndarray], random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Random chunks of each text for one epoch, and the text of each chunk."""
    rows = [chunks[random.permutation(len(chunks))[:TRAINING_CHUNKS]] for chunks in texts]
    return np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(own) for own in rows])


def learn_quality(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> QualityNetwork:
    """Fit a network to the texts of ``docs`` that ``labels`` (``doc_id``, ``quality`` 0 or 1) marks.

    About ``texts`` labels are used; null labels are left out. The tasks cut the
    texts into chunks, so the driver gets no whole text. Without any label the
    network gives every text a score of 0.5.
    """
    marked = bounded_sample(labels.where("quality is not null").select("doc_id", "quality"), texts)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            encoded = [text.encode() if isinstance(text, str) else b"" for text in batch["text"]]
            seeds = batch["doc_id"].fillna(0).astype("int64").abs().tolist()
            chunks = [_chunks_of(text, np.random.default_rng(seed)).tobytes() for text, seed in zip(encoded, seeds, strict=True)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"], "chunks": chunks})

    rows = docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id").mapInPandas(cut, "doc_id long, quality int, chunks binary")
    rows = sorted(rows.collect(), key=lambda row: (row["doc_id"], row["chunks"]))
    chunks = [np.frombuffer(row["chunks"], np.uint8).reshape(-1, 2 * BLOCK + WIDTH) for row in rows]
    return QualityNetwork().fit_chunks(chunks, [row["quality"] for row in rows]) if rows else QualityNetwork().fit([], [])


def with_quality(docs: DataFrame, network: QualityNetwork) -> DataFrame:
    """``docs`` with a column ``quality_score`` between 0 and 1 from each row's whole ``text``; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            parts = [shared.value.scores(texts) for _, texts in text_slices(batch.tolist())]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return docs.withColumn("quality_score", F.pandas_udf(score, "double")("text"))
