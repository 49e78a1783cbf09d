"""Text quality by a factorisation machine.

A text's features are its hashed words, statistics of its structure (such as the
share of capitals, marks or repeated lines) and its recorded length. The score is a
logistic model of all single features and all pairs of them. The weight of a pair is
the product of two short vectors, one of each feature, so that pairs never seen
together in training have a weight too, and the sum over all pairs follows from the
sum of vectors and the sum of their squares, in time linear in the features.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.storage import table

#: Hashed words.
WORDS = 1 << 15
#: Each statistic is one of so many features, by its size.
STEPS = 12
#: Most labelled texts that the model is fitted on.
SAMPLE = 4000
RANK = 8

_LETTERS, _CAPITALS, _DIGITS, _MARKS, _SPACES, _LINES, _OTHER = range(7)
#: The kind of each UTF-8 byte.
_KINDS = np.array([
    _OTHER if b > 127 else _LINES if b == 10 else _SPACES if chr(b).isspace() else _CAPITALS if chr(b).isupper()
    else _LETTERS if chr(b).isalpha() else _DIGITS if chr(b).isdigit() else _MARKS for b in range(256)])


class _WordFeatures(dict):
    """Feature of each word, kept for the words seen last."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1 << 19:
            self.clear()
        self[word] = feature = zlib.crc32(word) % WORDS
        return feature


_word_features = _WordFeatures()


def structure(text: bytes, words: list[bytes], length: int | None) -> list[float]:
    """Statistics from 0 to 1 of a UTF-8 text with the given words; `length` is its recorded length, if known."""
    kinds = np.bincount(_KINDS[np.frombuffer(text, np.uint8)], minlength=7)
    lines = text.split(b"\n")
    size = max(len(text), 1)
    return [
        *(kinds / size).tolist(), len(set(words)) / max(len(words), 1), len(set(lines)) / len(lines),
        min(size / max(len(words), 1) / 20, 1.0), min(np.log1p(len(words)) / 12, 1.0),
        0.0 if length is None else min(np.log1p(max(length, 0)) / 16, 1.0)]


N_FEATURES = WORDS + STEPS * len(structure(b"", [], None))


def features(text: bytes | None, length: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Features and values of a text, a null one like an empty one; words and statistics weigh alike."""
    text = text or b""
    words = text.split()
    found, counts = np.unique(np.fromiter(map(_word_features.__getitem__, words), np.int64, len(words)), return_counts=True)
    values = 1 + np.log(counts)
    steps = np.minimum(np.array(structure(text, words, length)) * STEPS, STEPS - 1).astype(np.int64)
    statistics = WORDS + np.arange(len(steps)) * STEPS + steps
    return (np.concatenate([found, statistics]),
            np.concatenate([values / max(np.sqrt(values @ values), 1e-9), np.full(len(steps), len(steps) ** -0.5)]).astype(np.float32))


class FactorisationMachine:
    """Weights of single features and vectors whose products weigh pairs."""

    def __init__(self, n_features: int, rank: int = RANK):
        self.bias = 0.0
        self.weights = np.zeros(n_features, np.float32)
        self.vectors = np.random.default_rng(0).normal(0, 0.05, (n_features, rank)).astype(np.float32)

    def logit(self, found: np.ndarray, values: np.ndarray) -> float:
        scaled = self.vectors[found] * values[:, None]
        total = scaled.sum(0)
        return self.bias + float(self.weights[found] @ values) + 0.5 * float(total @ total - (scaled * scaled).sum())

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 12, rate: float = 0.1, decay: float = 1e-4) -> None:
        """Stochastic gradient descent on the logistic loss with a falling rate for each weight."""
        slopes, spread, of_bias = np.full(len(self.weights), 1e-6, np.float32), np.full(self.vectors.shape, 1e-6, np.float32), 1e-6
        order = np.random.default_rng(1)
        for _ in range(epochs):
            for i in order.permutation(len(rows)):
                found, values = rows[i]
                error = probability(self.logit(found, values)) - labels[i]
                vectors, x = self.vectors[found], values[:, None]
                step = error * values + decay * self.weights[found]
                turn = error * x * ((vectors * x).sum(0) - vectors * x) + decay * vectors
                slopes[found] += step * step
                spread[found] += turn * turn
                of_bias += error * error
                self.weights[found] -= rate * step / np.sqrt(slopes[found])
                self.vectors[found] -= rate * turn / np.sqrt(spread[found])
                self.bias -= rate * error / of_bias**0.5


def probability(logit: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(logit, -50, 50))))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorisationMachine:
    """Learn from `text` and `n_chars` of docs and `quality` (0 or 1) of labels, joined by doc_id.

    At most `sample` labelled texts are used, the first by a hash of their ids, and
    reach the driver as features. Labels that are null are passed over; without
    any, every text scores one half.
    """
    kept = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    # Bounded by `sample`, so it is sent to the documents, and no text is shuffled.
    chosen = kept.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)
    texts = docs.select("doc_id", "text", "n_chars").join(F.broadcast(chosen), "doc_id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(text, n) for text, n in zip(batch.column(2).cast(pa.binary()).to_pylist(), batch.column(3).to_pylist())]
            yield pa.record_batch({"doc_id": batch.column(0), "quality": batch.column(1), "found": pa.array([f.astype("<i4").tobytes() for f, _ in rows], pa.binary()),
                                   "given": pa.array([v.astype("<f4").tobytes() for _, v in rows], pa.binary())})

    described = texts.select(F.col("doc_id").cast("long"), F.col("quality").cast("long"), "text", F.col("n_chars").cast("long")).mapInArrow(
        describe, "doc_id long, quality long, found binary, given binary")
    # Repeated ids may name more texts than were chosen.
    rows = described.orderBy(F.xxhash64("doc_id"), "doc_id", "quality", "found", "given").limit(sample).collect()
    model = FactorisationMachine(N_FEATURES)
    model.fit([(np.frombuffer(row.found, "<i4").astype(np.int64), np.frombuffer(row.given, "<f4")) for row in rows], np.array([row.quality for row in rows]))
    if not rows:
        model.vectors[:] = 0
    return model


def with_quality(docs: DataFrame, model: FactorisationMachine, keep: list[str] | None = None, name: str = "score") -> DataFrame:
    """All or the columns to `keep` of every row, and the probability of label 1, in place of a column of that name.

    Only `text` and `n_chars` are looked at.
    """
    rows = docs.select(F.struct(*[c for c in keep or docs.columns if c != name]).alias("row"), "text", F.col("n_chars").cast("long"))
    schema = rows.select("row", F.lit(0.0).alias(name)).schema
    schema[name].nullable = True

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                texts, lengths = part.column(1).cast(pa.binary()).to_pylist(), part.column(2).to_pylist()
                scores = [probability(model.logit(*features(text, n))) for text, n in zip(texts, lengths)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores, pa.float64())], names=["row", name])

    return rows.mapInArrow(score, schema).select("row.*", name)


def in_training(doc_id: Column) -> Column:
    """Two thirds of the documents, by the checksum of their id; the others measure accuracy."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(3)) != 1, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; held_out marks those whose labels the model never saw."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = train(docs, labels.where(in_training(F.col("doc_id"))))
    rows = docs.select("doc_id", (~in_training(F.col("doc_id"))).alias("held_out"), "text", "n_chars")
    return with_quality(rows, model, keep=["doc_id", "held_out"]).select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
