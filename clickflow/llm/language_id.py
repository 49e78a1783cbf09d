"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed n-grams of one to three characters. The
weights are learned by follow-the-regularised-leader, whose L1 part leaves most of
them zero and whose L2 part keeps the rest small. A temperature fitted on texts
kept out of the training turns scores into honest probabilities.

Document frequencies cover all labelled texts; the weights are fitted on a bounded
sample of them, drawn evenly over the languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.storage import table

FEATURES = 1 << 15
#: Texts that the weights are fitted on, on average.
SAMPLE = 6000
UNDETERMINED = "und"
_MULTIPLIERS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and counts of the text's n-grams of one to three characters in lower case."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    one = codes * _MULTIPLIERS[0]
    two = (one[:-1] ^ codes[1:]) * _MULTIPLIERS[1]
    three = (two[:-1] ^ codes[2:]) * _MULTIPLIERS[2]
    hashed = np.concatenate([one, two, three]) >> np.uint32(32 - FEATURES.bit_length() + 1)
    counts = np.bincount(hashed, minlength=FEATURES)
    features = np.flatnonzero(counts)
    return features, counts[features]


def _vector(features: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = (1 + np.log(counts)) * idf[features]
    return (values / np.sqrt(values @ values)).astype(np.float32)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # a row for each feature and one for the bias
    temperature: float = 1.0

    def logits(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _vector(features, counts, self.idf) @ self.weights[features] + self.weights[-1]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its probability; `und` and 0 without a letter or without a language learned."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        chances = softmax(self.logits(*ngram_counts(text)) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def fit_weights(vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_labels: int, alpha: float = 0.5, beta: float = 1.0,
                l1: float = 0.02, l2: float = 0.02, epochs: int = 3) -> np.ndarray:
    """Follow-the-regularised-leader with a learning rate for each weight; vectors are features and values."""
    z, n = np.zeros((FEATURES + 1, n_labels)), np.zeros((FEATURES + 1, n_labels))

    def weights(rows: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[rows]) * np.maximum(np.abs(z[rows]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[rows])) / alpha + l2)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(vectors)):
            features, values = vectors[i]
            rows, values = np.append(features.astype(np.int64), FEATURES), np.append(values, 1.0)
            w = weights(rows)
            error = softmax(values @ w)
            error[labels[i]] -= 1
            gradient = values[:, None] * error
            step = (np.sqrt(n[rows] + gradient**2) - np.sqrt(n[rows])) / alpha
            z[rows] += gradient - step * w
            n[rows] += gradient**2
    return weights(slice(None))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the labels are most likely; 1 without texts."""
    if not len(labels):
        return 1.0
    losses = {t: -np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in np.geomspace(0.05, 20, 121)}
    return float(min(losses, key=losses.get))


def _ngrams(docs: DataFrame) -> DataFrame:
    """lang, features and counts of every text, at most FEATURES of each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, 512):
                part = batch.slice(offset, 512)
                found = [ngram_counts(text) for text in part.column(1).to_pylist()]
                yield pa.record_batch({
                    "lang": part.column(0), "features": pa.array([f.astype("<u2").tobytes() for f, _ in found], pa.binary()),
                    "counts": pa.array([c.astype("<u4").tobytes() for _, c in found], pa.binary())})

    return docs.select("lang", "text").mapInArrow(count, "lang string, features binary, counts binary")


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many texts each feature occurs, summed in the tasks first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total[ngram_counts(text)[0]] += 1
        features = np.flatnonzero(total)
        yield pa.record_batch({"feature": pa.array(features), "n": pa.array(total[features])})

    frequencies = np.zeros(FEATURES)
    for feature, n in docs.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n")).collect():
        frequencies[feature] = n
    return frequencies


def train(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from `text` and `lang`; rows where either is null or the text has no letter are passed over.

    About `sample` different texts reach the driver as n-gram counts: as many of each
    language, chosen by the hash of the text, so that runs agree; a repeated text
    counts once. A fifth of them fits the temperature.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("text", "lang")
    counts = labelled.groupBy("lang").agg(F.count("*").alias("rows"), F.approx_count_distinct("text").alias("texts")).collect()
    per_language = {row["lang"]: row["texts"] for row in counts}
    languages = sorted(per_language)
    if not languages:
        return LanguageModel([], np.ones(FEATURES), np.zeros((FEATURES + 1, 0)))
    idf = np.log((1 + sum(row["rows"] for row in counts)) / (1 + document_frequencies(labelled))) + 1
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in per_language.items() for x in (lang, sample / len(languages) / n)]), F.col("lang"))
    drawn = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    rows = sorted((row["lang"], bytes(row["features"]), bytes(row["counts"])) for row in _ngrams(drawn.distinct()).collect())
    grams = [(np.frombuffer(f, "<u2"), np.frombuffer(c, "<u4")) for _, f, c in rows]
    labels = np.array([languages.index(row[0]) for row in rows], np.int64)
    kept_out = np.arange(len(rows)) % 5 == 4
    vectors = [(features, _vector(features, counts, idf)) for features, counts in grams]
    model = LanguageModel(languages, idf, fit_weights([v for v, out in zip(vectors, kept_out) if not out], labels[~kept_out], len(languages)))
    logits = np.array([model.logits(*grams[i]) for i in np.flatnonzero(kept_out)])
    model.temperature = fit_temperature(logits, labels[kept_out])
    return model


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score to the rows; only `text` is looked at. A text without a letter or null is `und`, 0.

    Columns of these names that the rows have already are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    columns = docs.columns
    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    for field in schema:
        field.nullable = True

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text) for text in batch.column(columns.index("text")).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())],
                names=[*columns, "lang_pred", "score"])

    return docs.mapInArrow(predict, schema)


def in_known_language(docs: DataFrame, least_score: float = 0.3) -> DataFrame:
    """The rows whose text is recognised as one of the labelled languages; a missing `lang` is filled in.

    Texts without a letter go, as do those whose language scores below `least_score`.
    """
    found = with_language(docs.select("text", F.struct("*").alias("row")), train(docs))
    known = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least_score))
    return known.select(*[
        F.coalesce("row.lang", "lang_pred").alias(c) if c == "lang" else F.col("row").getField(c).alias(c) for c in docs.columns])


def in_training(doc_id: Column) -> Column:
    """Two thirds of the documents, by the checksum of their id; the others measure accuracy."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(3)) != 1, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; held_out marks those that the model never saw."""
    docs = table(spark, tables_dir, "documents")
    model = train(docs.where(in_training(F.col("doc_id"))))
    rows = docs.select("doc_id", (~in_training(F.col("doc_id"))).alias("held_out"), "text")
    return with_language(rows, model).select("doc_id", "held_out", "lang_pred", "score")
