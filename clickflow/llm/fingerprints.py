"""Document fingerprints from prefix polynomial hashes.

A text's prefix array holds, for every position, a polynomial hash of all before
it. Two entries give the hash of any span, so spans of equal length are compared
in constant time, and the longest common extension of two positions is found by
binary search. A fingerprint joins the hash of the whole text with the smallest
span hash in each of a fixed number of classes, which equal or similar texts share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.storage import table

#: Mersenne prime: products of two residues fit in 64 bits and reduce by shifts.
PRIME = np.uint64(2**31 - 1)
BASES = (1_000_003, 69_069)
SPAN = 24
CLASSES = 64
_SHIFT = np.uint64(31)
_CLASS_SHIFT = np.uint64(64 - CLASSES.bit_length() + 1)
_EMPTY = "-" * 8


def _reduce(x: np.ndarray) -> np.ndarray:
    """x modulo PRIME for any 64-bit x."""
    x = (x & PRIME) + (x >> _SHIFT)
    x = (x & PRIME) + (x >> _SHIFT)
    return np.minimum(x, x - PRIME)  # below PRIME the difference wraps to a huge value


class _Powers:
    """Powers of the base, doubled as texts grow longer."""

    def __init__(self, base: int):
        self._values = np.array([1, base], np.uint64)

    def up_to(self, n: int) -> np.ndarray:
        while len(self._values) <= n:
            step = _reduce(self._values[-1:] * self._values[1:2])
            self._values = np.concatenate([self._values, _reduce(self._values * step)])
        return self._values


_POWERS = {base: _Powers(base) for base in BASES}
_INVERSE_POWERS = _Powers(pow(BASES[0], -1, int(PRIME)))


class PrefixHashes:
    """Prefix arrays of one text, one for each base; positions count code points."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.n = len(codes)
        self._sums = []
        for base in BASES:
            terms = _reduce(codes * _POWERS[base].up_to(self.n)[: self.n])
            # 2**33 terms below 2**31 sum up without overflow.
            self._sums.append(_reduce(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])))

    def span(self, start: int, length: int, last: int) -> tuple[int, ...]:
        """Hash of a span by each base, moved to the common power `last`, at least its start."""
        prime = int(PRIME)
        return tuple(
            (int(sums[start + length]) - int(sums[start])) * int(_POWERS[base].up_to(last)[last - start]) % prime
            for base, sums in zip(BASES, self._sums))

    def equal(self, start: int, other: PrefixHashes, other_start: int, length: int) -> bool:
        last = max(start, other_start)
        return self.span(start, length, last) == other.span(other_start, length, last)

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """Length of the longest common text from the two positions on."""
        low, high = 0, min(self.n - start, other.n - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.equal(start, other, other_start, middle):
                low = middle
            else:
                high = middle - 1
        return low

    def _normal_spans(self) -> np.ndarray:
        """Hashes of all spans of SPAN code points, alike wherever the span stands."""
        length = min(SPAN, self.n)
        sums, n = self._sums[0], self.n - length + 1
        # Dividing by base**start is multiplying by its inverse's power.
        return _reduce(_reduce(sums[length:] + PRIME - sums[:n]) * _INVERSE_POWERS.up_to(self.n)[:n])

    def fingerprint(self) -> str:
        """Whole-text hash and length, then the least span hash of each class in 8 hex digits."""
        whole = "".join(f"{x:08x}" for x in self.span(0, self.n, 0))
        spans = np.sort(self._normal_spans() * np.uint64(0x9E3779B97F4A7C15))  # spreads the hashes; wraps
        # A hash's leading bits are its class, so each class's least stands first.
        first = np.searchsorted(spans, np.arange(CLASSES, dtype=np.uint64) << _CLASS_SHIFT)
        least = spans[np.minimum(first, len(spans) - 1)]
        held = (first < len(spans)) & (least >> _CLASS_SHIFT == np.arange(CLASSES))
        marks = (least >> np.uint64(26) & np.uint64(2**32 - 1)).tolist()
        return f"{whole}{self.n:08x}" + "".join(f"{x:08x}" if y else _EMPTY for x, y in zip(marks, held.tolist()))


def likeness(a: str, b: str) -> float:
    """Share of spans that two texts have in common, estimated from their fingerprints; 1 for equal texts."""
    if a == b:
        return 1.0
    pairs = [(a[i : i + 8], b[i : i + 8]) for i in range(24, len(a), 8)]
    held = [pair for pair in pairs if pair != (_EMPTY, _EMPTY)]
    return sum(x == y for x, y in held) / len(held) if held else 0.0


def fingerprint_texts(texts: list[str | None]) -> list[str]:
    """Fingerprints; a null text counts as empty."""
    return [PrefixHashes(text or "").fingerprint() for text in texts]


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, n_chars and fingerprint of every row; other columns are ignored."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            yield pa.record_batch({"doc_id": batch.column(0), "n_chars": pa.array(map(len, texts), pa.int64()), "fingerprint": pa.array(fingerprint_texts(texts), pa.string())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(mark, "doc_id long, n_chars long, fingerprint string")


def _below(value: Column, rising: list, kind: str) -> Column:
    """How many of the rising values are below `value`, found by halving."""
    values = F.array(*map(F.lit, rising)).cast(f"array<{kind}>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(rising).bit_length()))]).cast("array<int>")
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(values, at + step - 1) < value, at + step).otherwise(at))


def with_next_document(docs: DataFrame, rows_per_part: int = 5_000) -> DataFrame:
    """Documents dealt into parts of neighbouring ids, for tasks that need each one's successor.

    The order is by falling doc_id, null last, equal ids by text; the first
    document follows the last. Each part ends with a copy of the next part's first
    rows, marked `guest`, so texts are moved once. Columns: part, guest, doc_id, text.
    """
    lowest = F.lit(-(2**63)).cast("long")
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), lowest).alias("key"), "text")
    ids = keyed.select("key")
    count = ids.count()
    parts = max(1, min(count // rows_per_part, 10_000))
    quantiles = ids.approxQuantile("key", [i / parts for i in range(1, parts)], 0.2 / parts) if parts > 1 else []
    # Quantiles are doubles, which large ids don't fit; the parts' upper ends are real ids, so that a part's first row is known by its id.
    near = _below(F.col("key").cast("double"), sorted({*quantiles}), "double")
    ends = sorted(row["end"] for row in ids.groupBy(near.alias("near")).agg(F.max("key").alias("end")).collect())
    part = _below(F.col("key"), ends, "long")
    is_end = F.get(F.array(*map(F.lit, ends)).cast("array<long>"), part) == F.col("key")
    following = F.when(is_end, F.pmod(part + 1, F.lit(max(len(ends), 1))))
    own = F.struct(part.alias("part"), F.lit(False).alias("guest"))
    guest = F.struct(following.alias("part"), F.lit(True).alias("guest"))
    copies = keyed.withColumn("copy", F.explode(F.when(following.isNull(), F.array(own)).otherwise(F.array(own, guest))))
    return copies.select("copy.part", "copy.guest", F.when(F.col("key") > lowest, F.col("key")).alias("doc_id"), "text").repartitionById(
        max(len(ends), 1), "part").sortWithinPartitions("part", "guest", F.col("doc_id").desc_nulls_last(), "text")


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by the beginning of the following one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def edited_document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are.

    The last half of the edited text comes from the next document; `common_prefix`
    is how far the two texts agree.
    """
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double, common_prefix long")

    def describe(doc_id: int | None, text: str, hashes: PrefixHashes, mark: str, following: str, next_mark: str) -> tuple:
        other = edited(text, following)
        other_hashes = PrefixHashes(other)
        other_mark = other_hashes.fingerprint()
        return (doc_id, len(text), hashlib.sha256(other.encode()).hexdigest(), mark, other_mark,
                likeness(mark, other_mark), likeness(mark, next_mark), hashes.common_extension(0, other_hashes, 0))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None  # the row that still waits for its successor
        kind = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), *[(c, pa.string()) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")], ("near_edited", pa.float64()), ("near_next", pa.float64()), ("common_prefix", pa.int64())])
        for batch in batches:
            found = []
            for part, guest, doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                text = text or ""
                if before and before[0] != part:
                    before = None
                if guest and not before:
                    continue  # a further copy of a repeated id
                hashes = PrefixHashes(text)
                mark = hashes.fingerprint()
                if before:
                    found.append(describe(*before[1:], text, mark))
                before = None if guest else (part, doc_id, text, hashes, mark)
            yield pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*found), kind)] if found else [pa.array([], field.type) for field in kind], schema=kind)

    return with_next_document(table(spark, tables_dir, "documents")).mapInArrow(compare, schema)
