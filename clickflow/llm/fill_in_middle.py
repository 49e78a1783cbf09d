"""Fill-in-the-middle transformation of training texts by a secondary sort.

A text is cut at two unit boundaries into prefix, middle and suffix, and put
together in another order with a mark before each part, so that a model learns to
fill a gap. Units are words of A-Z letters and single other characters.

No task has to hold a whole output: each document becomes pieces of some
thousand units, keyed by the document and the piece's place in the output.
`repartition` and `sortWithinPartitions` bring the pieces of a document together in
order, where they are read as a stream. The source text comes back by sorting the
same pieces by their source place; they lie in one partition already, so that sort
moves nothing between tasks.

A null text counts as empty and stays plain. Each row is transformed on its own, also
where ids repeat or are null; columns other than doc_id and text are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.storage import table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
#: Order of the parts in the source text.
_SOURCE_ORDER = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}

_PIECE = [("key", "long"), ("row", "long"), ("place", "long"), ("doc_id", "long"), ("units", "long"), ("form", "string"),
          ("prefix_chars", "long"), ("middle_chars", "long"), ("text", "string"), ("output_sha256", "string")]
_ARROW = {"long": pa.int64(), "string": pa.string()}
#: Rows handed to Spark at once.
_BATCH = 512


def unit_starts(text: str) -> np.ndarray:
    """Where each unit begins, in code points: `[A-Za-z]+|[^A-Za-z]` matched from left to right."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    letters = ((codes | 32) - np.uint32(97)) < 26
    starts = ~letters
    starts[1:] |= ~letters[:-1]
    starts[:1] = True
    return np.flatnonzero(starts)


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers below 2**32 that depend on the seed and the document's id only."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def _pieces(text: str, starts: np.ndarray, first: int, end: int, mark: str, units: int) -> Iterator[str]:
    """The units from `first` to `end` in pieces; the first piece begins with the mark."""
    position = lambda unit: int(starts[unit]) if unit < len(starts) else len(text)
    for unit in range(first, max(end, first + 1), units):
        yield (mark if unit == first else "") + text[position(unit) : position(min(unit + units, end))]


def _batches(rows: Iterable[tuple], columns: list[tuple[str, str]]) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while part := list(islice(rows, _BATCH)):
        yield pa.record_batch([pa.array(values, _ARROW[kind]) for values, (_, kind) in zip(zip(*part), columns)], names=[name for name, _ in columns])


def _mapped(df: DataFrame, step: Callable[[Iterator[tuple]], Iterable[tuple]], columns: list[tuple[str, str]]) -> DataFrame:
    """Apply `step` to the stream of a partition's rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        return _batches(step(rows), columns)

    return df.mapInArrow(run, ", ".join(" ".join(column) for column in columns))


def transformed_pieces(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first_percent: int = 20, piece_units: int = 4096) -> DataFrame:
    """The outputs of all rows in pieces: a document's pieces follow each other in one partition, in output order.

    `percent` of the texts are transformed, of these `suffix_first_percent` with the
    suffix first; the others stay plain, as do texts that are empty or hold a mark.
    """

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, row, doc_id, text in rows:
            text = text or ""
            starts = unit_starts(text)
            n = len(starts)
            one, two, plain, order = draws(seed, doc_id)
            if not text or plain % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                head, parts = (n, PLAIN, None, None), [("", 0, n)]
            else:
                a, b = sorted((one % (n + 1), two % (n + 1)))
                ends = [*starts.tolist(), len(text)]
                prefix, suffix, middle = (PREFIX, 0, a), (SUFFIX, b, n), (MIDDLE, a, b)
                first = order % 100 < suffix_first_percent
                head = (n, SUFFIX_FIRST if first else PREFIX_FIRST, ends[a], ends[b] - ends[a])
                parts = [suffix, prefix, middle] if first else [prefix, suffix, middle]
            place = 0
            for mark, start, end in parts:
                for piece in _pieces(text, starts, start, end, mark, piece_units):
                    yield key, row, place, doc_id, *head, piece, None
                    place += 1

    # Equal keys share a task whatever number a row gets when its task runs again.
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return _mapped(keyed, cut, _PIECE).repartition("key").sortWithinPartitions("key", "row", "place")


def transformed_texts(docs: DataFrame, **options: int) -> DataFrame:
    """doc_id, form and the whole output text of every row."""

    def join(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, pieces in groupby(rows, itemgetter(0, 1)):
            first = next(pieces)
            yield first[3], first[5], "".join([first[8], *(piece[8] for piece in pieces)])

    return _mapped(transformed_pieces(docs, **options), join, [("doc_id", "long"), ("form", "string"), ("text", "string")])


def restored_pieces(pieces: DataFrame) -> DataFrame:
    """The source texts of `transformed_pieces`, rebuilt from outputs and forms: pieces in source order.

    A document's first row has place -1, no text and the checksum of its output.
    """

    def replace(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, own in groupby(rows, itemgetter(0, 1)):
            digest, part = hashlib.sha256(), 0
            for key, row, place, *head, text, _ in own:
                digest.update(text.encode())
                if head[2] != PLAIN and text[:3] in _SOURCE_ORDER:
                    part, text = _SOURCE_ORDER[text[:3]], text[3:]
                yield key, row, part << 48 | place, *head, text, None
            yield key, row, -1, *head, "", digest.hexdigest()

    return _mapped(pieces, replace, _PIECE).sortWithinPartitions("key", "row", "place")


def document_transformations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is cut, and the checksums of its output and of the text rebuilt from that."""

    def check(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, pieces in groupby(rows, itemgetter(0, 1)):
            _, _, _, *head, _, output = next(pieces)
            digest = hashlib.sha256()
            for piece in pieces:
                digest.update(piece[8].encode())
            yield *head, output, digest.hexdigest()

    columns = [("doc_id", "long"), ("n", "long"), *_PIECE[5:8], ("output_sha256", "string"), ("restored_sha256", "string")]
    return _mapped(restored_pieces(transformed_pieces(table(spark, tables_dir, "documents"))), check, columns)
