"""Token counts of a document's sections from one encoding of the whole document.

Encoding sections one by one gives other tokens than the model will see. Here the
whole text is encoded once, its tokens' character spans are joined to the
sections' spans, and a token that crosses a boundary is allocated by a rule:

* `majority`: to the section that holds most of its characters, the earlier if equal
* `first`: to the section that holds its first character
* `shared`: to every section it touches, in parts by characters
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.storage import table
from clickflow.llm.tokens import byte_bpe, default_vocabulary

RULES = ("majority", "first", "shared")


def allocate(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section; bounds holds the sections' starts and the end of the text.

    The sections cover the text without gaps. The counts sum to the number of tokens.
    """
    n = len(bounds) - 1
    first = np.searchsorted(bounds[1:-1], starts, side="right")
    last = np.searchsorted(bounds[1:-1], ends - 1, side="right")
    crossing = first != last
    owner = first.copy()
    counts = np.bincount(first[~crossing], minlength=n).astype(float)
    for token in np.flatnonzero(crossing):
        sections = np.arange(first[token], last[token] + 1)
        held = np.minimum(ends[token], bounds[sections + 1]) - np.maximum(starts[token], bounds[sections])
        if rule == "shared":
            counts[sections] += held / held.sum()
        else:
            counts[owner[token] if rule == "first" else sections[held.argmax()]] += 1
    return counts


def section_bounds(text: str, separator: str) -> np.ndarray:
    """Starts of the sections, each ending with its separator, and the end of the text."""
    lengths = [len(part) + len(separator) for part in text.split(separator)]
    return np.minimum(np.concatenate([[0], np.cumsum(lengths)]), len(text))


def section_token_counts(docs: DataFrame, vocabulary: str | None = None, separator: str = "\n", rule: str = "majority") -> DataFrame:
    """One row for each document and section: doc_id, section (from 0), start, length, tokens.

    Sections are the separated parts of `text`, their separator included; start
    and length count code points. A null or empty text has one empty section of
    no tokens. Repeated rows are counted each for themselves; other columns are
    ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule is one of {', '.join(RULES)}")
    path = vocabulary or default_vocabulary()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(path)
        for batch in batches:
            for offset in range(0, batch.num_rows, 256):
                part = batch.slice(offset, 256)
                rows = []
                for text in part.column(1).to_pylist():
                    text = text or ""
                    bounds = section_bounds(text, separator)
                    rows.append((bounds, allocate(*encoder.spans(text), bounds, rule)))
                sizes = [len(counts) for _, counts in rows]
                doc = pa.array(np.repeat(np.arange(part.num_rows), sizes))
                yield pa.record_batch({
                    "doc_id": part.column(0).take(doc),
                    "section": pa.array(np.concatenate([np.arange(n) for n in sizes]).astype(np.int64)),
                    "start": pa.array(np.concatenate([b[:-1] for b, _ in rows]).astype(np.int64)),
                    "length": pa.array(np.concatenate([np.diff(b) for b, _ in rows]).astype(np.int64)),
                    "tokens": pa.array(np.concatenate([c for _, c in rows])),
                })

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, section long, start long, length long, tokens double")


def document_section_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every line of every document, for budgets by section."""
    return section_token_counts(table(spark, tables_dir, "documents"))
