"""Packing tokenized documents into training sequences by best-two-fit.

A sequence is filled greedily with the longest pieces that fit. Then its smallest
piece is taken out if two unpacked pieces fill the widened gap more tightly. Small
pieces are kept back for the gaps that remain, as they fit almost anywhere.

The rule looks at lengths only, and there are at most `capacity` different ones.
So the sequences are planned on the histogram of lengths: equal sequences are
planned once, with a count. Pieces then find their place by their rank among the
pieces of their length. The plan equals one made sequence by sequence over all
pieces, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.running_sums import hash_bucket, with_running_sum
from clickflow.llm.storage import stored, table
from clickflow.llm.tokens import byte_bpe, default_vocabulary

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, vocabulary: str | None = None, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Token ids of every document, cut where longer than `capacity`: doc_id, piece, start, length, ids.

    `ids` holds unsigned little-endian 32-bit ids, the document's last one being
    `end_id`. All pieces of a cut document but the first hold `capacity` ids. A
    null text counts as empty. Repeated rows are packed each; other columns are
    ignored.
    """
    path = vocabulary or default_vocabulary()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(path)
        for batch in batches:
            for offset in range(0, batch.num_rows, 256):
                part = batch.slice(offset, 256)
                rows, pieces, starts, lengths, ids = [], [], [], [], []
                for row, text in enumerate(part.column(1).to_pylist()):
                    tokens = np.append(encoder.ids(text or ""), end_id).astype("<u4")
                    cuts = [0, *range(len(tokens) % capacity or capacity, len(tokens) + 1, capacity)]
                    if len(tokens) < capacity:
                        cuts = [0, len(tokens)]
                    for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(start)
                        lengths.append(end - start)
                        ids.append(tokens[start:end].tobytes())
                yield pa.record_batch({
                    "doc_id": part.column(0).take(pa.array(rows, pa.int64())), "piece": pa.array(pieces, pa.int32()),
                    "start": pa.array(starts, pa.int64()), "length": pa.array(lengths, pa.int64()), "ids": pa.array(ids, pa.binary()),
                })

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE_SCHEMA)


def _longest_up_to(counts: np.ndarray) -> np.ndarray:
    """For every x, the greatest length up to x of which pieces are left, else 0."""
    return np.maximum.accumulate(np.where(counts > 0, np.arange(len(counts)), 0))


def _greedy(left: np.ndarray, gap: int) -> list[int]:
    """The longest pieces that fit, one after the other; takes them from `left`."""
    bin_, longest = [], _longest_up_to(left)
    while length := int(longest[gap]):
        while length and not left[length]:
            length = int(longest[length - 1])
        if not length:
            break
        taken = int(min(left[length], gap // length))
        bin_ += [length] * taken
        left[length] -= taken
        gap -= taken * length
    return bin_


def _best_pair(left: np.ndarray, gap: int) -> tuple[int, int]:
    """Two pieces that fit the gap most tightly, (0, 0) if no two fit."""
    longest = _longest_up_to(left)
    first = np.flatnonzero(left[: gap + 1] > 0)
    second = longest[np.minimum(first, gap - first)]
    alone = (second == first) & (left[first] < 2)
    second = np.where(alone, longest[first - 1], second)
    total = np.where(second > 0, first + second, 0)
    if not total.any():
        return 0, 0
    best = total.argmax()
    return int(first[best]), int(second[best])


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """The pieces' lengths of each kind of sequence, and how many are of it.

    Pieces under a quarter of the capacity wait until the others are packed. They
    fill the gaps that are left, the smallest gaps first, and then sequences of their own.
    """
    small = {length: count for length, count in histogram.items() if 4 * length < capacity}
    large = {length: count for length, count in histogram.items() if length not in small}
    left, plan = _counts(small, capacity), []
    for bin_, repeats in sorted(plan_kinds(large, capacity), key=lambda kind: capacity - sum(kind[0])):
        while repeats:
            added = _greedy(left.copy(), capacity - sum(bin_))
            taken = _take(left, added, repeats) if added else repeats
            plan.append((bin_ + added, taken))
            repeats -= taken
    return plan + plan_kinds({length: int(left[length]) for length in small}, capacity)


def _counts(histogram: dict[int, int], capacity: int) -> np.ndarray:
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        counts[length] = count
    return counts


def _take(left: np.ndarray, bin_: list[int], most: int) -> int:
    """Take the pieces of as many equal sequences as `left` holds, `most` at the utmost; returns their number."""
    lengths, used = np.unique(bin_, return_counts=True)
    repeats = min(most, int((left[lengths] // used).min()))
    left[lengths] -= used * repeats
    return repeats


def plan_kinds(histogram: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Best-two-fit: fill each sequence greedily, then exchange its smallest piece for two that fit more tightly."""
    left, plan = _counts(histogram, capacity), []
    while left.any():
        trial = left.copy()
        bin_ = _greedy(trial, capacity)
        gap = capacity - sum(bin_)
        while gap and trial.any():
            smallest = bin_[-1]
            pair = _best_pair(trial, gap + smallest)
            if sum(pair) <= smallest:
                break
            trial[smallest] += 1
            trial[pair[0]] -= 1
            trial[pair[1]] -= 1
            bin_ = sorted([*bin_[:-1], *pair], reverse=True)
            gap = capacity - sum(bin_)
        # The next sequences come out the same as long as no used length runs out.
        plan.append((bin_, _take(left, bin_, int(left.max()))))
    return plan


def _places(plan: list[tuple[list[int], int]]) -> dict[int, tuple[np.ndarray, ...]]:
    """For each length, slots in the order of ranks: first rank, first sequence, offset."""
    slots: dict[int, list[tuple[int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for bin_, repeats in plan:
        offset = 0
        for length in bin_:
            slots.setdefault(length, []).append((used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + repeats
            offset += length
        sequence += repeats
    return {length: tuple(np.array(column) for column in zip(*rows)) for length, rows in slots.items()}


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add sequence_id and offset, the piece's place in its sequence, to pieces with a `length` of 1 to `capacity`.

    Needs doc_id and piece to order equal lengths. Only the histogram of lengths
    reaches the driver. Without pieces the result is empty.
    """
    order = F.xxhash64("doc_id", "piece", "start")
    pieces = stored(pieces.withColumns({"__order": order, "__one": F.lit(1).cast("long")}))
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = _places(plan_sequences(histogram, capacity))
    pieces = pieces.withColumn("__bucket", hash_bucket(F.col("__order"), sum(histogram.values())))
    ranked = with_running_sum(pieces, ["length"], "__bucket", ["__order", "doc_id", "piece"], "__one", "__rank")
    columns = [c for c in pieces.columns if not c.startswith("__")]
    schema = ranked.select(*columns, F.col("__rank").alias("sequence_id"), F.col("__rank").alias("offset")).schema

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            ranks = batch.column("__rank").to_numpy()
            sequence, offset = np.empty(len(ranks), np.int64), np.empty(len(ranks), np.int64)
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                first_rank, first_sequence, offsets = places[int(length)]
                slot = np.searchsorted(first_rank, ranks[rows], side="right") - 1
                sequence[rows] = first_sequence[slot] + ranks[rows] - first_rank[slot]
                offset[rows] = offsets[slot]
            yield pa.record_batch({**{c: batch.column(c) for c in columns}, "sequence_id": pa.array(sequence), "offset": pa.array(offset)})

    return ranked.select(*columns, "__rank").mapInArrow(place, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences of packed pieces that kept their `ids`: sequence_id, doc_ids, starts of the pieces, ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("__parts")).select(
        "sequence_id",
        F.col("__parts.doc_id").alias("doc_ids"),
        F.col("__parts.offset").alias("offsets"),
        F.aggregate("__parts", F.lit(b"").cast("binary"), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"),
    )


def packed_document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in sequences of at most 1024 tokens, with a checksum of each piece's ids."""
    pieces = token_pieces(table(spark, tables_dir, "documents")).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
