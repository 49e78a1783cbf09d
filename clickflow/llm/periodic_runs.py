"""Runs of periodically repeated words, found by block convolution.

A run is a longest stretch of words that repeats with some period at least four times.
At each dyadic scale B the words are cut into blocks of B. The sums of squared
differences between a block and all places of the following window come from one
convolution, computed exactly by number-theoretic transforms; where a sum is zero, the
block occurs again. Every run with a period from B to 2B - 1 holds a block that occurs
again one period later, so its distance seeds the run, which is then extended word
by word.

A block can only occur again within 2B words if each of its words does; other blocks
are left out before the transforms, and no run is lost by that.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS, LEAST_EXPONENT = 6, 4
#: 15 * 2**27 + 1, with the primitive root 31: serves transforms of up to 2**27 values.
PRIME, _ROOT = 2_013_265_921, 31
_P = np.uint64(PRIME)
#: Values transformed at once, and bytes of text searched together.
_VALUES, _BYTES = 1 << 18, 1 << 20


def _lowered(x: np.ndarray) -> np.ndarray:
    """x modulo PRIME for x below twice PRIME."""
    return np.minimum(x, x - _P)  # below PRIME the difference wraps to a huge value


@lru_cache(maxsize=64)
def _roots(half: int, sign: int) -> np.ndarray:
    """The first `half` powers of a root of unity of order 2 * half, or of its inverse where sign is -1."""
    root = pow(_ROOT, sign * (PRIME - 1) // (2 * half), PRIME)
    values = np.ones(1, np.uint64)
    while len(values) < half:
        values = np.concatenate([values, values * np.uint64(pow(root, len(values), PRIME)) % _P])
    return values


def _forward(x: np.ndarray) -> np.ndarray:
    """Transform of each row, in bit-reversed order; the number of columns is a power of two."""
    half = x.shape[1] // 2
    while half:
        pairs = x.reshape(len(x), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        x = np.stack([_lowered(a + b), (a + _P - b) * _roots(half, 1) % _P], 2).reshape(x.shape)
        half //= 2
    return x


def _backward(x: np.ndarray) -> np.ndarray:
    """Rows whose `_forward` is x."""
    half = 1
    while half < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1] * _roots(half, -1) % _P
        x = np.stack([_lowered(a + b), _lowered(a + _P - b)], 2).reshape(x.shape)
        half *= 2
    return x * np.uint64(pow(x.shape[1], -1, PRIME)) % _P


def mismatches(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sums of squared differences, modulo PRIME, between each block and its window from every offset below the block's length.

    Windows are twice as long as blocks; all values are below PRIME.
    """
    n, size = blocks.shape
    padded = np.zeros((n, 2 * size), np.uint64)
    padded[:, :size] = blocks[:, ::-1]
    products = _backward(_forward(padded) * _forward(windows) % _P)[:, size - 1 : 2 * size - 1]
    squares = np.zeros((n, 2 * size + 1), np.uint64)
    np.cumsum(windows * windows % _P, axis=1, out=squares[:, 1:])
    sums = squares[:, size : 2 * size] - squares[:, :size] + (blocks * blocks % _P).sum(1, keepdims=True)
    return (sums + 2 * (_P - products)) % _P


def _seeds(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and distance of every repetition of the blocks at `starts` that lies `size` to 2 * size - 1 words later."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    at_once = max(1, _VALUES // (2 * size))
    for i in range(0, len(starts), at_once):
        own = starts[i : i + at_once]
        span = words[own[:, None] + np.arange(3 * size)]
        row, offset = np.nonzero(mismatches(span[:, :size], span[:, size:]) == 0)
        found.append((own[row], offset + size))
    return np.concatenate([s for s, _ in found]), np.concatenate([d for _, d in found])


def _agreement(words: np.ndarray, start: int, distance: int, step: int) -> int:
    """How many words from `start` on, going right (step 1) or left (-1), equal those `distance` further right."""
    n, reach, end = 0, 16, len(words) - distance - start if step > 0 else start + 1
    while n < end:
        take = min(reach, end - n)
        low = start + n if step > 0 else start - n - take + 1
        unlike = np.flatnonzero(words[low : low + take] != words[low + distance : low + distance + take])
        if len(unlike):
            return n + int(unlike[0] if step > 0 else take - 1 - unlike[-1])
        n, reach = n + take, 2 * reach
    return n


def find_runs(ids: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run of equal ids, by start and then period; ids are from 0 to below PRIME - 1."""
    n = len(ids)
    order = np.argsort(ids, kind="stable")
    again = np.full(n, n, np.int64)  # distance to the next equal word
    same = ids[order[1:]] == ids[order[:-1]]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    runs, covered = [], np.zeros(n, np.int64)  # how far the runs found reach that hold each word
    size = 1
    while LEAST_EXPONENT * size <= n:
        whole = n // size * size
        starts = np.flatnonzero((again[:whole] < 2 * size).reshape(-1, size).all(1)) * size
        # Within a run of a smaller period, blocks repeat at its multiples only.
        starts = starts[covered[starts] < starts + 3 * size]
        # Past the end stands a value that no word has.
        padded = np.concatenate([ids, np.full(3 * size, PRIME - 1)]).astype(np.uint64) if len(starts) else ids
        begins, distances = _seeds(padded, starts, size)
        # A run is at least three periods longer than its period, so two blocks in a row seed it.
        keys = distances * (n + 3 * size) + begins
        keys.sort()
        next_one = np.minimum(np.searchsorted(keys, keys + size), max(len(keys) - 1, 0))
        keys = keys[keys[next_one] == keys + size]
        distances, begins = np.divmod(keys, n + 3 * size)
        fresh = covered[begins] < begins + size + distances
        distances, begins = distances[fresh], begins[fresh]
        for distance in np.unique(distances).tolist():
            own = begins[np.searchsorted(distances, distance) : np.searchsorted(distances, distance, "right")]
            i = 0
            while i < len(own):
                start = int(own[i])
                right = start + _agreement(ids, start, distance, 1)
                left = start - _agreement(ids, start - 1, distance, -1)
                length = right - left + distance
                if right - start >= size and length >= max(LEAST_WORDS, LEAST_EXPONENT * distance):
                    runs.append((left, length, distance))
                i = max(i + 1, int(np.searchsorted(own, right)))
        for left, length, period in runs:
            if period >= size:
                covered[left : left + length] = np.maximum(covered[left : left + length], left + length)
        size *= 2
    return sorted(runs, key=lambda run: (run[0], run[2]))


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def text_runs(texts: list[bytes]) -> Iterator[tuple[int, list[tuple[int, int, int]], bytes]]:
    """For each UTF-8 text its number of words, its runs, and its words without repetitions, joined by spaces.

    Words are divided by ASCII white space. Texts are searched together: a word of
    its own ends each, so that no run goes from one into the next.
    """
    numbers = _Numbers()
    split = [text.split() for text in texts]
    ids, bounds = [], [0]
    for words in split:
        ids.extend(map(numbers.__getitem__, words))
        ids.append(numbers[b" %d" % len(bounds)])
        bounds.append(len(ids))
    own: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    runs = find_runs(np.array(ids, np.int64))
    for (start, length, period), at in zip(runs, np.searchsorted(bounds, [run[0] for run in runs], "right") - 1):
        own[at].append((start - bounds[at], length, period))
    for words, found in zip(split, own):
        n = len(words)
        if found:
            repeated = np.zeros(n, bool)
            for start, length, period in found:
                repeated[start + period : start + length] = True
            words = [words[i] for i in np.flatnonzero(~repeated).tolist()]
        yield n, found, b" ".join(words)


def with_runs(docs: DataFrame) -> DataFrame:
    """doc_id, words (their number), runs (start, length and period, by start and then period) and collapsed of every row.

    `collapsed` is the text without the words that repeat a run's first period. A null
    text has no words. Rows are looked at one by one, also repeated ones; columns
    other than doc_id and text are ignored.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, size, column = 0, 0, batch.column(1).cast(pa.binary())
            for i, own in enumerate(pc.binary_length(column).to_pylist(), 1):
                size += own or 0
                if size >= _BYTES or i == len(column):
                    found = list(text_runs([text or b"" for text in column[start:i].to_pylist()]))
                    yield pa.record_batch({
                        "doc_id": batch.column(0)[start:i], "words": pa.array([n for n, _, _ in found], pa.int64()),
                        "runs": pa.array([[dict(zip(("start", "length", "period"), x)) for x in runs] for _, runs, _ in found], pa.list_(run)),
                        "collapsed": pa.array([text for _, _, text in found], pa.binary()).cast(pa.string())})
                    start, size = i, 0

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per row its number of runs, the run with the most repetitions, and checksums of all runs and of the collapsed text."""
    nothing = F.lit(None).cast("struct<start: long, length: long, period: long>")
    stronger = lambda best, x: F.when(best.isNull() | (x["length"] * best["period"] > best["length"] * x["period"]), x).otherwise(best)
    lines = F.transform("runs", lambda x: F.concat_ws(",", x["start"], x["length"], x["period"]))
    return with_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.reduce("runs", nothing, stronger).alias("top"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select("doc_id", "n_runs", "top.*", F.expr("1000 * top.length div top.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
