"""Near-duplicate documents by order MinHash and banded alignment.

Of a document's three-word shingles, each labelled with its occurrence number, a
band takes the two with the least hashes and joins them in the order of the text.
Documents that agree in a band are likely to be close in edit distance. An
alignment of the whole texts decides: at most a fifth of the longer text's words
may differ. Documents linked directly or through others form a class.

Copies are reduced to one document first, then each document is compared with one
centre that it shares most bands with, which joins most of a large group at little
cost. All pairs of a band that are still apart are compared after that. Crowded
bands are dealt into blocks of bounded size, and each two blocks meet in a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.alignment import distances, within
from clickflow.llm.components import component_labels
from clickflow.llm.storage import Scratch, stored, table

SHINGLE = 3
SIMILARITY = 0.8
BANDS = 32
#: Bands of more documents are compared in blocks of about so many.
CROWD = 16
BLOCK = 512
_BINS = 8192
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_SEEDS = np.random.default_rng(5).integers(0, 2**64, BANDS, np.uint64)
_alphanumeric = np.zeros(0, bool)
_powers = np.ones((2, 1), np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word, a run of letters and digits in lower case."""
    global _alphanumeric, _powers
    if not len(_alphanumeric):
        _alphanumeric = np.fromiter((chr(i).isalnum() for i in range(0x110000)), bool, 0x110000)
    codes = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    if len(codes) >= _powers.shape[1]:
        _powers = np.cumprod(np.repeat([[_ODD], [_INVERSE]], 2 * len(codes), 1), axis=1, dtype=np.uint64)
    inside = np.concatenate([[False], _alphanumeric[codes], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    # A word's polynomial is a difference of running sums, moved back by its start.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(codes + np.uint64(1)) * _powers[0, : len(codes)], dtype=np.uint64)])
    return _mixed((sums[ends] - sums[starts]) * _powers[1, starts])


def _labelled(values: np.ndarray) -> np.ndarray:
    """A hash of each value and how many equal ones stand before it, so that no two are alike."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(ordered)]
    places = np.arange(len(ordered))
    occurrence = np.empty(len(ordered), np.uint64)
    occurrence[order] = places - np.maximum.accumulate(np.where(first, places, 0))
    return _mixed(values + occurrence * _INVERSE)


def band_keys(words: np.ndarray) -> np.ndarray:
    """The key of each band; none for texts shorter than a shingle."""
    if len(words) < SHINGLE:
        return np.empty(0, np.int64)
    shingles = np.zeros(len(words) - SHINGLE + 1, np.uint64)
    for i in range(SHINGLE):
        shingles = shingles * _ODD + words[i : i + len(shingles)]
    labelled = _labelled(shingles)
    keys = np.empty(BANDS, np.uint64)
    step = max(1, 2_000_000 // len(labelled))
    for band in range(0, BANDS, step):
        hashes = _mixed(labelled ^ _SEEDS[band : band + step, None])
        rows = np.arange(len(hashes))
        least = hashes.argmin(1)
        hashes[rows, least] = np.uint64(2**64 - 1)
        second = hashes.argmin(1)
        earlier, later = labelled[np.minimum(least, second)], labelled[np.maximum(least, second)]
        keys[band : band + step] = _mixed(earlier * _ODD + later + _SEEDS[band : band + step])
    return keys.view(np.int64)


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, digest, n_words, words and keys of every document.

    The digest is equal for texts with equal words, or without words for equal
    texts; it is null for a null text. `words` holds 16 bits of each word's hash,
    enough to align texts: different words agree once in 65,536 times.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, 512):
                part = batch.slice(offset, 512)
                digests, counts, words, keys = [], [], [], []
                for text in part.column(1).to_pylist():
                    hashes = word_hashes(text or "")
                    content = hashes.tobytes() or b"text:" + (text or "").encode()
                    digests.append(None if text is None else blake2b(content, digest_size=16).digest())
                    counts.append(len(hashes))
                    words.append((hashes >> np.uint64(48)).astype("<u2").tobytes())
                    keys.append(band_keys(hashes))
                yield pa.record_batch({
                    "doc_id": part.column(0), "digest": pa.array(digests, pa.binary()), "n_words": pa.array(counts, pa.int32()),
                    "words": pa.array(words, pa.binary()), "keys": pa.array(keys, pa.list_(pa.int64()))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, "doc_id long, digest binary, n_words int, words binary, keys array<long>")


def aligned(pairs: DataFrame, words: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs (a, b, and further columns) of which enough words align."""
    extra = [c for c in pairs.columns if c not in ("a", "b")]
    of = lambda side: words.select(F.col("doc_id").alias(side), F.col("words").alias(f"words_{side}"))
    joined = pairs.join(of("a"), "a").join(of("b"), "b").select(*pairs.columns, "words_a", "words_b")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for one, other in zip(batch.column("words_a"), batch.column("words_b")):
                x, y = np.frombuffer(one.as_buffer(), "<u2"), np.frombuffer(other.as_buffer(), "<u2")
                most = int((1 - similarity) * max(len(x), len(y)) + 1e-9)
                kept.append(within(x, y, most))
            yield batch.select(["a", "b", *extra]).filter(pa.array(kept, pa.bool_()))

    return joined.mapInArrow(check, pairs.select("a", "b", *extra).schema)


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id and class_id of every row; the class_id is the least doc_id of its class.

    Copies that differ only in case, punctuation and spacing are of one class, as
    are texts without words if they are equal. Texts under three words have no
    other near-duplicates. A null text is alone in its class; a null doc_id has a
    null class. Rows that share a doc_id are one document. Other columns are ignored.
    """
    with Scratch(docs.sparkSession) as scratch:
        return stored(_classes(docs, similarity, scratch.stored))


def _classes(docs: DataFrame, similarity: float, stored: Callable[[DataFrame], DataFrame]) -> DataFrame:
    found = stored(sketches(docs).where("doc_id is not null"))
    # One document stands for its exact copies.
    firsts = stored(found.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")))
    bands = found.select("doc_id", "n_words", "keys").join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select(
        F.explode("keys").alias("key"), "doc_id", "n_words")
    common = bands.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(bands.join(common, "key"))
    words = stored(found.select("doc_id", "words").join(members.select("doc_id").distinct(), "doc_id", "left_semi"))

    # Each document with the centre that it meets in most bands: joins large groups at little cost.
    met = _meetings(members, similarity).groupBy("a").agg(F.mode("b", True).alias("b"))
    tried = stored(met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    links = stored(aligned(tried, words, similarity))
    labels = component_labels(links, stored)
    # What is still apart: all pairs of small bands, each once, then those of crowded bands.
    members = stored(_apart(members, labels))
    fresh = stored(_pairs(members.where(F.col("n") <= CROWD), similarity).join(tried, ["a", "b"], "left_anti"))
    links = links.union(stored(aligned(fresh, words, similarity)))
    labels = component_labels(links, stored)
    crowded = stored(_apart(members.where(F.col("n") > CROWD), labels))
    links = links.union(stored(links_in_blocks(crowded, words, similarity)))
    labels = component_labels(links, stored)

    classes = found.select("doc_id", "digest").join(firsts.where("copies > 1"), "digest", "left").select(
        "doc_id", F.coalesce("first", "doc_id").alias("class_id"))
    classes = classes.join(labels, classes.class_id == labels.item, "left").select("doc_id", F.coalesce("label", "class_id").alias("class_id"))
    return classes.union(docs.where("doc_id is null").select(F.lit(None).cast("long"), F.lit(None).cast("long")))


def _alike(n_words: Column, other: Column, similarity: float) -> Column:
    return F.least(n_words, other) >= similarity * F.greatest(n_words, other)


def _meetings(members: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of a document and the centre of one of its keys, of similar length.

    A key's centre is the document that meets most others in all its keys together:
    of many copies with changes of their own, the one nearest to the original.
    """
    met = members.groupBy("doc_id").agg(F.sum("n").alias("met"))
    centres = members.join(met, "doc_id").groupBy("key").agg(F.max(F.struct("met", "doc_id", "n_words")).alias("centre"))
    met = members.join(centres, "key").where(F.col("doc_id") != F.col("centre.doc_id"))
    return met.where(_alike(F.col("n_words"), F.col("centre.n_words"), similarity)).select(F.col("doc_id").alias("a"), F.col("centre.doc_id").alias("b"))


def _apart(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Members with their present class and their key's number of documents `n`, less the keys whose documents are all of one class."""
    now = members.select("key", "doc_id", "n_words").join(labels, members.doc_id == labels.item, "left").select(
        "key", "doc_id", "n_words", F.coalesce("label", "doc_id").alias("class"))
    mixed = now.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.count("*").alias("n")).where("low < high")
    return now.join(mixed.select("key", "n"), "key")


def _pairs(members: DataFrame, similarity: float) -> DataFrame:
    """All pairs a < b of documents that share a key, of different classes and similar length."""
    others = members.select("key", F.col("doc_id").alias("b"), F.col("n_words").alias("n_words_b"), F.col("class").alias("class_b"))
    met = members.join(others, "key").where((F.col("doc_id") < F.col("b")) & (F.col("class") != F.col("class_b")))
    return met.where(_alike(F.col("n_words"), F.col("n_words_b"), similarity)).select(F.col("doc_id").alias("a"), "b").distinct()


def links_in_blocks(members: DataFrame, words: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links (a, b) that join all near-duplicates which share a key and are of different classes.

    A key's documents are dealt into blocks, and every two blocks meet in one task.
    Two documents are compared for the least key that they share only.
    """
    blocks = F.ceil(F.col("n") / BLOCK)
    keys = members.groupBy("doc_id").agg(F.array_sort(F.collect_set("key")).alias("keys"))  # one for each band at most
    dealt = members.withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    dealt = dealt.select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "doc_id", "class")

    def compare(rows: pa.Table) -> pa.Table:
        key, block, ids, classes = (rows.column(c).to_numpy() for c in ("key", "block", "doc_id", "class"))
        apart = np.ones((len(ids), len(ids)), bool) if block.min() == block.max() else block[:, None] != block
        holders: dict[int, list[int]] = {}
        for i, own in enumerate(rows.column("keys").to_pylist()):
            for earlier in own[: own.index(key[0])]:
                holders.setdefault(earlier, []).append(i)
        for holding in holders.values():
            apart[np.ix_(holding, holding)] = False
        texts = [np.frombuffer(text.as_buffer(), "<u2") for text in rows.column("words")]
        a, b = np.array(_joining_pairs(texts, classes, apart, similarity), np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[a], "b": ids[b]})

    return dealt.join(words, "doc_id").join(keys, "doc_id").groupBy("key", "low", "high").applyInArrow(compare, "a long, b long")


def _hashed_spans(text: np.ndarray, span: int) -> np.ndarray:
    """A hash of every span of so many words, labelled by occurrence."""
    spans = np.zeros(max(len(text) - span + 1, 0), np.uint64)
    for i in range(span):
        spans = spans * _ODD + text[i : i + len(spans)] + np.uint64(1)
    return _labelled(spans)


def _least_changes(spans: list[np.ndarray], span: int) -> np.ndarray:
    """A lower bound of the edit distance of every two texts, from their hashed spans.

    An edit changes at most as many spans as a span has words. The spans are counted
    in bins, so that the product of two texts' counts is never below what they share;
    eight times as many bins as spans keep it close.
    """
    sizes = np.array([len(x) for x in spans], np.float32)
    bins = 1 << (8 * int(sizes.max()) | 1).bit_length()
    counts = np.zeros((len(spans), min(bins, _BINS)), np.float32)
    for row, x in zip(counts, spans):
        row[:] = np.bincount((x % np.uint64(len(row))).astype(np.int64), minlength=len(row))
    return np.ceil((np.maximum(sizes[:, None], sizes) - counts @ counts.T) / span - 1e-3)


def _drop_unlike(near: np.ndarray, texts: list[np.ndarray], lengths: np.ndarray, most: np.ndarray, similarity: float) -> None:
    """Clear the pairs in `near` whose words, or spans of three words, rule them out. Texts meet those of similar length only."""
    # Lengths of a pair lie in the same or in neighbouring levels; the margin keeps exact ratios from skipping one.
    levels = np.floor(np.log(np.maximum(lengths, 1)) / (1e-9 - np.log(similarity)))
    for span in (1, SHINGLE):
        open_ = near.any(0) | near.any(1)
        spans = {i: _hashed_spans(texts[i], span) for i in np.flatnonzero(open_).tolist()}
        for level in np.unique(levels[open_]):
            rows = np.flatnonzero(open_ & ((levels == level) | (levels == level + 1)))
            pairs = np.ix_(rows, rows)
            if near[pairs].any():
                near[pairs] &= _least_changes([spans[i] for i in rows.tolist()], span) <= most[pairs]


def _joining_pairs(texts: list[np.ndarray], classes: np.ndarray, apart: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Pairs of near-duplicates that join all classes which any pair joins; only pairs marked in `apart` count.

    Each text is aligned with all later ones that may be near and are of another class by then.
    """
    lengths = np.array([len(text) for text in texts])
    most = ((1 - similarity) * np.maximum(lengths[:, None], lengths) + 1e-9).astype(int)
    near = np.triu(apart & (classes[:, None] != classes) & (np.abs(lengths[:, None] - lengths) <= most), 1)
    if not near.any():
        return []
    _drop_unlike(near, texts, lengths, most, similarity)
    near |= near.T
    joined, found = np.unique(classes, return_inverse=True)[1], []
    # Texts with most possible neighbours first: they join many at once.
    for i in np.argsort(-near.sum(1), kind="stable").tolist():
        others = np.flatnonzero(near[i] & (joined != joined[i]))
        near[i], near[:, i] = False, False
        for j in others[distances(texts[i], [texts[j] for j in others]) <= most[i, others]].tolist():
            if joined[i] != joined[j]:
                joined[joined == joined[j]] = joined[i]
                found.append((i, j))
    return found


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(table(spark, tables_dir, "documents"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of docs less all but one document of each class, the one with the least doc_id.

    Rows without a doc_id stay.
    """
    copies = near_duplicate_classes(docs).where("doc_id != class_id").select(F.col("doc_id").alias("__copy")).distinct()
    left = docs.join(copies, docs.doc_id == F.col("__copy"), "left_anti")
    return left.where("doc_id is not null").dropDuplicates(["doc_id"]).union(docs.where("doc_id is null"))
