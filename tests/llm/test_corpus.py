"""Operators over whole corpora: exact results, totals that must hold, and odd rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickflow.llm import components, mixing, near_duplicates, nearest, packing, url_filter
from clickflow.llm.alignment import distances, edit_distance, within
from clickflow.llm.tokens import byte_bpe, default_vocabulary


def test_packing_places_every_token_once_without_gaps(odd_docs, no_docs):
    pieces = packing.token_pieces(odd_docs, capacity=64)
    packed = packing.pack_pieces(pieces, capacity=64)
    rows = sorted((row.sequence_id, row.offset, row.length) for row in packed.collect())
    ends = {}
    for sequence, offset, length in rows:
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert max(ends.values()) <= 64 and len(rows) == pieces.count()
    sequences = packing.sequences(packed).collect()
    assert {row.sequence_id: len(row.ids) // 4 for row in sequences} == ends
    assert packing.pack_pieces(packing.token_pieces(no_docs)).isEmpty()


def test_last_stage_returns_the_tokens_of_every_document(spark, odd_docs):
    packed = corpus_pipeline.STAGES[-1][1](spark, odd_docs, "")
    found = {}
    for row in sorted(packed.where("doc_id != 8").collect(), key=lambda row: (row.doc_id, row.piece)):
        found[row.doc_id] = found.get(row.doc_id, b"") + bytes(row.ids)
    encoder = byte_bpe(default_vocabulary())
    texts = {row.doc_id: row.text or "" for row in odd_docs.where("doc_id != 8").collect()}
    assert {i: np.frombuffer(ids, "<u4").tolist() for i, ids in found.items()} == {i: [*encoder.ids(text).tolist(), 2] for i, text in texts.items()}
    assert sum(len(row.ids) for row in packing.sequences(packed).collect()) == 4 * sum(row.length for row in packed.collect())


def test_plan_equals_packing_one_sequence_after_the_other():
    rng = np.random.default_rng(7)
    histogram = dict(zip(*map(np.ndarray.tolist, np.unique(rng.integers(1, 65, 3000), return_counts=True))))
    planned = packing.plan_kinds(histogram, 64)
    one_by_one, left = [], dict(histogram)
    while left:
        bin_ = packing.plan_kinds(left, 64)[0][0]
        one_by_one.append(bin_)
        for length in bin_:
            left[length] -= 1
            if not left[length]:
                del left[length]
    assert [bin_ for bin_, repeats in planned for _ in range(repeats)] == one_by_one


def test_plan_takes_no_more_sequences_than_best_fit_decreasing():
    lengths = np.random.default_rng(7).integers(1, 65, 3000).tolist()
    # Each piece into the fullest sequence that has room.
    room = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, free in enumerate(room) if free >= length]
        if fitting:
            room[min(fitting, key=room.__getitem__)] -= length
        else:
            room.append(64 - length)
    planned = packing.plan_sequences(Counter(lengths), 64)
    assert sum(repeats for _, repeats in planned) <= len(room)


def test_two_pieces_replace_the_smallest_if_they_fill_more():
    assert packing.plan_sequences({7: 1, 2: 1, 1: 1}, 10) == [([7, 2, 1], 1)]
    # 6 + 3 leaves a gap of 1; 2 + 2 fill the widened gap of 4.
    assert packing.plan_kinds({6: 1, 3: 1, 2: 2}, 10)[0][0] == [6, 2, 2]
    # The pieces of 2 wait for the gap beside 22 and 12.
    assert packing.plan_sequences({22: 1, 12: 1, 10: 1, 8: 1, 2: 3}, 40) == [([22, 12, 2, 2, 2], 1), ([10, 8], 1)]


def test_mix_meets_its_targets_and_repeats_no_document_too_often(spark, odd_docs, no_docs):
    rng = random.Random(8)
    rows = [(i, "w " * rng.randrange(0, 60), None if i % 9 == 0 else f"s{i % 3 if i % 7 else 3}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, block_words=128).groupBy("row", "source", "size", "source_size", "target").agg(F.sum("words").alias("taken"))
    assert mixed.count() == 3000 and mixed.where("taken > 3 * size").isEmpty()
    sources = {row.source: row for row in mixed.groupBy("source", "source_size", "target").agg(F.sum("taken").alias("taken")).collect()}
    assert all(abs(row.taken - row.target) <= 256 and row.target <= 3 * row.source_size + 1e-6 for row in sources.values())
    assert sum(row.target for row in sources.values()) == pytest.approx(sum(len(text.split()) for _, text, _ in rows))
    # s0, s1, s2, s3 and null weigh 5, 2, 1, 5, 2.
    assert sources["s1"].target == pytest.approx(2 * sources["s2"].target)
    assert mixing.mix_sources(odd_docs).select("row").distinct().count() == odd_docs.count()
    assert set(mixing.mixed_documents(odd_docs).columns) == set(odd_docs.columns)
    assert mixing.mix_sources(no_docs).isEmpty()


def test_small_sources_keep_their_words_beside_a_large_one(spark):
    rows = [(i, "w " * 500, "large") for i in range(400)] + [(1000 + i, "w " * 5, f"small{i}") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, block_words=16)
    sources = mixed.groupBy("source", "target").agg(F.sum("words").alias("taken")).collect()
    assert len(sources) == 31 and all(abs(row.taken - row.target) <= 1 for row in sources)
    slots = [row.slot for row in mixed.where("slot is not null").select("slot").distinct().collect()]
    assert sorted(slots) == list(range(len(slots)))
    # Every stretch of the mix holds small sources.
    small = sorted(row.slot for row in mixed.where("source != 'large' and slot is not null").select("slot").distinct().collect())
    assert max(b - a for a, b in zip([0, *small], [*small, len(slots)])) < len(slots) / 8


def test_alignments_equal_the_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            before, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
        return row[-1]

    rng = random.Random(9)
    for _ in range(400):
        a = rng.choices(range(rng.choice([2, 5, 60])), k=rng.randrange(0, 50))
        others = []
        for _ in range(4):
            b = list(a)
            for _ in range(rng.randrange(0, 14)):
                place = rng.randrange(len(b) + 1)
                b[place : place + rng.randrange(2)] = rng.choices(range(60), k=rng.randrange(2))
            others.append(b)
        exact = [distance(a, b) for b in others]
        arrays = [np.array(b, np.uint16) for b in [a, *others]]
        assert distances(arrays[0], arrays[1:]).tolist() == exact
        for b, true in zip(arrays[1:], exact):
            most = rng.randrange(0, 16)
            assert edit_distance(arrays[0], b, most) == min(true, most + 1)
            assert within(arrays[0], b, most) == (true <= most)


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 90), (90, 95)]
    labels = components.component_labels(spark.createDataFrame(links, "a long, b long"))
    assert {tuple(row) for row in labels.collect()} == {(i, 0) for i in range(41)} | {(90, 90), (95, 90), (100, 90)}


def test_near_duplicates_join_copies_and_leave_others(spark, odd_docs, no_docs):
    rng = random.Random(10)
    def text():
        return ["".join(rng.choices("abcdefghij", k=6)) for _ in range(120)]
    rows = []
    for group in range(20):
        words = text()
        rows.append((10 * group, " ".join(words)))
        rows.append((10 * group + 1, " ".join(words).upper() + "!"))
        for copy in range(2, 6):
            edited = [w if rng.random() > 0.05 else "new" for w in words]
            rows.append((10 * group + copy, " ".join(edited)))
        # Half of the text is shared: no near-duplicate.
        rows.append((10 * group + 9, " ".join(words[:60] + text()[:60])))
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(row) for row in found.collect()} == {(i, i if i % 10 == 9 else i // 10 * 10) for i, _ in rows}
    odd = {(row.doc_id, row.class_id) for row in near_duplicates.near_duplicate_classes(odd_docs).collect()}
    assert odd == {(i, i) for i in (1, 2, 3, 4, 5, 6, 8, None)} | {(7, 6)}
    assert near_duplicates.near_duplicate_classes(no_docs).isEmpty()


def _replaced(rng, words, n):
    """The text with n of its words, at any places, replaced by others."""
    words = list(words)
    for at in rng.sample(range(len(words)), n):
        words[at] = "".join(rng.choices("klmnopqrst", k=6))
    return " ".join(words)


def test_near_duplicates_join_a_crowd_through_any_of_its_documents(spark):
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(200)]
    # Copies are near the original, which has the greatest id, but seldom near each other.
    rows = [(i, _replaced(rng, words, 24)) for i in range(300)] + [(1000, " ".join(words))]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {row.class_id for row in found.collect()} == {0}


def test_near_duplicates_with_a_fifth_of_the_words_replaced(spark):
    rng, rows = random.Random(13), []
    for pair in range(400):
        words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(200)]
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, _replaced(rng, words, 30 + pair % 11))]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(row.class_id // 2 == row.doc_id // 2 for row in found)
    assert sum(row.class_id < row.doc_id for row in found) >= 0.95 * 400


def test_blocks_of_a_crowd_meet_each_other(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    rng = random.Random(14)
    words = [rng.randrange(2**16) for _ in range(50)]
    texts = [(i, np.array(words[:45] + [i] * 5, "<u2").tobytes()) for i in range(40)]
    members = spark.createDataFrame([(7, i, i, 40) for i, _ in texts], "key long, doc_id long, class long, n long")
    links = near_duplicates.links_in_blocks(members, spark.createDataFrame(texts, "doc_id long, words binary"))
    assert {row.label for row in components.component_labels(links).collect()} == {0} and links.select("a").union(links.select("b")).distinct().count() == 40


def test_nearest_vectors_equal_a_full_search(spark):
    rng = np.random.default_rng(11)
    vectors = rng.integers(-50, 50, (400, 8)).astype(float)
    vectors[200:260] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1010, [None] * 8), (1020, [float("nan")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>").withColumn("vector", nearest.scaled_components(F.col("vector"), 1))
    found = {tuple(row) for row in nearest.top_inner_products(table, F.col("vec_id") % 10 == 0, k=7).collect()}
    ids, expected = np.arange(400), set()
    for query in range(0, 400, 10):
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((ids, -scores)) if i != query][:7]
        expected |= {(query, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert found == expected
    assert nearest.top_inner_products(table.where("false"), F.lit(True)).isEmpty()


def test_urls_are_judged_by_the_longest_rule_or_the_models(spark):
    urls = {
        "http://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"), "http://example.org/fr": ("example.org", "/fr", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"), "x://b.com/de/#a": ("b.com", "/de/", "com/de/", "block"),
        "http://example.org/en/19": ("example.org", "/en/19", "example.org/en/1", "block"), "no url": ("", "", None, "block"), None: ("", "", None, "block")}
    known = [(None, f"http://{word}{i}.{end}") for i in range(150) for word, end in (("garden", "org/plants"), ("casino", "com/de/win"))]
    asked = [(1, "http://gardenplants.net/plants"), (2, "http://casinowin.net/de/win")]
    pages = spark.createDataFrame([(100 + i, url) for i, url in enumerate(urls)] + known + asked, "page_id long, url string")
    rows = {row.page_id: row for row in url_filter.judge_urls(pages.withColumn("host", F.lit("clash"))).collect()}
    assert [tuple(rows[100 + i])[1:5] for i in range(len(urls))] == list(urls.values())
    assert (rows[1].verdict, rows[2].verdict) == ("allow", "block") and rows[1].score > rows[2].score
    assert url_filter.judge_urls(pages.where("false")).isEmpty()


def test_url_scores_follow_exact_counts_of_many_ngrams(spark):
    rng = random.Random(15)
    urls = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=20)) + end for end in (".org/", ".com/de/") for _ in range(1500)]
    asked = ["garden.net/plants", urls[0][:12] + ".net/", urls[-1][:12] + ".net/"]
    pages = spark.createDataFrame([(i, f"http://{url}") for i, url in enumerate(asked + urls)], "page_id long, url string")
    train = spark.createDataFrame([(url,) for url in urls], "url string").where(F.pmod(F.xxhash64("url"), F.lit(5)) != 0).collect()
    counts = {True: Counter(), False: Counter()}
    for (url,) in train:
        text = f"^^^^^{url}$"
        counts[url.endswith(".org/")].update(text[i - n : i] for i in range(5, len(text) + 1) for n in range(6))
    assert len(counts[True]) > 2**15

    def log_chance(seen, text, i):
        chance = 1 / 128
        for n in range(5):
            chance = (seen[text[i - n : i + 1]] + 2 * chance) / (seen[text[i - n : i]] + 2)
        return np.log(chance)

    found = {row.page_id: row.score for row in url_filter.judge_urls(pages).where("page_id < 3").collect()}
    for i, url in enumerate(asked):
        text = f"^^^^^{url}$"
        assert found[i] == pytest.approx(np.mean([log_chance(counts[True], text, j) - log_chance(counts[False], text, j) for j in range(5, len(text))]))
