"""Fill-in-the-middle texts, periodic runs and text quality against plain versions of their rules."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pytest
from made_texts import words

from clickflow.llm import fill_in_middle, periodic_runs, quality


def plain_transformation(doc_id: int | None, text: str | None) -> tuple[str, str]:
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    one, two, plain, order = fill_in_middle.draws(1, doc_id)
    a, b = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or plain % 100 >= 90:
        return "plain", text
    if order % 100 < 20:
        return "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def many_docs(spark, odd_docs):
    """The odd rows, and short ones of every form."""
    rows = [(100 + i, " ".join(words(i, i % 40)) + ("<M>" if i % 17 == 0 else ".")) for i in range(150)]
    return odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))


@pytest.mark.parametrize("piece_units", [1, 7, 4096])
def test_texts_are_put_together_in_the_drawn_order(many_docs, piece_units):
    docs = many_docs.where("length(text) < 1000 or text is null") if piece_units == 1 else many_docs
    found = fill_in_middle.transformed_texts(docs, piece_units=piece_units).collect()
    expected = [(row.doc_id, *plain_transformation(row.doc_id, row.text)) for row in docs.collect()]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert {row.form for row in found} == {"plain", "psm", "spm"}


def test_sources_come_back_from_outputs(many_docs, odd_docs, no_docs):
    pieces = fill_in_middle.restored_pieces(fill_in_middle.transformed_pieces(many_docs, piece_units=5)).collect()
    restored, checksums = {}, []
    for piece in pieces:  # collected in partition order
        restored[piece.key, piece.row] = restored.get((piece.key, piece.row), "") + piece.text
        checksums += [piece.output_sha256] if piece.place == -1 else []
    assert sorted(restored.values()) == sorted(row.text or "" for row in many_docs.collect())
    assert sorted(checksums) == sorted(hashlib.sha256(plain_transformation(*row)[1].encode()).hexdigest() for row in many_docs.collect())
    assert fill_in_middle.transformed_texts(odd_docs).count() == odd_docs.count()
    assert fill_in_middle.restored_pieces(fill_in_middle.transformed_pieces(no_docs)).isEmpty()


def all_runs(text: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(text) // 4 + 1):
        start = 0
        while start + period < len(text):
            end = start
            while end + period < len(text) and text[end] == text[end + period]:
                end += 1
            own, length = text[start : end + period], end + period - start
            smaller = any(own[p:] == own[:-p] for p in range(1, period))
            if end > start and length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_those_of_a_full_search():
    rng = random.Random(5)
    texts = []
    for _ in range(400):
        text = rng.choices("ab🙂"[: rng.randint(1, 3)], k=rng.randrange(90))
        if text and rng.random() < 0.6:
            first = rng.randrange(len(text))
            period = 1 + (len(text) - first) // rng.randrange(3, 9)
            text = [text[i if i < first else first + (i - first) % period] for i in range(len(text))]
        texts.append(text)
    found = list(periodic_runs.text_runs([" ".join(text).encode() for text in texts]))
    assert [runs for _, runs, _ in found] == [all_runs(text) for text in texts]
    assert sum(len(runs) for _, runs, _ in found) > 200


def test_convolution_counts_squared_differences():
    rng = np.random.default_rng(1)
    blocks, windows = rng.integers(0, 9, (5, 8)).astype(np.uint64), rng.integers(0, 9, (5, 16)).astype(np.uint64)
    expected = [[sum((int(a) - int(b)) ** 2 for a, b in zip(block, window[k:])) for k in range(8)] for block, window in zip(blocks, windows)]
    assert periodic_runs.mismatches(blocks, windows).tolist() == expected


def test_repetitions_are_dropped(spark, odd_docs, no_docs):
    texts = [(1, "x a b a b a b a b y"), (2, "a " * 5000), (3, "a\u00a0a a\ta a\na a"), (None, None)]
    rows = {row.doc_id: row for row in periodic_runs.with_runs(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert rows[1].collapsed == "x a b y" and rows[1].runs[0].asDict() == {"start": 1, "length": 8, "period": 2}
    assert rows[2].collapsed == "a" and rows[2].words == 5000
    assert rows[3].words == 6 and not rows[3].runs  # a no-break space is part of a word
    assert (rows[None].words, rows[None].runs, rows[None].collapsed) == (0, [], "")
    assert periodic_runs.run_report(odd_docs).count() == odd_docs.count()
    assert periodic_runs.run_report(no_docs).isEmpty()


def test_strongest_run_wins(spark):
    text = "a b a b a b a b c c c c c c d d d d d d"
    row = periodic_runs.run_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 8, 6, 1, 6000)
    assert row.runs_sha256 == hashlib.sha256(b"0,8,2\n8,6,1\n14,6,1\n").hexdigest()
    assert row.collapsed_sha256 == hashlib.sha256(b"a b c d").hexdigest()


def test_pairs_are_summed_in_linear_time():
    model = quality.FactorisationMachine(40, rank=3)
    rng = np.random.default_rng(2)
    model.weights[:], model.vectors[:], model.bias = rng.normal(size=40), rng.normal(size=(40, 3)), 0.3
    found, values = np.array([1, 5, 8, 30]), np.array([0.5, 1.0, 0.2, 2.0], np.float32)
    pairs = sum(float(model.vectors[found[i]] @ model.vectors[found[j]] * values[i] * values[j]) for i, j in combinations(range(4), 2))
    assert model.logit(found, values) == pytest.approx(0.3 + float(model.weights[found] @ values) + pairs, rel=1e-4)


def test_quality_of_texts_kept_out_of_training(spark, odd_docs, no_docs):
    good = lambda i: (i, " ".join(words(i % 50, 60)), 300, 1)
    shouted = lambda i: (i, "!! ".join(words(i % 50, 60)).upper(), 300, 0)
    docs = spark.createDataFrame([good(i) if i % 3 else shouted(i) for i in range(600)], "doc_id long, text string, n_chars long, quality int")
    model = quality.train(docs, docs.where("doc_id < 400").select("doc_id", "quality"))
    scored = quality.with_quality(docs.where("doc_id >= 400"), model).collect()
    assert sum((row.score >= 0.5) == row.quality for row in scored) >= 0.95 * len(scored)
    odd = quality.with_quality(odd_docs.withColumn("score", odd_docs.p), model)
    assert odd.columns == [*odd_docs.columns, "score"] and odd.where("score between 0 and 1").count() == odd_docs.count()
    assert quality.with_quality(no_docs, model).isEmpty()


def test_quality_without_labels_is_one_half(odd_docs):
    labels = odd_docs.selectExpr("doc_id", "cast(null as int) quality")
    scores = quality.with_quality(odd_docs, quality.train(odd_docs, labels)).select("score").distinct().collect()
    assert [row.score for row in scores] == [0.5]
