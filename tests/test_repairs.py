"""Rescue of joined events, repair of placeholders, and reports on searches and baskets."""

from __future__ import annotations

import json
import random
from collections import defaultdict

import brute
import pytest
from compare import norm_rows
from tables import data_dir
from test_loads import event, ids

from clickflow.operators import baskets, landed
from clickflow.operators.transform import fill_defaults, unify_defaults
from clickflow.plans import loads
from clickflow.schema import CURATED_COLUMNS, CURATED_SCHEMA
from clickflow.sources.tables import landed_lines


def joined(line: str) -> list[str]:
    """The objects of a line, one decoded after the other."""
    text, found, decoder = line.strip(), [], json.JSONDecoder()
    try:
        while text:
            value, end = decoder.raw_decode(text)
            if not isinstance(value, dict):
                return []
            found.append(text[:end])
            text = text[end:].strip()
    except ValueError:
        return []
    return found if len(found) > 1 else []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rescued_rows_are_those_of_the_objects_on_lines_of_their_own(spark, scale):
    lines = landed_lines(spark, data_dir(scale))
    parts = [(row.object_key, row.line_no, n, text) for row in lines.collect() for n, text in enumerate(joined(row.line), 1)]
    own = spark.createDataFrame([(f"{key}#{n}", no, text) for key, no, n, text in parts], "object_key string, line_no int, line string")
    expected = sorted(norm_rows(landed.transform_events(own).collect()), key=repr)
    rescued = landed.rescue_joined_events(lines).selectExpr("concat(object_key, '#', part_no) as object_key", "line_no", *CURATED_COLUMNS)
    assert sorted(norm_rows(rescued.collect()), key=repr) == expected
    assert parts


def test_placeholder_rules(spark):
    base = dict.fromkeys(CURATED_COLUMNS) | {"revenue": 7.0}
    rows = [base | {"city": " ", "event_type": "purchase", "product_price": -1.0, "quantity": 2}, base | {"city": "", "event_type": "purchase", "product_price": 0.0, "quantity": 2},
            base | {"event_type": "Purchase", "quantity": 0}]
    found = unify_defaults(spark.createDataFrame([tuple(r.values()) for r in rows], CURATED_SCHEMA)).collect()
    assert [(r.city, r.product_price, r.quantity, r.revenue) for r in found] == [(" ", -1.0, 2, 7.0), (None, None, 2, None), (None, None, None, 7.0)]


def test_large_baskets_are_paired_in_parts(spark):
    rng = random.Random(3)
    rows = [("big", f"prod_{i}") for i in range(60)] + [(f"s{rng.randrange(30)}", f"prod_{rng.randrange(20)}") for _ in range(200)]
    events = spark.createDataFrame([("purchase", *row) for row in rows], "event_type string, session_id string, product_id string")
    sets = defaultdict(set)
    for session, product in rows:
        sets[session].add(product)
    holds = lambda *products: sum(basket.issuperset(products) for basket in sets.values())
    found = baskets.bought_together(events, block=7).collect()
    assert len(found) == 60 * 59 // 2
    for row in found:
        a, b = row.product_a, row.product_b
        assert a < b and (row.baskets, row.baskets_a, row.baskets_b) == (holds(a, b), holds(a), holds(b))
        assert row.lift == pytest.approx(row.baskets * len(sets) / (row.baskets_a * row.baskets_b))


def terms(lines: list[str]) -> set[tuple]:
    """Search terms counted event by event."""
    events = [brute.loads(line.strip()) for line in lines if brute.kind(line) == "object"]
    text = lambda e, key: brute.as_text(e.get(key)) or None
    found = set()
    for term in {e.get("search_query") for e in events if e.get("event_type") == "search" and type(e.get("search_query")) is str} - {""}:
        own = [e for e in events if e.get("event_type") == "search" and type(e.get("search_query")) is str and e["search_query"] == term]
        zero = {text(e, "event_id") for e in own if type(e.get("search_results_count")) is brute.Number and float(e["search_results_count"]) == 0}
        sessions, buying = {text(e, "session_id") for e in own} - {None}, 0
        for session in sessions:
            first = min((t for e in own if text(e, "session_id") == session and (t := brute.parse_ts(e.get("timestamp")))), default=None)
            buying += any(first and t > first for e in events if e.get("event_type") == "purchase" and text(e, "session_id") == session and (t := brute.parse_ts(e.get("timestamp"))))
        found.add((term, len({text(e, "event_id") for e in own} - {None}), len(zero - {None}), len(sessions), buying))
    return found


def test_search_terms(spark):
    line = lambda kind, session, hour, **more: json.dumps({"event_id": f"{kind}{session}{hour}", "event_type": kind, "session_id": session, "timestamp": f"2026-05-01T{hour:02d}:00:00Z"} | more)
    lines = [line("search", "s", 9, search_query="tea", search_results_count=0), line("search", "s", 5, search_query="tea", search_results_count="0"),
             line("purchase", "s", 7), line("search", "t", 8, search_query="Tea"), line("purchase", "t", 8), line("search", "u", 1, search_query=5),
             line("search", "", 1, search_query="é ", search_results_count=0.0), line("search", "v", 1, search_query=""), "broken"]
    frame = spark.createDataFrame([("k", i, text) for i, text in enumerate(lines * 2)], "object_key string, line_no int, line string")
    found = set(map(tuple, baskets.search_terms(frame).collect()))
    assert found == {("tea", 2, 1, 1, 1), ("Tea", 1, 0, 1, 0), ("é ", 1, 1, 0, 0)} == terms(lines)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_search_terms_of_the_tables(spark, scale):
    lines = landed_lines(spark, data_dir(scale))
    assert set(map(tuple, baskets.search_terms(lines).collect())) == terms([row.line for row in lines.collect()])
