"""Hand-built raw lines covering the documented edge cases of curation.

All ids, users and addresses below are made up for the test.
"""

from __future__ import annotations

import json

import pytest
from compare import assert_same_multiset, norm_rows

import brute
from clickflow.operators import landed as ld
from clickflow.schema import CURATED_COLUMNS

BASE = {"event_id": "0b7f9d52-6c1e-4a38-9f04-d1e2c3b4a596", "event_type": "purchase",
        "timestamp": "2026-03-17T08:41:09Z", "user_id": "user_77", "session_id": "basket-5",
        "page_url": "https://tea.example/till", "product_id": "prod_9",
        "product_name": "Clay Teapot", "product_category": "Kitchen", "product_price": 41.5,
        "quantity": 3, "device_type": "tablet", "browser": "Firefox", "country": "Portugal",
        "city": "Porto", "ip_address": "198.51.100.7", "email": "tea@example.net"}


def obj(**changes):
    d = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            d.pop(k, None)
        else:
            d[k] = v
    return json.dumps(d)


LINES = [
    obj(),
    "no event on this line",
    json.dumps({"event_id": "only-an-id"}),
    obj(event_type="test", event_id="try-it"),
    "",
    "   \r",
    "42", "null", "[{}]", "{'event_id': 'x'}", '"text"', "true",
    obj(product_price="29.99", quantity="2"),
    obj(quantity=2.9),
    obj(product_price="abc"),
    obj(quantity=...),
    obj(quantity=None),
    obj(event_type="Purchase"),
    obj(event_type=" purchase"),
    obj(timestamp="2026-01-01T23:30:00-05:00"),
    obj(timestamp="2026-02-30T00:00:00Z"),
    obj(timestamp=""),
    obj(timestamp=...),
    obj(timestamp="2026-01-01T12:05:00.123456+05:30"),
    obj(timestamp="2026-01-01T12:05:00.1234567Z"),
    obj(timestamp="2026-01-01 12:05:00Z"),
    obj() + obj(),
    obj() + " trailing",
    obj()[:-5],
    obj(extra={"nested": [1, 2]}, referrer="https://ref.example"),
    obj(event_id=None),
    obj(event_id=""),
    obj(product_name="Café 名古屋 "),
    '{"event_id": "\\u0041BC", "event_type": "login"}',
    obj(product_price=-5.0, quantity=0),
    obj(product_price=1e400 if False else 12345678901234567890, quantity=12345678901234567890),
    "\t" + obj() + "\r",
    '{"event_id": "a", "event_id": "b"}',
    '{"event_id": "tab\there"}',
    '{"event_id": 1, "event_type": NaN}',
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("made-up/object.json", i + 1, s) for i, s in enumerate(LINES)]
    return spark.createDataFrame(rows, "object_key string, line_no int, line string"), rows


def test_transform_matches_rules(lines):
    df, rows = lines
    cols = ["object_key", "line_no", *CURATED_COLUMNS]
    assert_same_multiset(norm_rows(ld.transform_events(df).collect(), cols),
                         norm_rows(brute.transform(rows), cols), "edge cases")


def test_expected_values(lines):
    df, _ = lines
    got = {r.line_no: r for r in ld.transform_events(df).collect()}
    assert got[1].revenue == pytest.approx(124.5)
    assert 2 not in got and 5 not in got and 6 not in got and 7 not in got  # reject, blank, 42
    assert got[3].event_timestamp is None and got[3].year is None and got[3].revenue == 0.0
    assert got[13].product_price == 29.99 and got[13].quantity == 2
    assert got[14].quantity == 2
    assert got[15].product_price is None and got[15].revenue is None
    assert got[16].revenue is None and got[17].revenue is None
    assert got[18].revenue == 0.0 and got[19].revenue == 0.0
    assert (got[20].day, got[20].hour) == ("02", "04")
    assert got[21].event_timestamp is None and got[22].event_timestamp is None
    assert got[24].hour == "06"
    assert got[25].event_timestamp is None and got[26].event_timestamp is None
    assert 27 not in got and 28 not in got and 29 not in got
    assert got[33].product_name == "Café 名古屋 "
    assert got[34].event_id == "ABC"
    assert got[36].quantity is None
    assert got[37].event_id == BASE["event_id"]
    assert got[38].event_id == "b"
    assert 39 not in got and 40 not in got


def test_no_personal_fields(lines):
    df, _ = lines
    out = ld.transform_events(df)
    assert "ip_address" not in out.columns and "email" not in out.columns
    for r in out.collect():
        assert "tea@example.net" not in [v for v in r.asDict().values() if isinstance(v, str)]


def test_reject_reasons(lines):
    df, rows = lines
    got = {r.line_no: r.reason for r in ld.quarantine_malformed(df).collect()}
    exp = {no: brute.kind(s) for _, no, s in rows if brute.kind(s) in ("not_json", "not_object")}
    assert got == exp
    assert got[7] == "not_object" and got[8] == "not_object" and got[9] == "not_object"
    assert got[10] == "not_json" and got[27] == "not_json"


def test_wall_clock_and_compat(lines):
    df, _ = lines
    wall = {r.line_no: r for r in ld.calendar_wall_clock(df).collect()}
    assert (wall[20].day, wall[20].hour) == ("01", "23")
    compat = {r.line_no: r for r in ld.transform_events(df, compat=True).collect()}
    assert compat[3].event_type == "" and compat[3].product_price == 0.0 and compat[3].quantity == 0
    assert compat[16].revenue == 0.0
    assert (compat[20].day, compat[20].hour) == ("01", "23")


def test_validation_rules(lines):
    df, _ = lines
    v = {r.line_no: r.violations for r in ld.validate_events(df).collect()}
    assert v[1] == []
    assert v[3] == ["event_id", "timestamp", "event_type", "device_type"]
    assert v[4] == ["event_id", "event_type"]
    assert v[13] == []
    assert v[14] == ["quantity"]
    assert v[15] == ["product_price"]
    assert v[18] == ["event_type"]
    assert v[35] == ["product_price", "quantity"]


def _lines(spark, *texts):
    """Lines made up for the test."""
    return spark.createDataFrame([("k", i, text) for i, text in enumerate(texts, 1)], "object_key string, line_no int, line string")


def test_numbers_stay_as_written(spark):
    lines = _lines(spark, '{"product_price":29.90,"quantity":1e2}', '{"product_price": -0.0 ,"quantity":-2147483648.5}',
                   '{"event_id":1234567890123456789012,"quantity":"3.0"}', '{"event_id":"\\"5, 1.50, x","page_url":{"k":1.50,"j":[1.20,"2.50"]}}',
                   '{"product_price":12345678.9,"quantity":0.0001}', '{"quantity":7,"product_price":5.25}')
    got = [tuple(row)[2:] for row in ld.cast_numerics(lines).orderBy("line_no").collect()]
    assert got == [("29.90", 29.9, "1e2", 100), ("-0.0", 0.0, "-2147483648.5", -2147483648), (None, None, "3.0", 3), (None,) * 4,
                   ("12345678.9", 12345678.9, "0.0001", 0), ("5.25", 5.25, "7", 7)]
    texts = ld.project_events(lines).where("line_no in (3, 4)").orderBy("line_no").collect()
    assert [row.event_id for row in texts] == ["1234567890123456789012", '"5, 1.50, x']
    assert texts[1].page_url == '{"k":1.50,"j":[1.20,"2.50"]}'


def test_broken_numbers_still_reject_a_line(spark):
    lines = _lines(spark, '{"a":007}', '{"a":1.}', '{1:2}', '{1 :2}', '{"a":1,2}', '{"a":-}', '{"a":1 "b":2}', '{"a":1.5e2}')
    assert [row.line_no for row in ld.project_events(lines).collect()] == [8]


def test_inventory_counts_lines_with_keys_repeated_at_any_depth(spark):
    lines = _lines(spark, '{"a":{"k":1,"k":2},"b":[1],"c":"x"}', '{"a":null,"b":true,"c":"{}","c":1.0}')
    objects = spark.sql("select 'k' object_key, 1L size_bytes, timestamp'2026-01-02 12:00:00' landed_at")
    got = {row.field: (row.lines, row.nulls, row.types) for row in ld.raw_field_inventory(lines, objects).collect()}
    assert got == {"a": (2, 1, ["object"]), "b": (2, 0, ["array", "boolean"]), "c": (2, 0, ["number", "string"])}
