"""Deduplication, PII scan, reconciliation and merge rules over the curated table."""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
import pytest
from tables import data_dir
from compare import assert_same_multiset, norm_rows

import brute
from clickflow.operators import curated as cur
from clickflow.operators import landed as ld
from clickflow.schema import CURATED_COLUMNS
from clickflow.sources.tables import curated_history

EMAIL = re.compile(r"(?<![a-z0-9._%+-])[a-z0-9._%+-]+@(?:[a-z0-9-]+\.)+[a-z]{2,}", re.I)
IPV4 = re.compile(r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(?![0-9.])")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request):
    return request.param


def test_dedupe_laws(spark, scale):
    hist = curated_history(spark, data_dir(scale))
    out = cur.dedupe_events(hist)
    rows = norm_rows(out.collect(), CURATED_COLUMNS)
    src = norm_rows(hist.collect(), CURATED_COLUMNS)
    assert not (Counter(rows) - Counter(src))
    ids = [r[0] for r in rows if r[0]]
    assert len(ids) == len(set(ids))
    assert Counter(rows) == Counter(norm_rows(cur.dedupe_events(out).collect(), CURATED_COLUMNS))
    no_id = [r for r in src if not r[0]]
    assert Counter(no_id) == Counter(r for r in rows if not r[0])


def test_dedupe_keeps_earliest(spark):
    import datetime as dt
    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    base = {c: None for c in CURATED_COLUMNS}
    rows = [dict(base, event_id="e1", event_timestamp=None, user_id="z"),
            dict(base, event_id="e1", event_timestamp=t + dt.timedelta(hours=1), user_id="a"),
            dict(base, event_id="e1", event_timestamp=t, user_id="b"),
            dict(base, event_id="e1", event_timestamp=t, user_id=None),
            dict(base, event_id="", user_id="x"), dict(base, event_id="", user_id="x"),
            dict(base, event_id=None, user_id="y")]
    from clickflow.schema import CURATED_SCHEMA
    df = spark.createDataFrame([tuple(r[c] for c in CURATED_COLUMNS) for r in rows], CURATED_SCHEMA)
    got = sorted((r.event_id or "-", r.user_id or "-") for r in cur.dedupe_events(df).collect())
    assert got == [("-", "x"), ("-", "x"), ("-", "y"), ("e1", "-")]


def test_pii_scan(spark, scale):
    pdf = pd.read_parquet(f"{data_dir(scale)}/curated_history.parquet")
    string_cols = [c for c in CURATED_COLUMNS if pdf[c].dtype == object and c != "event_timestamp"]
    exp = []
    for r in pdf.itertuples(index=False):
        d = r._asdict()
        for c in string_cols:
            v = d[c]
            if isinstance(v, str):
                if EMAIL.search(v):
                    exp.append((d["event_id"], c, "email"))
                if IPV4.search(v):
                    exp.append((d["event_id"], c, "ipv4"))
    got = [tuple(r) for r in cur.pii_scan(curated_history(spark, data_dir(scale))).collect()]
    assert_same_multiset(got, exp, "pii_scan")


def test_pii_patterns_on_made_up_values(spark):
    # Addresses below are made up for the test.
    values = ["mail a.b+c@shop-1.example.org now", "x@y.z", "10.0.0.1", "1.2.3.256", "1.2.3.4.5",
              "v=192.168.001.010&", "999.1.1.1", "no pii here", "https://h.example/?u=Ann@Mail.COM"]
    from clickflow.functions.pii import EMAIL_PATTERN, IPV4_PATTERN
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select("v", df.v.rlike(EMAIL_PATTERN).alias("e"), df.v.rlike(IPV4_PATTERN).alias("i")).collect()
    for r in got:
        assert r.e == bool(EMAIL.search(r.v)), r.v
        assert r.i == bool(IPV4.search(r.v)), r.v


def test_load_reconciliation(spark, scale):
    d = data_dir(scale)
    lines = pd.read_parquet(f"{d}/landed_lines.parquet")
    raw = brute.transform(lines.itertuples(index=False))
    hist = pd.read_parquet(f"{d}/curated_history.parquet")
    known = {x for x in hist.event_id if isinstance(x, str) and x}
    exp = []
    for date in {r["date"] for r in raw if r["date"] is not None}:
        rr = [r for r in raw if r["date"] == date]
        ids = {r["event_id"] for r in rr if r["event_id"]}
        ch = hist[hist.date == date]
        cids = {x for x in ch.event_id if isinstance(x, str) and x}
        exp.append((date, len(rr), len(ids), len(ch), len(cids), len(ids - known)))
    got = [tuple(r) for r in cur.load_reconciliation(
        ld.transform_events(spark.read.parquet(f"{d}/landed_lines.parquet")),
        curated_history(spark, d)).collect()]
    assert_same_multiset(got, exp, "load_reconciliation")


def test_rows_to_insert_is_idempotent(spark, scale):
    d = data_dir(scale)
    hist = curated_history(spark, d)
    new = cur.dedupe_events(ld.transform_events(spark.read.parquet(f"{d}/landed_lines.parquet"))
                            .select(*CURATED_COLUMNS))
    inserted = cur.rows_to_insert(new, hist)
    merged = hist.unionByName(inserted)
    assert cur.rows_to_insert(new, merged).count() == 0
    known = {r.event_id for r in hist.select("event_id").distinct().collect()}
    for r in inserted.collect():
        assert (not r.event_id) or r.event_id not in known
