"""Jobs over landed lines agree with plain-Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest
from tables import data_dir
from compare import assert_same_multiset, norm_rows, norm_value

import brute
from clickflow.operators import landed as ld
from clickflow.schema import CURATED_COLUMNS

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    return request.param


@pytest.fixture(scope="module")
def tables(spark, scale):
    d = data_dir(scale)
    lines_pd = pd.read_parquet(f"{d}/landed_lines.parquet")
    objects_pd = pd.read_parquet(f"{d}/landed_objects.parquet")
    return {"lines": spark.read.parquet(f"{d}/landed_lines.parquet"),
            "objects": spark.read.parquet(f"{d}/landed_objects.parquet"),
            "lines_pd": lines_pd, "objects_pd": objects_pd,
            "expected": brute.transform(lines_pd.itertuples(index=False))}


def _landed_at(objects_pd):
    return {k: pd.Timestamp(v).to_pydatetime() for k, v in zip(objects_pd.object_key, objects_pd.landed_at)}


def test_transform_events(tables):
    got = ld.transform_events(tables["lines"]).collect()
    cols = ["object_key", "line_no", *CURATED_COLUMNS]
    assert_same_multiset(norm_rows(got, cols), norm_rows(tables["expected"], cols), "transform_events")


def test_quarantine_and_kinds_split_lines(tables):
    rejects = ld.quarantine_malformed(tables["lines"]).collect()
    exp = [(r.object_key, r.line_no, r.line, brute.kind(r.line)) for r in tables["lines_pd"].itertuples()
           if brute.kind(r.line) in ("not_json", "not_object")]
    assert_same_multiset([(r.object_key, r.line_no, r.line, r.reason) for r in rejects], exp, "rejects")


def test_ingest_audit(tables):
    per = defaultdict(Counter)
    for r in tables["lines_pd"].itertuples():
        k = brute.kind(r.line)
        per[r.object_key]["lines"] += 1
        per[r.object_key]["accepted" if k == "object" else "blank" if k == "blank" else "rejected"] += 1
    exp = [(k, per[k]["lines"], per[k]["blank"], per[k]["accepted"], per[k]["rejected"])
           for k in tables["objects_pd"].object_key]
    got = [tuple(r) for r in ld.ingest_audit(tables["lines"], tables["objects"]).collect()]
    assert_same_multiset(got, exp, "ingest_audit")
    assert all(r[1] == r[2] + r[3] + r[4] for r in got)


def test_calendar_views(tables):
    exp = {(r["object_key"], r["line_no"]): r for r in tables["expected"]}
    for row in ld.calendar_ints(tables["lines"]).collect():
        e = exp[(row.object_key, row.line_no)]
        if e["event_timestamp"] is None:
            assert row.year is None and row.hour is None
        else:
            assert (row.year, row.month, row.day, row.hour) == (
                int(e["year"]), int(e["month"]), int(e["day"]), int(e["hour"]))
            assert row.day_of_week == e["day_of_week"]
    for row in ld.calendar_wall_clock(tables["lines"]).collect():
        e = exp[(row.object_key, row.line_no)]
        if e["event_timestamp"] is None:
            assert row.date is None
        else:
            assert row.date == row.year + "-" + row.month + "-" + row.day
            assert row.hour is not None and len(row.hour) == 2


def test_late_events(tables):
    landed = _landed_at(tables["objects_pd"])
    exp = []
    for r in tables["expected"]:
        if r["event_timestamp"] is None or r["object_key"] not in landed:
            continue
        ld_date = landed[r["object_key"]].astimezone(dt.timezone.utc).date()
        ev_date = dt.date.fromisoformat(r["date"])
        if ev_date < ld_date:
            exp.append((r["object_key"], r["line_no"], r["event_id"], r["date"], ld_date.isoformat(),
                        (ld_date - ev_date).days))
    got = [tuple(x) for x in ld.late_events(tables["lines"], tables["objects"]).collect()]
    assert_same_multiset(got, exp, "late_events")


def test_object_freshness(tables):
    landed = _landed_at(tables["objects_pd"])
    per = defaultdict(list)
    for r in tables["expected"]:
        if r["event_timestamp"] is not None and r["object_key"] in landed:
            per[r["object_key"]].append(r["event_timestamp"])
    exp = [(k, norm_value(landed[k]), len(v), norm_value((landed[k] - max(v)).total_seconds()),
            norm_value((landed[k] - min(v)).total_seconds())) for k, v in per.items()]
    got = norm_rows(ld.object_freshness(tables["lines"], tables["objects"]).collect())
    assert_same_multiset(got, exp, "object_freshness")


def test_duplicate_deliveries(tables):
    groups = defaultdict(list)
    for r in tables["expected"]:
        if r["event_id"]:
            groups[r["event_id"]].append(r)
    exp = []
    for k, rows in groups.items():
        if len(rows) > 1:
            same = len({tuple(norm_value(x[c]) for c in CURATED_COLUMNS) for x in rows}) == 1
            exp.append((k, len(rows), len({x["object_key"] for x in rows}), same))
    got = [tuple(r) for r in ld.duplicate_deliveries(tables["lines"]).collect()]
    assert_same_multiset(got, exp, "duplicate_deliveries")


def _json_type(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, brute.Number):
        return "number"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


def test_raw_field_inventory(tables):
    landed = _landed_at(tables["objects_pd"])
    acc = defaultdict(lambda: [0, 0, set()])
    for r in tables["lines_pd"].itertuples():
        if brute.kind(r.line) != "object" or r.object_key not in landed:
            continue
        day = landed[r.object_key].astimezone(dt.timezone.utc).date().isoformat()
        for k, v in brute.loads(r.line.strip()).items():
            a = acc[(day, k)]
            a[0] += 1
            if v is None:
                a[1] += 1
            else:
                a[2].add(_json_type(v))
    from clickflow.schema import RAW_FIELDS
    exp = [(d, k, a[0], a[1], tuple(sorted(a[2])), k in RAW_FIELDS) for (d, k), a in acc.items()]
    got = norm_rows(ld.raw_field_inventory(tables["lines"], tables["objects"]).collect())
    assert_same_multiset(got, exp, "raw_field_inventory")


def test_ingest_metrics(tables):
    landed = _landed_at(tables["objects_pd"])
    sizes = dict(zip(tables["objects_pd"].object_key, tables["objects_pd"].size_bytes))
    newest = {}
    for r in tables["expected"]:
        if r["event_timestamp"] is not None:
            newest[r["object_key"]] = max(newest.get(r["object_key"], r["event_timestamp"]), r["event_timestamp"])
    recs, rej = Counter(), Counter()
    for r in tables["lines_pd"].itertuples():
        k = brute.kind(r.line)
        if k != "blank":
            recs[r.object_key] += 1
        if k in ("not_json", "not_object"):
            rej[r.object_key] += 1
    minutes = defaultdict(list)
    for k, t in landed.items():
        minutes[t.replace(second=0, microsecond=0)].append(k)
    exp = []
    for m, keys in minutes.items():
        records = sum(recs[k] for k in keys)
        rejected = sum(rej[k] for k in keys)
        rate = rejected / records if records else None
        dated = [newest[k] for k in keys if k in newest]
        fresh = (max(landed[k] for k in keys) - max(dated)).total_seconds() if dated else None
        exp.append(norm_value((m, len(keys), records, int(sum(sizes[k] for k in keys)), rejected, rate,
                               bool(rate is not None and rate > 0.05), fresh)))
    got = norm_rows(ld.ingest_metrics(tables["lines"], tables["objects"]).collect())
    assert_same_multiset(got, exp, "ingest_metrics")


def test_path_partition_and_fallback(tables):
    objects_pd = tables["objects_pd"]
    got = {r.object_key: r for r in ld.path_partition(tables["objects"]).collect()}
    first = {}
    for r in sorted(tables["expected"], key=lambda x: x["line_no"]):
        if r["event_timestamp"] is not None:
            first.setdefault(r["object_key"], (r["year"], r["month"], r["day"]))
    fb = {r.object_key: r for r in ld.partition_fallback(tables["lines"], tables["objects"]).collect()}
    for key in objects_pd.object_key:
        folders = key.split("/")[:-1]
        parts = {}
        for name in ("year", "month", "day"):
            hit = [s[len(name) + 1:] for s in folders if s.startswith(name + "=")]
            parts[name] = hit[0] if hit else None
        r = got[key]
        assert (r.year, r.month, r.day) == (parts["year"], parts["month"], parts["day"])
        assert r.has_path_date == all(parts.values())
        f = fb[key]
        if r.has_path_date:
            assert (f.year, f.month, f.day, f.source) == (r.year, r.month, r.day, "path")
        elif key in first:
            assert (f.year, f.month, f.day, f.source) == (*first[key], "first_record")
        else:
            assert (f.year, f.month, f.day, f.source) == (None, None, None, None)


def test_validation(tables):
    rows = ld.validate_events(tables["lines"]).collect()
    summary = {r.rule: (r.failing, r.checked) for r in ld.validation_summary(tables["lines"]).collect()}
    assert list(summary) and set(summary) == {"event_id", "timestamp", "product_price", "quantity",
                                              "event_type", "device_type"}
    for rule, (failing, checked) in summary.items():
        assert checked == len(rows)
        assert failing == sum(rule in r.violations for r in rows)
    uuid = re.compile(r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$")
    for r in rows:
        assert r.valid == (len(r.violations) == 0)
        assert ("event_id" in r.violations) == (r.event_id is None or not uuid.match(r.event_id))
