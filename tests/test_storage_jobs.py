"""File, catalog and streaming jobs on raw-zone files built by the test from sf0.001."""

from __future__ import annotations

import gzip
import os
import uuid
from collections import Counter

import pandas as pd
import pytest
from compare import norm_rows
from tables import data_dir, destination

import brute
from clickflow.operators.reports import daily_revenue, events_by_type
from clickflow.plans import maintenance, notices
from clickflow.plans.loads import follow_objects
from clickflow.schema import CURATED_COLUMNS
from clickflow.sources import curated_table, raw_zone
from clickflow.sources.landed import list_objects, scan_lines
from clickflow.sources.tables import curated_history
from clickflow.streaming import aggregates, landing


def write_objects(root, lines_pd, objects_pd, keys=None, gz=True):
    for r in objects_pd.itertuples():
        if keys is not None and r.object_key not in keys:
            continue
        part = lines_pd[lines_pd.object_key == r.object_key].sort_values("line_no")
        data = "".join(f"{x}\n" for x in part.line).encode("utf-8")
        path = os.path.join(root, r.object_key)
        if r.object_key.endswith(".gz"):
            if gz:
                data = gzip.compress(data)
            else:
                path = path[:-3] + ".ndjson"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)
        ns = pd.Timestamp(r.landed_at).value
        os.utime(path, ns=(ns, ns))


@pytest.fixture(scope="module")
def src():
    d = data_dir("sf0.001")
    lines = pd.read_parquet(f"{d}/landed_lines.parquet")
    objects = pd.read_parquet(f"{d}/landed_objects.parquet").sort_values("landed_at")
    expected = brute.transform(lines.itertuples(index=False))
    return {"dir": d, "lines": lines, "objects": objects, "expected": expected,
            "rows": Counter(norm_rows(expected, CURATED_COLUMNS))}


def test_arrival_notices(spark, tmp_path, src):
    raw = str(tmp_path / "raw")
    write_objects(raw, src["lines"], src["objects"])
    notes = spark.read.parquet(f"{src['dir']}/arrival_notices.parquet")
    listing = spark.read.parquet(f"{src['dir']}/landed_objects.parquet")
    to = destination(tmp_path)
    out = {r.object_key: r for r in notices.handle_arrival_notices(spark, notes, listing, raw, to).collect()}
    listed = set(src["objects"].object_key)
    for key, r in out.items():
        assert r.listed == (key in listed)
        if r.listed:
            exp = sum(brute.kind(x) == "object" for x in src["lines"][src["lines"].object_key == key].line)
            assert r.accepted == exp
        else:
            assert r.accepted == 0
    table = curated_table.read(spark, to.path).collect()
    exp_rows = Counter(norm_rows([r for r in src["expected"] if r["object_key"] in out], CURATED_COLUMNS))
    assert Counter(norm_rows(table, CURATED_COLUMNS)) == exp_rows


def test_stream_restart_writes_each_row_once(spark, tmp_path, src):
    raw = str(tmp_path / "raw")
    os.makedirs(raw)
    keys = list(src["objects"].object_key)
    half = len(keys) // 2
    to = destination(tmp_path)

    def run():
        query = follow_objects(spark, raw, to, str(tmp_path / "checkpoint"), interval="1 second")
        query.processAllAvailable()
        query.stop()

    write_objects(raw, src["lines"], src["objects"], keys=set(keys[:half]))
    run()
    write_objects(raw, src["lines"], src["objects"], keys=set(keys[half:]))
    run()
    run()
    got = Counter(norm_rows(curated_table.read(spark, to.path).collect(), CURATED_COLUMNS))
    assert got == src["rows"]


def test_landing_stream_keeps_every_line(spark, tmp_path, src):
    from pyspark.sql import functions as F
    from clickflow.functions.json_lines import is_blank
    lines = spark.read.parquet(f"{src['dir']}/landed_lines.parquet").where(~is_blank(F.col("line")))
    objs = spark.read.parquet(f"{src['dir']}/landed_objects.parquet").select("object_key", F.col("landed_at").alias("arrival"))
    arrivals = lines.join(objs, "object_key").select("line", "arrival")
    staging = str(tmp_path / "incoming")
    arrivals.write.parquet(staging)
    q = landing.start_landing(spark.readStream.schema(arrivals.schema).parquet(staging), str(tmp_path / "raw"),
                              str(tmp_path / "cp"), interval="1 second")
    q.processAllAvailable()
    q.stop()
    back = landing.read_landed(spark, str(tmp_path / "raw"))
    assert Counter(r.line for r in back.collect()) == Counter(r.line for r in arrivals.collect())
    for f in (tmp_path / "raw").rglob("*.gz"):
        assert len(gzip.decompress(f.read_bytes())) <= landing.FLUSH_BYTES


def test_merge_replace_refresh(spark, tmp_path, src):
    table = str(tmp_path / "table")
    curated_history(spark, src["dir"]).write.partitionBy("year", "month", "day").parquet(table)
    new_rows = maintenance.new_rows_from_lines(spark.read.parquet(f"{src['dir']}/landed_lines.parquet"))
    report = str(tmp_path / "report")
    maintenance.write_daily_report(daily_revenue(curated_table.read(spark, table)), report)
    changes = maintenance.merge_into_curated(spark, new_rows, table, str(tmp_path / "changes1"))
    maintenance.refresh_daily_report(spark, report, table, changes)
    after = curated_table.read(spark, table).count()
    again = maintenance.merge_into_curated(spark, new_rows, table, str(tmp_path / "changes2"))
    assert again.count() == 0 and curated_table.read(spark, table).count() == after
    exp = Counter(norm_rows(daily_revenue(curated_table.read(spark, table)).collect()))
    assert Counter(norm_rows(maintenance.read_daily_report(spark, report).collect())) == exp


def test_catalog_replace_and_compact(spark, tmp_path, src):
    name = f"t_{uuid.uuid4().hex[:8]}"
    maintenance.register_table(spark, name, str(tmp_path / "v1"))
    hist = curated_history(spark, src["dir"])
    hist.repartition(5).write.mode("append").partitionBy("year", "month", "day").parquet(str(tmp_path / "v1"))
    parts = maintenance.list_partitions(spark, name).collect()
    exp = Counter((r.year, r.month, r.day) for r in hist.select("year", "month", "day").collect())
    assert {(r.year, r.month, r.day): r.rows for r in parts} == dict(exp)
    assert any(r.year is None for r in parts) and all(r.month is None or len(r.month) == 2 for r in parts)
    before = Counter(norm_rows(spark.table(name).select(*CURATED_COLUMNS).collect()))
    curated_table.compact(spark, name, str(tmp_path / "v2"))
    assert Counter(norm_rows(spark.table(name).select(*CURATED_COLUMNS).collect())) == before
    maintenance.replace_day(spark, name, spark.read.parquet(f"{src['dir']}/landed_lines.parquet"), "2026", "01", "30")
    maintenance.replace_day(spark, name, spark.read.parquet(f"{src['dir']}/landed_lines.parquet"), "2026", "01", "30")
    after = spark.table(name).select(*CURATED_COLUMNS)
    day = [r for r in src["expected"] if (r["year"], r["month"], r["day"]) == ("2026", "01", "30")]
    ids = {r["event_id"] for r in day if r["event_id"]}
    got_day = after.where("year = '2026' and month = '01' and day = '30'").collect()
    assert {r.event_id for r in got_day if r.event_id} == ids
    other = Counter({x: n for x, n in before.items() if x[-3:] != ("2026", "01", "30")})
    got_other = Counter(x for x in norm_rows(after.collect()) if x[-3:] != ("2026", "01", "30"))
    assert got_other == other


def test_csv_and_ndjson_round_trips(spark, tmp_path, src):
    hist = curated_history(spark, src["dir"])
    back = maintenance.export_events_by_type(spark, hist, str(tmp_path / "csv"))
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in events_by_type(hist).collect())
    raw_zone.write_ndjson(hist, str(tmp_path / "nd"))
    again = raw_zone.read_ndjson(spark, str(tmp_path / "nd"))
    assert Counter(norm_rows(again.collect(), CURATED_COLUMNS)) == Counter(norm_rows(hist.collect(), CURATED_COLUMNS))


def test_csv_keeps_null_and_empty_apart(spark, tmp_path):
    rows = [("page_view",), ("",), ("",), (None,), ('quoted "x", y',)]
    df = spark.createDataFrame(rows, "event_type string")
    back = maintenance.export_events_by_type(spark, df, str(tmp_path / "csv")).collect()
    assert sorted((r.event_type is None, r.event_type or "", r.event_count) for r in back) == sorted(
        [(False, "page_view", 1), (False, "", 2), (True, "", 1), (False, 'quoted "x", y', 1)])


def test_every_line_is_scanned_with_its_place(spark, tmp_path, src):
    raw = str(tmp_path / "raw")
    write_objects(raw, src["lines"], src["objects"], gz=False)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        files = list_objects(spark, raw).selectExpr("object_key", "file", "unix_micros(modified) as modified").checkpoint()
        parts = scan_lines(spark, raw, files).join(files, "file").orderBy("object_key", "start", "row").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    renamed = {k: (k[:-3] + ".ndjson" if k.endswith(".gz") else k) for k in src["objects"].object_key}
    exp = [(renamed[r.object_key], r.line) for r in src["lines"].sort_values(["object_key", "line_no"]).itertuples()]
    assert [(r.object_key, r.line) for r in parts] == sorted(exp, key=lambda r: r[0])
    assert {r.object_key for r in files.collect()} == set(renamed.values())


def test_metrics_stream_from_file_metadata(spark, tmp_path, src):
    from clickflow.operators.landed import ingest_metrics
    raw = str(tmp_path / "raw")
    write_objects(raw, src["lines"], src["objects"])
    q = aggregates.start_ingest_metrics(spark, raw, None, str(tmp_path / "m"), str(tmp_path / "cp"),
                                        available_now=True)
    q.awaitTermination()
    got = {(r.window_start, r.objects, r.records, r.rejected) for r in spark.read.parquet(str(tmp_path / "m")).collect()}
    listing = spark.read.parquet(f"{src['dir']}/landed_objects.parquet")
    exp = {(r.window_start, r.objects, r.records, r.rejected) for r in ingest_metrics(
        spark.read.parquet(f"{src['dir']}/landed_lines.parquet"), listing).collect()}
    assert got == exp


def test_landing_roots_of_every_form():
    from pyarrow.fs import LocalFileSystem
    for root in ("/zone/raw", "file:/zone/raw", "file:///zone/raw"):
        found, path = landing.file_system(root)
        assert isinstance(found, LocalFileSystem) and path == "/zone/raw"
def test_compaction_shuffles_only_dates_of_several_files(spark, tmp_path, monkeypatch):
    from clickflow.schema import CURATED_SCHEMA
    values = lambda n: {"event_id": uuid.uuid4().hex, "year": "2026", "month": "01", "day": "30" if n % 2 else None}
    name = f"t_{uuid.uuid4().hex[:8]}"
    hist = spark.createDataFrame([tuple(values(n).get(c) for c in CURATED_COLUMNS) for n in range(600)], CURATED_SCHEMA)
    maintenance.register_table(spark, name, str(tmp_path / "v1"))
    hist.repartition(5).write.partitionBy("year", "month", "day").parquet(str(tmp_path / "v1"))
    curated_table.recover_partitions(spark, name)
    before = Counter(norm_rows(spark.table(name).select(*CURATED_COLUMNS).collect()))
    dates = 2
    with monkeypatch.context() as patched:
        patched.delattr(type(hist), "repartition")
        curated_table.compact(spark, name, str(tmp_path / "v2"))
    assert len(list((tmp_path / "v2").rglob("*.parquet"))) == dates
    curated_table.compact(spark, name, str(tmp_path / "v3"), target_file_bytes=8000)
    assert len(list((tmp_path / "v3").rglob("*.parquet"))) > dates
    assert Counter(norm_rows(spark.table(name).select(*CURATED_COLUMNS).collect())) == before
