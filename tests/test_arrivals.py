"""Objects that arrive late, twice, or with copies that differ."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta, timezone

from clickflow.functions.validation import UUID_PATTERN
from clickflow.plans import notices
from clickflow.schema import CURATED_COLUMNS
from clickflow.sources import curated_table
from clickflow.streaming import aggregates
from pyspark.sql import functions as F
from tables import destination

NOW = datetime(2026, 5, 20, tzinfo=timezone.utc)


def land(root, name, events, age=timedelta(0)):
    """Write an object of made-up events, landed `age` before NOW."""
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as file:
        file.writelines(json.dumps({"event_type": "login", **event}) + "\n" for event in events)
    landed = (NOW - age).timestamp()
    os.utime(path, (landed, landed))


def test_an_object_is_curated_once_however_often_it_is_named(spark, tmp_path):
    raw = str(tmp_path / "raw")
    land(raw, "one.json", [{"event_id": "a"}, {"event_id": "b"}])
    listing = spark.createDataFrame([("one.json",)], "object_key string")
    named = spark.createDataFrame([("m1", [("one.json",)]), ("m2", None)], "message_id string, records array<struct<object_key: string>>")
    to = destination(tmp_path)
    for _ in range(2):
        report = notices.handle_arrival_notices(spark, named, listing, raw, to)
        assert [tuple(row) for row in report.collect()] == [("one.json", True, 2, 0, 1)]
        assert curated_table.read(spark, str(tmp_path / "table")).count() == 2


def test_csv_keeps_spaces_and_line_breaks(spark, tmp_path):
    rows = [(" purchase", "two\nlines"), ("x ", None), ("", 'a "quoted" one')]
    report = spark.createDataFrame(rows, "a string, b string")
    curated_table.export_csv(report, str(tmp_path / "csv"))
    assert sorted(map(tuple, curated_table.read_csv(spark, str(tmp_path / "csv"), report.schema).collect()), key=str) == sorted(rows, key=str)


def test_an_id_followed_by_a_line_break_is_no_uuid(spark):
    ids = ["0b7f9d52-6c1e-4a38-9f04-d1e2c3b4a596", "0b7f9d52-6c1e-4a38-9f04-d1e2c3b4a596\n"]
    found = spark.createDataFrame([(i,) for i in ids], "id string").select(F.col("id").rlike(UUID_PATTERN)).collect()
    assert [row[0] for row in found] == [True, False]


def test_deduplication_reads_its_input_once(spark, tmp_path):
    from clickflow.operators.curated import dedupe_events
    from clickflow.schema import CURATED_SCHEMA
    spark.createDataFrame([], CURATED_SCHEMA).write.parquet(str(tmp_path / "events"))
    plan = dedupe_events(spark.read.parquet(str(tmp_path / "events")))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1 and CURATED_COLUMNS
