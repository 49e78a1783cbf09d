"""Loads of landed objects: counts that add up, shared progress, and repetition after failures."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from clickflow.operators.parse import classify_lines
from clickflow.plans import loads
from clickflow.sources.landed import list_objects, scan_lines


def land(root, name: str, *lines: str, day: int = 1) -> None:
    """Write an object of made-up lines, landed on a day of May 2026."""
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = "".join(f"{line}\n" for line in lines).encode()
    with open(path, "wb") as file:
        file.write(gzip.compress(data) if name.endswith(".gz") else data)
    os.utime(path, (1_777_593_600 + 86_400 * (day - 1) + 60,) * 2)  # 1 May 2026, 00:01 UTC


def event(name: str, day: int = 1) -> str:
    return f'{{"event_id":"{name}","timestamp":"2026-05-{day:02d}T10:00:00Z"}}'


def ids(spark, to) -> list[str]:
    return sorted(row.event_id for row in spark.table(to.table).collect())


@pytest.mark.parametrize("chosen", [1, 3])
def test_lines_are_not_shuffled_to_leave_objects_out(spark, tmp_path, chosen):
    raw = str(tmp_path / "raw")
    for i in range(4):
        land(raw, f"{i}.json", event(str(i)))
    files = list_objects(spark, raw).where(F.col("object_key") < f"{chosen}").select("file", F.unix_micros("modified").alias("modified"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = scan_lines(spark, raw, files)
        assert sorted(row.line for row in lines.collect()) == [event(str(i)) for i in range(chosen)]
        assert "SortMergeJoin" not in lines._jdf.queryExecution().executedPlan().toString().split("Scan text")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_flat_lines_are_judged_like_others(spark):
    # Lines made up for the test: whole objects, then ones that are broken or followed by more.
    whole = ['{}', '{"event_id":"a"}', ' {"event_id" : "a\\"}" , "quantity":1.50,"x":null}', '{"event_id":"a","quantity":12,"x":[1,{"y":2}]}', '{"event_id":"[","quantity":-3}']
    broken = ['{"a":1}],[{"b":2}', '{"a":1}{"b":2}', '{"a":1,}', '{"a":1 "b":2}', '{"a":"\\x"}', '{,"a":1}', '{"a":01}', '{"a" 1}', '{"a":tru}', '{"a":"b}']
    lines = spark.createDataFrame([(line,) for line in whole + broken], "line string")
    found = {row.line: row for row in classify_lines(lines, fields=["event_id", "quantity"]).collect()}
    assert [found[line].line_kind for line in whole + broken] == ["object"] * len(whole) + ["not_json"] * len(broken)
    assert [tuple(found[line].raw) for line in whole] == [(None, None), ("a", None), ('a"}', "1.50"), ("a", "12"), ("[", "-3")]
