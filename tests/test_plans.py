"""Physical plans: partition pruning, pushed filters, single scans, no Python evaluation."""

from __future__ import annotations

import re

import pytest
from tables import data_dir

from clickflow.operators import landed as ld
from clickflow.operators import reports as rep
from clickflow.sources import curated_table
from clickflow.sources.tables import curated_history, landed_lines, landed_objects


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def partitioned(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("curated"))
    curated_history(spark, data_dir("sf0.001")).write.mode("overwrite").partitionBy("year", "month", "day").parquet(path)
    return curated_table.read(spark, path)


@pytest.mark.parametrize("report", [
    lambda t: rep.partition_preview(t, "2026", "01", "01"),
    lambda t: rep.partition_count(t, "2026", "01", "01"),
    lambda t: rep.monthly_category_revenue(t, "2026", "01"),
])
def test_date_reports_prune_partitions(partitioned, report):
    plan = plan_text(report(partitioned))
    assert "PartitionFilters: [isnotnull(year" in plan
    assert "(year#" in plan and "= 2026)" in plan


def test_type_filters_are_pushed_and_columns_pruned(partitioned):
    plan = plan_text(rep.daily_revenue(partitioned))
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,purchase)]" in plan
    assert "ReadSchema: struct<event_type:string,revenue:double>" in plan


def test_funnel_scans_once(partitioned):
    plan = plan_text(rep.conversion_funnel(partitioned))
    assert plan.count("FileScan") == 1
    assert "Expand" not in plan


@pytest.mark.parametrize("build", [
    lambda s, d: ld.transform_events(landed_lines(s, d)),
    lambda s, d: ld.ingest_metrics(landed_lines(s, d), landed_objects(s, d)),
    lambda s, d: ld.raw_field_inventory(landed_lines(s, d), landed_objects(s, d)),
    lambda s, d: rep.user_activity(curated_history(s, d)),
    lambda s, d: rep.revenue_reconciliation(curated_history(s, d)),
])
def test_no_python_evaluation(spark, build):
    plan = plan_text(build(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_line_parse_happens_once(spark):
    plan = plan_text(ld.late_events(landed_lines(spark, data_dir("sf0.001")),
                                    landed_objects(spark, data_dir("sf0.001"))))
    assert plan.count("from_json(StructField(event_id") == 1
    assert plan.count("gettimestamp(") == 1


def test_inventory_builds_each_key_map_once(spark):
    plan = plan_text(ld.raw_field_inventory(landed_lines(spark, data_dir("sf0.001")),
                                            landed_objects(spark, data_dir("sf0.001"))))
    assert plan.count("MapType(StringType,VariantType") == 1


def test_reconciliation_scans_once(spark):
    plan = plan_text(rep.revenue_reconciliation(curated_history(spark, data_dir("sf0.001"))))
    assert plan.count("FileScan") == 1


def test_hot_keys_are_combined_before_the_shuffle(spark):
    hist = curated_history(spark, data_dir("sf0.001"))
    from clickflow.operators.curated import dedupe_events
    plan = plan_text(dedupe_events(hist))
    assert "partial_min" in plan
    plan = plan_text(rep.user_activity(hist))
    # sessions are counted after a shuffle on (user, session), the rest is merged per user
    assert re.search(r"hashpartitioning\(user_id#\d+, session_id#\d+", plan)
    assert re.search(r"hashpartitioning\(user_id#\d+, \d+\)", plan)


def test_hot_event_id_keeps_one_row(spark):
    from pyspark.sql import functions as F

    from clickflow.operators.curated import dedupe_events
    from clickflow.schema import CURATED_COLUMNS
    hist = curated_history(spark, data_dir("sf0.001"))
    n = hist.count()
    # Made-up hot id: one stored row repeated half as many times as the table has rows.
    one = hist.where("event_id is not null and event_id <> ''").limit(1)
    hot = one.select(*CURATED_COLUMNS, F.explode(F.sequence(F.lit(1), F.lit(n // 2))).alias("_c")).drop("_c")
    out = dedupe_events(hist.unionByName(hot))
    hot_id = one.first().event_id
    assert out.where(out.event_id == hot_id).count() == 1
    assert out.where(F.coalesce(F.col("event_id"), F.lit("")) == "").count() == \
        hist.where(F.coalesce(F.col("event_id"), F.lit("")) == "").count()
