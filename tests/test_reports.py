"""Reports over the curated table agree with their reference SQL run in DuckDB."""

from __future__ import annotations

import duckdb
import pytest
from tables import data_dir
from compare import assert_same_multiset, duckdb_rows, norm_rows

from clickflow.operators.reports_sql import REPORT_SQL
from clickflow.plans import reports

SCALES = ["sf0.01", "odd"]
ORDERED = {"events_by_type": "event_count", "device_engagement": "unique_users",
           "browser_usage": "unique_users", "top_products_by_views": "view_count",
           "geo_distribution": "unique_users"}


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    return request.param


@pytest.fixture(scope="module")
def con(scale):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    c.execute(f"CREATE VIEW curated_history AS SELECT * FROM read_parquet('{data_dir(scale)}/curated_history.parquet')")
    yield c
    c.close()


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_report_matches_sql(spark, con, scale, name):
    df = getattr(reports, name)(spark, data_dir(scale))
    got = df.collect()
    cols, expected = duckdb_rows(con, REPORT_SQL[name])
    assert df.columns == cols
    assert_same_multiset(norm_rows(got), norm_rows(expected, cols), name)
    if name in ORDERED:
        metric = [r[ORDERED[name]] for r in got]
        assert metric == sorted(metric, reverse=True)


def test_partition_preview_is_sub_multiset(spark, con, scale):
    got = norm_rows(reports.partition_preview(spark, data_dir(scale)).collect())
    _, rows = duckdb_rows(con, "SELECT * FROM curated_history WHERE year='2026' AND month='01' AND day='01'")
    pool = norm_rows(rows)
    assert len(got) == min(100, len(pool))
    from collections import Counter
    assert not (Counter(got) - Counter(pool))


@pytest.mark.parametrize("name,exact,key", [
    ("approx_device_engagement", "device_engagement", "unique_users"),
    ("approx_daily_active_users", "daily_active_users", "active_users"),
    ("approx_hourly_traffic", "hourly_traffic", "unique_users"),
    ("approx_conversion_funnel", "conversion_funnel", "users"),
])
def test_approximate_counts_within_budget(spark, scale, name, exact, key):
    approx = {tuple(v for k, v in r.asDict().items() if k != key and k != "events_per_user"): r[key]
              for r in getattr(reports, name)(spark, data_dir(scale)).collect()}
    truth = {tuple(v for k, v in r.asDict().items() if k != key and k != "events_per_user"): r[key]
             for r in getattr(reports, exact)(spark, data_dir(scale)).collect()}
    assert approx.keys() == truth.keys()
    for g, n in truth.items():
        assert abs(approx[g] - n) <= max(0.05 * n, 2), (g, approx[g], n)


def test_approx_geo_keeps_clear_leaders(spark, scale):
    from clickflow.operators.reports import geo_distribution
    from clickflow.sources.tables import curated_history
    full = geo_distribution(curated_history(spark, data_dir(scale)), k=10_000).collect()
    counts = sorted((r.unique_users for r in full), reverse=True)
    cut = counts[min(19, len(counts) - 1)]
    got = {(r.country, r.city) for r in reports.approx_geo_distribution(spark, data_dir(scale)).collect()}
    assert len(got) == min(20, len(full))
    for r in full:
        if r.unique_users > 1.1 * cut:
            assert (r.country, r.city) in got
