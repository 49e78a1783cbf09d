"""The basic reports against results worked out row by row in plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest
from compare import norm_value
from tables import data_dir

from clickflow.plans import reports

DAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    folder = data_dir(request.param)
    return folder, spark.read.parquet(f"{folder}/curated_history.parquet").drop("event_timestamp").collect()


def groups(rows, *columns):
    found = defaultdict(list)
    for row in rows:
        found[tuple(row[c] for c in columns)].append(row)
    return found


def users(rows, *types):
    return len({row.user_id for row in rows if row.user_id is not None and (not types or row.event_type in types)})


def bought(rows):
    return [row for row in rows if row.event_type == "purchase"]


def total(rows, column="revenue"):
    values = [row[column] for row in rows if row[column] is not None]
    return sum(values) if values else None


def mean(rows, column):
    values = [row[column] for row in rows if row[column] is not None]
    return sum(values) / len(values) if values else None


def same(got, expected):
    assert sorted(map(norm_value, map(tuple, got)), key=str) == sorted(map(norm_value, expected), key=str)


def test_counts_and_users(spark, case):
    folder, rows = case
    same(reports.events_by_type(spark, folder).collect(), [(*k, len(g)) for k, g in groups(rows, "event_type").items()])
    same(reports.hourly_traffic(spark, folder).collect(), [(*k, len(g), users(g)) for k, g in groups(rows, "hour").items()])
    same(reports.device_engagement(spark, folder).collect(),
         [(*k, users(g), len(g), len(g) / users(g) if users(g) else None) for k, g in groups(rows, "device_type").items()])
    funnel = {row.stage_order: row.users for row in reports.conversion_funnel(spark, folder).collect()}
    assert funnel == {1: users(rows, "page_view"), 2: users(rows, "add_to_cart"), 3: users(rows, "purchase")}


def test_revenue(spark, case):
    folder, rows = case
    days = groups(bought(rows), "year", "month", "day")
    same(reports.daily_revenue(spark, folder).collect(), [(*k, len(g), total(g), mean(g, "revenue")) for k, g in days.items()])
    for row in reports.browser_usage(spark, folder).collect():
        group = groups(rows, "browser")[row.browser,]
        assert row.unique_users == users(group) and (total(bought(group)) or 0) == pytest.approx(row.asDict().get("total_revenue", row[-1]) or 0)
    found = reports.weekday_performance(spark, folder).collect()
    names = [row.day_of_week for row in found if row.day_of_week in DAYS]
    assert names == [day for day in DAYS if day in {row.day_of_week for row in rows}]


def test_top_lists(spark, case):
    folder, rows = case
    key = ("product_id", "product_name", "product_category")
    views = groups([r for r in rows if r.event_type == "page_view" and r.product_id is not None], *key)
    found = reports.top_products_by_views(spark, folder).collect()
    assert [row.view_count for row in found] == sorted(map(len, views.values()), reverse=True)[:10]
    assert all(len(views[tuple(row[c] for c in key)]) == row.view_count for row in found)
    sales = groups(bought(rows), *key)
    found = reports.top_products_by_revenue(spark, folder).collect()
    assert [row.total_revenue for row in found] == pytest.approx(sorted((total(g) or 0 for g in sales.values()), reverse=True)[:10])
    places = groups(rows, "country", "city")
    found = reports.geo_distribution(spark, folder).collect()
    assert [row.unique_users for row in found] == sorted(map(users, places.values()), reverse=True)[:20]


def test_lookup_finds_every_row_of_an_id(spark, case):
    folder, rows = case
    event_id, group = max(((k[0], g) for k, g in groups(rows, "event_id").items() if k[0]), key=lambda x: len(x[1]))
    assert reports.lookup_event(spark, folder, event_id).count() == len(group)
