"""Named report jobs over the curated table kept in a tables folder.

Each function takes a Spark session and the folder holding
``curated_history.parquet`` and returns the report as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators import curated as cur
from clickflow.operators import reports as rep
from clickflow.operators.baskets import bought_together as _bought_together
from clickflow.operators.transform import fill_defaults as _fill_defaults
from clickflow.sources.tables import curated_history

# Size of the HLL sketches behind approximate distinct counts: 2**14 buckets,
# about 0.8% relative standard error, far inside a 5% error budget.
APPROX_LG_K = 14


def events_by_type(spark: SparkSession, tables: str) -> DataFrame:
    return rep.events_by_type(curated_history(spark, tables))


def daily_revenue(spark: SparkSession, tables: str) -> DataFrame:
    return rep.daily_revenue(curated_history(spark, tables))


def top_products_by_views(spark: SparkSession, tables: str) -> DataFrame:
    return rep.top_products_by_views(curated_history(spark, tables))


def device_engagement(spark: SparkSession, tables: str) -> DataFrame:
    return rep.device_engagement(curated_history(spark, tables))


def conversion_funnel(spark: SparkSession, tables: str) -> DataFrame:
    return rep.conversion_funnel(curated_history(spark, tables))


def hourly_traffic(spark: SparkSession, tables: str) -> DataFrame:
    return rep.hourly_traffic(curated_history(spark, tables))


def top_products_by_revenue(spark: SparkSession, tables: str) -> DataFrame:
    return rep.top_products_by_revenue(curated_history(spark, tables))


def geo_distribution(spark: SparkSession, tables: str) -> DataFrame:
    return rep.geo_distribution(curated_history(spark, tables))


def browser_usage(spark: SparkSession, tables: str) -> DataFrame:
    return rep.browser_usage(curated_history(spark, tables))


def weekday_performance(spark: SparkSession, tables: str) -> DataFrame:
    return rep.weekday_performance(curated_history(spark, tables))


def partition_preview(spark: SparkSession, tables: str) -> DataFrame:
    return rep.partition_preview(curated_history(spark, tables), "2026", "01", "01")


def category_performance(spark: SparkSession, tables: str) -> DataFrame:
    return rep.category_performance(curated_history(spark, tables))


def top_products_brief(spark: SparkSession, tables: str) -> DataFrame:
    return rep.top_products_brief(curated_history(spark, tables))


def total_events(spark: SparkSession, tables: str) -> DataFrame:
    return rep.total_events(curated_history(spark, tables))


def partition_count(spark: SparkSession, tables: str) -> DataFrame:
    return rep.partition_count(curated_history(spark, tables), "2026", "01", "01")


def monthly_category_revenue(spark: SparkSession, tables: str) -> DataFrame:
    return rep.monthly_category_revenue(curated_history(spark, tables), "2026", "01")


def lookup_event(spark: SparkSession, tables: str, event_id: str) -> DataFrame:
    return rep.lookup_event(curated_history(spark, tables), event_id)


def daily_active_users(spark: SparkSession, tables: str) -> DataFrame:
    return rep.daily_active_users(curated_history(spark, tables))


def user_activity(spark: SparkSession, tables: str) -> DataFrame:
    return rep.user_activity(curated_history(spark, tables))


def product_funnel(spark: SparkSession, tables: str) -> DataFrame:
    return rep.product_funnel(curated_history(spark, tables))


def daily_category_revenue(spark: SparkSession, tables: str) -> DataFrame:
    return rep.daily_category_revenue(curated_history(spark, tables))


def top_products_per_day(spark: SparkSession, tables: str) -> DataFrame:
    return rep.top_products_per_day(curated_history(spark, tables))


def cart_abandonment(spark: SparkSession, tables: str) -> DataFrame:
    return rep.cart_abandonment(curated_history(spark, tables))


def session_summary(spark: SparkSession, tables: str) -> DataFrame:
    return rep.session_summary(curated_history(spark, tables))


def revenue_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    return rep.revenue_reconciliation(curated_history(spark, tables))


def approx_device_engagement(spark: SparkSession, tables: str) -> DataFrame:
    return rep.device_engagement(curated_history(spark, tables), approx_lg_k=APPROX_LG_K)


def approx_conversion_funnel(spark: SparkSession, tables: str) -> DataFrame:
    return rep.conversion_funnel(curated_history(spark, tables), approx_lg_k=APPROX_LG_K)


def approx_daily_active_users(spark: SparkSession, tables: str) -> DataFrame:
    return rep.daily_active_users(curated_history(spark, tables), approx_lg_k=APPROX_LG_K)


def approx_geo_distribution(spark: SparkSession, tables: str) -> DataFrame:
    return rep.geo_distribution(curated_history(spark, tables), approx_lg_k=APPROX_LG_K)


def approx_hourly_traffic(spark: SparkSession, tables: str) -> DataFrame:
    return rep.hourly_traffic(curated_history(spark, tables), approx_lg_k=APPROX_LG_K)


def dedupe_events(spark: SparkSession, tables: str) -> DataFrame:
    return cur.dedupe_events(curated_history(spark, tables))


def pii_scan(spark: SparkSession, tables: str) -> DataFrame:
    return cur.pii_scan(curated_history(spark, tables))


def fill_defaults(spark: SparkSession, tables: str) -> DataFrame:
    return _fill_defaults(curated_history(spark, tables))


def weekly_retention(spark: SparkSession, tables: str) -> DataFrame:
    return rep.weekly_retention(curated_history(spark, tables))


def bought_together(spark: SparkSession, tables: str) -> DataFrame:
    return _bought_together(curated_history(spark, tables))
