"""Reports over the curated event table.

Every report is a DataFrame-in, DataFrame-out function. Group keys compare
exactly; NULL forms its own group. "Users" are distinct non-NULL ``user_id``
values. Filters on ``event_type`` and the partition columns are plain column
predicates, so they reach the Parquet scan (``PushedFilters`` and
``PartitionFilters``), and only the referenced columns are read.

Distinct counts are written so that Spark plans them as a partial aggregate on
(group, user) followed by a shuffle on both keys: a user holding a large share
of all rows is spread over many tasks and never lands whole in one.
Top-k reports use ``orderBy(...).limit(k)``, which Spark runs as a per-task
top-k merged once (``TakeOrderedAndProject``); ties at the cut are broken on
the group keys so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.timestamps import seconds_between
from clickflow.schema import CURATED_COLUMNS, WEEKDAYS

PURCHASE = "purchase"


def _users() -> Column:
    return F.count_distinct(F.col("user_id"))


def _approx_users(lg_k: int) -> Column:
    """Approximate distinct users from an HLL sketch with 2**lg_k buckets.

    Sketches are small, mergeable partial aggregates; at lg_k 14 the relative
    standard error is about 0.8%, and small counts are exact.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col("user_id"), lg_k))


def _per(numer: Column, denom: Column) -> Column:
    return F.when(denom != 0, numer.cast("double") / denom.cast("double"))


def _is_type(name: str) -> Column:
    return F.col("event_type") == F.lit(name)


def events_by_type(events: DataFrame) -> DataFrame:
    """Rows per event type, most frequent first."""
    return (events.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"))
            .orderBy(F.desc("event_count"), F.asc_nulls_first("event_type")))


def daily_revenue(events: DataFrame) -> DataFrame:
    """Purchases per partition date: count, revenue sum and mean, newest first."""
    return (events.where(_is_type(PURCHASE))
            .groupBy("year", "month", "day")
            .agg(F.count(F.lit(1)).alias("purchase_count"),
                 F.sum("revenue").alias("total_revenue"),
                 F.avg("revenue").alias("avg_order_value"))
            .orderBy(F.desc_nulls_last("year"), F.desc_nulls_last("month"), F.desc_nulls_last("day")))


def daily_category_revenue(events: DataFrame) -> DataFrame:
    """Purchases and revenue per partition date and product category, newest first."""
    return (events.where(_is_type(PURCHASE))
            .groupBy("year", "month", "day", "product_category")
            .agg(F.count(F.lit(1)).alias("purchase_count"), F.sum("revenue").alias("total_revenue"))
            .orderBy(F.desc_nulls_last("year"), F.desc_nulls_last("month"), F.desc_nulls_last("day"),
                     F.desc_nulls_last("total_revenue"), F.asc_nulls_first("product_category")))


_PRODUCT_KEYS = ["product_id", "product_name", "product_category"]


def _top(df: DataFrame, metric: str, keys: list[str], k: int) -> DataFrame:
    return df.orderBy(F.desc_nulls_last(metric), *[F.asc_nulls_first(c) for c in keys]).limit(k)


def top_products_by_views(events: DataFrame, k: int = 10) -> DataFrame:
    """The k most viewed (id, name, category) groups."""
    grouped = (events.where(_is_type("page_view") & F.col("product_id").isNotNull())
               .groupBy(*_PRODUCT_KEYS).agg(F.count(F.lit(1)).alias("view_count")))
    return _top(grouped, "view_count", _PRODUCT_KEYS, k)


def top_products_by_revenue(events: DataFrame, k: int = 10) -> DataFrame:
    """The k (id, name, category) groups with most purchase revenue."""
    grouped = (events.where(_is_type(PURCHASE)).groupBy(*_PRODUCT_KEYS)
               .agg(F.sum("revenue").alias("total_revenue"),
                    F.count(F.lit(1)).alias("purchase_count"),
                    F.avg("product_price").alias("avg_price")))
    return _top(grouped, "total_revenue", _PRODUCT_KEYS, k)


def top_products_brief(events: DataFrame, k: int = 10) -> DataFrame:
    """The k (id, name) groups with most purchase revenue, with purchase count."""
    keys = ["product_id", "product_name"]
    grouped = (events.where(_is_type(PURCHASE)).groupBy(*keys)
               .agg(F.sum("revenue").alias("total_revenue"),
                    F.count(F.lit(1)).alias("purchase_count")))
    return _top(grouped, "total_revenue", keys, k)


def device_engagement(events: DataFrame, approx_lg_k: int | None = None) -> DataFrame:
    """Users, events and events per user for each device type."""
    users = _users() if approx_lg_k is None else _approx_users(approx_lg_k)
    return (events.groupBy("device_type")
            .agg(users.alias("unique_users"), F.count(F.lit(1)).alias("total_events"))
            .withColumn("events_per_user", _per(F.col("total_events"), F.col("unique_users")))
            .orderBy(F.desc("unique_users"), F.asc_nulls_first("device_type")))


_FUNNEL = [("Page Views", "page_view", 1), ("Add to Cart", "add_to_cart", 2), ("Purchases", PURCHASE, 3)]


def conversion_funnel(events: DataFrame, approx_lg_k: int | None = None) -> DataFrame:
    """Distinct users per independent stage: viewed, added to cart, purchased.

    Always three rows. Exact counts deduplicate (type, user) pairs first, a
    single shuffle with map-side combine, then count per type.
    """
    types = [t for _, t, _ in _FUNNEL]
    relevant = events.where(F.col("event_type").isin(types) & F.col("user_id").isNotNull())
    if approx_lg_k is None:
        per_type = (relevant.select("event_type", "user_id").distinct()
                    .groupBy("event_type").agg(F.count(F.lit(1)).alias("users")))
    else:
        per_type = relevant.groupBy("event_type").agg(_approx_users(approx_lg_k).alias("users"))
    wide = per_type.agg(*[F.coalesce(F.sum(F.when(_is_type(t), F.col("users"))), F.lit(0)).alias(t)
                          for t in types])
    stack = ", ".join(f"'{label}', `{t}`, {order}" for label, t, order in _FUNNEL)
    return (wide.selectExpr(f"stack(3, {stack}) as (stage, users, stage_order)")
            .select("stage", F.col("users").cast("bigint").alias("users"),
                    F.col("stage_order").cast("int").alias("stage_order"))
            .orderBy("stage_order"))


def hourly_traffic(events: DataFrame, approx_lg_k: int | None = None) -> DataFrame:
    """Events and users per hour of day, all dates pooled."""
    users = _users() if approx_lg_k is None else _approx_users(approx_lg_k)
    return (events.groupBy("hour")
            .agg(F.count(F.lit(1)).alias("event_count"), users.alias("unique_users"))
            .orderBy(F.asc_nulls_first("hour")))


def geo_distribution(events: DataFrame, k: int = 20, approx_lg_k: int | None = None) -> DataFrame:
    """The k (country, city) pairs with most users, with their event counts."""
    users = _users() if approx_lg_k is None else _approx_users(approx_lg_k)
    grouped = (events.groupBy("country", "city")
               .agg(users.alias("unique_users"), F.count(F.lit(1)).alias("total_events")))
    return _top(grouped, "unique_users", ["country", "city"], k)


def browser_usage(events: DataFrame) -> DataFrame:
    """Users, events and purchase revenue per browser."""
    return (events.groupBy("browser")
            .agg(_users().alias("unique_users"), F.count(F.lit(1)).alias("total_events"),
                 F.sum(F.when(_is_type(PURCHASE), F.col("revenue")).otherwise(F.lit(0.0)))
                 .alias("total_revenue"))
            .orderBy(F.desc("unique_users"), F.asc_nulls_first("browser")))


def _weekday_rank(col: Column) -> Column:
    rank = F.lit(len(WEEKDAYS) + 1)
    for i, name in reversed(list(enumerate(WEEKDAYS, start=1))):
        rank = F.when(col == F.lit(name), F.lit(i)).otherwise(rank)
    return rank


def weekday_performance(events: DataFrame) -> DataFrame:
    """Events, users, purchases and revenue per weekday, Monday to Sunday."""
    return (events.groupBy("day_of_week")
            .agg(F.count(F.lit(1)).alias("total_events"), _users().alias("unique_users"),
                 F.count_if(_is_type(PURCHASE)).alias("purchases"),
                 F.sum("revenue").alias("total_revenue"))
            .orderBy(_weekday_rank(F.col("day_of_week")), F.asc_nulls_last("day_of_week")))


def category_performance(events: DataFrame) -> DataFrame:
    """Viewers, cart adders, purchasers (distinct users) and revenue per category.

    Two aggregation steps instead of three distinct aggregates: first per
    (category, user) with flags, then per category. This avoids the Expand
    that several distinct aggregates need and keeps map-side combining.
    """
    per_user = (events.where(F.col("product_category").isNotNull())
                .groupBy("product_category", "user_id")
                .agg(F.max(_is_type("page_view").cast("int")).alias("v"),
                     F.max(_is_type("add_to_cart").cast("int")).alias("c"),
                     F.max(_is_type(PURCHASE).cast("int")).alias("p"),
                     F.sum("revenue").alias("r")))
    known = F.col("user_id").isNotNull()
    return (per_user.groupBy("product_category")
            .agg(F.sum(F.when(known, F.col("v")).otherwise(0)).cast("bigint").alias("viewers"),
                 F.sum(F.when(known, F.col("c")).otherwise(0)).cast("bigint").alias("cart_additions"),
                 F.sum(F.when(known, F.col("p")).otherwise(0)).cast("bigint").alias("purchasers"),
                 F.sum("r").alias("total_revenue"))
            .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("product_category")))


def partition_filter(events: DataFrame, year: str, month: str, day: str | None = None) -> DataFrame:
    """Rows of one date partition (or month), matched exactly on partition values."""
    cond = (F.col("year") == F.lit(year)) & (F.col("month") == F.lit(month))
    if day is not None:
        cond = cond & (F.col("day") == F.lit(day))
    return events.where(cond)


def partition_preview(events: DataFrame, year: str = "2026", month: str = "01", day: str = "01",
                      n: int = 100) -> DataFrame:
    """Up to n full rows of one date partition."""
    return partition_filter(events, year, month, day).select(*CURATED_COLUMNS).limit(n)


def total_events(events: DataFrame) -> DataFrame:
    """One row: the number of rows of the table."""
    return events.agg(F.count(F.lit(1)).alias("total_events"))


def partition_count(events: DataFrame, year: str = "2026", month: str = "01", day: str = "01") -> DataFrame:
    """One row: the number of rows of one date partition."""
    return partition_filter(events, year, month, day).agg(F.count(F.lit(1)).alias("event_count"))


def monthly_category_revenue(events: DataFrame, year: str = "2026", month: str = "01") -> DataFrame:
    """Events and revenue per category within one month, highest revenue first."""
    return (partition_filter(events, year, month).groupBy("product_category")
            .agg(F.count(F.lit(1)).alias("events"), F.sum("revenue").alias("total_revenue"))
            .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("product_category")))


def lookup_event(events: DataFrame, event_id: str) -> DataFrame:
    """Every stored row of one event id (exact match)."""
    return events.where(F.col("event_id") == F.lit(event_id)).select(*CURATED_COLUMNS)


def daily_active_users(events: DataFrame, approx_lg_k: int | None = None) -> DataFrame:
    """Distinct active users and events per event date."""
    users = _users() if approx_lg_k is None else _approx_users(approx_lg_k)
    return (events.groupBy("date")
            .agg(users.alias("active_users"), F.count(F.lit(1)).alias("events"))
            .orderBy(F.asc_nulls_first("date")))


def user_activity(events: DataFrame) -> DataFrame:
    """Per user: events, sessions, purchases, revenue, first and last event time.

    One distinct aggregate (sessions): Spark pre-aggregates on (user, session)
    and shuffles on both keys, so a hot user is split by session.
    """
    purchase = _is_type(PURCHASE)
    return (events.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("session_id").alias("sessions"),
                 F.count_if(purchase).alias("purchases"),
                 F.coalesce(F.sum(F.when(purchase, F.col("revenue"))), F.lit(0.0)).alias("revenue"),
                 F.min("event_timestamp").alias("first_seen"),
                 F.max("event_timestamp").alias("last_seen")))


def product_funnel(events: DataFrame) -> DataFrame:
    """Per product id: views, carts, removals, purchases, units, revenue, view-to-purchase."""
    purchase = _is_type(PURCHASE)
    return (events.where(F.col("product_id").isNotNull() & (F.col("product_id") != F.lit("")))
            .groupBy("product_id")
            .agg(F.count_if(_is_type("page_view")).alias("views"),
                 F.count_if(_is_type("add_to_cart")).alias("carts"),
                 F.count_if(_is_type("remove_from_cart")).alias("removals"),
                 F.count_if(purchase).alias("purchases"),
                 F.coalesce(F.sum(F.when(purchase, F.col("quantity"))), F.lit(0)).cast("bigint").alias("units"),
                 F.coalesce(F.sum(F.when(purchase, F.col("revenue"))), F.lit(0.0)).alias("revenue"))
            .withColumn("view_to_purchase", _per(F.col("purchases"), F.col("views"))))


def top_products_per_day(events: DataFrame, k: int = 3) -> DataFrame:
    """For each event date, the k (id, name) products with most purchase revenue.

    Revenue is summed per (date, product) first, a partial aggregate; the
    ranking window then sees one row per product sold that day, so even the
    busiest date ranks a bounded number of rows. Ties go to the product keys
    ascending, NULL first.
    """
    per_day = (events.where(_is_type(PURCHASE))
               .groupBy("date", "product_id", "product_name")
               .agg(F.sum("revenue").alias("total_revenue"), F.count(F.lit(1)).alias("purchase_count")))
    order = Window.partitionBy("date").orderBy(F.desc_nulls_last("total_revenue"),
                                               F.asc_nulls_first("product_id"), F.asc_nulls_first("product_name"))
    return (per_day.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("date", F.col("rank").cast("int").alias("rank"), "product_id", "product_name",
                    "total_revenue", "purchase_count")
            .orderBy(F.asc_nulls_first("date"), "rank"))


def cart_abandonment(events: DataFrame) -> DataFrame:
    """Per event date: users who added to cart, how many of them bought that day, the rest.

    Flags are combined per (date, user) first (map-side), then summed per date,
    so no distinct aggregate and no join is needed.
    """
    per_user = (events.where(F.col("user_id").isNotNull()
                             & F.col("event_type").isin("add_to_cart", PURCHASE))
                .groupBy("date", "user_id")
                .agg(F.max(_is_type("add_to_cart").cast("int")).alias("c"),
                     F.max(_is_type(PURCHASE).cast("int")).alias("p")))
    carted = F.col("c") == 1
    return (per_user.groupBy("date")
            .agg(F.count_if(carted).alias("cart_users"),
                 F.count_if(carted & (F.col("p") == 1)).alias("converted_users"))
            .where(F.col("cart_users") > 0)
            .select("date", "cart_users", "converted_users",
                    (F.col("cart_users") - F.col("converted_users")).alias("abandoned_users"),
                    _per(F.col("cart_users") - F.col("converted_users"), F.col("cart_users"))
                    .alias("abandonment_rate"))
            .orderBy(F.asc_nulls_first("date")))


def session_summary(events: DataFrame) -> DataFrame:
    """Per session: user, start, end, duration, events, page views, purchases, revenue."""
    return (events.where(F.col("session_id").isNotNull() & (F.col("session_id") != F.lit("")))
            .groupBy("session_id")
            .agg(F.min("user_id").alias("user_id"),
                 F.min("event_timestamp").alias("started"),
                 F.max("event_timestamp").alias("ended"),
                 F.count(F.lit(1)).alias("events"),
                 F.count_if(_is_type("page_view")).alias("page_views"),
                 F.count_if(_is_type(PURCHASE)).alias("purchases"),
                 F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
            .select("session_id", "user_id", "started", "ended",
                    seconds_between(F.col("ended"), F.col("started")).alias("duration_seconds"),
                    "events", "page_views", "purchases", "revenue"))


def revenue_reconciliation(events: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """One row comparing total revenue of the daily, browser and weekday reports.

    Each total is the sum of the report's own group totals, so the check covers
    the reports as users see them. All three groupings come from one scan with
    grouping sets; the per-group totals are then summed per report.
    """
    purchase = _is_type(PURCHASE)
    per_group = (events.select("year", "month", "day", "browser", "day_of_week",
                               F.when(purchase, F.col("revenue")).alias("_daily"),
                               F.when(purchase, F.col("revenue")).otherwise(F.lit(0.0)).alias("_browser"),
                               F.col("revenue").alias("_weekday"))
                 .groupingSets([["year", "month", "day"], ["browser"], ["day_of_week"]],
                               "year", "month", "day", "browser", "day_of_week")
                 .agg(F.grouping_id().alias("_set"), F.sum("_daily").alias("_daily"),
                      F.sum("_browser").alias("_browser"), F.sum("_weekday").alias("_weekday")))
    # grouping_id bit order follows the grouping columns: (year, month, day, browser, day_of_week).
    daily_set, browser_set, weekday_set = 0b00011, 0b11101, 0b11110
    both = per_group.agg(
        F.sum(F.when(F.col("_set") == daily_set, F.col("_daily"))).alias("daily_total"),
        F.sum(F.when(F.col("_set") == browser_set, F.col("_browser"))).alias("browser_total"),
        F.sum(F.when(F.col("_set") == weekday_set, F.col("_weekday"))).alias("weekday_total"))
    names = ("daily_total", "browser_total", "weekday_total")
    vals = [F.coalesce(F.col(c), F.lit(0.0)) for c in names]
    hi = F.greatest(*[F.abs(v) for v in vals])
    spread = F.greatest(*vals) - F.least(*vals)
    return both.select("daily_total", "browser_total", "weekday_total",
                       (spread <= F.lit(rel_tol) * hi).alias("agree"))


def weekly_retention(events: DataFrame) -> DataFrame:
    """Of the users first seen in a week (from Monday, UTC), how many were active in each later week.

    Events are reduced to (user, week) first, so a busy user is a few rows when
    the cohorts are counted.
    """
    # Days since 1970 in UTC, whatever the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("event_timestamp") / 86_400).cast("int"))
    weeks = (events.where(F.col("event_timestamp").isNotNull() & (F.col("user_id") != F.lit("")))
             .groupBy("user_id", F.date_sub(day, F.weekday(day)).alias("week")).agg(F.lit(1).alias("_one")))
    by_user = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"), F.collect_list("week").alias("weeks"))
    active = by_user.select("cohort_week", F.explode("weeks").alias("week"))
    counts = active.groupBy("cohort_week", F.floor(F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no")).agg(
        F.count(F.lit(1)).alias("active_users"))
    cohorts = counts.where("week_no = 0").select("cohort_week", F.col("active_users").alias("cohort_users"))
    return counts.join(cohorts, "cohort_week").select(
        "cohort_week", "week_no", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention"))
