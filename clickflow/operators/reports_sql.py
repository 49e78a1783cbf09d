"""Reference SQL (DuckDB dialect) for the curated-table reports.

Each constant states in plain SQL what the report of the same name in
:mod:`clickflow.operators.reports` returns over a view named
``curated_history``. Tests run them in DuckDB and compare the results with
the Spark jobs. Parameters are those of the default report runs.
"""

TOP_PRODUCTS_BRIEF_SQL = """
SELECT product_id, product_name, sum(revenue) AS total_revenue, count(*) AS purchase_count
FROM curated_history WHERE event_type = 'purchase'
GROUP BY product_id, product_name
ORDER BY total_revenue DESC NULLS LAST, product_id ASC NULLS FIRST, product_name ASC NULLS FIRST
LIMIT 10
"""

TOTAL_EVENTS_SQL = "SELECT count(*) AS total_events FROM curated_history"

PARTITION_COUNT_SQL = """
SELECT count(*) AS event_count FROM curated_history WHERE year = '2026' AND month = '01' AND day = '01'
"""

MONTHLY_CATEGORY_REVENUE_SQL = """
SELECT product_category, count(*) AS events, sum(revenue) AS total_revenue
FROM curated_history WHERE year = '2026' AND month = '01'
GROUP BY product_category
ORDER BY total_revenue DESC NULLS LAST, product_category ASC NULLS FIRST
"""

DAILY_ACTIVE_USERS_SQL = """
SELECT date, count(DISTINCT user_id) AS active_users, count(*) AS events
FROM curated_history GROUP BY date ORDER BY date ASC NULLS FIRST
"""

USER_ACTIVITY_SQL = """
SELECT user_id, count(*) AS events, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(sum(revenue) FILTER (WHERE event_type = 'purchase'), 0.0) AS revenue,
       min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen
FROM curated_history GROUP BY user_id
"""

PRODUCT_FUNNEL_SQL = """
SELECT product_id,
       count(*) FILTER (WHERE event_type = 'page_view') AS views,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS carts,
       count(*) FILTER (WHERE event_type = 'remove_from_cart') AS removals,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(sum(quantity) FILTER (WHERE event_type = 'purchase'), 0)::BIGINT AS units,
       coalesce(sum(revenue) FILTER (WHERE event_type = 'purchase'), 0.0) AS revenue,
       CASE WHEN count(*) FILTER (WHERE event_type = 'page_view') = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE event_type = 'purchase'))::DOUBLE
                 / count(*) FILTER (WHERE event_type = 'page_view') END AS view_to_purchase
FROM curated_history WHERE product_id IS NOT NULL AND product_id <> ''
GROUP BY product_id
"""

SESSION_SUMMARY_SQL = """
SELECT session_id, min(user_id) AS user_id, min(event_timestamp) AS started, max(event_timestamp) AS ended,
       (epoch_us(max(event_timestamp)) - epoch_us(min(event_timestamp))) / 1e6 AS duration_seconds,
       count(*) AS events, count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(sum(revenue), 0.0) AS revenue
FROM curated_history WHERE session_id IS NOT NULL AND session_id <> ''
GROUP BY session_id
"""

FILL_DEFAULTS_SQL = """
SELECT coalesce(event_id, '') AS event_id, coalesce(event_type, '') AS event_type, event_timestamp,
       coalesce(user_id, '') AS user_id, coalesce(session_id, '') AS session_id,
       coalesce(page_url, '') AS page_url, coalesce(product_id, '') AS product_id,
       coalesce(product_name, '') AS product_name, coalesce(product_category, '') AS product_category,
       coalesce(product_price, 0.0) AS product_price, coalesce(quantity, 0) AS quantity,
       coalesce(device_type, '') AS device_type, coalesce(browser, '') AS browser,
       coalesce(country, '') AS country, coalesce(city, '') AS city,
       hour, day_of_week, date, revenue, year, month, day
FROM curated_history
"""

DEDUPE_EVENTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY event_id
    ORDER BY event_timestamp IS NULL, event_timestamp, event_type NULLS FIRST, user_id NULLS FIRST,
             session_id NULLS FIRST, page_url NULLS FIRST, product_id NULLS FIRST,
             product_name NULLS FIRST, product_category NULLS FIRST, product_price NULLS FIRST,
             quantity NULLS FIRST, device_type NULLS FIRST, browser NULLS FIRST, country NULLS FIRST,
             city NULLS FIRST, hour NULLS FIRST, day_of_week NULLS FIRST, date NULLS FIRST,
             revenue NULLS FIRST, year NULLS FIRST, month NULLS FIRST, day NULLS FIRST) AS rn
  FROM curated_history WHERE event_id IS NOT NULL AND event_id <> '')
WHERE rn = 1
UNION ALL
SELECT * FROM curated_history WHERE event_id IS NULL OR event_id = ''
"""

REVENUE_RECONCILIATION_SQL = """
WITH d AS (SELECT sum(total_revenue) AS t FROM (
             SELECT sum(revenue) AS total_revenue FROM curated_history WHERE event_type = 'purchase'
             GROUP BY year, month, day)),
     b AS (SELECT sum(total_revenue) AS t FROM (
             SELECT sum(CASE WHEN event_type = 'purchase' THEN revenue ELSE 0 END) AS total_revenue
             FROM curated_history GROUP BY browser)),
     w AS (SELECT sum(total_revenue) AS t FROM (
             SELECT sum(revenue) AS total_revenue FROM curated_history GROUP BY day_of_week))
SELECT d.t AS daily_total, b.t AS browser_total, w.t AS weekday_total,
       greatest(coalesce(d.t, 0), coalesce(b.t, 0), coalesce(w.t, 0))
         - least(coalesce(d.t, 0), coalesce(b.t, 0), coalesce(w.t, 0))
         <= 1e-9 * greatest(abs(coalesce(d.t, 0)), abs(coalesce(b.t, 0)), abs(coalesce(w.t, 0))) AS agree
FROM d, b, w
"""

CART_ABANDONMENT_SQL = """
WITH u AS (
  SELECT date, user_id,
         max(CASE WHEN event_type = 'add_to_cart' THEN 1 ELSE 0 END) AS c,
         max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS p
  FROM curated_history WHERE user_id IS NOT NULL AND event_type IN ('add_to_cart', 'purchase')
  GROUP BY date, user_id)
SELECT date, count(*) FILTER (WHERE c = 1) AS cart_users,
       count(*) FILTER (WHERE c = 1 AND p = 1) AS converted_users,
       count(*) FILTER (WHERE c = 1) - count(*) FILTER (WHERE c = 1 AND p = 1) AS abandoned_users,
       (count(*) FILTER (WHERE c = 1) - count(*) FILTER (WHERE c = 1 AND p = 1))::DOUBLE
         / count(*) FILTER (WHERE c = 1) AS abandonment_rate
FROM u GROUP BY date HAVING count(*) FILTER (WHERE c = 1) > 0
ORDER BY date ASC NULLS FIRST
"""

TOP_PRODUCTS_PER_DAY_SQL = """
SELECT date, rank::INTEGER AS rank, product_id, product_name, total_revenue, purchase_count FROM (
  SELECT date, product_id, product_name, sum(revenue) AS total_revenue, count(*) AS purchase_count,
         row_number() OVER (PARTITION BY date ORDER BY sum(revenue) DESC NULLS LAST,
                            product_id ASC NULLS FIRST, product_name ASC NULLS FIRST) AS rank
  FROM curated_history WHERE event_type = 'purchase'
  GROUP BY date, product_id, product_name)
WHERE rank <= 3
ORDER BY date ASC NULLS FIRST, rank
"""

DAILY_CATEGORY_REVENUE_SQL = """
SELECT year, month, day, product_category, count(*) AS purchase_count, sum(revenue) AS total_revenue
FROM curated_history WHERE event_type = 'purchase'
GROUP BY year, month, day, product_category
ORDER BY year DESC NULLS LAST, month DESC NULLS LAST, day DESC NULLS LAST,
         total_revenue DESC NULLS LAST, product_category ASC NULLS FIRST
"""

WEEKLY_RETENTION_SQL = """
WITH weeks AS (SELECT DISTINCT user_id, date_trunc('week', event_timestamp)::DATE AS week FROM curated_history
               WHERE event_timestamp IS NOT NULL AND user_id <> ''),
     firsts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
     sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM firsts GROUP BY cohort_week)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_no, cohort_users, count(*) AS active_users,
       count(*)::DOUBLE / cohort_users AS retention
FROM weeks JOIN firsts USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week_no, cohort_users
"""

BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT session_id, product_id FROM curated_history
                 WHERE event_type = 'purchase' AND session_id <> '' AND product_id <> ''),
     products AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
     pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
               FROM baskets a JOIN baskets b ON a.session_id = b.session_id AND a.product_id < b.product_id
               GROUP BY 1, 2)
SELECT product_a, product_b, baskets, x.n AS baskets_a, y.n AS baskets_b,
       baskets * (SELECT count(DISTINCT session_id) FROM baskets) / (x.n::DOUBLE * y.n) AS lift
FROM pairs JOIN products x ON x.product_id = product_a JOIN products y ON y.product_id = product_b
"""

# Report name → reference SQL, for the reports that have one.
REPORT_SQL = {
    "bought_together": BOUGHT_TOGETHER_SQL,
    "weekly_retention": WEEKLY_RETENTION_SQL,
    "top_products_brief": TOP_PRODUCTS_BRIEF_SQL,
    "total_events": TOTAL_EVENTS_SQL,
    "partition_count": PARTITION_COUNT_SQL,
    "monthly_category_revenue": MONTHLY_CATEGORY_REVENUE_SQL,
    "daily_active_users": DAILY_ACTIVE_USERS_SQL,
    "user_activity": USER_ACTIVITY_SQL,
    "product_funnel": PRODUCT_FUNNEL_SQL,
    "session_summary": SESSION_SUMMARY_SQL,
    "fill_defaults": FILL_DEFAULTS_SQL,
    "dedupe_events": DEDUPE_EVENTS_SQL,
    "revenue_reconciliation": REVENUE_RECONCILIATION_SQL,
    "cart_abandonment": CART_ABANDONMENT_SQL,
    "top_products_per_day": TOP_PRODUCTS_PER_DAY_SQL,
    "daily_category_revenue": DAILY_CATEGORY_REVENUE_SQL,
}
