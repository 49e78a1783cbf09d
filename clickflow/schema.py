"""Schemas, column lists and enumerations of the clickstream data model.

Raw events arrive as flat JSON objects; the curated table keeps 15 of their
fields (``timestamp`` renamed to ``event_timestamp``) plus calendar columns,
revenue and the zero-padded ``year``/``month``/``day`` partition columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 fields of the declared raw event schema, in declared order.
RAW_FIELDS = [
    "event_id", "event_type", "timestamp", "user_id", "session_id", "page_url",
    "product_id", "product_name", "product_category", "product_price", "quantity",
    "device_type", "browser", "country", "city", "ip_address", "email",
]

# Raw fields that never reach the curated table (personal data).
PII_FIELDS = ["ip_address", "email"]

# The 15 raw fields the curated table carries, with their curated names.
KEPT_FIELDS = [
    ("event_id", "event_id"), ("event_type", "event_type"), ("timestamp", "event_timestamp"),
    ("user_id", "user_id"), ("session_id", "session_id"), ("page_url", "page_url"),
    ("product_id", "product_id"), ("product_name", "product_name"),
    ("product_category", "product_category"), ("product_price", "product_price"),
    ("quantity", "quantity"), ("device_type", "device_type"), ("browser", "browser"),
    ("country", "country"), ("city", "city"),
]

# Text columns of the curated table that come straight from raw string fields.
CURATED_TEXT_FIELDS = [
    "event_id", "event_type", "user_id", "session_id", "page_url", "product_id",
    "product_name", "product_category", "device_type", "browser", "country", "city",
]

PARTITION_COLUMNS = ["year", "month", "day"]

CURATED_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_timestamp", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page_url", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("product_price", T.DoubleType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("browser", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("hour", T.StringType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("year", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("day", T.StringType()),
])

CURATED_COLUMNS = [f.name for f in CURATED_SCHEMA.fields]

# Curated columns stored inside the Parquet files (partition columns live in the path).
CURATED_DATA_COLUMNS = [c for c in CURATED_COLUMNS if c not in PARTITION_COLUMNS]

# Documented enumerations: the seven event types and three device types.
EVENT_TYPES = ["page_view", "add_to_cart", "remove_from_cart", "purchase", "search", "login", "logout"]
DEVICE_TYPES = ["desktop", "mobile", "tablet"]

# English weekday names, Monday first, as the weekday report orders them.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Declared raw schema with typed numbers, as the whole-bucket job declares it.
DECLARED_RAW_SCHEMA = T.StructType(
    [T.StructField(f, T.DoubleType() if f == "product_price"
                   else T.IntegerType() if f == "quantity" else T.StringType())
     for f in RAW_FIELDS]
)
