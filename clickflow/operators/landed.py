"""Jobs over landed raw lines: per-line views, audits, metrics and lateness.

Inputs are a DataFrame of lines (``object_key``, ``line_no``, ``line``) and,
where the landing time matters, the object listing (``object_key``,
``size_bytes``, ``landed_at``). Per-object figures are aggregated from the
lines first (map-side combine) and only then joined to the listing, so the
join carries one row per object; Spark picks a broadcast join only when the
listing's size statistics fall below its threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.json_lines import joined_objects, key_types, once, trim_ws
from clickflow.functions.numbers import to_double, to_int_truncated
from clickflow.functions.timestamps import (
    date_text,
    parse_iso_timestamp,
    seconds_between,
    utc_calendar_ints,
    utc_date,
    wall_clock_calendar_strings,
)
from clickflow.functions.validation import RULES, violations
from clickflow.operators.parse import KIND, classify_lines, raw_events, rejected_lines
from clickflow.operators.transform import curate
from clickflow.schema import CURATED_COLUMNS, KEPT_FIELDS, RAW_FIELDS

LINE_KEYS = ["object_key", "line_no"]


def transform_events(lines: DataFrame, compat: bool = False) -> DataFrame:
    """Every line that is one JSON object → object_key, line_no + 22 curated columns."""
    return curate(raw_events(lines, LINE_KEYS), keep=LINE_KEYS, compat=compat)


def project_events(lines: DataFrame) -> DataFrame:
    """The 15 kept raw fields as text, ``timestamp`` renamed; PII and unknown keys dropped."""
    raw = raw_events(lines, LINE_KEYS)
    return raw.select(*LINE_KEYS, *[F.col(src).alias(dst) for src, dst in KEPT_FIELDS])


def calendar_strings(lines: DataFrame) -> DataFrame:
    cols = ["event_timestamp", "year", "month", "day", "hour", "day_of_week", "date"]
    return transform_events(lines).select(*LINE_KEYS, *cols)


def calendar_ints(lines: DataFrame) -> DataFrame:
    ev = transform_events(lines).select(*LINE_KEYS, "event_timestamp")
    cal = utc_calendar_ints(F.col("event_timestamp"))
    return ev.select(*LINE_KEYS, "event_timestamp", *[c.alias(k) for k, c in cal.items()])


def calendar_wall_clock(lines: DataFrame) -> DataFrame:
    raw = raw_events(lines, LINE_KEYS, fields=["timestamp"])
    ts = parse_iso_timestamp(F.col("timestamp"))
    cal = wall_clock_calendar_strings(F.col("timestamp"), ts)
    order = ["year", "month", "day", "hour", "day_of_week", "date"]
    return raw.select(*LINE_KEYS, *[cal[k].alias(k) for k in order])


def derive_revenue(lines: DataFrame) -> DataFrame:
    return transform_events(lines).select(*LINE_KEYS, "event_type", "product_price", "quantity", "revenue")


def cast_numerics(lines: DataFrame) -> DataFrame:
    raw = raw_events(lines, LINE_KEYS, fields=["product_price", "quantity"])
    return raw.select(*LINE_KEYS, F.col("product_price").alias("price_raw"),
                      to_double(F.col("product_price")).alias("product_price"),
                      F.col("quantity").alias("quantity_raw"),
                      to_int_truncated(F.col("quantity")).alias("quantity"))


def parse_timestamp(lines: DataFrame) -> DataFrame:
    raw = raw_events(lines, LINE_KEYS, fields=["timestamp"])
    return raw.select(*LINE_KEYS, F.col("timestamp").alias("timestamp_raw"),
                      parse_iso_timestamp(F.col("timestamp")).alias("event_timestamp"))


def validate_events(lines: DataFrame) -> DataFrame:
    """Every parsed event with the list of broken rules; nothing is dropped."""
    raw = raw_events(lines, LINE_KEYS)
    v = violations(F.col("event_id"), parse_iso_timestamp(F.col("timestamp")),
                   F.col("product_price"), F.col("quantity"),
                   F.col("event_type"), F.col("device_type"))
    return (raw.select(*LINE_KEYS, "event_id", v.alias("violations"))
            .withColumn("valid", F.size("violations") == 0))


def validation_summary(lines: DataFrame) -> DataFrame:
    """Six rows, one per rule: failing rows and checked rows (one pass, no join)."""
    checked = validate_events(lines)
    wide = checked.agg(F.count(F.lit(1)).alias("checked"),
                       *[F.count_if(F.array_contains("violations", r)).alias(r) for r in RULES])
    stack = ", ".join(f"'{r}', `{r}`" for r in RULES)
    return wide.selectExpr(f"stack({len(RULES)}, {stack}) as (rule, failing)", "checked")


def quarantine_malformed(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not one JSON object, with the reason."""
    return rejected_lines(lines, LINE_KEYS)


def rescue_joined_events(lines: DataFrame) -> DataFrame:
    """Events of lines in which several objects were joined: object_key, line_no, part_no + 22 curated columns.

    A line with anything besides whole objects yields nothing.
    """
    parts = lines.select(*LINE_KEYS, F.posexplode(joined_objects(trim_ws(F.col("line")))).alias("pos", "line"))
    keys = [*LINE_KEYS, "part_no"]
    return curate(raw_events(parts.withColumn("part_no", F.col("pos") + 1), keys), keep=keys)


def _line_counts(lines: DataFrame, with_ts: bool = False) -> DataFrame:
    """Per object: lines, blank, accepted, rejected (and newest event time)."""
    classified = classify_lines(lines, fields=["timestamp"] if with_ts else ["event_id"])
    kind = F.col(KIND)
    aggs = [F.count(F.lit(1)).alias("lines"),
            F.count_if(kind == "blank").alias("blank"),
            F.count_if(kind == "object").alias("accepted"),
            F.count_if(kind.isin("not_object", "not_json")).alias("rejected")]
    if with_ts:
        ts = F.when(kind == "object", parse_iso_timestamp(F.col("raw")["timestamp"]))
        aggs.append(F.max(ts).alias("newest_event"))
    return classified.groupBy("object_key").agg(*aggs)


def ingest_audit(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Per listed object (empty ones too): lines, blank, accepted, rejected."""
    counts = _line_counts(lines)
    cols = ["lines", "blank", "accepted", "rejected"]
    return (objects.select("object_key").join(counts, "object_key", "left")
            .select("object_key", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]))


_US_PER_MINUTE = 60_000_000


def minute_start(ts_col: str) -> F.Column:
    """Start of the UTC minute of an instant (independent of the session zone)."""
    us = F.unix_micros(F.col(ts_col))
    return F.timestamp_micros(F.floor(us / F.lit(_US_PER_MINUTE)) * F.lit(_US_PER_MINUTE))


def metrics_by_minute(rows: DataFrame, alarm_rate: float = 0.05) -> DataFrame:
    """Per-minute ingest metrics from per-object (or finer) contribution rows.

    ``rows`` hold landed_at, objects (objects the row stands for), size_bytes,
    records, rejected and newest_event (NULL when no dated event).
    """
    grouped = (rows.withColumn("window_start", minute_start("landed_at"))
               .groupBy("window_start")
               .agg(F.coalesce(F.sum("objects"), F.lit(0)).cast("bigint").alias("objects"),
                    F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("records"),
                    F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("bytes"),
                    F.coalesce(F.sum("rejected"), F.lit(0)).cast("bigint").alias("rejected"),
                    F.max("landed_at").alias("last_landed"),
                    F.max("newest_event").alias("newest_event")))
    return finalize_metrics(grouped, alarm_rate)


def finalize_metrics(grouped: DataFrame, alarm_rate: float = 0.05) -> DataFrame:
    """Error rate, alarm and freshness from per-minute sums (a projection only)."""
    rate = F.when(F.col("records") != 0, F.col("rejected") / F.col("records").cast("double"))
    return grouped.select(
        "window_start", F.col("objects").cast("bigint").alias("objects"),
        F.col("records").cast("bigint").alias("records"), F.col("bytes").cast("bigint").alias("bytes"),
        F.col("rejected").cast("bigint").alias("rejected"),
        rate.alias("error_rate"),
        F.coalesce(rate > F.lit(alarm_rate), F.lit(False)).alias("alarm"),
        seconds_between(F.col("last_landed"), F.col("newest_event")).alias("freshness_seconds"))


def per_object_ingest(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Listing rows joined with per-object record, reject and newest-event figures."""
    counts = _line_counts(lines, with_ts=True).select(
        "object_key", (F.col("lines") - F.col("blank")).alias("records"), "rejected", "newest_event")
    return (objects.select("object_key", "landed_at", "size_bytes", F.lit(1).alias("objects"))
            .join(counts, "object_key", "left"))


def ingest_metrics(lines: DataFrame, objects: DataFrame, alarm_rate: float = 0.05) -> DataFrame:
    """Per landing minute: objects, records, bytes, rejects, error rate, alarm, freshness."""
    return metrics_by_minute(per_object_ingest(lines, objects), alarm_rate)


def _landed_date(objects: DataFrame) -> DataFrame:
    return objects.select("object_key", "landed_at", date_text(utc_date(F.col("landed_at"))).alias("landed_date"))


def late_events(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Events in an object that landed on a later UTC date than the event's date."""
    ev = (transform_events(lines).where(F.col("event_timestamp").isNotNull())
          .select(*LINE_KEYS, "event_id", F.col("date").alias("event_date")))
    joined = ev.join(_landed_date(objects).drop("landed_at"), "object_key")
    days = F.datediff(F.to_date("landed_date"), F.to_date("event_date"))
    return (joined.where(F.col("event_date") < F.col("landed_date"))
            .select(*LINE_KEYS, "event_id", "event_date", "landed_date", days.alias("days_late")))


def object_freshness(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Per object with dated events: how far its events lag behind its landing."""
    per_obj = (transform_events(lines).where(F.col("event_timestamp").isNotNull())
               .groupBy("object_key")
               .agg(F.count(F.lit(1)).alias("events"),
                    F.min("event_timestamp").alias("_first"), F.max("event_timestamp").alias("_last")))
    joined = per_obj.join(objects.select("object_key", "landed_at"), "object_key")
    return joined.select("object_key", "landed_at", "events",
                         seconds_between(F.col("landed_at"), F.col("_last")).alias("min_lag_seconds"),
                         seconds_between(F.col("landed_at"), F.col("_first")).alias("max_lag_seconds"))


def duplicate_deliveries(lines: DataFrame) -> DataFrame:
    """Event ids carried by more than one row, with copies, objects and agreement.

    Agreement compares the smallest and largest whole row per id (NULL equal to
    NULL); both are partial aggregates, so a hot id is reduced map-side.
    """
    ev = transform_events(lines).where(F.col("event_id").isNotNull() & (F.col("event_id") != ""))
    row = F.struct(*[F.col(c) for c in CURATED_COLUMNS])
    return (ev.groupBy("event_id")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count_distinct("object_key").alias("objects"),
                 F.min(row).alias("_lo"), F.max(row).alias("_hi"))
            .where(F.col("deliveries") > 1)
            .select("event_id", "deliveries", "objects",
                    F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")))


def raw_field_inventory(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Per landing day and top-level key: lines holding it, JSON nulls, value types.

    A key repeated inside one line counts once (its last value). Figures are
    combined per object first and joined to the listing afterwards.
    """
    classified = classify_lines(lines, fields=["event_id"]).where(F.col(KIND) == "object")
    # Parsed inside a one-row generator so the map is built once per line,
    # not once for each of its uses below.
    types = once(trim_ws(F.col("line")), key_types)
    parsed = classified.select("object_key", F.inline(F.array(F.struct(types.alias("m")))))
    entries = parsed.select("object_key", F.map_keys("m").alias("ks"),
                            F.posexplode(F.map_entries("m")).alias("pos", "e"))
    later = F.slice(F.col("ks"), F.col("pos") + 2, F.greatest(F.size("ks") - F.col("pos") - 1, F.lit(0)))
    fields = (entries.where(~F.array_contains(later, F.col("e.key")))
              .select("object_key", F.col("e.key").alias("field"),
                      F.col("e.value").alias("jtype")))
    per_obj = (fields.groupBy("object_key", "field")
               .agg(F.count(F.lit(1)).alias("lines"),
                    F.count_if(F.col("jtype") == "null").alias("nulls"),
                    F.collect_set(F.when(F.col("jtype") != "null", F.col("jtype"))).alias("types")))
    dated = per_obj.join(_landed_date(objects).drop("landed_at"), "object_key")
    return (dated.groupBy("landed_date", "field")
            .agg(F.sum("lines").cast("bigint").alias("lines"), F.sum("nulls").cast("bigint").alias("nulls"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("types")))).alias("types"))
            .withColumn("declared", F.col("field").isin(RAW_FIELDS)))


def path_partition(objects: DataFrame) -> DataFrame:
    """year, month, day from the ``key=value`` folder segments of each object key."""
    segs = F.split(F.col("object_key"), "/")
    folders = F.slice(segs, 1, F.greatest(F.size(segs) - 1, F.lit(0)))

    def part(name: str) -> F.Column:
        prefix = f"{name}="
        hit = F.filter(folders, lambda s: s.startswith(prefix))
        return F.when(F.size(hit) > 0, F.substring(F.element_at(hit, 1), len(prefix) + 1, 1 << 20))

    out = objects.select("object_key", part("year").alias("year"), part("month").alias("month"),
                         part("day").alias("day"))
    return out.withColumn("has_path_date", F.col("year").isNotNull() & F.col("month").isNotNull()
                          & F.col("day").isNotNull())


def first_record_dates(lines: DataFrame) -> DataFrame:
    """Per object: UTC date of the dated event on its lowest line number."""
    ev = transform_events(lines).where(F.col("event_timestamp").isNotNull())
    return (ev.groupBy("object_key")
            .agg(F.min_by(F.struct("year", "month", "day"), F.col("line_no")).alias("d"))
            .select("object_key", F.col("d.year").alias("fy"), F.col("d.month").alias("fm"),
                    F.col("d.day").alias("fd")))


def partition_fallback(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Date each object by its path, else by its first dated record."""
    paths = path_partition(objects)
    joined = paths.join(first_record_dates(lines), "object_key", "left")
    from_path = F.col("has_path_date")
    return joined.select(
        "object_key",
        F.when(from_path, F.col("year")).otherwise(F.col("fy")).alias("year"),
        F.when(from_path, F.col("month")).otherwise(F.col("fm")).alias("month"),
        F.when(from_path, F.col("day")).otherwise(F.col("fd")).alias("day"),
        F.when(from_path, F.lit("path")).when(F.col("fy").isNotNull(), F.lit("first_record")).alias("source"))
