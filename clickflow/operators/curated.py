"""Jobs over the curated event table: deduplication, PII scan, merges, reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.pii import PII_KINDS
from clickflow.schema import CURATED_COLUMNS, CURATED_SCHEMA


def _has_id() -> Column:
    return F.col("event_id").isNotNull() & (F.col("event_id") != F.lit(""))


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per non-empty event id: the earliest, ties broken on the other columns.

    Rows without an id (NULL or '') are all kept: each gets a number of its own
    to group by, so one aggregation reads the input once. The winner per id is the
    minimum of a struct ordered as (timestamp is NULL, timestamp, remaining
    columns in table order); struct ordering puts NULL fields first, as
    required for the tie-break. ``min`` is a partial aggregate, so an id that
    repeats many times is reduced on the map side before the shuffle.
    """
    others = [c for c in CURATED_COLUMNS if c not in ("event_id", "event_timestamp")]
    key = F.struct(F.col("event_timestamp").isNull().alias("_ts_null"),
                   F.col("event_timestamp").alias("event_timestamp"),
                   *[F.col(c) for c in others])
    numbered = events.select(*CURATED_COLUMNS, F.when(~_has_id(), F.monotonically_increasing_id()).alias("_row"))
    winners = numbered.groupBy("event_id", "_row").agg(F.min(key).alias("w"))
    return winners.select("event_id", *[F.col("w")[c].alias(c) for c in ["event_timestamp", *others]]).select(*CURATED_COLUMNS)


def pii_scan(events: DataFrame) -> DataFrame:
    """One row per (row, string column, kind) where an email or IPv4 address appears."""
    string_cols = [f.name for f in CURATED_SCHEMA.fields if f.dataType.typeName() == "string"]
    hits = [F.when(F.col(c).contains(needle) & F.col(c).rlike(pattern),
                   F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("kind")))
            for c in string_cols for kind, pattern, needle in PII_KINDS]
    found = events.select("event_id", F.array_compact(F.array(*hits)).alias("hits"))
    return (found.where(F.size("hits") > 0)
            .select("event_id", F.explode("hits").alias("h"))
            .select("event_id", "h.column_name", "h.kind"))


def load_reconciliation(raw_events: DataFrame, curated: DataFrame) -> DataFrame:
    """Per event date of the raw events: raw and curated rows and ids, ids never curated.

    ``raw_events`` are curated rows derived from the landed lines (with ``date``).
    The raw side is reduced once to (date, event_id, rows) and flagged with a
    left join against the distinct curated ids; one aggregation per date then
    gives rows, ids and missing ids, so the raw lines are parsed once.
    """
    pairs = (raw_events.where(F.col("date").isNotNull())
             .groupBy("date", "event_id").agg(F.count(F.lit(1)).alias("_n")))
    known = curated.where(_has_id()).select("event_id").distinct().withColumn("_known", F.lit(True))
    flagged = pairs.join(known, "event_id", "left")
    raw_agg = flagged.groupBy("date").agg(
        F.sum("_n").cast("bigint").alias("raw_rows"),
        F.count_if(_has_id()).alias("raw_ids"),
        F.count_if(_has_id() & F.col("_known").isNull()).alias("missing_ids"))
    cur = curated.where(F.col("date").isNotNull()).select("date", "event_id")
    cur_agg = cur.groupBy("date").agg(F.count(F.lit(1)).alias("curated_rows"),
                                      F.count_distinct(F.when(_has_id(), F.col("event_id"))).alias("curated_ids"))
    out = raw_agg.join(cur_agg, "date", "left")
    return out.select("date", "raw_rows", "raw_ids",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("curated_rows", "curated_ids", "missing_ids")])


def rows_to_insert(new_rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Rows of ``new_rows`` that an idempotent merge adds to ``existing``.

    A row with a non-empty id is inserted unless the table holds that id; a row
    without an id is inserted unless an identical row (all 22 columns, NULL
    equal to NULL) is already stored. ``new_rows`` should be deduplicated.
    """
    with_id = new_rows.where(_has_id())
    known_ids = existing.where(_has_id()).select("event_id").distinct()
    by_id = with_id.join(known_ids, "event_id", "left_anti").select(*CURATED_COLUMNS)
    # Identical id-less copies are collapsed to (row, copies) before the
    # comparison, so a row repeated many times never lands whole in one task;
    # the copies are restored afterwards.
    no_id = (new_rows.where(F.coalesce(F.col("event_id"), F.lit("")) == F.lit(""))
             .groupBy(*CURATED_COLUMNS).agg(F.count(F.lit(1)).alias("_copies")))
    stored_no_id = (existing.where(F.coalesce(F.col("event_id"), F.lit("")) == F.lit(""))
                    .select(*[F.col(c).alias(f"_s_{c}") for c in CURATED_COLUMNS]).distinct())
    cond = [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in CURATED_COLUMNS]
    by_row = (no_id.join(stored_no_id, cond, "left_anti")
              .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
              .select(*CURATED_COLUMNS))
    return by_id.unionByName(by_row)
