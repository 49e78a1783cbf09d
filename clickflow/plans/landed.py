"""Named jobs over the landed raw lines and the raw-zone listing kept in a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators import baskets
from clickflow.operators import curated as cur
from clickflow.operators import landed as ld
from clickflow.sources.tables import curated_history, landed_lines, landed_objects


def transform_events(spark: SparkSession, tables: str) -> DataFrame:
    return ld.transform_events(landed_lines(spark, tables))


def transform_events_compat(spark: SparkSession, tables: str) -> DataFrame:
    return ld.transform_events(landed_lines(spark, tables), compat=True)


def calendar_strings(spark: SparkSession, tables: str) -> DataFrame:
    return ld.calendar_strings(landed_lines(spark, tables))


def calendar_ints(spark: SparkSession, tables: str) -> DataFrame:
    return ld.calendar_ints(landed_lines(spark, tables))


def calendar_wall_clock(spark: SparkSession, tables: str) -> DataFrame:
    return ld.calendar_wall_clock(landed_lines(spark, tables))


def derive_revenue(spark: SparkSession, tables: str) -> DataFrame:
    return ld.derive_revenue(landed_lines(spark, tables))


def project_events(spark: SparkSession, tables: str) -> DataFrame:
    return ld.project_events(landed_lines(spark, tables))


def cast_numerics(spark: SparkSession, tables: str) -> DataFrame:
    return ld.cast_numerics(landed_lines(spark, tables))


def parse_timestamp(spark: SparkSession, tables: str) -> DataFrame:
    return ld.parse_timestamp(landed_lines(spark, tables))


def validate_events(spark: SparkSession, tables: str) -> DataFrame:
    return ld.validate_events(landed_lines(spark, tables))


def validation_summary(spark: SparkSession, tables: str) -> DataFrame:
    return ld.validation_summary(landed_lines(spark, tables))


def quarantine_malformed(spark: SparkSession, tables: str) -> DataFrame:
    return ld.quarantine_malformed(landed_lines(spark, tables))


def duplicate_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    return ld.duplicate_deliveries(landed_lines(spark, tables))


def ingest_audit(spark: SparkSession, tables: str) -> DataFrame:
    return ld.ingest_audit(landed_lines(spark, tables), landed_objects(spark, tables))


def ingest_metrics(spark: SparkSession, tables: str) -> DataFrame:
    return ld.ingest_metrics(landed_lines(spark, tables), landed_objects(spark, tables))


def late_events(spark: SparkSession, tables: str) -> DataFrame:
    return ld.late_events(landed_lines(spark, tables), landed_objects(spark, tables))


def object_freshness(spark: SparkSession, tables: str) -> DataFrame:
    return ld.object_freshness(landed_lines(spark, tables), landed_objects(spark, tables))


def raw_field_inventory(spark: SparkSession, tables: str) -> DataFrame:
    return ld.raw_field_inventory(landed_lines(spark, tables), landed_objects(spark, tables))


def path_partition(spark: SparkSession, tables: str) -> DataFrame:
    return ld.path_partition(landed_objects(spark, tables))


def partition_fallback(spark: SparkSession, tables: str) -> DataFrame:
    return ld.partition_fallback(landed_lines(spark, tables), landed_objects(spark, tables))


def load_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    raw = ld.transform_events(landed_lines(spark, tables))
    return cur.load_reconciliation(raw, curated_history(spark, tables))


def search_terms(spark: SparkSession, tables: str) -> DataFrame:
    return baskets.search_terms(landed_lines(spark, tables))
