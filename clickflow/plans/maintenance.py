"""Table maintenance jobs: idempotent merge, day rebuild, report refresh, catalog, compaction, export.

All take storage locations or catalog names as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.operators import landed as ld
from clickflow.operators.curated import dedupe_events, rows_to_insert
from clickflow.operators.reports import daily_revenue, events_by_type
from clickflow.operators.transform import unify_defaults
from clickflow.schema import CURATED_COLUMNS, PARTITION_COLUMNS
from clickflow.sources import curated_table


def new_rows_from_lines(lines: DataFrame) -> DataFrame:
    """Curated rows of landed lines, one per event id (earliest), id-less rows all kept."""
    return dedupe_events(ld.transform_events(lines).select(*CURATED_COLUMNS))


def merge_into_curated(spark: SparkSession, new_rows: DataFrame, table_path: str, changes_path: str) -> DataFrame:
    """Insert rows whose event id the table lacks (id-less rows unless an identical row exists).

    The rows to insert are first written as a change set to ``changes_path``
    (a new location per merge) and then appended from there, so the append
    does not re-evaluate the comparison against a table it has already
    changed. Existing rows are never touched; merging the same input again
    inserts nothing. Returns the change set.
    """
    existing = curated_table.read(spark, table_path)
    (rows_to_insert(new_rows, existing).hint("rebalance", *PARTITION_COLUMNS)
     .write.mode("errorifexists").partitionBy(*PARTITION_COLUMNS).parquet(changes_path))
    changes = curated_table.read(spark, changes_path)
    curated_table.append(changes, table_path)
    return changes


def write_daily_report(report: DataFrame, path: str) -> None:
    """Store the daily revenue report at a new ``path``, partitioned by date (one small file per date)."""
    report.repartition(*PARTITION_COLUMNS).write.mode("errorifexists").partitionBy(*PARTITION_COLUMNS).parquet(path)


def refresh_daily_report(spark: SparkSession, report_path: str, table_path: str, changes: DataFrame) -> None:
    """Recompute and replace only the report dates that received rows in ``changes``.

    Dynamic partition overwrite replaces exactly the date partitions present
    in the recomputed rows; all other report rows stay as written.
    """
    # One value per day; as a filter on the partition columns they select the folders to read.
    date = F.concat_ws("/", *[F.coalesce(c, F.lit("")) for c in PARTITION_COLUMNS])
    touched = [row.touched for row in changes.select(date.alias("touched")).distinct().collect()]
    recomputed = daily_revenue(curated_table.read(spark, table_path).where(date.isin(touched)))
    (recomputed.repartition(*PARTITION_COLUMNS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITION_COLUMNS).parquet(report_path))


def read_daily_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored daily revenue report with string date columns."""
    schema = T.StructType([T.StructField("purchase_count", T.LongType()),
                           T.StructField("total_revenue", T.DoubleType()),
                           T.StructField("avg_order_value", T.DoubleType())]
                          + [T.StructField(c, T.StringType()) for c in PARTITION_COLUMNS])
    return (spark.read.schema(schema).parquet(path)
            .select(*PARTITION_COLUMNS, "purchase_count", "total_revenue", "avg_order_value"))


def replace_day(spark: SparkSession, table_name: str, lines: DataFrame, year: str, month: str, day: str) -> None:
    """Rebuild one date partition of a catalog table from landed lines.

    The day's rows (late arrivals included) are deduplicated and replace the
    partition; every other partition is left untouched, and a rerun gives the
    same table.
    """
    rows = ld.transform_events(lines).select(*CURATED_COLUMNS)
    day_rows = rows.where((F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day))
    curated_table.replace_partition(spark, table_name, dedupe_events(day_rows), year, month, day)


def register_table(spark: SparkSession, table_name: str, path: str) -> None:
    """Create the curated catalog table over ``path`` (before data is added)."""
    curated_table.create_table(spark, table_name, path)


def list_partitions(spark: SparkSession, table_name: str) -> DataFrame:
    """Recover partitions written since the last call and list them with their row counts."""
    curated_table.recover_partitions(spark, table_name)
    return curated_table.partition_rows(spark, table_name)


def export_events_by_type(spark: SparkSession, events: DataFrame, path: str) -> DataFrame:
    """Write the events-by-type report as CSV with a header and read it back."""
    curated_table.export_csv(events_by_type(events), path)
    schema = T.StructType([T.StructField("event_type", T.StringType()),
                           T.StructField("event_count", T.LongType())])
    return curated_table.read_csv(spark, path, schema)


def unify_history_defaults(spark: SparkSession, table_name: str, new_path: str) -> None:
    """Turn the placeholders that one of two writers left for missing values into NULL, in the whole table."""
    files = curated_table.table_files(spark, table_name)
    rows = unify_defaults(spark.table(table_name)).hint("rebalance", *PARTITION_COLUMNS)
    curated_table.replace_rows(spark, table_name, rows, new_path, files)
