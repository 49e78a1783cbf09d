"""Readers for the tables a deployment keeps as Parquet in one folder.

Each table is ``<folder>/<name>.parquet`` (a file or a directory of part
files). Reads are lazy; column pruning and filter pushdown happen when a job
selects and filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_LINES = "landed_lines"
LANDED_OBJECTS = "landed_objects"
ARRIVAL_NOTICES = "arrival_notices"
CURATED_HISTORY = "curated_history"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text of every landed object, line by line: object_key, line_no, line."""
    return read_table(spark, folder, LANDED_LINES)


def landed_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Listing of the raw zone: object_key, size_bytes, landed_at."""
    return read_table(spark, folder, LANDED_OBJECTS)


def arrival_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Object-created notifications: message_id, sent_at, records."""
    return read_table(spark, folder, ARRIVAL_NOTICES)


def curated_history(spark: SparkSession, folder: str) -> DataFrame:
    """The curated event table as earlier runs left it (22 curated columns)."""
    return read_table(spark, folder, CURATED_HISTORY)
