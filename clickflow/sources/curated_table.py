"""The curated table on storage: partitioned Parquet, catalog entry and maintenance.

The table is Snappy Parquet partitioned by the zero-padded strings ``year``,
``month`` and ``day`` (rows without a timestamp go to the default partition).
Partition values are always read as strings by passing the curated schema to
the reader, so ``month=01`` never turns into the integer 1.

Writes rebalance rows on the partition columns first (the ``REBALANCE`` hint):
adaptive execution then sizes the write tasks and splits a hot date across
several tasks instead of sending it to one.
"""

from __future__ import annotations

import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.schema import CURATED_COLUMNS, CURATED_SCHEMA, PARTITION_COLUMNS
from clickflow.sources import once


def _rebalanced(df: DataFrame) -> DataFrame:
    return df.hint("rebalance", *PARTITION_COLUMNS)


def append(curated: DataFrame, path: str) -> None:
    """Append curated rows to the partitioned table at ``path``."""
    (_rebalanced(curated.select(*CURATED_COLUMNS)).write.mode("append")
     .partitionBy(*PARTITION_COLUMNS).parquet(path))


def read(spark: SparkSession, path: str, schema: T.StructType = CURATED_SCHEMA) -> DataFrame:
    """Read the table back with string partition columns, columns in table order."""
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Read with the union of all file schemas (columns added later are NULL in old files).

    The data schema is discovered with ``mergeSchema``; partition columns are
    then declared as strings so their zero padding survives.
    """
    merged = spark.read.option("mergeSchema", "true").parquet(path).schema
    data = [f for f in merged.fields if f.name not in PARTITION_COLUMNS]
    schema = T.StructType(data + [T.StructField(c, T.StringType()) for c in PARTITION_COLUMNS])
    return spark.read.schema(schema).parquet(path)


def create_table(spark: SparkSession, name: str, path: str,
                 schema: T.StructType = CURATED_SCHEMA) -> None:
    """Create the catalog table over ``path`` (string partitions) unless it exists.

    Create it before the first write: partitioning and string partition types
    then come from this definition, not from inference.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(f"`{c}`" for c in PARTITION_COLUMNS)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
              f"PARTITIONED BY ({parts}) LOCATION '{path}'")


def recover_partitions(spark: SparkSession, name: str) -> None:
    """Register date directories written since the last recovery."""
    spark.catalog.recoverPartitions(name)


def add_partitions(spark: SparkSession, name: str, path: str, load: str) -> None:
    """Make the dates that the folder ``load`` holds visible in the catalog table over ``path``.

    Costs one entry per date of the load, however many dates the table has.
    """
    pattern = spark._jvm.org.apache.hadoop.fs.Path(load + "/" + "/".join(f"{c}=*" for c in PARTITION_COLUMNS))
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    dates = ["/".join(folder.getPath().toString().split("/")[-3:]) for folder in found]
    if dates:
        parts = " ".join(f"PARTITION ({_partition_spec(date)}) LOCATION '{path}/{date}'" for date in dates)
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {parts}")
    spark.catalog.refreshTable(name)


def partition_rows(spark: SparkSession, name: str) -> DataFrame:
    """One row per partition the catalog lists, with the rows the table returns for it."""
    listed = spark.sql(f"SHOW PARTITIONS {name}")
    spec = F.col("partition")

    def value(c: str) -> F.Column:
        v = F.regexp_extract(spec, rf"(?:^|/){c}=([^/]*)", 1)
        return F.when(v != F.lit("__HIVE_DEFAULT_PARTITION__"), F.url_decode(v))

    parts = listed.select(*[value(c).alias(c) for c in PARTITION_COLUMNS])
    counts = spark.table(name).groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))
    cond = [parts[c].eqNullSafe(counts[c]) for c in PARTITION_COLUMNS]
    joined = parts.join(counts, cond, "left")
    return joined.select(*[parts[c] for c in PARTITION_COLUMNS],
                         F.coalesce(counts["rows"], F.lit(0)).cast("bigint").alias("rows"))


def replace_partition(spark: SparkSession, name: str, rows: DataFrame, year: str, month: str, day: str) -> None:
    """Replace one date partition of a catalog table with ``rows``; others stay untouched.

    A static ``INSERT OVERWRITE ... PARTITION`` clears the partition even when
    ``rows`` is empty, and reruns give the same table.
    """
    view = f"_replace_{uuid.uuid4().hex}"
    data_cols = [c for c in CURATED_COLUMNS if c not in PARTITION_COLUMNS]
    rows.select(*data_cols).createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (year='{year}', month='{month}', day='{day}') "
                  f"SELECT {', '.join(f'`{c}`' for c in data_cols)} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def compact(spark: SparkSession, name: str, new_path: str, target_file_bytes: int = 128 * 1024 * 1024) -> None:
    """Rewrite a catalog table into few files of at most ``target_file_bytes`` per date.

    The current files are sized per partition from file metadata (one small row
    per date). Each date is rewritten by a job of its own, as many at a time as the
    cluster has cores. If it fits one file, one task copies it, without a shuffle.
    Else its rows are dealt to hash buckets of half the target size, which leaves
    room for uneven ones. See :func:`replace_rows` for how the new files take the
    place of the old ones.
    """
    files = table_files(spark, name)
    table = spark.table(name)
    data_cols = [c for c in CURATED_COLUMNS if c not in PARTITION_COLUMNS]
    per_file = table.select(*PARTITION_COLUMNS, F.col("_metadata.file_path").alias("f"),
                            F.col("_metadata.file_size").alias("s")).distinct()
    sizes = {tuple(row[c] for c in PARTITION_COLUMNS): row["bytes"]
             for row in per_file.groupBy(*PARTITION_COLUMNS).agg(F.sum("s").alias("bytes")).collect()}

    def rewrite(partition: str) -> None:
        values = _partition_values(partition)
        size = sizes.get(tuple(values[c] for c in PARTITION_COLUMNS))
        if size is None:  # a date without rows
            return
        rows = table.where(reduce(and_, [F.col(c).eqNullSafe(F.lit(v)) for c, v in values.items()])).select(*data_cols)
        if size <= 0.9 * target_file_bytes:
            rows = rows.coalesce(1)
        else:
            n = math.ceil(2 * size / target_file_bytes)
            rows = rows.repartition(n, F.pmod(F.xxhash64(*data_cols), F.lit(n)))
        rows.write.mode("errorifexists").parquet(f"{new_path}/{partition}")

    partitions = [row["partition"] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()]
    with ThreadPoolExecutor(spark.sparkContext.defaultParallelism) as pool:
        list(pool.map(rewrite, partitions))
    _repoint(spark, name, new_path, files)


def replace_rows(spark: SparkSession, name: str, rows: DataFrame, new_path: str, files: frozenset[str]) -> None:
    """Put ``rows``, made from the ``files`` of a catalog table, in place of its contents.

    They are written to ``new_path``; then each partition is repointed there with
    one metadata change. As rows keep their date, a reader by name sees old or new
    rows of a date, never both and never none. If other files have appeared in the
    table meanwhile, nothing is changed and the job has to be run again, with
    another path. The old files stay for readers that are still at work, until
    someone deletes them.
    """
    rows.write.mode("errorifexists").partitionBy(*PARTITION_COLUMNS).parquet(new_path)
    _repoint(spark, name, new_path, files)


def _repoint(spark: SparkSession, name: str, new_path: str, files: frozenset[str]) -> None:
    """Make a catalog table that still consists of ``files`` read the dates under ``new_path``."""
    if table_files(spark, name) != files:
        raise RuntimeError(f"{name} has changed while it was rewritten; run the job again")
    # One entry per date.
    for row in spark.sql(f"SHOW PARTITIONS {name}").collect():
        spec = _partition_spec(row["partition"])
        spark.sql(f"ALTER TABLE {name} PARTITION ({spec}) SET LOCATION '{once.make_folder(spark, new_path + '/' + row['partition'])}'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{new_path}'")
    spark.catalog.refreshTable(name)


def table_files(spark: SparkSession, name: str) -> frozenset[str]:
    """The files that a catalog table consists of now."""
    spark.catalog.refreshTable(name)
    return frozenset(spark.table(name).inputFiles())


def location(spark: SparkSession, name: str) -> str:
    """The folder to which a catalog table adds new dates."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]


def _partition_values(partition: str) -> dict[str, str | None]:
    """``year=2026/month=01/day=30`` → its values by column (default → None)."""
    values = {k: unquote(v) for k, v in (kv.split("=", 1) for kv in partition.split("/"))}
    return {k: None if v == "__HIVE_DEFAULT_PARTITION__" else v for k, v in values.items()}


def _partition_spec(partition: str) -> str:
    """``year=2026/month=01/day=30`` → ``year='2026', month='01', day='30'`` (default → null)."""
    return ", ".join(f"{k}=null" if v is None else f"{k}='{v}'" for k, v in _partition_values(partition).items())


def export_csv(report: DataFrame, path: str) -> None:
    """Write a report as one UTF-8 CSV file with a header into a new folder ``path``.

    NULL becomes an empty unquoted field, the empty string a quoted empty
    field (``""``), so both survive a read-back; quotes inside values are
    doubled (RFC 4180). Each write task produces one file with its own header;
    adaptive execution merges a small report into one task and so one file,
    while a large report is still written by many tasks.
    """
    (report.write.mode("errorifexists")
     .option("header", True).option("nullValue", "").option("emptyValue", '""')
     .option("quote", '"').option("escape", '"').option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


# Marker the reader substitutes for unquoted empty fields; it never occurs in data,
# so only those fields become NULL while a quoted empty field stays ''.
_UNQUOTED_EMPTY = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV written by :func:`export_csv`, keeping NULL and '' apart."""
    return (spark.read.schema(schema).option("header", True).option("nullValue", _UNQUOTED_EMPTY)
            .option("emptyValue", "").option("quote", '"').option("escape", '"')
            .option("encoding", "UTF-8").option("multiLine", True).csv(path))
