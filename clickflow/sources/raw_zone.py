"""Write events back to the raw zone as gzip NDJSON in year/month/day folders.

Used to replay curated events into the raw zone. Each row becomes one JSON
object on its own line (NULL values left out, non-ASCII text kept as UTF-8);
``event_timestamp`` is written as ISO 8601 UTC text with microseconds and 'Z'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.functions.timestamps import iso_utc_text, parse_iso_timestamp
from clickflow.schema import CURATED_COLUMNS, CURATED_DATA_COLUMNS, CURATED_SCHEMA, PARTITION_COLUMNS


def encode_events(curated: DataFrame) -> DataFrame:
    """Curated rows → ``value`` (one JSON line) + partition columns."""
    fields = [iso_utc_text(F.col(c)).alias(c) if c == "event_timestamp" else F.col(c)
              for c in CURATED_DATA_COLUMNS]
    return curated.select(F.to_json(F.struct(*fields), {"ignoreNullFields": "true"}).alias("value"),
                          *PARTITION_COLUMNS)


def write_ndjson(curated: DataFrame, root: str) -> None:
    """Write curated rows as gzip NDJSON under ``year=/month=/day=`` folders."""
    (encode_events(curated).hint("rebalance", *PARTITION_COLUMNS)
     .write.mode("append").partitionBy(*PARTITION_COLUMNS)
     .option("compression", "gzip").text(root))


def read_ndjson(spark: SparkSession, root: str) -> DataFrame:
    """Read files written by :func:`write_ndjson` back into the 22 curated columns."""
    schema = T.StructType([T.StructField("value", T.StringType())]
                          + [T.StructField(c, T.StringType()) for c in PARTITION_COLUMNS])
    text = spark.read.schema(schema).option("lineSep", "\n").text(root)
    data_schema = T.StructType([
        T.StructField(f.name, T.StringType() if f.name == "event_timestamp" else f.dataType)
        for f in CURATED_SCHEMA.fields if f.name in CURATED_DATA_COLUMNS])
    parsed = text.select(F.from_json("value", data_schema).alias("j"), *PARTITION_COLUMNS)
    cols = {c: F.col("j")[c] for c in CURATED_DATA_COLUMNS}
    cols["event_timestamp"] = parse_iso_timestamp(F.col("j")["event_timestamp"])
    return parsed.select(*[cols[c].alias(c) if c in cols else F.col(c) for c in CURATED_COLUMNS])
