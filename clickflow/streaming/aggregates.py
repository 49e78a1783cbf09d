"""Running reports over the ingest stream.

Each is one streaming aggregation in complete mode whose full result is
rewritten to a small Parquet table after every micro-batch (``foreachBatch``
with overwrite, so a replayed batch writes the same table again). The output
folder belongs to the stream: give each running report a folder of its own. Group
counts stay small: event types, dates, landing minutes. No watermark is set
on event time, so late events always update the group they belong to.
"""

from __future__ import annotations

import gzip

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions.timestamps import parse_iso_timestamp
from clickflow.operators.landed import finalize_metrics, minute_start
from clickflow.operators.parse import KIND, classify_lines
from clickflow.sources.landed import object_key_of, split_lines
from clickflow.streaming.ingest import NO_AGE_LIMIT, curated_rows, stream_object_lines


def _overwrite_sink(path: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def _start(agg: DataFrame, path: str, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = (agg.writeStream.outputMode("complete").foreachBatch(_overwrite_sink(path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def start_event_counts(spark: SparkSession, raw_root: str, out_path: str, checkpoint: str,
                       available_now: bool = False, interval: str = "60 seconds") -> StreamingQuery:
    """Running count of ingested events per event type."""
    rows = curated_rows(stream_object_lines(spark, raw_root))
    agg = rows.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"))
    return _start(agg, out_path, checkpoint, available_now, interval)


def start_daily_revenue(spark: SparkSession, raw_root: str, out_path: str, checkpoint: str,
                        available_now: bool = False, interval: str = "60 seconds") -> StreamingQuery:
    """Running daily purchases and revenue by event date; late events update their own day."""
    rows = curated_rows(stream_object_lines(spark, raw_root))
    agg = (rows.where(F.col("event_type") == F.lit("purchase")).groupBy("year", "month", "day")
           .agg(F.count(F.lit(1)).alias("purchase_count"), F.sum("revenue").alias("total_revenue"),
                F.avg("revenue").alias("avg_order_value")))
    return _start(agg, out_path, checkpoint, available_now, interval)


@pandas_udf(T.StringType())
def _file_text(content: pd.Series, gzipped: pd.Series) -> pd.Series:
    """Decode a raw file's bytes as UTF-8, gunzipping ``.gz`` files first."""
    return pd.Series([(gzip.decompress(b) if z else bytes(b)).decode("utf-8", errors="replace")
                      for b, z in zip(content, gzipped)])


BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType())])


def start_ingest_metrics(spark: SparkSession, raw_root: str, listing: DataFrame | None, out_path: str,
                         checkpoint: str, alarm_rate: float = 0.05, available_now: bool = False,
                         interval: str = "60 seconds") -> StreamingQuery:
    """Per landing minute: objects, records, bytes, rejects, error-rate alarm, freshness.

    Files are read whole as bytes so empty objects count too. Landing time and
    stored size are the file's own modification time (millisecond precision)
    and length; when an object ``listing`` with microsecond ``landed_at`` and
    ``size_bytes`` is given, those are taken from it instead (a stream-static
    join, re-read each micro-batch, so pass a listing of the recent landing
    period rather than the whole history). One aggregation per minute combines
    a marker row per object with one row per line.
    """
    files = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
             .option("recursiveFileLookup", True).option("maxFileAge", NO_AGE_LIMIT).load(raw_root))
    keyed = files.select(object_key_of(F.col("path"), raw_root).alias("object_key"),
                         _file_text(F.col("content"), F.col("path").endswith(".gz")).alias("text"),
                         F.col("modificationTime"), F.col("length"))
    if listing is None:
        listing = spark.createDataFrame([], "object_key string, landed_at timestamp, size_bytes bigint")
    listed = listing.select("object_key", F.col("landed_at").alias("_landed"), F.col("size_bytes").alias("_size"))
    joined = keyed.join(listed, "object_key", "left").select(
        "object_key", "text",
        F.coalesce(F.col("_landed"), F.col("modificationTime")).alias("landed_at"),
        F.coalesce(F.col("_size"), F.col("length")).alias("size_bytes"))
    lines = joined.select("object_key", "landed_at", "size_bytes",
                          F.posexplode_outer(split_lines(F.col("text"))).alias("pos", "line"))
    classified = classify_lines(lines.withColumn("line", F.coalesce(F.col("line"), F.lit(""))),
                                fields=["timestamp"])
    kind = F.col(KIND)
    marker = F.col("pos").isNull() | (F.col("pos") == 0)
    has_line = F.col("pos").isNotNull()
    contrib = classified.select(
        minute_start("landed_at").alias("window_start"), "landed_at",
        marker.cast("long").alias("object"),
        F.when(marker, F.col("size_bytes")).otherwise(F.lit(0)).alias("bytes"),
        (has_line & (kind != "blank")).cast("long").alias("record"),
        (has_line & kind.isin("not_object", "not_json")).cast("long").alias("reject"),
        F.when(kind == "object", parse_iso_timestamp(F.col("raw")["timestamp"])).alias("ts"))
    agg = contrib.groupBy("window_start").agg(
        F.sum("object").alias("objects"), F.sum("record").alias("records"),
        F.sum("bytes").alias("bytes"), F.sum("reject").alias("rejected"),
        F.max("landed_at").alias("last_landed"), F.max("ts").alias("newest_event"))
    final = finalize_metrics(agg, alarm_rate)
    return _start(final, out_path, checkpoint, available_now, interval)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest complete result a running report wrote."""
    return spark.read.parquet(path)
