"""Land an incoming stream of raw event lines as gzip NDJSON in the raw zone.

Files go under ``year=YYYY/month=MM/day=DD/`` of the arrival time (UTC). A file
never spans more than one 60-second arrival window nor more than 5 MB of
text, the delivery buffer's flush rule. Lines are written unchanged.

Each micro-batch is grouped by (arrival window, bucket), where a window
holding more than the size limit is split into hash buckets of about 4 MB,
so every group is small and is written by one task. File names are derived
from the batch id, window, bucket and part number, so a replayed micro-batch
rewrites the same files instead of adding copies.
"""

from __future__ import annotations

import gzip

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions.timestamps import date_text, utc_date

FLUSH_SECONDS = 60
FLUSH_BYTES = 5 * 1024 * 1024
_BUCKET_BYTES = 4 * 1024 * 1024

LANDED_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("year", T.StringType()),
    T.StructField("month", T.StringType()), T.StructField("day", T.StringType()),
    T.StructField("lines", T.LongType()), T.StructField("bytes", T.LongType())])


def file_system(root: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a root and the path there; takes the URIs that Spark takes (``s3a:``, ``file:/``) and plain paths."""
    scheme, colon, path = root.partition(":")
    if not colon or "/" in scheme:
        return pafs.LocalFileSystem(), root
    if scheme == "file":
        return pafs.LocalFileSystem(), "/" + path.lstrip("/")
    return pafs.FileSystem.from_uri(f"s3:{path}" if scheme in ("s3a", "s3n") else root)


def _writer(root: str, flush_bytes: int, batch_id: int):
    def write(group: pd.DataFrame) -> pd.DataFrame:
        fs, base = file_system(root)
        first = group.iloc[0]
        folder = f"{base.rstrip('/')}/year={first['year']}/month={first['month']}/day={first['day']}"
        fs.create_dir(folder, recursive=True)
        group = group.sort_values(["arrival", "seq"], kind="stable")
        out, part, buf, size = [], 0, [], 0

        def flush():
            nonlocal part, buf, size
            if not buf:
                return
            name = f"{folder}/landed-{batch_id:08d}-{first['window']}-{int(first['bucket']):04d}-{part:03d}.gz"
            with fs.open_output_stream(name, compression=None) as f:
                f.write(gzip.compress("".join(buf).encode("utf-8")))
            out.append((name, first["year"], first["month"], first["day"], len(buf), size))
            part, buf, size = part + 1, [], 0

        for line in group["line"]:
            text = line + "\n"
            n = len(text.encode("utf-8"))
            if buf and size + n > flush_bytes:
                flush()
            buf.append(text)
            size += n
        flush()
        return pd.DataFrame(out, columns=["path", "year", "month", "day", "lines", "bytes"])
    return write


def land_batch(batch: DataFrame, root: str, batch_id: int, arrival_col: str = "arrival",
               flush_seconds: int = FLUSH_SECONDS, flush_bytes: int = FLUSH_BYTES) -> DataFrame:
    """Write one batch of lines (``line`` + arrival time) as gzip NDJSON; return the files written.

    File names carry the batch id, window, bucket and part, so a replay of the
    same batch overwrites its own files and never touches another batch's.
    """
    window_us = flush_seconds * 1_000_000
    us = F.unix_micros(F.col(arrival_col))
    d = utc_date(F.col(arrival_col))
    staged = batch.select(
        "line", F.col(arrival_col).alias("arrival"),
        # The row position keeps identical lines of one instant apart, so a burst
        # of copies spreads over the buckets; a replayed batch reproduces it.
        F.xxhash64("line", F.col(arrival_col), F.monotonically_increasing_id()).alias("seq"),
        date_text(d).alias("_d"),
        (F.floor(us / F.lit(window_us)) * F.lit(window_us)).alias("window"),
        F.octet_length("line").alias("_bytes"))
    per_window = staged.groupBy("window").agg((F.sum("_bytes") + F.count(F.lit(1))).alias("_wbytes"))
    buckets = per_window.select(
        F.col("window").alias("_w"),
        F.greatest(F.ceil(F.col("_wbytes") / F.lit(_BUCKET_BYTES)), F.lit(1)).alias("_n"))
    # One row per arrival window of the batch: bounded by the batch's duration.
    tagged = staged.join(F.broadcast(buckets), staged["window"] == buckets["_w"])
    grouped = tagged.select(
        "line", "arrival", "seq", "window",
        F.pmod(F.col("seq"), F.col("_n")).alias("bucket"),
        F.substring("_d", 1, 4).alias("year"), F.substring("_d", 6, 2).alias("month"),
        F.substring("_d", 9, 2).alias("day"))
    return grouped.groupBy("window", "bucket").applyInPandas(_writer(root, flush_bytes, batch_id),
                                                             LANDED_FILE_SCHEMA)


def start_landing(lines: DataFrame, root: str, checkpoint: str, arrival_col: str = "arrival",
                  available_now: bool = False, interval: str = "60 seconds") -> StreamingQuery:
    """Start landing a streaming DataFrame of raw lines into the raw zone at ``root``."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch, root, batch_id, arrival_col).write.format("noop").mode("overwrite").save()

    writer = lines.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines read back with their arrival-date folders: line, year, month, day."""
    schema = T.StructType([T.StructField("value", T.StringType())]
                          + [T.StructField(c, T.StringType()) for c in ("year", "month", "day")])
    return (spark.read.schema(schema).option("lineSep", "\n").text(root)
            .select(F.col("value").alias("line"), "year", "month", "day"))
