"""Read the raw zone: newline-delimited JSON objects, gzip or plain, by file.

Three readers:

* :func:`scan_lines` reads the lines of chosen files splittably, each with the
  file part it comes from and its place there, from which line numbers follow.
* :func:`with_object_lines` numbers the lines of whole-file rows; streams use
  it, since delivery objects are bounded by the flush rule (60 s or 5 MB).
* :func:`read_lines` reads lines without their identity; plain files are split
  across tasks, so very large objects read in parallel.

Spark picks the codec from the file suffix (``.gz`` → gzip), so mixed folders
need no option. Object keys are the file paths relative to the zone root,
percent-decoded (``_metadata.file_path`` is a URI).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _root_marker(root: str) -> str:
    """The root as it appears inside a decoded file URI, with a trailing slash."""
    r = root.rstrip("/")
    if "://" in r:
        r = r.split("://", 1)[1]
    elif r.startswith("file:"):
        r = r[len("file:"):]
    return r.lstrip("/") + "/"


def decode_file_path(file_path: Column) -> Column:
    """Percent-decode a file URI; a literal '+' stays a plus sign."""
    return F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))


def object_key_of(file_path: Column, root: str) -> Column:
    """Object key (path relative to ``root``) of a ``_metadata.file_path`` value."""
    decoded = decode_file_path(file_path)
    marker = _root_marker(root)
    pos = F.locate(marker, decoded)
    return F.when(pos > 0, decoded.substr(pos + F.lit(len(marker)), F.lit(1 << 30)))


def split_lines(text: Column) -> Column:
    """Lines of a whole file: split on ``\\n``; a final newline ends the last line."""
    parts = F.split(text, "\n", -1)
    n = F.size(parts)
    ends_with_newline = text.endswith("\n") | (text == F.lit(""))
    return F.when(ends_with_newline, F.slice(parts, 1, F.greatest(n - 1, F.lit(0)))).otherwise(parts)


def with_object_lines(files: DataFrame, root: str, text_col: str = "value") -> DataFrame:
    """Explode whole-file rows into object_key, line_no, line (+ file metadata)."""
    return files.select(
        object_key_of(F.col("_metadata.file_path"), root).alias("object_key"),
        F.col("_metadata.file_modification_time").alias("file_modified"),
        F.col("_metadata.file_size").alias("file_size"),
        F.posexplode(split_lines(F.col(text_col))).alias("pos", "line"),
    ).select("object_key", (F.col("pos") + 1).cast("int").alias("line_no"), "line",
             "file_modified", "file_size")


#: Spark's file source skips files that are much older than the newest one it has
#: seen. Replayed and hand-uploaded objects may be of any age, so none is too old.
NO_AGE_LIMIT = "36500d"


#: So many file names, a few hundred bytes each, are sent to every task at most; longer lists are joined by shuffling.
_BROADCAST_NAMES = 100_000


def _objects(files: DataFrame, root: str) -> DataFrame:
    file = F.col("_metadata.file_path")
    return files.select(object_key_of(file, root).alias("object_key"), file.alias("file"), F.col("_metadata.file_modification_time").alias("modified"))


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """The files under ``root``: object_key, file (its URI) and modified. No content is read.

    Spark passes over empty files when it reads; they come from its own list of
    files, which has no times, so ``modified`` is NULL for them.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    functions = spark._jvm.org.apache.spark.sql.functions
    names = functions.explode(functions.lit(files._jdf.inputFiles()))  # stays inside the JVM
    listed = DataFrame(spark.range(1)._jdf.withColumn("file", names), spark).select("file")
    known = _objects(files, root)
    keyed = listed.select(object_key_of(F.col("file"), root).alias("object_key"), "file", F.lit(None).cast("timestamp").alias("modified"))
    return known.unionByName(keyed.join(known, "object_key", "left_anti"))


def stream_objects(spark: SparkSession, root: str, max_files_per_trigger: int) -> DataFrame:
    """Newly landed files as a stream of the rows of :func:`list_objects`, oldest first."""
    files = (spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
             .option("recursiveFileLookup", True).option("latestFirst", False).option("maxFileAge", NO_AGE_LIMIT)
             .option("maxFilesPerTrigger", max_files_per_trigger).load(root))
    return _objects(files, root)


def scan_lines(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """Every line of the ``files`` (file, and modified in microseconds) under ``root``: file, start, row, line.

    ``row`` rises by one from line to line of the file part that begins at ``start``.
    Lines are split on ``\\n`` only. Spark skips files outside the period in
    which the given ones were modified; others within it are taken out by name.
    """
    reader = spark.read.format("text").option("lineSep", "\n").option("recursiveFileLookup", True).load(root)
    first, last = files.agg(F.min("modified"), F.max("modified")).first()
    within = F.unix_micros("_metadata.file_modification_time").between(F.lit(first or 0), F.lit(last or -1))
    # The row id must be taken at the scan: there it counts lines in file order.
    lines = reader.where(within).select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
                                        F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"))
    listed = list_objects(spark, root).where(F.unix_micros("modified").between(F.lit(first or 0), F.lit(last or -1)))
    others = listed.select("file").join(files, "file", "left_anti")
    n_others = others.count()
    if not n_others:
        return lines
    # The shorter list of names goes to every task, so that the lines stay where they are read.
    n_files = files.count()
    names, how = (others, "left_anti") if n_others <= n_files else (files.select("file"), "left_semi")
    return lines.join(F.broadcast(names) if min(n_others, n_files) <= _BROADCAST_NAMES else names, "file", how)


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of all raw-zone files under ``root`` (column ``line``), split on ``\\n``."""
    return (spark.read.format("text").option("lineSep", "\n").option("recursiveFileLookup", True)
            .load(root).select(F.col("value").alias("line")))
