"""Load landed objects into the curated table, whichever job finds them.

Scheduled batches, whole-zone batches, notifications and streams all load objects
through :func:`load_objects`, so they give the same services: every object is loaded
once for each destination, malformed lines are kept with object key and line number,
each run is logged with counts that add up to the lines it read, and new dates are
visible by table name at once. A job that fails is simply started again.

Lines are read splittably, so a large object is shared by many tasks (gzip files, which
cannot be split, are read by one). Only malformed lines are numbered. Jobs that write to
one destination must not run at the same time.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickflow.operators.curated import dedupe_events
from clickflow.operators.landed import rescue_joined_events
from clickflow.operators.parse import KIND, RAW, classify_lines
from clickflow.operators.transform import curate
from clickflow.schema import CURATED_COLUMNS, CURATED_SCHEMA, RAW_FIELDS
from clickflow.sources import curated_table, once
from clickflow.sources.landed import list_objects, scan_lines, stream_objects

_OBJECTS = "object_key string, job string, run int, lines bigint, blank bigint, accepted bigint, rejected bigint"
_REJECTED = ["not_object", "not_json"]
_RUNS = "job string, run int, objects bigint, blank bigint, rejected bigint, duplicates bigint, written bigint"


@dataclass(frozen=True)
class Destination:
    """A curated table by catalog name and folder, the folder of its rejected lines and that of its logs."""

    table: str
    path: str
    rejects: str
    log: str

    @property
    def _parts(self) -> list[str]:
        # The run is logged last: until then a failed load is completed, not repeated.
        return [self.path, self.rejects, f"{self.log}/objects", f"{self.log}/runs"]


def _logged(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(once.make_folder(spark, path))


def loaded_objects(spark: SparkSession, to: Destination) -> DataFrame:
    """Every object loaded so far: job, run, lines, blank, accepted and rejected."""
    return _logged(spark, f"{to.log}/objects", _OBJECTS)


def run_log(spark: SparkSession, to: Destination) -> DataFrame:
    """Every run: objects, blank and rejected lines, duplicates left out, rows written."""
    return _logged(spark, f"{to.log}/runs", _RUNS)


def rejected_lines(spark: SparkSession, to: Destination) -> DataFrame:
    """Every line that is neither blank nor one JSON object: object_key, line_no, line, reason."""
    return _logged(spark, to.rejects, "object_key string, line_no int, line string, reason string")


def load_objects(spark: SparkSession, raw_root: str, to: Destination, job: str, objects: DataFrame | None = None,
                 one_per_event: bool = False, compat: bool = False, log_empty: bool = True) -> int:
    """Load all objects under ``raw_root``, or those of ``objects``, that no earlier run has loaded; returns the run's number.

    ``objects`` are rows of :func:`list_objects`. ``one_per_event`` keeps the
    earliest row of each event id among the rows of this run; ``compat`` fills
    defaults and takes the calendar from the written clock, as older loads did.
    A run without new objects is logged with zeros, unless ``log_empty`` is off.
    """
    curated_table.create_table(spark, to.table, to.path)
    # Maintenance may have moved the table.
    to = replace(to, path=curated_table.location(spark, to.table))
    last = run_log(spark, to).where(F.col("job") == job).agg(F.max("run")).first()[0]
    run = (last or 0) + 1
    if _finish(spark, to, f"{job}-{run}"):  # an earlier call failed while it moved its files
        run += 1
    fresh = (list_objects(spark, raw_root) if objects is None else objects).join(
        loaded_objects(spark, to).select("object_key"), "object_key", "left_anti")

    def write(place) -> None:
        # Objects may arrive meanwhile; this run keeps to the list it begins with.
        listed = f"{place(to.log)}-objects"
        fresh.select("object_key", "file", F.unix_micros("modified").alias("modified")).write.parquet(listed)
        files = spark.read.parquet(listed)
        # Parsing is most of the work, so events and counts come from one pass over the lines.
        lines = _curated_lines(scan_lines(spark, raw_root, files), compat).persist(StorageLevel.DISK_ONLY)
        try:
            rows = lines.where(F.col(KIND) == "object").select(*CURATED_COLUMNS)
            curated_table.append(dedupe_events(rows) if one_per_event else rows, place(to.path))
            _write_counts(spark, files, lines, place, to, job, run)
        finally:
            lines.unpersist()

    if log_empty or not fresh.isEmpty():
        once.append(spark, f"{to.log}/journal", f"{job}-{run}", to._parts, write)
        _finish(spark, to, f"{job}-{run}")
    return run


def _finish(spark: SparkSession, to: Destination, load: str, tables: list[str] | None = None) -> bool:
    """Move what a complete load has left to move, and make its dates visible."""
    staged = once.finish(spark, f"{to.log}/journal", load, tables or to._parts)
    if staged:
        curated_table.add_partitions(spark, to.table, to.path, f"{to.path}/{once.STAGED}/{staged}")
    return bool(staged)


def _curated_lines(lines: DataFrame, compat: bool) -> DataFrame:
    """Every line's file, start, row and kind, the text of rejected ones, and the curated columns, which hold for objects only."""
    text = F.when(F.col(KIND).isin(*_REJECTED), F.col("line")).alias("line")
    parsed = classify_lines(lines).select("file", "start", "row", KIND, text, *[F.col(RAW)[f].alias(f) for f in RAW_FIELDS])
    return curate(parsed, keep=["file", "start", "row", KIND, "line"], compat=compat)


def _write_counts(spark: SparkSession, files: DataFrame, lines: DataFrame, place, to: Destination, job: str, run: int) -> None:
    """Write the rejected lines with their numbers, the counts of each object and those of the run."""
    rejected = F.col(KIND).isin(*_REJECTED)
    splits = lines.groupBy("file", "start").agg(
        F.min("row").alias("first"), F.count(F.lit(1)).alias("lines"), F.count_if(F.col(KIND) == "blank").alias("blank"),
        F.count_if(F.col(KIND) == "object").alias("accepted"), F.count_if(rejected).alias("rejected"))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file", "start", "first", F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("offset"))
    (lines.where(rejected).join(offsets, ["file", "start"]).join(files.select("file", "object_key"), "file")
     .select("object_key", (F.col("offset") + F.col("row") - F.col("first") + 1).cast("int").alias("line_no"), "line", F.col(KIND).alias("reason"))
     .write.parquet(place(to._parts[1])))
    counts = ["lines", "blank", "accepted", "rejected"]
    per_file = splits.groupBy("file").agg(*[F.sum(c).alias(c) for c in counts])
    (files.join(per_file, "file", "left")
     .select("object_key", F.lit(job).alias("job"), F.lit(run).alias("run"), *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
     .write.parquet(place(to._parts[2])))
    written = curated_table.read(spark, place(to.path)).count()
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    (_logged(spark, place(to._parts[2]), _OBJECTS).agg(F.count(F.lit(1)).alias("objects"), total("blank"), total("rejected"), total("accepted"))
     .select(F.lit(job).alias("job"), F.lit(run).alias("run"), "objects", "blank", "rejected",
             (F.col("accepted") - written).alias("duplicates"), F.lit(written).cast("long").alias("written"))
     .write.parquet(place(to._parts[3])))


def rescued_events(spark: SparkSession, to: Destination) -> DataFrame:
    """Every event rescued from the rejected lines so far: run, object_key, line_no, part_no and the curated columns."""
    keys = T.StructType([T.StructField("run", T.IntegerType()), T.StructField("object_key", T.StringType()),
                         T.StructField("line_no", T.IntegerType()), T.StructField("part_no", T.IntegerType())])
    return spark.read.schema(T.StructType([*keys.fields, *CURATED_SCHEMA.fields])).parquet(once.make_folder(spark, f"{to.log}/rescued"))


def rescue_rejects(spark: SparkSession, to: Destination) -> int:
    """Append the events of rejected lines in which whole objects were joined; returns the run's number.

    A line is rescued once, however often this runs. Rejected lines stay in their
    store; :func:`rescued_events` tells which of them are mended.
    """
    to = replace(to, path=curated_table.location(spark, to.table))
    tables = [to.path, f"{to.log}/rescued"]
    run = (rescued_events(spark, to).agg(F.max("run")).first()[0] or 0) + 1
    if _finish(spark, to, f"rescue-{run}", tables):
        run += 1
    done = rescued_events(spark, to).select("object_key", "line_no").distinct()

    def write(place) -> None:
        left = rejected_lines(spark, to).join(done, ["object_key", "line_no"], "left_anti")
        found = rescue_joined_events(left).withColumn("run", F.lit(run))
        found.write.parquet(place(tables[1]))
        curated_table.append(spark.read.schema(found.schema).parquet(place(tables[1])), place(to.path))

    once.append(spark, f"{to.log}/journal", f"rescue-{run}", tables, write)
    _finish(spark, to, f"rescue-{run}", tables)
    return run


def follow_objects(spark: SparkSession, raw_root: str, to: Destination, checkpoint: str, job: str = "stream", compat: bool = False,
                   landed_from: str | None = None, available_now: bool = False, interval: str = "60 seconds",
                   max_files_per_trigger: int = 10_000) -> StreamingQuery:
    """Load objects as they land, a micro-batch at a time, for as long as the query runs.

    The stream carries file names only. Objects that another job has loaded into the
    destination are passed over, as are those landed before ``landed_from`` (ISO
    8601). Events are kept however late they come, and files of any age.
    """
    objects = stream_objects(spark, raw_root, max_files_per_trigger)
    if landed_from:
        objects = objects.where(F.col("modified") >= F.lit(landed_from).cast("timestamp"))
    writer = objects.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, _: load_objects(batch.sparkSession, raw_root, to, job, batch, compat=compat, log_empty=False))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()
