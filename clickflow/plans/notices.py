"""Handle object-created notifications: curate each named, still-listed object once.

Keys arrive URL-encoded ('+' for a space, %XX for UTF-8 bytes). Redelivered
messages and several messages naming one object collapse to one processing of
that object; a key no longer in the listing is reported, not treated as an
error; test messages without records are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.plans.loads import Destination, load_objects, loaded_objects
from clickflow.sources.landed import list_objects


def named_objects(notices: DataFrame, listing: DataFrame) -> DataFrame:
    """Per decoded key: times_named (records naming it) and listed."""
    records = notices.where(F.col("records").isNotNull()).select(F.explode("records").alias("r"))
    keys = records.select(F.try_url_decode(F.col("r.object_key")).alias("object_key")).where(
        F.col("object_key").isNotNull())
    named = keys.groupBy("object_key").agg(F.count(F.lit(1)).alias("times_named"))
    listed = listing.select("object_key", F.lit(True).alias("listed")).distinct()
    return (named.join(listed, "object_key", "left")
            .select("object_key", F.coalesce(F.col("listed"), F.lit(False)).alias("listed"), "times_named"))


def handle_arrival_notices(spark: SparkSession, notices: DataFrame, listing: DataFrame, raw_root: str, to: Destination) -> DataFrame:
    """Curate every listed object the notices name, once for good; report each named key.

    Objects that an earlier call or another job has loaded are not curated again;
    the report repeats their counts.
    """
    named = named_objects(notices, listing)
    objects = list_objects(spark, raw_root).join(named.where("listed").select("object_key"), "object_key", "left_semi")
    load_objects(spark, raw_root, to, "notices", objects)
    out = named.join(loaded_objects(spark, to), "object_key", "left")
    return out.select("object_key", "listed",
                      F.coalesce(F.col("accepted"), F.lit(0)).cast("bigint").alias("accepted"),
                      F.coalesce(F.col("rejected"), F.lit(0)).cast("bigint").alias("rejected"),
                      F.col("times_named").cast("bigint").alias("times_named"))
