"""Running sums within groups of which one may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def hash_bucket(order_hash: Column, rows: int) -> Column:
    """The leading bits of a 64-bit hash: buckets that follow the order of the hash, of at most about 100,000 of the rows."""
    return F.shiftright(order_hash, 64 - max(8, (rows // 100_000).bit_length()))


def with_running_sum(df: DataFrame, groups: list[str], bucket: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add `name`: the sum of `value` over the earlier rows of the row's group.

    `bucket` must never fall as `order` rises. Each (group, bucket) is summed
    first; those few sums give every bucket its start, and only the rows inside
    a bucket are sorted together, so a hot group is spread over its buckets.
    Group, bucket and value columns hold no nulls. df is read twice.
    """
    keys = [*groups, bucket]
    earlier = Window.partitionBy(*groups).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        df.groupBy(*keys).agg(F.sum(value).alias("__total"))
        .withColumn("__start", F.coalesce(F.sum("__total").over(earlier), F.lit(0)))
        .drop("__total")
    )
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.join(starts, keys)
        .withColumn(name, F.col("__start") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("__start")
    )
