"""Connected components of links between numbered items."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.storage import stored as stored_table


def component_labels(links: DataFrame, stored: Callable[[DataFrame], DataFrame] = stored_table) -> DataFrame:
    """For every item in the columns a and b of `links`: item and label, the least item linked to it by any path.

    In each step items take the least label among their neighbours, then the label
    of that label, so paths are halved. Each step is written once, by `stored`.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = stored(both.groupBy(F.col("a").alias("item")).agg(F.least(F.min("b"), F.first("a")).alias("label")))
    while True:
        around = both.join(labels, both.b == labels.item).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(around, labels.item == around.a).select("item", "label", F.least("label", "near").alias("lower"))
        of_label = labels.select(F.col("item").alias("lower"), F.col("label").alias("jump"))
        step = stored(lower.join(of_label, "lower").select("item", "label", F.least("lower", "jump").alias("fresh")))
        labels = step.select("item", F.col("fresh").alias("label"))
        if step.where("fresh < label").isEmpty():
            return labels
