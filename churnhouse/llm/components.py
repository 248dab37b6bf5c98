"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnhouse.llm.batches import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``key`` and ``component`` (the least key reachable) of every end of a link.

    ``links`` has the columns ``a`` and ``b``. Each round, every key takes the least
    label among its neighbours and then that label's own label, so labels cross
    long chains in leaps. Rounds are stored; nothing is collected.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = stored(both.groupBy(F.col("a").alias("key")).agg(F.least("key", F.min("b")).alias("component")))
    while True:
        near = both.join(labels.select(F.col("key").alias("b"), "component"), "b")
        least = near.groupBy(F.col("a").alias("key")).agg(F.min("component").alias("near"))
        lowered = labels.join(least, "key").select(
            "key", F.least("component", "near").alias("label"), F.col("component").alias("before")
        )
        further = labels.select(F.col("key").alias("label"), F.col("component").alias("next"))
        new = stored(
            lowered.join(further, "label").select("key", F.least("label", "next").alias("component"), "before")
        )
        labels = new.select("key", "component")
        if new.filter(F.col("component") != F.col("before")).isEmpty():
            return labels
