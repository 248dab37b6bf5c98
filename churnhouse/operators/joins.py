"""Join helpers.

Broadcasts are left to Spark's planner: it broadcasts a join side whose
estimated size is below ``spark.sql.autoBroadcastJoinThreshold`` and
shuffles both sides otherwise, and adaptive execution re-checks the real
size of every shuffled side at run time. Lookup-sized inputs (branches,
statuses, products, and anything with one row per product) are broadcast
that way; inputs that grow with the business never are by hint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per non-NULL key, chosen deterministically.

    The survivor is the smallest row by its remaining columns in output order
    (NULLs last, so that a value is preferred to none). Built as an aggregation over a struct, so it combines
    partially before the shuffle and a key with many rows is never gathered
    in one task.
    """
    rest = [c for c in df.columns if c != key]
    picked = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(F.struct(*[F.struct(F.col(c).isNull().alias("none"), F.col(c)).alias(c) for c in rest])).alias("_row"))
    )
    return picked.select(key, *[F.col(f"_row.{c}.{c}").alias(c) for c in rest])
