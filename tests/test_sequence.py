"""Block-wise numbering equals a plain row_number window."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from churnhouse.operators.sequence import number_within


def test_number_within_matches_row_number(spark):
    rng = random.Random(2)
    rows = []
    for i in range(3000):
        key = None if i % 97 == 0 else (1 if i % 3 == 0 else rng.randint(2, 60))  # key 1 holds a third
        day = None if i % 31 == 0 else dt.date(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 40))
        rows.append((key, day, i))
    df = spark.createDataFrame(rows, "k long, d date, id long")
    got = number_within(df, "k", "d", [F.col("id")], "n")
    want = df.withColumn("e", F.row_number().over(Window.partitionBy("k").orderBy(F.col("d").asc_nulls_first(), "id")))
    assert got.count() == 3000
    assert got.join(want, "id").filter("n != e").count() == 0


def test_split_blocks_keep_the_order(spark):
    rng = random.Random(4)
    rows = [(1 if i % 2 else rng.randint(2, 5), dt.date(2021, 1, 1 + i % 3), rng.randint(0, 50), i) for i in range(2000)]
    rows += [(1, dt.date(2021, 1, 1), None, 5000), (1, None, 7, 5001)]
    df = spark.createDataFrame(rows, "k long, d date, v long, id long")
    got = number_within(df, "k", "d", [F.col("v").asc_nulls_first(), F.col("id")], "n", split="v", split_size=7)
    want = df.withColumn(
        "e", F.row_number().over(Window.partitionBy("k").orderBy(F.col("d").asc_nulls_first(), F.col("v").asc_nulls_first(), "id"))
    )
    assert got.join(want, "id").filter("n != e").count() == 0


def test_copies_are_numbered_without_a_window_over_them(spark):
    # Made up: one invoice repeated 30,000 times between others of its day.
    rows = spark.range(30_004).select(
        F.lit(1).cast("bigint").alias("contract_id"),
        F.lit(dt.date(2024, 1, 1)).alias("date_issue"),
        F.when(F.col("id") < 30_000, 50).otherwise(F.col("id") - 29_953).cast("bigint").alias("invoice_id"),
        F.lit(None).cast("string").alias("number"),
    )
    few = rows.filter("invoice_id <> 50").withColumn("contract_id", F.lit(2).cast("bigint"))
    tiebreak = [F.col("invoice_id").asc_nulls_first()]
    numbered = number_within(
        rows.unionByName(few), "contract_id", "date_issue", tiebreak, "n", split="invoice_id", block_rows=1_000
    )
    groups = numbered.groupBy("contract_id", "invoice_id").agg(
        F.count("*").alias("rows"), F.count_distinct("n").alias("numbers"), F.min("n").alias("first"), F.max("n").alias("last")
    )
    got = sorted(tuple(r) for r in groups.collect())
    assert got == [
        (1, 47, 1, 1, 1, 1),
        (1, 48, 1, 1, 2, 2),
        (1, 49, 1, 1, 3, 3),
        (1, 50, 30_001, 30_001, 4, 30_004),
        (2, 47, 1, 1, 1, 1),
        (2, 48, 1, 1, 2, 2),
        (2, 49, 1, 1, 3, 3),
    ]
