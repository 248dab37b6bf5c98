"""Generic data-quality operators.

Each takes column names, so the same check runs on any table, and each
returns a DataFrame; none collects rows to the driver. Findings are data,
never exceptions, so a run with known defects still completes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CHECK_SCHEMA = "table_name string, check_name string, failing_rows bigint"


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "occurrences") -> DataFrame:
    """Non-NULL key values that occur in more than one row, with their counts."""
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return (
        df.filter(not_null)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_col))
        .filter(F.col(count_col) > 1)
    )


def duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every full row whose non-NULL key occurs more than once, sorted by key."""
    dups = duplicate_keys(df, keys).select(*keys)
    return df.join(dups, list(keys), "left_semi").orderBy(*keys)


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column_name``, ``total_rows``, ``null_rows``.

    All columns are counted in one pass over the data.
    """
    columns = list(columns or df.columns)
    counted = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)],
    )
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows"), F.lit(i + 1).alias("ordinal"))
            for i, c in enumerate(columns)
        ]
    )
    return counted.select(F.col("_total").alias("total_rows"), F.explode(pairs).alias("_p")).select(
        "_p.column_name", "total_rows", "_p.null_rows", "_p.ordinal"
    )


def orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Child rows whose key matches no parent key; NULL child keys count as orphans."""
    return child.join(parent.select(F.col(parent_key).alias(child_key)), child_key, "left_anti").select(*child.columns)


def matched(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose key matches some parent key; repeated parents never multiply rows."""
    return child.join(parent.select(key), key, "left_semi").select(*child.columns)


def domain(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column, NULL included."""
    return df.select(column).distinct()


def unexpected_values(df: DataFrame, column: str, allowed: Sequence, count_col: str = "occurrences") -> DataFrame:
    """Values outside the allowed list with their row counts; NULL is not listed."""
    return (
        df.filter(~F.col(column).isin(list(allowed)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_col))
    )


def repeat_profile(df: DataFrame, column: str, count_col: str = "occurrences") -> DataFrame:
    """Values of a non-key column occurring in more than one row, NULL as a group,
    most frequent first."""
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_col))
        .filter(F.col(count_col) > 1)
        .orderBy(F.col(count_col).desc(), F.col(column).asc_nulls_first())
    )


def layer_counts(spark: SparkSession, frames: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """Labelled row counts: one row per ``(entity, layer, frame)``."""
    parts = [
        frame.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(entity).alias("entity"), F.lit(layer).alias("layer"), "row_count"
        )
        for entity, layer, frame in frames
    ]
    return _union_all(spark, parts, "entity string, layer string, row_count bigint")


def reconcile(source: DataFrame, kept: DataFrame, reject_rule: Column) -> DataFrame:
    """Conservation check: kept rows plus rows matching an independently written
    reject rule must equal the source rows.

    The reject rule is evaluated on ``source``; a NULL result counts as not
    rejected, so rules should name NULL cases explicitly. Both inputs are
    tagged and stacked, so all three counts come from one aggregation.
    """
    stacked = source.select(
        F.lit(True).alias("_source"), F.coalesce(reject_rule, F.lit(False)).alias("_rejected")
    ).unionByName(kept.select(F.lit(False).alias("_source"), F.lit(False).alias("_rejected")))
    return balance(stacked.select("_source", "_rejected", F.lit(1).cast("bigint").alias("_n")))


def balance(tagged: DataFrame) -> DataFrame:
    """The reconciliation row from weighted, tagged rows: ``_source`` (a source
    row, else a kept row), ``_rejected`` and the row weight ``_n``."""
    def total(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("bigint")

    counts = tagged.agg(
        total(F.col("_source")).alias("source_rows"),
        total(~F.col("_source")).alias("kept_rows"),
        total(F.col("_source") & F.col("_rejected")).alias("rejected_rows"),
    )
    return counts.withColumn("balanced", (F.col("kept_rows") + F.col("rejected_rows")) == F.col("source_rows"))


def orphan_boundary(
    child_keys: DataFrame, parent_keys: DataFrame, k: int = 10
) -> DataFrame:
    """The k highest orphan keys beside the k lowest parent keys, by position.

    ``child_keys`` and ``parent_keys`` are single-column frames of key values.
    An orphan is a non-NULL child key absent from the parents. Both sides are
    top-k selections, so only 2k rows ever reach the final join.
    """
    ck, pk = child_keys.columns[0], parent_keys.columns[0]
    parents = parent_keys.select(F.col(pk).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    orphan_ids = (
        child_keys.select(F.col(ck).alias("_k"))
        .filter(F.col("_k").isNotNull())
        .distinct()
        .join(parents, "_k", "left_anti")
    )
    top = orphan_ids.orderBy(F.col("_k").desc()).limit(k)
    low = parents.orderBy(F.col("_k").asc()).limit(k)
    top = top.select(
        F.row_number().over(Window.orderBy(F.col("_k").desc())).alias("position"),
        F.col("_k").alias("orphan_contract_id"),
    )
    low = low.select(
        F.row_number().over(Window.orderBy(F.col("_k").asc())).alias("position"),
        F.col("_k").alias("lowest_contract_id"),
    )
    return top.join(low, "position", "full").select(
        F.col("position").cast("int"), "orphan_contract_id", "lowest_contract_id"
    )


def _union_all(spark: SparkSession, parts: Sequence[DataFrame], schema: str) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def union_all(spark: SparkSession, parts: Sequence[DataFrame], schema: str = CHECK_SCHEMA) -> DataFrame:
    return _union_all(spark, parts, schema)
