"""Checks that refined tables name known lookup rows and have their attributes.

Findings are reported as rows and never stop a run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnhouse.plans.pipeline import Layers

PRODUCT_ATTRIBUTES = ("product_name", "product_type", "product_category")


def reference_counts(relation: str, per_key: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """One row: how the child rows split into known, NULL and unknown keys.

    ``per_key`` has one row per child key with its number of rows, ``_n``, so a key
    with many rows joins once."""
    known = parent.select(key).distinct().withColumn("_known", F.lit(True))
    flagged = per_key.join(known, key, "left")
    unknown = F.col(key).isNotNull() & F.col("_known").isNull()

    def rows(where):
        return F.coalesce(F.sum(F.when(where, F.col("_n"))), F.lit(0)).cast("bigint")

    return flagged.agg(
        rows(F.lit(True)).alias("child_rows"),
        rows(F.col("_known")).alias("matched_rows"),
        rows(F.col(key).isNull()).alias("null_rows"),
        rows(unknown).alias("unknown_rows"),
        F.count_if(unknown).alias("unknown_keys"),
    ).select(F.lit(relation).alias("relation"), "*")


def _per_key(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))


def layer_lookup_references(layers: Layers) -> DataFrame:
    """Branches of staged and core contracts and invoices, and products of core purchases."""
    # Core invoices are counted per contract and branch before they meet the contracts.
    core_invoices = (
        layers.issued_invoices.groupBy("contract_id", "branch_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(layers.core_contract.select("contract_id"), "contract_id", "left_semi")
        .groupBy("branch_id")
        .agg(F.sum("_n").alias("_n"))
    )
    branch, product = layers.stage_branch, layers.core_product
    return reduce(
        DataFrame.unionByName,
        [
            reference_counts("stage_contract_branch", _per_key(layers.stage_contract, "branch_id"), branch, "branch_id"),
            reference_counts("stage_invoice_branch", _per_key(layers.stage_invoice, "branch_id"), branch, "branch_id"),
            reference_counts("core_contract_branch", _per_key(layers.core_contract, "branch_id"), branch, "branch_id"),
            reference_counts("core_invoice_branch", core_invoices, branch, "branch_id"),
            reference_counts("core_purchase_product", _per_key(layers.core_purchase, "product_id"), product, "product_id"),
        ],
    )


def product_attribute_gaps(layers: Layers) -> DataFrame:
    """Staged and core products without a name, type or category, and the raw
    purchases that each gap touches."""
    bought = layers.raw.product_purchase.groupBy(F.col("id_package_template").alias("product_id")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    tables = [
        df.select(F.lit(name).alias("table_name"), "product_id", *PRODUCT_ATTRIBUTES)
        for name, df in (("stage_product", layers.stage_product), ("core_product", layers.core_product))
    ]
    counted = tables[0].unionByName(tables[1]).join(bought, "product_id", "left")
    columns = F.array(
        *[F.struct(F.lit(c).alias("name"), F.col(c).isNull().alias("missing")) for c in PRODUCT_ATTRIBUTES]
    )
    found = (
        counted.select("table_name", "_n", F.explode(columns).alias("_c"))
        .groupBy("table_name", F.col("_c.name").alias("column_name"))
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if("_c.missing").alias("null_rows"),
            F.sum(F.when(F.col("_c.missing"), F.col("_n"))).alias("purchases"),
        )
    )
    # A table without rows still reports its columns.
    expected = layers.raw.product.sparkSession.createDataFrame(
        [(table, column) for table in ("stage_product", "core_product") for column in PRODUCT_ATTRIBUTES],
        "table_name string, column_name string",
    )
    return expected.join(found, ["table_name", "column_name"], "left").fillna(
        0, ["total_rows", "null_rows", "purchases"]
    )
