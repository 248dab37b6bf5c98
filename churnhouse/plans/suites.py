"""Data-quality suites of the raw, staging and core layers.

Each suite is one summary DataFrame of ``(table_name, check_name,
failing_rows)``. Findings are rows, never exceptions, so known defects
(orphans from the contract extract's time cut-off, duplicate lookup rows) are
reported without stopping a run. All checks of a suite come from one pass over its tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnhouse.functions.codes import INVOICE_TYPES, UNKNOWN_INVOICE_TYPE
from churnhouse.operators.tally import Tally
from churnhouse.plans.core import rejected_category, rejected_invoice
from churnhouse.plans.pipeline import Layers
from churnhouse.schemas import RAW_KEYS


def _keys(tally: Tally, table: str, key: str) -> None:
    tally.repeated_keys(table, "duplicate_key", key)
    tally.failing(table, "null_key", F.col(key).isNull())


def raw_quality_suite(spark: SparkSession, layers: Layers) -> DataFrame:
    tally = Tally(layers.raw.as_dict())
    for table, key in RAW_KEYS.items():
        _keys(tally, table, key)
    tally.failing("package_status", "null_name", F.col("name").isNull())
    tally.failing("product_purchase", "null_start", F.col("start_date").isNull())
    tally.failing("product_purchase", "null_end", F.col("end_date").isNull())
    tally.orphans("product_purchase", "orphan_contract", "id_contract", "contract", "id_contract")
    tally.orphans("product_purchase", "orphan_product", "id_package_template", "product", "id_product")
    tally.orphans("product_purchase", "orphan_status", "package_status", "package_status", "id_status")
    tally.orphans("invoice", "orphan_contract", "invoice_id_contract", "contract", "id_contract")
    tally.failing("invoice", "unexpected_type", ~F.col("invoice_type").isin(*INVOICE_TYPES))
    return tally.summary(spark)


# Staged query -> (raw table it comes from, key column).
STAGED_KEYS = {
    "stage_branch": ("branch", "branch_id"),
    "stage_package_status": ("package_status", "product_status_id"),
    "stage_product": ("product", "product_id"),
    "stage_contract": ("contract", "contract_id"),
    "stage_purchase": ("product_purchase", "product_purchase_id"),
    "stage_invoice": ("invoice", "invoice_id"),
}


def staging_quality_suite(spark: SparkSession, layers: Layers) -> DataFrame:
    tally = Tally(layers.raw.as_dict() | {name: getattr(layers, name) for name in STAGED_KEYS})
    for name, (raw_table, key) in STAGED_KEYS.items():
        _keys(tally, name, key)
        tally.removed(name, "rows_removed", raw_table)
    tally.orphans("stage_purchase", "orphan_contract", "contract_id", "stage_contract", "contract_id")
    tally.orphans("stage_purchase", "unmatched_product", "product_id", "stage_product", "product_id")
    tally.orphans(
        "stage_purchase", "unmatched_status", "product_status_id", "stage_package_status", "product_status_id"
    )
    tally.orphans("stage_invoice", "orphan_contract", "contract_id", "stage_contract", "contract_id")
    tally.failing("stage_invoice", "unknown_type", F.col("invoice_type") == UNKNOWN_INVOICE_TYPE)
    return tally.summary(spark)


CORE_KEYS = {
    "core_contract": "contract_id",
    "core_product": "product_id",
    "core_purchase": "product_purchase_id",
    "core_invoice": "invoice_id",
}


def core_quality_suite(spark: SparkSession, layers: Layers, core: dict[str, DataFrame] | None = None) -> DataFrame:
    """Core checks; ``core`` may hold stored core tables to check instead of
    recomputing them."""
    # Checks of the invoice table need its rows, not its sequence numbers, so
    # an unstored invoice table is checked before numbering.
    computed = {name: getattr(layers, name) for name in ("core_contract", "core_product", "core_purchase")}
    computed["core_invoice"] = layers.invoices_for_turnover
    staged = {name: getattr(layers, name) for name in ("stage_product", "stage_purchase", "stage_invoice")}
    tally = Tally(staged | {name: (core or {}).get(name, computed[name]) for name in CORE_KEYS})
    for name, key in CORE_KEYS.items():
        _keys(tally, name, key)
    tally.failing("core_purchase", "null_contract", F.col("contract_id").isNull())
    tally.orphans("core_purchase", "orphan_contract", "contract_id", "core_contract", "contract_id")
    tally.orphans("core_invoice", "orphan_contract", "contract_id", "core_contract", "contract_id")
    rejected = rejected_category(layers.rules)
    tally.unreconciled("core_purchase", "unreconciled", "stage_purchase", rejected)
    tally.unreconciled("core_product", "unreconciled", "stage_product", rejected)
    tally.unreconciled(
        "core_invoice", "unreconciled", "stage_invoice", rejected_invoice(), key="contract_id", parent="core_contract"
    )
    return tally.summary(spark)


def referential_integrity_summary(spark: SparkSession, layers: Layers) -> DataFrame:
    """Matched and orphan child rows for every reference between raw extracts.

    Branch ids are numbers in the facts and text in the lookup; the number is
    written as decimal text and compared exactly."""
    tally = Tally(layers.raw.as_dict())
    tally.references("product_purchase", "purchase_contract", "id_contract", "contract", "id_contract")
    tally.references("product_purchase", "purchase_product", "id_package_template", "product", "id_product")
    tally.references("product_purchase", "purchase_status", "package_status", "package_status", "id_status")
    tally.references("invoice", "invoice_contract", "invoice_id_contract", "contract", "id_contract")
    for table, name in (("contract", "contract"), ("product_purchase", "purchase"), ("invoice", "invoice")):
        tally.references(table, f"{name}_branch", "id_branch", "branch", "id_branch")
    return tally.figures(spark).select(
        F.col("check_name").alias("relation"),
        F.col("rows").alias("child_rows"),
        (F.col("rows") - F.col("unknown")).alias("matched_rows"),
        F.col("unknown").alias("orphan_rows"),
    )
