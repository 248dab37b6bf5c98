"""Staging layer: rename, cast, localise dates, deduplicate lookups, decode.

Every function is a pure ``DataFrame -> DataFrame`` transform of raw
extracts. Fact tables keep every row; only the three lookups lose junk or
repeated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnhouse.functions import (
    invoice_type_label,
    is_issued,
    local_date,
    to_money,
    utc_date,
    wall_clock_text_to_utc_date,
)
from churnhouse.operators.joins import first_per_key
from churnhouse.settings import DEFAULT_RULES, Rules

# Placeholder branch ids that mean "no branch" in the lookup sheet.
JUNK_BRANCH_IDS = ("NULL", "0")


def stage_branch(branch: DataFrame) -> DataFrame:
    """Drop branches whose id is NULL, the text 'NULL' or '0'; the id becomes an
    integer (a non-integer id stops the job). Repeated rows stay."""
    kept = branch.filter(F.col("id_branch").isNotNull() & ~F.col("id_branch").isin(*JUNK_BRANCH_IDS))
    return kept.select(
        F.col("id_branch").cast("bigint").alias("branch_id"),
        F.col("branch_name"),
    )


def stage_package_status(status: DataFrame) -> DataFrame:
    """Drop statuses with a NULL id or name, lower-case the label, keep one row per id."""
    cleaned = status.filter(F.col("id_status").isNotNull() & F.col("name").isNotNull()).select(
        F.col("id_status").alias("product_status_id"),
        F.lower("name").alias("product_status_name"),
    )
    return first_per_key(cleaned, "product_status_id")


def stage_product(product: DataFrame) -> DataFrame:
    """Drop templates with a NULL id and keep one row per id, values unchanged."""
    renamed = product.select(
        F.col("id_product").alias("product_id"),
        F.col("name").alias("product_name"),
        F.col("type").alias("product_type"),
        F.col("category").alias("product_category"),
    )
    return first_per_key(renamed, "product_id")


def stage_contract(contract: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Business column names and local calendar dates; every row kept."""
    tz = rules.time_zone
    return contract.select(
        F.col("id_contract").alias("contract_id"),
        F.col("id_branch").alias("branch_id"),
        local_date("date_contract_valid_from", tz).alias("contract_valid_from"),
        local_date("date_contract_valid_to", tz).alias("contract_valid_to"),
        local_date("date_registered", tz).alias("registred_date"),
        local_date("date_signed", tz).alias("signed_date"),
        local_date("activation_process_date", tz).alias("activation_process_date"),
        local_date("prolongation_date", tz).alias("prolongation_date"),
        F.col("registration_end_reason"),
        F.col("flag_prolongation"),
        F.col("flag_send_inv_email").alias("flag_send_email"),
        F.col("contract_status"),
    )


def stage_invoice(invoice: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Renamed columns, local dates, exact money, decoded type and issued flag;
    every row kept, repeated rows included. ``update_date`` is a UTC date."""
    tz = rules.time_zone
    return invoice.select(
        F.col("id_invoice").alias("invoice_id"),
        F.col("id_invoice_old").alias("invoice_previous_id"),
        F.col("invoice_id_contract").alias("contract_id"),
        local_date("date", tz).alias("date_issue"),
        local_date("scadent", tz).alias("due_date"),
        local_date("date_paid", tz).alias("paid_date"),
        local_date("start_date", tz).alias("start_date"),
        local_date("end_date", tz).alias("end_date"),
        to_money(F.col("value")).alias("amount_w_vat_usd"),
        F.col("invoice_type").alias("invoice_type_id"),
        invoice_type_label(F.col("invoice_type")).alias("invoice_type"),
        to_money(F.col("value_storno")).alias("return_w_vat"),
        local_date("date_insert", tz).alias("insert_date"),
        F.col("status").alias("invoice_status_id"),
        is_issued(F.col("status"), rules.issued_status_below).alias("flag_invoice_issued"),
        utc_date("date_update").alias("update_date"),
        F.col("id_branch").alias("branch_id"),
    )


def stage_purchase(
    purchase: DataFrame,
    staged_status: DataFrame,
    staged_product: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Purchases with parsed validity dates, exact price and looked-up status and
    product attributes; every row kept.

    The two lookups are unique by id, so the left joins never multiply or drop
    rows. Being lookup-sized, the planner broadcasts them.
    """
    tz = rules.time_zone
    base = purchase.select(
        F.col("id_package").alias("product_purchase_id"),
        F.col("id_contract").alias("contract_id"),
        F.col("id_package_template").alias("product_id"),
        local_date("date_insert", tz).alias("create_date"),
        wall_clock_text_to_utc_date(F.col("start_date"), tz).alias("product_valid_from"),
        wall_clock_text_to_utc_date(F.col("end_date"), tz).alias("product_valid_to"),
        to_money(F.col("fee")).alias("price_wo_vat_usd"),
        local_date("date_update", tz).alias("date_update"),
        F.col("package_status").alias("product_status_id"),
    )
    status = staged_status.select("product_status_id", F.col("product_status_name").alias("product_status"))
    product = staged_product.select("product_id", "product_name", "product_type", "product_category")
    return base.join(status, "product_status_id", "left").join(product, "product_id", "left").select(
        "product_purchase_id",
        "contract_id",
        "product_id",
        "create_date",
        "product_valid_from",
        "product_valid_to",
        "price_wo_vat_usd",
        "date_update",
        "product_status_id",
        "product_status",
        "product_name",
        "product_type",
        "product_category",
    )
