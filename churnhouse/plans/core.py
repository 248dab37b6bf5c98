"""Core layer: business filters and shared definitions over staged data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnhouse.functions import gross_of_vat, net_of_vat, true_or_false
from churnhouse.functions.codes import INVOICE_CODE
from churnhouse.functions.money import MONEY_SUM
from churnhouse.operators.quality import balance, matched, reconcile
from churnhouse.operators.sequence import number_within
from churnhouse.settings import DEFAULT_RULES, Rules


def core_contract(staged_contract: DataFrame) -> DataFrame:
    """Registered contracts only. The start falls back to the registration,
    signing and activation dates, in that order."""
    return staged_contract.filter(F.col("registred_date").isNotNull()).withColumn(
        "contract_valid_from",
        F.coalesce("contract_valid_from", "registred_date", "signed_date", "activation_process_date"),
    )


def _kept_category(rules: Rules):
    return F.col("product_category").isin(*rules.kept_categories)


def rejected_category(rules: Rules):
    # Written independently of the keep rule, NULL named explicitly.
    return F.col("product_category").isNull() | ~F.col("product_category").isin(*rules.kept_categories)


def core_product(staged_product: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Templates in the kept categories (exact, case-sensitive match)."""
    return staged_product.filter(_kept_category(rules))


def core_purchase(staged_purchase: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Purchases of kept categories; open ends filled; gross price and the
    unlimited flag added. No status filter, and orphans stay."""
    filled_end = F.when(
        F.col("product_valid_from").isNotNull() & F.col("product_valid_to").isNull(),
        F.lit(rules.open_end_date),
    ).otherwise(F.col("product_valid_to"))
    return (
        staged_purchase.filter(_kept_category(rules))
        .withColumn("product_valid_to", filled_end)
        .select(
            "product_purchase_id",
            "contract_id",
            "product_id",
            "create_date",
            "product_valid_from",
            "product_valid_to",
            "price_wo_vat_usd",
            gross_of_vat(F.col("price_wo_vat_usd"), rules.vat_rate).alias("price_w_vat_usd"),
            "date_update",
            "product_name",
            "product_type",
            true_or_false(F.year("product_valid_to") >= rules.unlimited_from.year).alias("flag_unlimited_product"),
        )
    )


def issued_invoices(staged_invoice: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Issued invoices of type 'invoice' with the net amount, whatever their
    contract; repeated rows are all kept. Sums start from these and meet the
    contracts afterwards, when a contract is down to a few rows."""
    # Written on the raw codes (issued: status below the bound; type code of
    # 'invoice'), which is the same rule as the decoded flag and label but
    # reaches the Parquet scan as pushed filters.
    kept = staged_invoice.filter(
        (F.col("invoice_status_id") < rules.issued_status_below) & (F.col("invoice_type_id") == INVOICE_CODE)
    )
    return kept.select(
        "invoice_id",
        "contract_id",
        "date_issue",
        "due_date",
        "paid_date",
        "start_date",
        "end_date",
        "amount_w_vat_usd",
        net_of_vat(F.col("amount_w_vat_usd"), rules.vat_rate).alias("amount_wo_vat_usd"),
        "insert_date",
        "update_date",
        "branch_id",
    )


def kept_invoices(staged_invoice: DataFrame, core_contracts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Issued invoices whose contract is a core contract."""
    issued = issued_invoices(staged_invoice, rules)
    return matched(issued, core_contracts, "contract_id")


def core_invoice(staged_invoice: DataFrame, core_contracts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Kept invoices with a per-contract sequence number by issue date (NULL
    dates first, ties broken by invoice id).

    The sequence is numbered in blocks of one contract, issue day and range
    of invoice ids, so a contract holding a large share of all invoices is
    still spread over many tasks.
    """
    shaped = kept_invoices(staged_invoice, core_contracts, rules)
    numbered = number_within(
        shaped,
        "contract_id",
        "date_issue",
        [F.col("invoice_id").asc_nulls_first()],
        "invoice_order",
        split="invoice_id",
    )
    return numbered.select(*shaped.columns, "invoice_order")


def contract_turnover(core_contracts: DataFrame, issued: DataFrame) -> DataFrame:
    """Net invoiced turnover of every core contract: NULL without issued
    invoices, 0 when all are non-positive. Invoices are summed per contract
    before the join, so the largest input shrinks before its shuffle."""
    sums = issued.groupBy("contract_id").agg(
        F.sum("amount_wo_vat_usd").cast(MONEY_SUM).alias("contract_turnover_wo_vat_usd")
    )
    return core_contracts.select("contract_id").join(sums, "contract_id", "left")


def rejected_invoice():
    """Not issued, or not of type 'invoice'. Written independently of the keep rule."""
    return ~F.col("flag_invoice_issued") | (F.col("invoice_type") != "invoice")


def invoice_reconciliation(staged_invoice: DataFrame, core_invoices: DataFrame, core_contracts: DataFrame) -> DataFrame:
    """Kept core invoices plus rejected staged invoices equal the staged rows.

    The reject rule, written independently of the keep rule: not issued, or
    not of type 'invoice', or a NULL contract, or a contract that is not a
    core contract. Staged rows are counted per (contract, issued, type) first,
    so only distinct contracts meet the core contract ids."""
    per_contract = staged_invoice.groupBy(
        "contract_id",
        rejected_invoice().alias("_bad_row"),
    ).agg(F.count(F.lit(1)).alias("_n"))
    known = core_contracts.select("contract_id").distinct().withColumn("_known", F.lit(True))
    flagged = per_contract.join(known, "contract_id", "left")
    rejected = F.col("_bad_row") | F.col("contract_id").isNull() | F.col("_known").isNull()
    source_rows = flagged.select(F.lit(True).alias("_source"), rejected.alias("_rejected"), "_n")
    kept_rows = core_invoices.select(
        F.lit(False).alias("_source"), F.lit(False).alias("_rejected"), F.lit(1).cast("bigint").alias("_n")
    )
    return balance(source_rows.unionByName(kept_rows))


def category_reconciliation(staged: DataFrame, kept: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Kept rows plus rows of a rejected category equal the staged rows."""
    return reconcile(staged, kept, rejected_category(rules))
