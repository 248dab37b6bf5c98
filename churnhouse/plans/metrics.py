"""Churn, tenure, turnover and discontinuation metrics of the serving layer.

Report purchases are core purchases of a core contract; report contracts are
core contracts with at least one report purchase.

Purchases are read once into a summary: one row per contract and product. Product
lifetimes, contract metrics and the reports on discontinued products all come from it, so
only reports that list single purchases read the purchases again.

Every contract-level value is constant within a contract, so it is computed
once per contract by aggregation (which combines partially before the
shuffle) instead of by windows over every purchase row. The one value that
depends on individual purchases, the churn cause, reduces to "is any last
purchase of an unfinished product", which a single ``max`` answers: each
row is encoded as ``2 * end_day + unfinished`` (a long, so the
aggregate stays a hash aggregate), and the greatest code has the latest end
day and, among purchases ending that day, prefers an unfinished product.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnhouse.functions import (
    bin_label,
    month_diff,
    true_or_false,
    weighted_count,
)
from churnhouse.operators.quality import matched
from churnhouse.settings import DEFAULT_RULES, Rules

LOST = "lost"
EXISTING = "existing"
# Churn causes and purchase-level effects, spelled as the serving tables
# publish them.
LEFT_DUE_TO_CANCELLATION = "left due to product cancellation"
LEFT_FOR_OTHER_REASON = "left for another reason"
LEADING_TO_LEAVING = "leading to customer_left"
NOT_LEADING_TO_LEAVING = "not leading to customer left"


def report_purchases(core_purchases: DataFrame, core_contracts: DataFrame) -> DataFrame:
    """Core purchases whose contract is a core contract (orphans drop out)."""
    return matched(core_purchases, core_contracts, "contract_id")


def purchase_summary(core_purchases: DataFrame, core_contracts: DataFrame) -> DataFrame:
    """Report purchases as one row per contract and product: first start, first and last
    end, and their number. Combined before the shuffle, so a contract with a large share of
    all purchases is at most one row per product by then."""
    # Every product has one type.
    per_product = core_purchases.groupBy("contract_id", "product_id", "product_type").agg(
        F.min("product_valid_from").alias("first_start"),
        F.min("product_valid_to").alias("first_end"),
        F.max("product_valid_to").alias("last_end"),
        F.count(F.lit(1)).alias("purchases"),
    )
    return report_purchases(per_product, core_contracts)


def product_lifetime(summary: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per product: earliest and latest purchase end, and whether it is finished.

    The earliest end is published as ``min_product_template_valid_from``.
    """
    return (
        summary.groupBy("product_id")
        .agg(
            F.min("first_end").alias("min_product_template_valid_from"),
            F.max("last_end").alias("max_product_template_valid_to"),
        )
        .withColumn(
            "is_product_finished",
            true_or_false(F.col("max_product_template_valid_to") < F.lit(rules.churn_cutoff)),
        )
    )


def product_lifetime_by_start(purchases: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per product: first purchase start, last purchase end, purchases, and
    purchases still active on or after the churn cut-off."""
    return purchases.groupBy("product_id").agg(
        F.min("product_valid_from").alias("first_valid_from"),
        F.max("product_valid_to").alias("last_valid_to"),
        F.count(F.lit(1)).alias("purchases"),
        F.count_if(
            F.col("product_valid_to").isNull() | (F.col("product_valid_to") >= F.lit(rules.churn_cutoff))
        ).alias("active_after_cutoff"),
    )


@dataclass(frozen=True)
class ChurnModel:
    """The serving-layer metrics at purchase and contract grain."""

    purchases: DataFrame  # core purchases
    products: DataFrame  # one row per contract and product, with the product's lifetime
    lifetime: DataFrame  # one row per product of a report purchase
    contracts: DataFrame  # one row per report contract, all contract metrics


def build_churn_model(
    core_contracts: DataFrame,
    core_purchases: DataFrame,
    issued_invoices: DataFrame | None,
    rules: Rules = DEFAULT_RULES,
    summary: DataFrame | None = None,
    lifetime: DataFrame | None = None,
) -> ChurnModel:
    """Compute every metric once; the report queries project from the result.

    ``issued_invoices`` may hold other contracts' invoices too, and is None when
    no turnover metric is needed. ``summary`` is the stored purchase summary;
    ``lifetime`` is given when the contracts are only some of all.
    """
    if summary is None:
        summary = purchase_summary(core_purchases, core_contracts)
    if lifetime is None:
        lifetime = product_lifetime(summary, rules)
    # One row per product, so adaptive execution broadcasts it back once its
    # real size is known.
    products = summary.join(lifetime, "product_id", "left")

    per_contract = products.groupBy("contract_id").agg(
        F.min("first_start").alias("_first_start"),
        F.max(
            F.unix_date("last_end").cast("bigint") * 2 + F.when(F.col("is_product_finished"), 0).otherwise(1)
        ).alias("_last"),
        # Purchase ids are unique, so counting rows counts distinct purchases.
        F.sum("purchases").alias("product_purchase_count"),
    )
    c = core_contracts.join(per_contract, "contract_id", "inner")
    last_end = F.date_from_unix_date(F.floor(F.col("_last") / 2).cast("int"))
    unfinished_last = F.pmod("_last", F.lit(2)) == 1
    c = c.select(
        "contract_id",
        "branch_id",
        F.coalesce("contract_valid_from", "_first_start").alias("contract_valid_from"),
        "contract_valid_to",
        "registred_date",
        "registration_end_reason",
        "flag_prolongation",
        "flag_send_email",
        "contract_status",
        F.coalesce("_first_start", "contract_valid_from").alias("min_product_valid_from"),
        F.coalesce(last_end, "contract_valid_to").alias("max_product_valid_to"),
        "product_purchase_count",
        last_end.isNotNull().alias("_has_last"),
        unfinished_last.alias("_unfinished_last"),
    )
    c = c.withColumns(
        {
            "contract_length_in_months": month_diff("contract_valid_from", "contract_valid_to"),
            "product_purchase_length_in_months": F.when(
                F.col("max_product_valid_to") >= F.lit(rules.unlimited_from), F.lit(rules.unlimited_months).cast("bigint")
            ).otherwise(month_diff("min_product_valid_from", "max_product_valid_to")),
            "lost_or_existing": F.when(
                (F.col("contract_valid_to").isNotNull() & (F.col("contract_valid_to") < F.lit(rules.churn_cutoff)))
                | (F.col("max_product_valid_to") < F.lit(rules.inactivity_cutoff)),
                F.lit(LOST),
            ).otherwise(F.lit(EXISTING)),
        }
    )
    c = c.withColumn(
        "impact_of_product_cancellation_to_customer",
        F.when(
            (F.col("lost_or_existing") == LOST) & F.col("_has_last"),
            F.when(F.col("_unfinished_last"), F.lit(LEFT_FOR_OTHER_REASON)).otherwise(F.lit(LEFT_DUE_TO_CANCELLATION)),
        ),
    ).drop("_has_last", "_unfinished_last")

    if issued_invoices is not None:
        sums = issued_invoices.groupBy("contract_id").agg(
            F.sum("amount_wo_vat_usd").cast("decimal(38,9)").alias("contract_turnover_wo_vat_usd")
        )
        c = c.join(sums, "contract_id", "left")
        turnover = F.col("contract_turnover_wo_vat_usd")
        c = c.withColumn(
            "turnover_weighted_product_purchase_count",
            weighted_count(F.col("product_purchase_count"), turnover),
        ).withColumns(
            {
                "contract_turnover_wo_vat_category": bin_label(turnover, rules.turnover_bins),
                "turnover_weighted_product_purchase_count_category": bin_label(
                    F.col("turnover_weighted_product_purchase_count"), rules.weighted_count_bins
                ),
            }
        )
    c = c.withColumns(
        {
            "contract_length_in_months_category": bin_label(
                F.col("contract_length_in_months"), rules.contract_tenure_bins
            ),
            "product_purchase_length_category": bin_label(
                F.col("product_purchase_length_in_months"), rules.purchase_tenure_bins
            ),
            "count_product_purchase_category": bin_label(F.col("product_purchase_count"), rules.purchase_count_bins),
        }
    )
    return ChurnModel(core_purchases, products, lifetime, c)


def _with_effects(rows: DataFrame, end: str, contracts: DataFrame, contract_columns: tuple[str, ...]) -> DataFrame:
    wanted = ["max_product_valid_to", "lost_or_existing"]
    wanted += [c for c in contract_columns if c not in wanted and c != "contract_id"]
    joined = rows.join(contracts.select("contract_id", *wanted), "contract_id", "inner")
    is_last = true_or_false(F.col(end) == F.col("max_product_valid_to"))
    effect = (
        F.when(F.col("is_product_finished") & is_last & (F.col("lost_or_existing") == LOST), F.lit(LEADING_TO_LEAVING))
        .when(F.col("is_product_finished") & ~is_last, F.lit(NOT_LEADING_TO_LEAVING))
    )
    return joined.withColumn("is_last_product", is_last).withColumn(
        "products_finished_leading_to_customer_left", effect
    )


def purchase_effects(model: ChurnModel, contract_columns: tuple[str, ...] = ()) -> DataFrame:
    """Report purchases joined to their contract's metrics, with the
    last-product flag and the effect of a discontinued product.

    ``contract_columns`` names further contract-level columns to carry; the
    contract side is joined once, which also drops purchases of unknown contracts."""
    purchases = model.purchases.join(model.lifetime, "product_id", "left")
    return _with_effects(purchases, "product_valid_to", model.contracts, contract_columns)


def product_effects(model: ChurnModel) -> DataFrame:
    """As ``purchase_effects``, with one row per contract and product: its last purchase counts."""
    return _with_effects(model.products, "last_end", model.contracts, ())
