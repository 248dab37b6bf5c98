"""Serving layer: one flat report per purchase and one per contract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnhouse.plans.metrics import ChurnModel, purchase_effects

# Column order of the contract-level serving table.
CUSTOMER_REPORT_COLUMNS = (
    "contract_id",
    "branch_id",
    "contract_valid_from",
    "contract_valid_to",
    "contract_length_in_months",
    "registration_end_reason",
    "flag_prolongation",
    "flag_send_email",
    "contract_status",
    "contract_turnover_wo_vat_usd",
    "product_purchase_count",
    "turnover_weighted_product_purchase_count",
    "lost_or_existing",
    "impact_of_product_cancellation_to_customer",
    "min_product_valid_from",
    "max_product_valid_to",
    "product_purchase_length_in_months",
    "product_purchase_length_category",
    "contract_length_in_months_category",
    "count_product_purchase_category",
    "contract_turnover_wo_vat_category",
    "turnover_weighted_product_purchase_count_category",
)

# Column order of the purchase-level serving table.
PURCHASE_REPORT_COLUMNS = (
    "contract_id",
    "branch_id",
    "contract_valid_from",
    "contract_valid_to",
    "contract_length_in_months",
    "registration_end_reason",
    "flag_prolongation",
    "flag_send_email",
    "contract_status",
    "contract_turnover_wo_vat_usd",
    "product_purchase_count",
    "turnover_weighted_product_purchase_count",
    "lost_or_existing",
    "impact_of_product_cancellation_to_customer",
    "product_purchase_id",
    "product_id",
    "min_product_template_valid_from",
    "max_product_template_valid_to",
    "is_product_finished",
    "products_finished_leading_to_customer_left",
    "product_name",
    "product_type",
    "product_valid_from",
    "product_valid_to",
    "min_product_valid_from",
    "max_product_valid_to",
    "is_last_product",
    "product_purchase_length_in_months",
    "price_wo_vat_usd",
    "price_w_vat_usd",
    "flag_unlimited_product",
    "product_purchase_length_category",
    "contract_length_in_months_category",
    "count_product_purchase_category",
    "contract_turnover_wo_vat_category",
    "turnover_weighted_product_purchase_count_category",
)


def customer_report(model: ChurnModel) -> DataFrame:
    """One row per report contract with its contract-level metrics."""
    return model.contracts.select(*CUSTOMER_REPORT_COLUMNS)


def purchase_report(model: ChurnModel) -> DataFrame:
    """One row per report purchase, carrying its contract's metrics as well."""
    joined = purchase_effects(model, CUSTOMER_REPORT_COLUMNS)
    return joined.select(*[F.col(c) for c in PURCHASE_REPORT_COLUMNS])
