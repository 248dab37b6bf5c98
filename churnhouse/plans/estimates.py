"""Approximate aggregates for dashboards over the full history.

They use Spark's mergeable sketches (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx`` for quantiles), so each
task summarises its rows in bounded memory and only sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnhouse.functions import local_date
from churnhouse.settings import DEFAULT_RULES, Rules

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_invoiced_contracts_by_month(invoice: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Invoices and an estimate of distinct invoiced contracts per local issue month."""
    rows = invoice.filter(F.col("invoice_id_contract").isNotNull() & F.col("date").isNotNull())
    month = F.trunc(local_date("date", rules.time_zone), "month").alias("issue_month")
    return rows.groupBy(month).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.approx_count_distinct("invoice_id_contract", DISTINCT_RSD).alias("approx_contracts"),
    )


def approx_tenure_quantiles(customers: DataFrame) -> DataFrame:
    """Approximate quartiles of contract tenure and the median purchase tenure
    per churn group."""
    months = F.col("contract_length_in_months")
    quartiles = F.percentile_approx(months, [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return customers.groupBy("lost_or_existing").agg(
        F.count(months).alias("measured_contracts"),
        quartiles.alias("_q"),
        F.percentile_approx("product_purchase_length_in_months", 0.5, QUANTILE_ACCURACY)
        .cast("bigint")
        .alias("purchase_p50_months"),
    ).select(
        "lost_or_existing",
        "measured_contracts",
        F.col("_q")[0].cast("bigint").alias("p25_months"),
        F.col("_q")[1].cast("bigint").alias("p50_months"),
        F.col("_q")[2].cast("bigint").alias("p75_months"),
        "purchase_p50_months",
    )


def approx_invoice_value_quantiles(staged_invoice: DataFrame) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of gross amounts per invoice type."""
    amount = F.col("amount_w_vat_usd").cast("double")
    rows = staged_invoice.filter(F.col("amount_w_vat_usd").isNotNull())
    return rows.groupBy("invoice_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(amount, [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
    ).select(
        "invoice_type",
        "rows",
        F.col("_q")[0].alias("p50_w_vat_usd"),
        F.col("_q")[1].alias("p90_w_vat_usd"),
        F.col("_q")[2].alias("p99_w_vat_usd"),
    )
