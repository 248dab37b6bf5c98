"""How customers spend and how long they stay, over the churn metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnhouse.functions import month_diff
from churnhouse.functions.money import MONEY_SUM
from churnhouse.plans.metrics import LOST
from churnhouse.plans.reports import loss_date
from churnhouse.settings import DEFAULT_RULES, Rules


def contract_turnover_trend(
    customers: DataFrame, issued_invoices: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Per report contract: net turnover of the 12 months up to its last activity
    and of the 12 months before, to see whether spending falls before a customer
    leaves. The last activity is never later than the churn cut-off.

    Invoices are first summed per contract and day, so a contract joins with at
    most one row per calendar day."""
    active = customers.select(
        "contract_id",
        "lost_or_existing",
        "contract_valid_from",
        F.least("contract_valid_to", "max_product_valid_to", F.lit(rules.churn_cutoff)).alias("last_activity"),
    )
    days = issued_invoices.groupBy("contract_id", "date_issue").agg(F.sum("amount_wo_vat_usd").alias("_net"))
    issued, last = F.col("date_issue"), F.col("last_activity")
    year_before, two_years_before = F.add_months(last, -12), F.add_months(last, -24)
    latest = F.when((issued > year_before) & (issued <= last), F.col("_net"))
    previous = F.when((issued > two_years_before) & (issued <= year_before), F.col("_net"))

    def total(amount):
        return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_SUM)

    # The change is a sum of its own: subtracting two sums would round them.
    return (
        active.join(days, "contract_id", "left")
        .groupBy(*active.columns)
        .agg(
            total(latest).alias("last_12_months_usd"),
            total(previous).alias("previous_12_months_usd"),
            total(F.coalesce(latest, -previous)).alias("change_usd"),
        )
    )


def customer_survival_curve(customers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Kaplan-Meier estimate of the share of customers remaining after each month
    of tenure; existing customers count as at risk up to the churn cut-off.

    Contracts are counted per month of tenure first, so the windows run over one
    row per month. Contracts that ended before they began are left out."""
    until = F.when(F.col("lost_or_existing") == LOST, loss_date(rules)).otherwise(F.lit(rules.churn_cutoff))
    per_month = (
        customers.select("contract_valid_from", "lost_or_existing", until.alias("_until"))
        .groupBy(month_diff("contract_valid_from", "_until").cast("bigint").alias("tenure_months"))
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("lost_or_existing") == LOST).alias("lost_contracts"))
        .filter(F.col("tenure_months") >= 0)
    )
    months = per_month.agg(F.max("tenure_months").alias("_last")).select(
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_last"))).alias("tenure_months")
    )
    counts = months.join(per_month, "tenure_months", "left").fillna(0, ["_n", "lost_contracts"])
    order = Window.orderBy("tenure_months")
    at_risk = counts.withColumn("at_risk", F.sum("_n").over(order.rowsBetween(0, Window.unboundedFollowing)))
    remaining = F.product(1 - F.col("lost_contracts") / F.col("at_risk"))
    return at_risk.select(
        "tenure_months",
        "at_risk",
        "lost_contracts",
        remaining.over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("survival_share"),
    )
