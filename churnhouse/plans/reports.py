"""Business reports over the serving and core layers.

They answer: who leaves and when, do customers buy little or much, and do
the products they bought still exist. All are aggregations; groups are few,
and every aggregate combines partially before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnhouse.functions.codes import first_match
from churnhouse.operators.joins import first_per_key
from churnhouse.plans.metrics import LEADING_TO_LEAVING, LOST, ChurnModel, product_effects
from churnhouse.settings import DEFAULT_RULES, Rules

MONEY_SUM = "decimal(38,9)"


def _is_lost():
    return F.col("lost_or_existing") == LOST


def _branch_names(staged_branch: DataFrame) -> DataFrame:
    return first_per_key(staged_branch.select("branch_id", "branch_name"), "branch_id")


def churn_turnover_summary(customers: DataFrame) -> DataFrame:
    """Lost and existing customers, and the net turnover each group brought.
    Each contract's turnover counts once."""
    return customers.groupBy("lost_or_existing").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count("contract_turnover_wo_vat_usd").alias("invoiced_contracts"),
        F.sum("contract_turnover_wo_vat_usd").cast(MONEY_SUM).alias("turnover_wo_vat_usd"),
    )


def churn_profile(customers: DataFrame, by: str) -> DataFrame:
    """Contracts, lost contracts and churn share per value of ``by``."""
    return customers.groupBy(by).agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count_if(_is_lost()).alias("lost_contracts"),
    ).withColumn("lost_share", (F.col("lost_contracts") / F.col("contracts")).cast("double"))


def churn_profile_by_branch(customers: DataFrame, staged_branch: DataFrame) -> DataFrame:
    profile = churn_profile(customers, "branch_id")
    named = profile.join(_branch_names(staged_branch), "branch_id", "left")
    return named.select("branch_id", "branch_name", "contracts", "lost_contracts", "lost_share")


def loss_date(rules: Rules = DEFAULT_RULES):
    """The earliest date that made a contract lost: its end before the churn
    cut-off, or its last activity before the inactivity cut-off."""
    by_end = F.when(F.col("contract_valid_to") < F.lit(rules.churn_cutoff), F.col("contract_valid_to"))
    by_activity = F.when(
        F.col("max_product_valid_to") < F.lit(rules.inactivity_cutoff), F.col("max_product_valid_to")
    )
    return F.least(by_end, by_activity)


def churn_by_loss_month(customers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    lost = customers.filter(_is_lost()).withColumn("loss_month", F.trunc(loss_date(rules), "month"))
    return lost.groupBy("loss_month").agg(
        F.count(F.lit(1)).alias("lost_contracts"),
        F.avg(F.col("contract_length_in_months").cast("double")).alias("avg_contract_length_in_months"),
    )


def tenure_summary(customers: DataFrame) -> DataFrame:
    """Exact median and mean of contract and purchase tenure per churn group.

    The exact median keeps one counter per distinct month value, a domain
    bounded by the calendar, so it aggregates partially like any sum."""
    months = F.col("contract_length_in_months").cast("double")
    purchase_months = F.col("product_purchase_length_in_months").cast("double")
    return customers.groupBy("lost_or_existing").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count("contract_length_in_months").alias("measured_contracts"),
        F.median(months).alias("median_months"),
        F.avg(months).alias("mean_months"),
        F.median(purchase_months).alias("median_purchase_months"),
        F.avg(purchase_months).alias("mean_purchase_months"),
    )


# The three bins purchase intensity is reported by: kind -> bin column.
INTENSITY_BINS = (
    ("count", "count_product_purchase_category"),
    ("turnover", "contract_turnover_wo_vat_category"),
    ("weighted", "turnover_weighted_product_purchase_count_category"),
)


def purchase_intensity_by_bin(customers: DataFrame) -> DataFrame:
    """Contracts, lost contracts, purchases and turnover per bin, the three
    binnings stacked. One pass: each row is exploded into its three bins."""
    stacked = customers.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(kind).alias("bin_kind"), F.col(col).alias("bin_label")) for kind, col in INTENSITY_BINS]
            )
        ).alias("_b"),
        "lost_or_existing",
        "product_purchase_count",
        "contract_turnover_wo_vat_usd",
    )
    return stacked.groupBy(F.col("_b.bin_kind").alias("bin_kind"), F.col("_b.bin_label").alias("bin_label")).agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count_if(_is_lost()).alias("lost_contracts"),
        F.sum("product_purchase_count").cast("bigint").alias("purchases"),
        F.sum("contract_turnover_wo_vat_usd").cast(MONEY_SUM).alias("turnover_wo_vat_usd"),
    )


def product_discontinuation(model: ChurnModel, core_products: DataFrame) -> DataFrame:
    """Per product: last valid date, discontinued or not, purchases, contracts,
    and the contracts lost through it."""
    leading = F.col("products_finished_leading_to_customer_left") == LEADING_TO_LEAVING
    per_product = (
        product_effects(model)
        .groupBy("product_id", "max_product_template_valid_to", "is_product_finished")
        .agg(
            F.sum("purchases").alias("purchases"),
            F.count(F.lit(1)).alias("contracts"),
            F.count_if(leading).alias("lost_contracts"),
        )
    )
    names = first_per_key(core_products.select("product_id", "product_name"), "product_id")
    return per_product.join(names, "product_id", "left").select(
        "product_id",
        "product_name",
        "max_product_template_valid_to",
        "is_product_finished",
        "purchases",
        "contracts",
        "lost_contracts",
    )


def top_products_by_lost_contracts(discontinuation: DataFrame, k: int = 10) -> DataFrame:
    """The k products whose discontinuation lost the most customers."""
    ranked = discontinuation.filter(F.col("lost_contracts") > 0).orderBy(
        F.col("lost_contracts").desc(), F.col("product_id").asc()
    ).limit(k)
    order = Window.orderBy(F.col("lost_contracts").desc(), F.col("product_id").asc())
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"), "product_id", "product_name", "lost_contracts"
    )


def churn_cause_summary(customers: DataFrame) -> DataFrame:
    """Lost customers split by cause, NULL (no last product) as its own group."""
    lost = customers.filter(_is_lost())
    counts = lost.groupBy("impact_of_product_cancellation_to_customer").agg(F.count(F.lit(1)).alias("contracts"))
    # At most one row per cause (three), so one window over all of them is cheap.
    everything = Window.partitionBy()
    return counts.select(
        "impact_of_product_cancellation_to_customer",
        "contracts",
        (F.col("contracts") / F.sum("contracts").over(everything)).cast("double").alias("share"),
    )


def registration_cohort_churn(customers: DataFrame) -> DataFrame:
    """Report contracts per month of registration, lost and existing."""
    cohorts = customers.withColumn("cohort_month", F.trunc("registred_date", "month"))
    return cohorts.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count_if(_is_lost()).alias("lost_contracts"),
        F.count_if(~_is_lost()).alias("existing_contracts"),
    ).withColumn("lost_share", (F.col("lost_contracts") / F.col("contracts")).cast("double"))


def end_reason_profile(customers: DataFrame) -> DataFrame:
    """Contracts and lost contracts per normalised end reason."""
    # Leading and trailing white space of any kind (spaces, tabs, line breaks).
    reason = F.lower(F.regexp_replace(F.col("registration_end_reason"), r"^\s+|\s+$", ""))
    return customers.groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count_if(_is_lost()).alias("lost_contracts"),
    )


def _of_contracts(per_contract: DataFrame, core_contracts: DataFrame) -> DataFrame:
    return per_contract.join(core_contracts.select("contract_id"), "contract_id", "left_semi")


def monthly_net_turnover(issued_invoices: DataFrame, core_contracts: DataFrame) -> DataFrame:
    """Net and gross turnover, invoices and distinct contracts per issue month.

    Invoices are first combined per (month, contract), which also makes the
    distinct-contract count a plain count; a contract with a huge share of
    invoices shrinks to one row per month before any shuffle."""
    month = F.trunc("date_issue", "month").alias("issue_month")
    per_contract = issued_invoices.groupBy(month, "contract_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("amount_wo_vat_usd").alias("_net"),
        F.sum("amount_w_vat_usd").alias("_gross"),
    )
    return _of_contracts(per_contract, core_contracts).groupBy("issue_month").agg(
        F.sum("_n").cast("bigint").alias("invoices"),
        F.count("contract_id").alias("contracts"),
        F.sum("_net").cast(MONEY_SUM).alias("net_turnover_wo_vat_usd"),
        F.sum("_gross").cast(MONEY_SUM).alias("gross_w_vat_usd"),
    )


def branch_turnover_by_year(
    issued_invoices: DataFrame, core_contracts: DataFrame, staged_branch: DataFrame
) -> DataFrame:
    """Net turnover per contract branch and issue year.

    Invoices are summed per (contract, year) before they meet the contracts,
    so the join sees at most one row per contract and year."""
    per_contract = issued_invoices.groupBy("contract_id", F.year("date_issue").alias("issue_year")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount_wo_vat_usd").alias("_net")
    )
    with_branch = per_contract.join(core_contracts.select("contract_id", "branch_id"), "contract_id", "inner")
    summed = with_branch.groupBy("branch_id", "issue_year").agg(
        F.sum("_n").cast("bigint").alias("invoices"),
        F.count(F.lit(1)).alias("contracts"),
        F.sum("_net").cast(MONEY_SUM).alias("net_turnover_wo_vat_usd"),
    )
    return summed.join(_branch_names(staged_branch), "branch_id", "left").select(
        "branch_id", F.col("issue_year").cast("int"), "branch_name", "invoices", "contracts", "net_turnover_wo_vat_usd"
    )


def contract_invoice_sequence(issued_invoices: DataFrame, core_contracts: DataFrame) -> DataFrame:
    """Per contract: invoices, first and latest issue date, and the largest
    gap in days between consecutive distinct issue dates.

    Invoices collapse to distinct (contract, date) pairs first; the window
    then runs over at most one row per calendar day of a contract."""
    dated = issued_invoices.filter(F.col("date_issue").isNotNull())
    days = dated.groupBy("contract_id", "date_issue").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("contract_id").orderBy("date_issue")
    gaps = _of_contracts(days, core_contracts).withColumn("_gap", F.datediff("date_issue", F.lag("date_issue").over(w)))
    return gaps.groupBy("contract_id").agg(
        F.sum("_n").cast("bigint").alias("invoices"),
        F.min("date_issue").alias("first_issue"),
        F.max("date_issue").alias("last_issue"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("max_gap_days"),
    )


def purchase_status_breakdown(
    staged_purchase: DataFrame, core_contracts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Purchases of kept categories per status label, and those with a known
    contract."""
    kept = staged_purchase.filter(F.col("product_category").isin(*rules.kept_categories))
    per_contract = kept.groupBy("product_status", "contract_id").agg(F.count(F.lit(1)).alias("_n"))
    known = core_contracts.select("contract_id").distinct().withColumn("_known", F.lit(True))
    flagged = per_contract.join(known, "contract_id", "left")
    return flagged.groupBy("product_status").agg(
        F.sum("_n").cast("bigint").alias("purchases"),
        F.coalesce(F.sum(F.when(F.col("_known").isNotNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias(
            "with_contract"
        ),
    )


# Lateness bands of invoice booking, in whole days after issue.
DELAY_BANDS = (
    (0, "same day"),
    (7, "1-7"),
    (30, "8-30"),
    (90, "31-90"),
    (365, "91-365"),
)
OVER_LAST_BAND = "over 365"


def late_invoice_profile(invoice: DataFrame) -> DataFrame:
    """How many days after issue invoices are booked, in bands."""
    dated = invoice.filter(F.col("date").isNotNull() & F.col("date_insert").isNotNull())
    delay = F.floor((F.unix_micros("date_insert") - F.unix_micros("date")) / 86_400_000_000).cast("bigint")
    band = first_match(
        [(F.col("delay_days") <= upper, F.lit(label)) for upper, label in DELAY_BANDS], F.lit(OVER_LAST_BAND)
    )
    return (
        dated.select(delay.alias("delay_days"))
        .withColumn("delay_band", band)
        .groupBy("delay_band")
        .agg(F.count(F.lit(1)).alias("invoices"), F.max("delay_days").alias("max_delay_days"))
    )


def product_category_domain(product: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every category spelling with its row count and whether the core keeps it."""
    return product.groupBy("category").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "kept", F.coalesce(F.col("category").isin(*rules.kept_categories), F.lit(False))
    )


def churn_by_tenure_bin(customers: DataFrame) -> DataFrame:
    """Contracts, lost contracts and churn share per contract-tenure bin (NULL:
    contracts still open)."""
    return churn_profile(customers, "contract_length_in_months_category")


def payment_delay_profile(staged_invoice: DataFrame) -> DataFrame:
    """Per issue year, how issued invoices were paid: paid, paid after the due
    date, unpaid, and the mean and longest days from issue to payment."""
    issued = staged_invoice.filter(F.col("flag_invoice_issued"))
    paid = F.col("paid_date").isNotNull()
    days = F.when(paid, F.datediff("paid_date", "date_issue"))
    return issued.groupBy(F.year("date_issue").alias("issue_year")).agg(
        F.count(F.lit(1)).alias("issued_invoices"),
        F.count_if(paid).alias("paid_invoices"),
        F.count_if(paid & (F.col("paid_date") > F.col("due_date"))).alias("paid_late"),
        F.count_if(~paid).alias("unpaid_invoices"),
        F.avg(days.cast("double")).alias("avg_days_to_pay"),
        F.max(days).alias("max_days_to_pay"),
    )


def last_product_type_churn(model: ChurnModel) -> DataFrame:
    """Per product type of a contract's last purchases: contracts and lost
    contracts. A contract whose tied last purchases have several types counts
    once under each of them."""
    effects = product_effects(model).filter(F.col("is_last_product"))
    per_contract = effects.select("product_type", "contract_id", "lost_or_existing").distinct()
    return per_contract.groupBy("product_type").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count_if(_is_lost()).alias("lost_contracts"),
    ).withColumn("lost_share", (F.col("lost_contracts") / F.col("contracts")).cast("double"))
