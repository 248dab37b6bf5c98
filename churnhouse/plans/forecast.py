"""Who leaves next: a forecast from snapshots of the past.

A snapshot describes every customer active on a day by what was known then: what is dated on or
after that day is left out, and ends that lie ahead count as open. Whether a customer left is
read from the snapshot a year later. The forecast for a day learns from the snapshots one and two
years older, whose outcomes were known by then, so it can be held against what happened since.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnhouse.operators.quality import union_all
from churnhouse.session import materialize
from churnhouse.settings import DEFAULT_RULES, Rules

#: Snapshots that a forecast learns from, one a year.
YEARS_LEARNED = 2
#: A customer without a running product stays active for this long.
IDLE_MONTHS = 3
FORECAST = "as_of date, contract_id bigint, churn_risk double, left_within_year boolean"


def forecast_days(rules: Rules = DEFAULT_RULES) -> tuple[dt.date, dt.date]:
    """The churn cut-off and the same day a year before."""
    return _years_before(rules.churn_cutoff, 1), rules.churn_cutoff


def _years_before(day: dt.date, years: int) -> dt.date:
    # The 29th of February has no counterpart in most years.
    return day.replace(year=day.year - years, day=min(day.day, 28) if day.month == 2 else day.day)


def _days(column: str) -> Column:
    """Days from a date to the snapshot."""
    return F.datediff("as_of", column).cast("double")


def customer_snapshots(
    core_contracts: DataFrame, core_purchases: DataFrame, issued_invoices: DataFrame, days: list[dt.date]
) -> DataFrame:
    """One row per day and contract active then, with its features.

    Purchases and invoices are summed per contract and day before they meet the contracts."""
    as_of = F.explode(F.array(*[F.lit(day) for day in days])).alias("as_of")
    ahead = F.col("product_valid_to") >= F.col("as_of")
    recorded = F.col("create_date").isNull() | (F.col("create_date") < F.col("as_of"))
    running = recorded & ahead
    ended = F.when(recorded & ~ahead, F.col("product_valid_to"))
    price = F.col("price_wo_vat_usd").cast("double")
    bought = (
        core_purchases.select(
            "contract_id", "create_date", "product_valid_from", "product_valid_to", "price_wo_vat_usd", as_of
        )
        .filter(F.col("product_valid_from") < F.col("as_of"))
        .groupBy("contract_id", "as_of")
        .agg(
            F.max("product_valid_to").alias("last_end"),
            F.count_if(running).alias("running"),
            F.count_if(recorded).alias("bought"),
            F.max(ended).alias("last_known_end"),
            F.max(F.when(recorded, F.col("product_valid_from"))).alias("last_start"),
            F.min(F.when(recorded, F.col("product_valid_from"))).alias("first_start"),
            F.sum(F.when(running, price)).alias("fees"),
        )
        .filter(F.col("last_end") >= F.add_months("as_of", -IDLE_MONTHS))
    )
    billed = (
        issued_invoices.select("contract_id", "date_issue", "insert_date", "amount_wo_vat_usd", as_of)
        .filter((F.col("date_issue") < F.col("as_of")) & (F.col("insert_date") < F.col("as_of")))
        .filter(F.col("date_issue") >= F.add_months("as_of", -12))
        .groupBy("contract_id", "as_of")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.max("date_issue").alias("last_invoice"),
            F.sum("amount_wo_vat_usd").cast("double").alias("turnover"),
        )
    )
    open_then = F.col("contract_valid_to").isNull() | (F.col("contract_valid_to") >= F.col("as_of"))
    began = F.when(F.col("contract_valid_from") < F.col("as_of"), F.col("contract_valid_from"))
    active = (
        bought.join(core_contracts.select("contract_id", "contract_valid_from", "contract_valid_to"), "contract_id")
        .filter(open_then)
        .join(billed, ["contract_id", "as_of"], "left")
        .withColumn("began", began)
    )
    features = {
        "idle": (F.col("running") == 0).cast("double"),
        "idle_days": F.when(F.col("running") == 0, _days("last_known_end")),
        "single": (F.col("running") == 1).cast("double"),
        "running_products": F.log1p("running"),
        "products_bought": F.log1p("bought"),
        "years_since_last_end": _days("last_known_end") / 365,
        "never_ended": F.col("last_known_end").isNull().cast("double"),
        "years_since_last_start": _days("last_start") / 365,
        "years_since_first_start": _days("first_start") / 365,
        "years_under_contract": _days("began") / 365,
        "monthly_fees": F.log1p(F.greatest("fees", F.lit(0.0))),
        "invoices_of_the_year": F.log1p("invoices"),
        "turnover_of_the_year": F.log1p(F.greatest("turnover", F.lit(0.0))),
        "days_since_last_invoice": _days("last_invoice"),
    }
    return active.select(
        "as_of",
        "contract_id",
        F.array(*[F.coalesce(value, F.lit(0.0)) for value in features.values()]).alias("features"),
    )


def churn_forecast(
    core_contracts: DataFrame, core_purchases: DataFrame, issued_invoices: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Per forecast day and contract active then, the chance that it is no longer active a year
    later, and whether it left (NULL while that year is not over).

    Without earlier customers to learn from, the chance is 0.5."""
    spark = core_contracts.sparkSession
    first, last = forecast_days(rules)
    days = [_years_before(last, years) for years in range(YEARS_LEARNED + 2)]
    snapshots = customer_snapshots(core_contracts, core_purchases, issued_invoices, days)
    # Read by the outcomes, both fits and their passes.
    snapshots = materialize(snapshots)
    a_year_later = F.element_at(
        F.create_map(*[F.lit(day) for pair in zip(days[1:], days) for day in pair]), F.col("as_of")
    )
    stayed = snapshots.select(F.col("as_of").alias("then"), "contract_id", F.lit(True).alias("stayed"))
    known = materialize(
        snapshots.withColumn("then", F.when(F.col("as_of") != last, a_year_later))
        .join(stayed, ["then", "contract_id"], "left")
        .select(
            "as_of",
            "contract_id",
            "features",
            F.when(F.col("then").isNotNull(), F.col("stayed").isNull()).alias("left_within_year"),
        )
    )
    parts = []
    for day in (first, last):
        learned = [_years_before(day, years) for years in range(1, YEARS_LEARNED + 1)]
        parts.append(_scored(known.filter(F.col("as_of").isin(learned)), known.filter(F.col("as_of") == F.lit(day))))
    return union_all(spark, parts, FORECAST)


def _scored(past: DataFrame, present: DataFrame) -> DataFrame:
    names = ["as_of", "contract_id", "churn_risk", "left_within_year"]
    if past.isEmpty():
        return present.withColumn("churn_risk", F.lit(0.5)).select(*names)
    width = len(past.first().features)

    def spread(rows: DataFrame) -> DataFrame:
        return rows.select("*", *[F.col("features")[i].alias(f"f{i}") for i in range(width)])

    stages = [
        VectorAssembler(inputCols=[f"f{i}" for i in range(width)], outputCol="vector"),
        StandardScaler(inputCol="vector", outputCol="scaled"),
        LogisticRegression(featuresCol="scaled", labelCol="label", maxIter=30, regParam=0.01),
    ]
    label = F.col("left_within_year").cast("double").alias("label")
    model = Pipeline(stages=stages).fit(spread(past).select("*", label))
    risk = vector_to_array("probability")[1].alias("churn_risk")
    return model.transform(spread(present)).select("as_of", "contract_id", risk, "left_within_year")


def forecast_accuracy(forecast: DataFrame) -> DataFrame:
    """How well the past year's losses were forecast: active contracts, those that left, and the
    share of pairs of one that left and one that stayed in which the one that left had the
    higher risk (0.5 is chance)."""
    judged = forecast.filter("left_within_year is not null").withColumn(
        "label", F.col("left_within_year").cast("double")
    )
    judged = materialize(judged)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="churn_risk", labelCol="label", numBins=0)
    share = None if judged.select("label").distinct().count() < 2 else evaluator.evaluate(judged)
    return judged.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count_if("left_within_year").alias("left_contracts"),
        F.lit(share).cast("double").alias("pairs_ranked_right"),
    )
