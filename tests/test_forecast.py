"""The churn forecast: whom it covers, that it knows nothing of the future, and how good it is."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnhouse.plans.forecast import churn_forecast, forecast_accuracy
from churnhouse.plans.forecast_sql import FORECAST_OUTCOMES_SQL
from churnhouse.plans.pipeline import Layers
from churnhouse.sources.raw import read_extracts
from tests.compare import diff, duck
from tests.conftest import data_dir

YEAR_AGO = dt.date(2023, 10, 1)


@pytest.fixture(scope="module")
def layers(spark):
    return Layers(read_extracts(spark, data_dir("sf0.1")))


@pytest.fixture(scope="module")
def forecast(layers):
    return churn_forecast(layers.core_contract, layers.core_purchase, layers.issued_invoices)


def test_outcomes_match_reference_sql(forecast):
    expected = duck(data_dir("sf0.1")).execute(FORECAST_OUTCOMES_SQL).fetchall()
    assert not diff(forecast.select("as_of", "contract_id", "left_within_year").collect(), expected)


def test_losses_are_told_from_stays(forecast):
    accuracy = forecast_accuracy(forecast).first()
    assert accuracy.contracts >= 1000
    assert accuracy.pairs_ranked_right >= 0.6


def test_the_future_has_no_influence(layers, forecast):
    def later(column):
        return F.col(column) >= F.lit(YEAR_AGO)

    contracts = layers.core_contract.withColumn(
        "contract_valid_to", F.when(~later("contract_valid_to"), F.col("contract_valid_to"))
    )
    purchases = layers.core_purchase.filter(~later("product_valid_from")).withColumn(
        "product_valid_to", F.when(later("product_valid_to"), F.lit(dt.date(2035, 12, 31))).otherwise(F.col("product_valid_to"))
    )
    invoices = layers.issued_invoices.filter(~later("date_issue") & ~later("insert_date"))
    blind = churn_forecast(contracts, purchases, invoices).filter(F.col("as_of") == F.lit(YEAR_AGO))
    both = blind.select("contract_id", F.col("churn_risk").alias("blind")).join(
        forecast.filter(F.col("as_of") == F.lit(YEAR_AGO)), "contract_id", "full"
    )
    assert both.count() > 0
    assert both.filter("blind is null or churn_risk is null or abs(blind - churn_risk) > 1e-6").count() == 0


def test_without_a_past_the_risk_is_even(layers):
    none = churn_forecast(layers.core_contract.limit(0), layers.core_purchase, layers.issued_invoices)
    assert none.collect() == []
    young = layers.core_purchase.filter(F.col("product_valid_from") >= F.lit(dt.date(2024, 1, 1)))
    risks = churn_forecast(layers.core_contract, young, layers.issued_invoices).select("churn_risk").distinct()
    assert [r.churn_risk for r in risks.collect()] == [0.5]
