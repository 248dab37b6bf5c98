"""Laws every run must keep, checked on the tables with repeated rows and keys."""

import pytest
from pyspark.sql import functions as F

from churnhouse.plans.pipeline import Layers
from churnhouse.sources.raw import read_extracts
from tests.compare import bag
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def layers(spark):
    return Layers(read_extracts(spark, data_dir("odd")))


@pytest.mark.parametrize(
    "staged, raw", [("stage_contract", "contract"), ("stage_invoice", "invoice"), ("stage_purchase", "product_purchase")]
)
def test_staging_keeps_every_fact_row(layers, staged, raw):
    assert getattr(layers, staged).count() == getattr(layers.raw, raw).count()


@pytest.mark.parametrize(
    "name, key", [("purchase_report", "product_purchase_id"), ("customer_report", "contract_id")]
)
def test_serving_tables_are_unique_by_key(layers, name, key):
    df = getattr(layers, name)
    assert df.count() == df.select(key).distinct().count()


def test_every_report_contract_has_a_report_purchase(layers):
    contracts = layers.customer_report.select("contract_id")
    purchases = layers.purchase_report.select("contract_id").distinct()
    assert bag(contracts.collect()) == bag(purchases.collect())


def test_invoice_order_is_a_sequence_per_contract(layers):
    per_contract = layers.core_invoice.groupBy("contract_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("invoice_order").alias("lo"), F.max("invoice_order").alias("hi"),
        F.count_distinct("invoice_order").alias("d"),
    )
    assert per_contract.filter("lo != 1 OR hi != n OR d != n").count() == 0


def test_results_do_not_depend_on_input_order(spark, layers):
    shuffled = read_extracts(spark, data_dir("odd"))
    reordered = Layers(
        type(shuffled)(**{name: df.orderBy(F.rand(5)) for name, df in shuffled.as_dict().items()})
    )
    assert bag(reordered.customer_report.collect()) == bag(layers.customer_report.collect())
