"""Spending trend, survival and lookup references on small tables made up for the tests."""

from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pytest

from churnhouse.plans.customers import contract_turnover_trend, customer_survival_curve
from churnhouse.plans.pipeline import Layers
from churnhouse.plans.references import layer_lookup_references, product_attribute_gaps, reference_counts
from churnhouse.sources.raw import read_extracts
from tests.conftest import data_dir

CUSTOMER = (
    "contract_id bigint, lost_or_existing string, contract_valid_from date, contract_valid_to date, "
    "max_product_valid_to date"
)


def test_turnover_trend_splits_at_the_month_ends(spark):
    customers = spark.createDataFrame(
        [(1, "lost", date(2019, 1, 1), date(2021, 2, 28), None), (2, "existing", date(2020, 1, 1), None, None)], CUSTOMER
    )
    days = [date(2021, 3, 1), date(2021, 2, 28), date(2020, 2, 29), date(2020, 2, 28), date(2019, 2, 28), None]
    invoices = spark.createDataFrame(
        [(1, day, Decimal("0.000000001") * 10**i) for i, day in enumerate(days)],
        "contract_id bigint, date_issue date, amount_wo_vat_usd decimal(28,9)",
    )
    first, second = contract_turnover_trend(customers, invoices).orderBy("contract_id").collect()
    assert first[3:] == (date(2021, 2, 28), Decimal("0.00000011"), Decimal("0.000001"), Decimal("-0.00000089"))
    assert second[3:] == (date(2024, 10, 1), 0, 0, 0)


def test_survival_counts_existing_customers_until_the_cutoff(spark):
    rows = [
        (1, "lost", date(2024, 1, 5), date(2024, 1, 9), None),
        (2, "lost", date(2024, 1, 5), date(2024, 3, 1), None),
        (3, "existing", date(2024, 9, 1), None, None),
        (4, "existing", date(2024, 7, 1), None, None),
        (5, "lost", date(2024, 5, 1), date(2024, 1, 1), None),  # ended before it began
    ]
    curve = customer_survival_curve(spark.createDataFrame(rows, CUSTOMER)).orderBy("tenure_months").collect()
    assert [tuple(r[:3]) for r in curve] == [(0, 4, 1), (1, 3, 0), (2, 2, 1), (3, 1, 0)]
    assert [r[3] for r in curve] == pytest.approx([0.75, 0.75, 0.375, 0.375])
    assert customer_survival_curve(spark.createDataFrame([], CUSTOMER)).collect() == []


def test_reference_counts_find_a_planted_key(spark):
    per_key = spark.createDataFrame([(1, 5), (9, 2), (None, 3)], "branch_id bigint, _n bigint")
    parent = spark.createDataFrame([(1,), (1,), (2,)], "branch_id bigint")
    assert reference_counts("r", per_key, parent, "branch_id").collect() == [("r", 10, 5, 3, 2, 1)]
    assert reference_counts("r", per_key.limit(0), parent, "branch_id").collect() == [("r", 0, 0, 0, 0, 0)]


def test_attribute_gaps_find_a_planted_null(spark):
    columns = "product_id bigint, product_name string, product_type string, product_category string"
    staged = spark.createDataFrame([(1, None, "tv", "rent"), (2, "", "NULL", None)], columns)
    purchases = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id_package_template bigint")
    layers = SimpleNamespace(
        stage_product=staged,
        core_product=staged.filter("product_category = 'rent'"),
        raw=SimpleNamespace(product=staged, product_purchase=purchases),
    )
    found = {tuple(r[:2]): tuple(r[2:]) for r in product_attribute_gaps(layers).collect()}
    assert found == {
        ("stage_product", "product_name"): (2, 1, 2),
        ("stage_product", "product_type"): (2, 0, 0),
        ("stage_product", "product_category"): (2, 1, 1),
        ("core_product", "product_name"): (1, 1, 2),
        ("core_product", "product_type"): (1, 0, 0),
        ("core_product", "product_category"): (1, 0, 0),
    }


def test_references_add_up_on_odd_tables(spark):
    found = layer_lookup_references(Layers(read_extracts(spark, data_dir("odd")))).collect()
    assert len(found) == 5
    assert all(r.matched_rows + r.null_rows + r.unknown_rows == r.child_rows for r in found)
