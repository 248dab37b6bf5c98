"""A hand-worked churn scenario at the staged layer, checked end to end.

Five contracts with purchases (plus one without, and one orphan purchase)
exercise the activity span fallbacks, both churn cut-offs, month counting
across month ends, open ends, the turnover clamp, tied last products and the
rule that orphan purchases never keep a product alive.
"""

import datetime as dt
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnhouse.functions.bins import Bin, Bins
from churnhouse.plans.core import core_contract, core_purchase, kept_invoices
from churnhouse.plans.metrics import build_churn_model, purchase_effects
from churnhouse.plans.serving import customer_report, purchase_report
from churnhouse.settings import DEFAULT_RULES

D = dt.date

CONTRACT_COLUMNS = (
    "contract_id bigint, branch_id bigint, contract_valid_from date, contract_valid_to date, registred_date date, "
    "signed_date date, activation_process_date date, prolongation_date date, registration_end_reason string, "
    "flag_prolongation boolean, flag_send_email boolean, contract_status string"
)
PURCHASE_COLUMNS = (
    "product_purchase_id bigint, contract_id bigint, product_id bigint, create_date date, product_valid_from date, "
    "product_valid_to date, price_wo_vat_usd decimal(28,9), date_update date, product_status_id bigint, "
    "product_status string, product_name string, product_type string, product_category string"
)
INVOICE_COLUMNS = (
    "invoice_id bigint, invoice_previous_id bigint, contract_id bigint, date_issue date, due_date date, "
    "paid_date date, start_date date, end_date date, amount_w_vat_usd decimal(28,9), invoice_type_id bigint, "
    "invoice_type string, return_w_vat decimal(28,9), insert_date date, invoice_status_id bigint, "
    "flag_invoice_issued boolean, update_date date, branch_id bigint"
)


def contract(cid, start, end):
    return (cid, 1, start, end, D(2000, 1, 1), None, None, None, None, None, None, "active")


def purchase(pid, cid, product, start, end):
    return (pid, cid, product, None, start, end, Decimal("10"), None, 1, "active", f"p{product}", "tv", "rent")


def invoice(iid, cid, gross):
    return (iid, None, cid, D(2023, 1, 1), None, None, None, None, Decimal(gross), 1, "invoice", None, None, 10, True, None, 1)


@pytest.fixture(scope="module")
def model(spark):
    # Contracts, purchases and invoices made up for the test.
    contracts = spark.createDataFrame(
        [
            contract(1, D(2023, 1, 31), D(2023, 5, 1)),
            contract(2, D(2022, 1, 1), None),
            contract(3, D(2023, 6, 1), None),
            contract(4, D(2024, 1, 1), D(2024, 10, 1)),
            contract(5, D(2010, 1, 1), D(2023, 1, 1)),
            contract(6, D(2024, 1, 1), None),
        ],
        CONTRACT_COLUMNS,
    )
    purchases = spark.createDataFrame(
        [
            purchase(101, 1, 10, D(2023, 1, 31), D(2023, 4, 30)),
            purchase(201, 2, 10, D(2022, 1, 1), D(2022, 12, 31)),
            purchase(202, 2, 20, D(2023, 1, 1), None),
            purchase(301, 3, 10, D(2023, 6, 1), D(2024, 6, 30)),
            purchase(302, 3, 20, D(2023, 6, 1), D(2024, 6, 30)),
            purchase(401, 4, 10, D(2024, 1, 1), D(2024, 7, 1)),
            purchase(501, 5, 10, None, None),
            purchase(901, 99, 10, D(2024, 1, 1), D(2030, 1, 1)),
        ],
        PURCHASE_COLUMNS,
    )
    invoices = spark.createDataFrame(
        [invoice(1, 1, "1200"), invoice(2, 2, "4800"), invoice(3, 2, "-120"), invoice(4, 4, "0"), invoice(5, 5, "360000")],
        INVOICE_COLUMNS,
    )
    contracts_core = core_contract(contracts)
    return build_churn_model(contracts_core, core_purchase(purchases), kept_invoices(invoices, contracts_core))


def test_customer_report(model):
    rows = {r["contract_id"]: r for r in customer_report(model).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    # contract: (tenure, purchase tenure, purchases, turnover, weighted count,
    # churn status, cause, first letters of the five bins)
    expected = {
        1: (4, 3, 1, Decimal("1000"), Decimal("1.00"), "lost", "left due to product cancellation", "baaba"),
        2: (None, 150, 2, Decimal("4000"), Decimal("0.50"), "existing", None, "-fbba"),
        3: (None, 12, 2, None, None, "lost", "left for another reason", "-cb--"),
        4: (9, 6, 1, Decimal("0"), None, "existing", None, "cbaa-"),
        5: (156, 156, 1, Decimal("300000"), Decimal("0.00"), "lost", None, "ggafg"),
    }
    for cid, want in expected.items():
        r = rows[cid]
        got_bins = "".join(
            (r[c] or "-")[:1]
            for c in (
                "contract_length_in_months_category",
                "product_purchase_length_category",
                "count_product_purchase_category",
                "contract_turnover_wo_vat_category",
                "turnover_weighted_product_purchase_count_category",
            )
        )
        got = (
            r["contract_length_in_months"],
            r["product_purchase_length_in_months"],
            r["product_purchase_count"],
            r["contract_turnover_wo_vat_usd"],
            r["turnover_weighted_product_purchase_count"],
            r["lost_or_existing"],
            r["impact_of_product_cancellation_to_customer"],
            got_bins,
        )
        assert got == want, cid


def test_product_lifetime_ignores_orphans(model):
    life = {r["product_id"]: r for r in model.lifetime.collect()}
    assert (life[10]["min_product_template_valid_from"], life[10]["max_product_template_valid_to"]) == (
        D(2022, 12, 31),
        D(2024, 7, 1),
    )
    assert (life[20]["min_product_template_valid_from"], life[20]["max_product_template_valid_to"]) == (
        D(2024, 6, 30),
        D(2035, 12, 31),
    )
    assert life[10]["is_product_finished"] and not life[20]["is_product_finished"]


def test_purchase_effects(model):
    effects = {r["product_purchase_id"]: r for r in purchase_effects(model).collect()}
    expected = {
        101: (True, True, "leading to customer_left"),
        201: (True, False, "not leading to customer left"),
        202: (False, True, None),
        301: (True, True, "leading to customer_left"),
        302: (False, True, None),
        401: (True, True, None),
        501: (True, False, "not leading to customer left"),
    }
    assert sorted(effects) == sorted(expected)
    for pid, want in expected.items():
        r = effects[pid]
        assert (r["is_product_finished"], r["is_last_product"], r["products_finished_leading_to_customer_left"]) == want


def test_purchase_report_has_one_row_per_report_purchase(model):
    report = purchase_report(model)
    assert len(report.columns) == 36
    assert report.count() == 7


def test_contract_with_thousands_of_purchases_does_not_multiply_rows(spark):
    # One made-up contract with 3,000 purchases, all ending on the same day.
    n = 3000
    contracts = spark.createDataFrame([contract(7, D(2020, 1, 1), None)], CONTRACT_COLUMNS)
    purchases = spark.createDataFrame(
        [purchase(10_000 + i, 7, 10 + i % 5, D(2020, 1, 1), D(2024, 1, 31)) for i in range(n)], PURCHASE_COLUMNS
    )
    core_contracts = core_contract(contracts)
    model = build_churn_model(core_contracts, core_purchase(purchases), None)
    assert purchase_effects(model).count() == n
    row = model.contracts.collect()
    assert len(row) == 1 and row[0]["product_purchase_count"] == n
    assert row[0]["lost_or_existing"] == "lost"
    assert row[0]["impact_of_product_cancellation_to_customer"] == "left due to product cancellation"


def test_changed_bins_show_in_the_customer_report(spark, model):
    bins = Bins((Bin("short", below=10), Bin("long", least=10)), "none")
    contracts = model.contracts.select("contract_id", "branch_id", "contract_valid_from", "contract_valid_to")
    rules = replace(DEFAULT_RULES, contract_tenure_bins=bins)
    others = ("registred_date", "registration_end_reason", "flag_prolongation", "flag_send_email", "contract_status")
    contracts = contracts.withColumns({name: F.lit(None) for name in others})
    invoices = spark.createDataFrame([], INVOICE_COLUMNS).withColumn("amount_wo_vat_usd", F.col("amount_w_vat_usd"))
    report = customer_report(build_churn_model(contracts, model.purchases, invoices, rules)).collect()
    labels = {r.contract_id: r.contract_length_in_months_category for r in report}
    assert labels == {1: "short", 2: None, 3: None, 4: "short", 5: "long"}
