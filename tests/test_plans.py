"""Physical plans of the main queries: no Python, no pair explosion, pruned scans."""

import contextlib
import io

import pytest

from churnhouse import jobs
from churnhouse.plans import suites
from churnhouse.plans.pipeline import Layers
from churnhouse.sources.raw import read_extracts
from tests.conftest import data_dir


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def layers(spark):
    return Layers(read_extracts(spark, data_dir("sf0.01")))


@pytest.mark.parametrize("name", ["purchase_report", "customer_report", "core_invoice", "contract_turnover"])
def test_no_python_and_no_cartesian(layers, name):
    text = plan_text(getattr(layers, name))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


@pytest.mark.parametrize("name", ["purchase_report", "customer_report"])
def test_reports_use_aggregates_not_windows(layers, name):
    # Contract-level metrics come from hash aggregates; a window per contract
    # would gather a hot contract's purchases in one task.
    assert "Window" not in plan_text(getattr(layers, name))


def test_invoice_scan_reads_only_needed_columns(layers):
    text = plan_text(layers.customer_report)
    invoice_scans = [line for line in text.splitlines() if "ReadSchema" in line and "invoice_id_contract" in line]
    assert invoice_scans
    for line in invoice_scans:
        assert "number" not in line and "payed" not in line and "scadent" not in line


def test_invoice_filters_reach_the_scan(layers):
    text = plan_text(layers.core_invoice)
    pushed = [line for line in text.splitlines() if "PushedFilters" in line and "status" in line]
    assert pushed and any("LessThan(status,100)" in line for line in pushed)
    assert any("EqualTo(invoice_type,1)" in line for line in pushed)


@pytest.mark.parametrize(
    "job",
    [
        "contract_turnover",
        "churn_turnover_summary",
        "purchase_intensity_metrics",
        "monthly_net_turnover",
        "branch_turnover_by_year",
        "contract_invoice_sequence",
    ],
)
def test_invoices_are_combined_before_their_shuffle(spark, job):
    # Without broadcasts, as with more contracts than fit one: a contract with
    # a tenth of all invoices must not send them all to one task.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            getattr(jobs, job)(spark, data_dir("sf0.01")).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    lines = out.getvalue().splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "invoice_id_contract" in line)
    shuffle = max(i for i, line in enumerate(lines[:scan]) if "Exchange" in line)
    assert any("partial_" in line for line in lines[shuffle:scan])


@pytest.mark.parametrize(
    "job",
    [
        "purchase_report",
        "customer_report",
        "discontinuation_effect",
        "product_discontinuation",
        "top_products_by_lost_contracts",
        "last_product_type_churn",
        "discontinued_product_successors",
    ],
)
def test_purchases_are_scanned_at_most_twice(spark, job):
    # The stored summary takes one scan, which is over when the plan is made.
    text = plan_text(getattr(jobs, job)(spark, data_dir("sf0.01")))
    assert text.count("product_purchase.parquet") <= 1


@pytest.mark.parametrize(
    "job", ["raw_quality_suite", "staging_quality_suite", "core_quality_suite", "referential_integrity_summary"]
)
def test_suites_scan_each_fact_table_at_most_twice(spark, job):
    L = Layers(read_extracts(spark, data_dir("sf0.01")))
    text = plan_text(getattr(suites, job)(spark, L))
    for table in ("product_purchase", "invoice"):
        assert 1 <= text.count(f"/{table}.parquet") <= 2
