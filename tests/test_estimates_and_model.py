"""Approximate aggregates within their error bounds; the churn model beats chance."""

import pytest
from pyspark.sql import functions as F

from churnhouse import jobs
from churnhouse.plans import model
from churnhouse.plans.pipeline import Layers
from churnhouse.sources.raw import read_extracts
from churnhouse.functions import local_date
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def source():
    return data_dir("sf0.01")


def test_distinct_contract_estimate_within_bound(spark, source):
    got = {r["issue_month"]: (r["invoices"], r["approx_contracts"]) for r in jobs.approx_invoiced_contracts_by_month(spark, source).collect()}
    inv = read_extracts(spark, source).invoice.filter(F.col("invoice_id_contract").isNotNull() & F.col("date").isNotNull())
    exact = inv.groupBy(F.trunc(local_date("date", "Europe/Prague"), "month").alias("m")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("invoice_id_contract").alias("d")
    )
    want = {r["m"]: (r["n"], r["d"]) for r in exact.collect()}
    assert set(got) == set(want)
    for month, (n, d) in want.items():
        assert got[month][0] == n
        assert abs(got[month][1] - d) <= max(0.05 * d, 2), month


def _rank_ok(values, q, v, tolerance):
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    slack = max(tolerance * n, 1)
    return lo - slack <= q * n <= hi + slack


def test_invoice_value_quantiles_within_rank_bound(spark, source):
    staged = Layers(read_extracts(spark, source)).stage_invoice.filter(F.col("amount_w_vat_usd").isNotNull())
    values = {}
    for r in staged.select("invoice_type", F.col("amount_w_vat_usd").cast("double")).collect():
        values.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_invoice_value_quantiles(spark, source).collect():
        vals = values[r["invoice_type"]]
        assert r["rows"] == len(vals)
        for q, col in ((0.5, "p50_w_vat_usd"), (0.9, "p90_w_vat_usd"), (0.99, "p99_w_vat_usd")):
            assert r[col] in vals
            assert _rank_ok(vals, q, r[col], 0.005)


def test_tenure_quantiles_within_rank_bound(spark, source):
    customers = Layers(read_extracts(spark, source)).churn_model_without_turnover.contracts
    rows = customers.select("lost_or_existing", "contract_length_in_months").collect()
    for r in jobs.approx_tenure_quantiles(spark, source).collect():
        vals = [x[1] for x in rows if x[0] == r["lost_or_existing"] and x[1] is not None]
        assert r["measured_contracts"] == len(vals)
        for q, col in ((0.25, "p25_months"), (0.5, "p50_months"), (0.75, "p75_months")):
            if not vals:
                assert r[col] is None
            else:
                assert _rank_ok(vals, q, r[col], 0.01)


def test_churn_model_beats_chance_on_held_out_contracts(spark, source):
    customers = Layers(read_extracts(spark, source)).churn_model.contracts
    features = model.churn_features(customers, "2024-10-01")
    train, test = features.randomSplit([0.7, 0.3], seed=11)
    fitted = model.fit_churn_propensity(train)
    scored = model.score(fitted, test).collect()
    correct = sum((r["lost_probability"] >= 0.5) == (r["label"] == 1.0) for r in scored)
    majority = max(sum(r["label"] for r in scored), len(scored) - sum(r["label"] for r in scored))
    assert correct / len(scored) > majority / len(scored)
