"""A delivery updates the stored customer table to what a full rebuild gives."""

import datetime as dt
import tempfile
from dataclasses import replace

from churnhouse import jobs
from churnhouse.deliveries import load_customers, stored_customers, update_customers
from churnhouse.plans.deliveries_sql import SERVING_DELIVERY_CHANGES_SQL
from churnhouse.plans.pipeline import Layers
from churnhouse.sources.raw import read_extracts
from tests.compare import diff, duck


def test_changes_match_reference_sql(spark, sf001):
    con = duck(sf001)
    expected = con.execute(SERVING_DELIVERY_CHANGES_SQL).fetchall()
    found = jobs.serving_delivery_changes(spark, sf001)
    assert found.columns == [column[0] for column in con.description]
    assert {row[1] for row in expected} == {"added", "changed"}
    problems = diff(found.collect(), expected)
    assert not problems, problems


def test_a_purchase_of_one_customer_changes_another(spark, sf001):
    # Made up for the test: the only product of customer 1 seemed discontinued until
    # customer 2 bought it again.
    raw = read_extracts(spark, sf001)
    day = dt.datetime(2020, 5, 1)
    fields = {"date_registered": day, "date_contract_valid_to": None}
    contracts = spark.createDataFrame(
        [{**r.asDict(), **fields, "id_contract": n} for n, r in enumerate(raw.contract.limit(2).collect(), 1)],
        raw.contract.schema,
    )
    product = raw.product.filter("category = 'rent' and id_product is not null").first().id_product

    def purchase(number, contract, end):
        known = {"id_package": number, "id_contract": contract, "id_package_template": product}
        dates = {"start_date": "2021-01-01 00:00:00.000 +0100", "end_date": f"{end} 00:00:00.000 +0100"}
        return {"load_date": day.date(), **known, **dates}

    rows = [purchase(1, 1, "2022-02-01"), purchase(2, 2, "2022-02-01"), purchase(3, 2, "2030-02-01")]
    empty = dict.fromkeys(raw.product_purchase.columns)
    bought = [
        spark.createDataFrame([{**empty, **row} for row in part], raw.product_purchase.schema)
        for part in (rows[:2], rows)
    ]
    before, after = (Layers(replace(raw, contract=contracts, product_purchase=part)) for part in bought)
    path = tempfile.mkdtemp(prefix="customers-")
    load_customers(spark, path, before)
    named = spark.createDataFrame([(2,), (None,)], "contract_id bigint")
    changes = {r.contract_id: r for r in update_customers(spark, path, after, named).collect()}
    assert {c: r.change for c, r in changes.items()} == {1: "changed", 2: "changed"}
    assert (changes[2].product_purchase_count_before, changes[2].product_purchase_count_after) == (1, 2)
    rebuilt = after.customer_report
    assert not diff(stored_customers(spark, path).collect(), rebuilt.collect())
    # The same delivery again changes nothing.
    assert update_customers(spark, path, after, named).collect() == []
    assert not diff(stored_customers(spark, path).collect(), rebuilt.collect())
