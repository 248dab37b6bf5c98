"""Landing, full refresh, CSV export and documentation of the warehouse."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from churnhouse import jobs
from churnhouse import warehouse as wh
from churnhouse.plans.pipeline import Layers
from churnhouse.sources.raw import SchemaMismatch, read_extract, read_extracts
from churnhouse.sources.store import write_table
from tests.compare import bag
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def source():
    return data_dir("sf0.001")


def test_full_refresh_reruns_to_the_same_tables(spark, source):
    root = tempfile.mkdtemp(prefix="wh-")
    first = {r["table_name"]: (r["layer"], r["row_count"]) for r in wh.full_refresh(spark, source, root).collect()}
    second = {r["table_name"]: (r["layer"], r["row_count"]) for r in wh.full_refresh(spark, source, root).collect()}
    assert first == second
    assert len(first) == 21
    layers = Layers(read_extracts(spark, source))
    assert first["invoice"] == ("L0", layers.raw.invoice.count())
    assert first["stage_invoice"] == ("L1", layers.raw.invoice.count())
    assert first["customer_report"][1] == layers.customer_report.count()
    stored = spark.table("serving.customer_report")
    assert bag(stored.collect()) == bag(layers.customer_report.collect())
    comment = stored.schema["lost_or_existing"].metadata.get("comment", "")
    assert "lost or existing" in comment


def test_refresh_does_not_depend_on_session_time_zone(spark, source):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        shifted = bag(jobs.customer_report(spark, source).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == bag(jobs.customer_report(spark, source).collect())


def test_results_do_not_depend_on_partitioning(spark, source):
    before = bag(Layers(read_extracts(spark, source)).purchase_report.collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = bag(Layers(read_extracts(spark, source)).purchase_report.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_load_raw_extracts_keeps_rows_and_text(spark, source):
    counts = {r["table_name"]: r["rows_read"] for r in jobs.load_raw_extracts(spark, source).collect()}
    raw = read_extracts(spark, source)
    assert counts == {name: df.count() for name, df in raw.as_dict().items()}


def test_declared_schema_is_enforced(spark, source):
    with pytest.raises(SchemaMismatch):
        read_extract(spark, f"{source}/invoice.parquet", "contract", verify=True)


def test_csv_export_round_trips(spark):
    # Made-up rows for the test: empty text, NULL, quotes, commas and newlines.
    rows = [(1, "", None, "a,b"), (2, None, "x", 'say "hi"\nnext line'), (3, " ", "", None)]
    df = spark.createDataFrame(rows, "id bigint, a string, b string, c string")
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    back = wh.export_csv(df, path)
    assert bag(back.collect()) == bag(rows)
    with open(next(__import__("glob").iglob(f"{path}/*.csv"))) as f:
        assert f.readline().strip() == "id,a,b,c"


def test_large_csv_exports_have_several_files(spark, monkeypatch):
    monkeypatch.setattr(wh, "CSV_FILE_ROWS", 200)
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    assert wh.export_csv(spark.range(1000).coalesce(1), path).count() == 1000
    assert len([name for name in os.listdir(path) if name.endswith(".csv")]) == 5


def test_serving_csv_export_counts(spark, source):
    written = {r["table_name"]: r["rows_written"] for r in jobs.serving_csv_export(spark, source).collect()}
    layers = Layers(read_extracts(spark, source))
    assert written == {
        "purchase_report": layers.purchase_report.count(),
        "customer_report": layers.customer_report.count(),
    }


def test_layer_documentation_covers_every_column(spark, source):
    doc = jobs.layer_documentation(spark, source)
    missing = doc.filter(F.col("column_name").isNotNull() & F.col("description").isNull())
    assert missing.count() == 0
    objects = {r[0] for r in doc.select("object_name").distinct().collect()}
    assert {"invoice", "stage_invoice", "core_invoice", "customer_report"} <= objects


def test_documentation_counts_what_the_objects_hold(spark, source):
    rows = {(r.object_name, r.column_name): r for r in jobs.layer_documentation(spark, source).collect()}
    raw = read_extracts(spark, source)
    assert rows["invoice", None].row_count == raw.invoice.count()
    assert rows["invoice", "date_paid"].null_rows == raw.invoice.filter("date_paid is null").count() > 0
    assert all(r.row_count is not None for r in rows.values())


def test_data_dictionary_describes_the_stored_tables(spark, source):
    rows = {(r.table_name, r.column_name): r for r in jobs.warehouse_data_dictionary(spark, source).collect()}
    layers = Layers(read_extracts(spark, source))
    for table in ("core_contract", "core_product", "core_purchase", "core_invoice", "purchase_report", "customer_report"):
        df = getattr(layers, table)
        counts = df.agg(
            F.count("*"), *[F.count(c) for c in df.columns], *[F.count_distinct(c) for c in df.columns]
        ).first()
        for i, field in enumerate(df.schema.fields, 1):
            row = rows.pop((table, field.name))
            got = (row.data_type, row.row_count, row.null_rows, row.distinct_values)
            assert got == (
                field.dataType.simpleString(), counts[0], counts[0] - counts[i], counts[i + len(df.columns)]
            ), (table, field.name)
            assert row.description
    assert not rows


def test_a_table_can_be_read_while_it_is_replaced(spark):
    path = tempfile.mkdtemp(prefix="table-")

    def store(df):
        return write_table(df, path, name="replaced", description="Made for the test.")

    store(spark.range(3))
    reader = spark.table("replaced")
    assert reader.count() == 3
    # The new rows are read from the table that they replace.
    store(reader.selectExpr("id + 10 as id"))
    assert sorted(r.id for r in spark.table("replaced").collect()) == [10, 11, 12]
    assert sorted(r.id for r in reader.collect()) == [0, 1, 2]
    with pytest.raises(Exception):
        store(spark.range(3).selectExpr("raise_error('stopped midway') as id"))
    assert sorted(r.id for r in spark.table("replaced").collect()) == [10, 11, 12]
    store(spark.range(1).selectExpr("id", "'x' as more"))
    assert spark.table("replaced").columns == ["id", "more"]
