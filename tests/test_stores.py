"""Keyed upserts and streaming loads: idempotence and restarts."""

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnhouse import jobs
from churnhouse.operators import upsert
from churnhouse.operators.upsert import merge_into_store, read_store
from churnhouse.plans.pipeline import Layers
from churnhouse.sources.raw import read_extracts
from churnhouse.streaming import invoices as streams
from tests.compare import bag
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def source():
    return data_dir("odd")


def test_invoice_merge_in_batches_is_idempotent(spark, source):
    invoice = read_extracts(spark, source).invoice
    store = tempfile.mkdtemp(prefix="store-") + "/invoice"
    batches = invoice.randomSplit([1.0, 1.0, 1.0], seed=3)
    for batch in batches:
        merge_into_store(spark, store, batch, ["id_invoice"], ["date_update"], buckets=4)
    expected = bag(invoice.filter(F.col("id_invoice").isNotNull()).distinct().collect())
    first = merge_into_store(spark, store, batches[1], ["id_invoice"], ["date_update"], buckets=4)
    assert bag(first.collect()) == expected
    again = merge_into_store(spark, store, invoice, ["id_invoice"], ["date_update"], buckets=4)
    assert bag(again.collect()) == expected


def test_newest_delivery_wins(spark):
    store = tempfile.mkdtemp(prefix="store-") + "/contract"
    schema = "id_contract bigint, contract_status string, load_date date"
    # Two deliveries made up for the test; contract 2 changes in the later one.
    first = spark.createDataFrame(
        [(1, "active", "2024-11-15"), (2, "active", "2024-11-15")], "id_contract bigint, contract_status string, load_date string"
    ).withColumn("load_date", F.to_date("load_date"))
    later = spark.createDataFrame(
        [(2, "ended", "2024-11-29"), (3, "active", "2024-11-29")], "id_contract bigint, contract_status string, load_date string"
    ).withColumn("load_date", F.to_date("load_date"))
    merge_into_store(spark, store, later, ["id_contract"], ["load_date"], buckets=2)
    out = merge_into_store(spark, store, first, ["id_contract"], ["load_date"], buckets=2)
    again = merge_into_store(spark, store, later, ["id_contract"], ["load_date"], buckets=2)
    want = {(1, "active"), (2, "ended"), (3, "active")}
    assert {(r[0], r[1]) for r in out.collect()} == want
    assert {(r[0], r[1]) for r in again.collect()} == want
    assert out.schema.simpleString() == spark.createDataFrame([], schema).schema.simpleString()


def _numbered(spark, first, end, value):
    return spark.range(first, end).select("id", F.lit(value).alias("value"))


def test_store_keeps_its_rows_when_the_bucket_setting_changes(spark):
    store = tempfile.mkdtemp(prefix="store-") + "/rows"
    merge_into_store(spark, store, _numbered(spark, 0, 100, 1), ["id"], ["value"], buckets=4)
    out = merge_into_store(spark, store, _numbered(spark, 98, 101, 2), ["id"], ["value"], buckets=7)
    assert sorted(map(tuple, out.collect())) == [(i, 1 if i < 98 else 2) for i in range(101)]


def test_merge_that_stops_before_publishing_changes_nothing(spark, monkeypatch):
    store = tempfile.mkdtemp(prefix="store-") + "/rows"
    merge_into_store(spark, store, _numbered(spark, 0, 100, 1), ["id"], ["value"], buckets=4)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(upsert._Folder, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            merge_into_store(spark, store, _numbered(spark, 50, 60, 2), ["id"], ["value"])
    assert read_store(spark, store).filter("value = 1").count() == 100
    out = merge_into_store(spark, store, _numbered(spark, 50, 60, 2), ["id"], ["value"])
    assert sorted(map(tuple, out.collect())) == [(i, 2 if 50 <= i < 60 else 1) for i in range(100)]


def test_contract_delivery_upsert_job_reruns_unchanged(spark, source):
    first = bag(jobs.contract_delivery_upsert(spark, source).collect())
    second = bag(jobs.contract_delivery_upsert(spark, source).collect())
    assert first == second
    assert sum(first.values()) == read_extracts(spark, source).contract.select("id_contract").distinct().count()


def _landing(spark, invoice, parts):
    """Split the invoice table into delivery files by booking time, oldest first."""
    folder = tempfile.mkdtemp(prefix="landing-")
    ordered = invoice.withColumn(
        "_part", F.ntile(parts).over(Window.orderBy(F.col("date_insert").asc_nulls_first(), "id_invoice"))
    )
    files = []
    for i in range(1, parts + 1):
        path = f"{folder}/_staging_{i}"
        ordered.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        files.append(path)
    return folder, files


def _deliver(spark, folder, staged_path, name):
    """Move one staged delivery into the landing folder as a visible file."""
    import glob
    import os
    import shutil

    for f in glob.glob(f"{staged_path}/*.parquet"):
        shutil.copy(f, f"{folder}/{name}.parquet")
        os.remove(f)


def test_stream_ingest_survives_restart(spark, source):
    invoice = read_extracts(spark, source).invoice
    folder, staged = _landing(spark, invoice, 3)
    paths = streams.StreamPaths(tempfile.mkdtemp(prefix="stream-"))
    turnover_paths = paths
    layers = Layers(read_extracts(spark, source))
    for i, part in enumerate(staged):
        _deliver(spark, folder, part, f"invoice-{i}")
        streams.ingest_invoices(spark, lambda: streams.read_invoice_stream(spark, folder, "invoice-*.parquet"), paths)
        stream = streams.read_invoice_stream(spark, folder, "invoice-*.parquet")
        streams.stream_contract_turnover(spark, stream, layers.core_contract, turnover_paths)
    # A restart with nothing new changes nothing.
    streams.ingest_invoices(spark, lambda: streams.read_invoice_stream(spark, folder, "invoice-*.parquet"), paths)
    valid = invoice.filter(
        F.col("id_invoice").isNotNull() & F.col("invoice_id_contract").isNotNull() & F.col("date").isNotNull()
    )
    assert bag(streams.stored_invoices(spark, paths).collect()) == bag(valid.distinct().collect())
    quarantined = streams.quarantined_invoices(spark, paths)
    assert quarantined.count() == invoice.count() - valid.count()
    totals = streams.stored_totals(
        spark, turnover_paths, "contract_turnover", "contract_id bigint, invoices bigint, contract_turnover_wo_vat_usd decimal(38,9)"
    ).select("contract_id", "invoices", "contract_turnover_wo_vat_usd")
    batch = (
        layers.invoices_for_turnover.groupBy("contract_id")
        .agg(F.count(F.lit(1)).alias("invoices"), F.sum("amount_wo_vat_usd").cast("decimal(38,9)").alias("t"))
    )
    assert bag(totals.collect()) == bag(batch.collect())


def test_monthly_stream_totals_match_batch(spark, source):
    got = jobs.stream_monthly_invoice_totals(spark, source)
    staged = Layers(read_extracts(spark, source)).stage_invoice
    want = staged.groupBy(F.trunc("date_issue", "month").alias("m"), "invoice_type").agg(
        F.count(F.lit(1)),
        F.count_if(F.col("flag_invoice_issued")),
        F.sum("amount_w_vat_usd").cast("decimal(38,9)"),
    )
    assert bag(got.collect()) == bag(want.collect())
