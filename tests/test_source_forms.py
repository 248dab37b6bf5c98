"""Extracts in other forms than one well-formed file per table."""

import shutil
import tempfile

import pytest

from churnhouse import jobs
from churnhouse.plans import reports
from churnhouse.schemas import RAW_TABLES
from churnhouse.sources.raw import SchemaMismatch, extract_path
from tests.compare import bag
from tests.conftest import data_dir


def _with_invoices(spark, change):
    """The smallest extracts, with another form of the invoice table."""
    folder = tempfile.mkdtemp(prefix="extracts-")
    for name in RAW_TABLES:
        if name != "invoice":
            shutil.copy(extract_path(data_dir("sf0.001"), name, "parquet"), folder)
    change(spark.read.parquet(f"{data_dir('sf0.001')}/invoice.parquet")).write.parquet(f"{folder}/invoice.parquet")
    return folder


@pytest.mark.parametrize(
    "job", [jobs.invoice_stream_ingest, jobs.stream_contract_turnover, jobs.stream_monthly_invoice_totals]
)
def test_streams_read_a_folder_of_files_like_a_single_file(spark, job):
    folder = _with_invoices(spark, lambda invoice: invoice.repartition(3))
    streamed = bag(job(spark, folder).collect())
    assert streamed and streamed == bag(job(spark, data_dir("sf0.001")).collect())


def test_a_renamed_column_stops_a_query(spark):
    folder = _with_invoices(spark, lambda invoice: invoice.withColumnRenamed("value", "amount"))
    with pytest.raises(SchemaMismatch):
        jobs.churn_turnover_summary(spark, folder)


def test_lateness_counts_fractions_of_a_second(spark):
    rows = spark.sql("select timestamp'2024-01-01 00:00:00.9' as date, timestamp'2024-01-02 00:00:00.1' as date_insert")
    assert reports.late_invoice_profile(rows).first()["max_delay_days"] == 0
