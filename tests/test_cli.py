"""The command-line runner writes a job's result."""

import tempfile

from churnhouse.__main__ import job_names, main
from tests.conftest import data_dir


def test_job_names_cover_the_jobs():
    names = job_names()
    assert "customer_report" in names and "warehouse_full_refresh" in names and "layers" not in names


def test_main_writes_the_result(spark):
    out = tempfile.mkdtemp(prefix="cli-") + "/summary"
    main(["churn_turnover_summary", data_dir("sf0.001"), "--output", out])
    rows = spark.read.parquet(out).collect()
    assert {r["lost_or_existing"] for r in rows} <= {"lost", "existing"} and rows
