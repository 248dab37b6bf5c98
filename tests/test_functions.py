"""Scalar edge cases of the column functions and the staging rules."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnhouse.functions import (
    CONTRACT_TENURE_BINS,
    PURCHASE_COUNT_BINS,
    TURNOVER_BINS,
    WEIGHTED_COUNT_BINS,
    bin_label,
    gross_of_vat,
    invoice_type_label,
    is_issued,
    local_date,
    month_diff,
    net_of_vat,
    wall_clock_text_to_utc_date,
    weighted_count,
)
from churnhouse.plans.staging import stage_branch, stage_package_status

D = dt.date


def col_values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("v")).collect()]


@pytest.mark.parametrize("session_tz", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_local_date_ignores_session_time_zone(spark, session_tz):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.sql(
        "SELECT * FROM VALUES (TIMESTAMP'2024-06-30 22:30:00'), (TIMESTAMP'2024-01-31 22:30:00'), "
        "(CAST(NULL AS TIMESTAMP)) AS t(ts)"
    )
    spark.conf.set("spark.sql.session.timeZone", session_tz)
    try:
        got = [r[0] for r in df.select(local_date("ts", "Europe/Prague")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [D(2024, 7, 1), D(2024, 1, 31), None]


def test_wall_clock_text_is_read_in_prague_and_dated_in_utc(spark):
    texts = [
        ("2024-07-01 01:59:59.000 +0200",),
        ("2024-07-01 02:00:00.000 +0200",),
        ("2035-01-01 00:00:00.000 +0100",),
        (None,),
    ]
    got = col_values(spark, texts, "s string", wall_clock_text_to_utc_date(F.col("s"), "Europe/Prague"))
    assert got == [D(2024, 6, 30), D(2024, 7, 1), D(2034, 12, 31), None]


def test_month_diff_counts_boundaries(spark):
    rows = [(D(2024, 1, 31), D(2024, 2, 1)), (D(2024, 1, 1), D(2024, 1, 31)), (D(2024, 2, 1), D(2024, 1, 31)), (None, D(2024, 1, 1))]
    assert col_values(spark, rows, "a date, b date", month_diff("a", "b")) == [1, 0, -1, None]


def test_stage_branch_drops_junk_ids(spark):
    raw = spark.createDataFrame([("NULL", "x"), (None, "y"), ("0", "unknown"), ("10", "Ten ")], "id_branch string, branch_name string")
    assert [tuple(r) for r in stage_branch(raw).collect()] == [(10, "Ten ")]


def test_stage_branch_rejects_non_integer_ids(spark):
    raw = spark.createDataFrame([("abc", "x")], "id_branch string, branch_name string")
    with pytest.raises(Exception):
        stage_branch(raw).collect()


def test_stage_status_keeps_one_lower_case_row_per_id(spark):
    raw = spark.createDataFrame(
        [(0, None), (0, "New"), (68, "ACTIVE"), (68, "active"), (None, "x")], "id_status bigint, name string"
    ).withColumn("date_update", F.lit(None).cast("date"))
    got = sorted(tuple(r) for r in stage_package_status(raw).collect())
    assert got == [(0, "new"), (68, "active")]


def test_invoice_type_and_issued_flag(spark):
    rows = [(1, 99), (2, 100), (3, None), (4, 10), (5, 10), (None, 10)]
    got = spark.createDataFrame(rows, "t bigint, s bigint").select(
        invoice_type_label(F.col("t")), is_issued(F.col("s"), 100)
    ).collect()
    assert [r[0] for r in got] == ["invoice", "return", "credit_note", "other", "unknown", "unknown"]
    assert [r[1] for r in got] == [True, False, False, True, True, True]


def test_money_rules(spark):
    gross = col_values(
        spark,
        [(Decimal("0.123456789"),), (Decimal("-10"),), (None,)],
        "x decimal(28,9)",
        gross_of_vat(F.col("x"), Decimal("1.2")),
    )
    assert gross == [Decimal("0.148148147"), Decimal("-12.000000000"), None]
    net = col_values(
        spark,
        [(Decimal("100"),), (Decimal("0"),), (Decimal("-120"),), (None,)],
        "x decimal(28,9)",
        net_of_vat(F.col("x"), Decimal("1.2")),
    )
    assert net == [Decimal("83.333333333"), Decimal("0E-9"), Decimal("0E-9"), None]


def test_weighted_count_rounds_ratio_then_scaled_value(spark):
    rows = [(1, Decimal("1000")), (2, Decimal("4000")), (1, Decimal("300000")), (3, Decimal("0")), (1, None), (3, Decimal("7"))]
    got = col_values(spark, rows, "n bigint, t decimal(38,9)", weighted_count(F.col("n"), F.col("t")))
    assert got == [Decimal("1.00"), Decimal("0.50"), Decimal("0.00"), None, None, Decimal("428.57")]


def _bins(spark, values, type_, bins):
    return [
        None if v is None else v[:1]
        for v in col_values(spark, [(x,) for x in values], f"x {type_}", bin_label(F.col("x"), bins))
    ]


def test_tenure_bins(spark):
    got = _bins(spark, [-1, 3, 4, 24, 25, 149, 150, 151, None], "bigint", CONTRACT_TENURE_BINS)
    assert got == ["a", "a", "b", "d", "e", "e", "f", "g", None]


def test_count_bins(spark):
    assert _bins(spark, [1, 2, 5, 6, 15, 16], "bigint", PURCHASE_COUNT_BINS) == ["a", "b", "b", "c", "d", "e"]


def test_turnover_bins(spark):
    values = [Decimal("0"), Decimal("4000"), Decimal("4000.001"), Decimal("16000"), Decimal("16000.5")]
    assert _bins(spark, values, "decimal(38,9)", TURNOVER_BINS) == ["a", "b", "c", "e", "f"]


def test_weighted_bins(spark):
    values = [Decimal("0.00"), Decimal("1.00"), Decimal("1.01"), Decimal("100.00"), Decimal("100.01")]
    assert _bins(spark, values, "decimal(38,2)", WEIGHTED_COUNT_BINS) == ["g", "a", "b", "e", "f"]


def test_unkown_spelling_is_kept(spark):
    assert col_values(spark, [(151,)], "x bigint", bin_label(F.col("x"), CONTRACT_TENURE_BINS)) == ["g. unkown"]
