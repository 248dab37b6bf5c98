"""Raw extracts read from CSV exports with declared schemas."""

import tempfile

import pytest

from churnhouse import jobs
from churnhouse.schemas import RAW_TABLES, raw_schema
from churnhouse.sources.raw import detected_schema, read_extract, read_extracts
from tests.compare import bag
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def csv_source(spark):
    """The odd tables written as one CSV export per extract."""
    folder = tempfile.mkdtemp(prefix="csv-extracts-")
    for table, df in read_extracts(spark, data_dir("odd")).as_dict().items():
        (
            df.coalesce(1)
            .write.option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(f"{folder}/{table}.csv")
        )
    return folder


def test_csv_extracts_read_back_with_declared_types(spark, csv_source):
    parquet = read_extracts(spark, data_dir("odd"))
    csv = read_extracts(spark, csv_source, fmt="csv")
    for table in RAW_TABLES:
        got = getattr(csv, table)
        assert got.schema == raw_schema(table)
        want = getattr(parquet, table)
        assert bag(got.collect()) == bag(want.collect()), table


def test_csv_row_that_does_not_fit_stops_the_read(spark):
    folder = tempfile.mkdtemp(prefix="bad-csv-")
    with open(f"{folder}/package_status.csv", "w") as f:
        # Made-up rows for the test; the second id is not a number.
        f.write("id_status,name,date_update\n1,active,2024-01-01\nabc,broken,2024-01-01\n")
    with pytest.raises(Exception):
        read_extract(spark, f"{folder}/package_status.csv", "package_status", "csv").collect()


def test_csv_header_in_another_order_stops_the_read(spark):
    folder = tempfile.mkdtemp(prefix="reordered-csv-")
    with open(f"{folder}/branch.csv", "w") as f:
        # Made-up rows for the test: two text columns in the wrong order.
        f.write("branch_name,id_branch,date_update\nnorth,1,2024-01-01\n")
    with pytest.raises(Exception, match="header"):
        read_extract(spark, f"{folder}/branch.csv", "branch", "csv").collect()


def test_csv_keeps_null_empty_and_null_text_apart(spark):
    folder = tempfile.mkdtemp(prefix="empty-csv-")
    with open(f"{folder}/branch.csv", "w") as f:
        # Made-up rows for the test.
        f.write('id_branch,branch_name,date_update\n1,,\n2,"",\n3,NULL,\n4," a ""b"",\nc",\n')
    rows = read_extract(spark, f"{folder}/branch.csv", "branch", "csv").orderBy("id_branch").collect()
    assert [r["branch_name"] for r in rows] == [None, "", "NULL", ' a "b",\nc']


def test_flags_accept_common_spellings(spark):
    folder = tempfile.mkdtemp(prefix="flags-csv-")
    with open(f"{folder}/product.csv", "w") as f:
        # Made-up rows for the test.
        f.write("id_product,name,is_vat_applicable,type,category,date_update\n")
        f.write("1,a,t,tv,rent,2024-01-01\n2,b,1,tv,rent,2024-01-01\n3,c,false,tv,rent,2024-01-01\n4,d,,tv,rent,\n")
    got = [r["is_vat_applicable"] for r in read_extract(spark, f"{folder}/product.csv", "product", "csv").orderBy("id_product").collect()]
    assert got == [True, True, False, None]


def test_detected_schema_of_csv_proposes_types(spark, csv_source):
    schema = detected_schema(spark, f"{csv_source}/package_status.csv", "csv")
    assert [f.name for f in schema.fields] == ["id_status", "name", "date_update"]
    assert schema["id_status"].dataType.simpleString() in ("int", "bigint")


def test_raw_schema_profile_reports_file_types(spark):
    rows = jobs.raw_schema_profile(spark, data_dir("sf0.001")).collect()
    got = {(r["table_name"], r["ordinal"]): (r["column_name"], r["data_type"]) for r in rows}
    for table in RAW_TABLES:
        for i, field in enumerate(raw_schema(table).fields, start=1):
            assert got[(table, i)] == (field.name, field.dataType.simpleString())
