"""Typed scans of the six raw extracts.

Each extract is read with its declared schema, never an inferred one. A file
whose columns do not fit the declaration stops the run.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnhouse.schemas import RAW_TABLES, raw_schema


# What a quoted empty field reads as, so that it stays apart from NULL; no export holds it.
_EMPTY_TEXT = "\0"


class SchemaMismatch(ValueError):
    """A raw extract does not have its declared columns and types."""


def extract_path(source_dir: str, table: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{table}.{fmt}"


def read_extract(
    spark: SparkSession, path: str, table: str, fmt: str = "parquet", verify: bool = True
) -> DataFrame:
    """Read one raw extract with its declared schema.

    ``fmt='csv'`` reads a text export with one header row. A header with other
    names or another order stops the job, and so does a row that does not parse.
    A field without quotes and text is NULL, ``""`` is empty text, and timestamps
    without an offset are UTC. Flags are read as text and cast, so the spellings
    ``true``, ``t`` and ``1`` all become true. Quoted texts may span lines, so each
    file is read by one task: deliver large extracts as folders of files.
    Parquet files carry their own types, which must equal the declaration;
    ``verify`` compares them before reading (reading with the declared schema
    alone would turn a missing column into NULLs).
    """
    schema = raw_schema(table)
    if fmt == "csv":
        as_text = T.StructType(
            [
                T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.BooleanType) else f.dataType, True)
                for f in schema.fields
            ]
        )
        df = (
            spark.read.schema(as_text)
            .option("header", True)
            .option("enforceSchema", False)
            .option("mode", "FAILFAST")
            .option("timeZone", "UTC")
            .option("emptyValue", _EMPTY_TEXT)
            .option("multiLine", True)
            .option("escape", '"')
            .csv(path)
        )
        return df.select([_csv_value(f).alias(f.name) for f in schema.fields])
    if fmt != "parquet":
        raise ValueError(f"unsupported raw format: {fmt}")
    if verify:
        found = spark.read.parquet(path).schema
        declared = [(f.name, f.dataType) for f in schema.fields]
        actual = [(f.name, f.dataType) for f in found.fields]
        if declared != actual:
            raise SchemaMismatch(f"{table}: declared {schema.simpleString()}, found {found.simpleString()}")
    return spark.read.schema(schema).parquet(path)


def _csv_value(field: T.StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, T.BooleanType):
        return value.cast("boolean")
    if isinstance(field.dataType, T.StringType):
        return F.when(value == _EMPTY_TEXT, "").otherwise(value)
    return value


def detected_schema(spark: SparkSession, path: str, fmt: str = "parquet"):
    """The column names and types a raw file carries, before they are frozen.

    Parquet files carry their own types. For a CSV export the types are
    inferred from the values (one pass over the file), which is how a new
    extract's declared schema is first proposed.
    """
    if fmt == "csv":
        return spark.read.option("header", True).option("inferSchema", True).option("multiLine", True).csv(path).schema
    return spark.read.parquet(path).schema


@dataclass(frozen=True)
class Extracts:
    """The six raw extracts as DataFrames."""

    branch: DataFrame
    package_status: DataFrame
    product: DataFrame
    contract: DataFrame
    product_purchase: DataFrame
    invoice: DataFrame

    def as_dict(self) -> Mapping[str, DataFrame]:
        return {name: getattr(self, name) for name in RAW_TABLES}


def read_extracts(spark: SparkSession, source_dir: str, fmt: str = "parquet", verify: bool = True) -> Extracts:
    """Read all six extracts named ``<table>.<fmt>`` from one folder.

    Each Parquet file must carry its declared schema, so that a renamed column
    stops a query instead of reading as NULL."""
    return Extracts(
        **{t: read_extract(spark, extract_path(source_dir, t, fmt), t, fmt, verify) for t in RAW_TABLES}
    )
