"""Storing layer tables and publishing views, with descriptions attached.

A table has two folders of files. A refresh writes the one that is not in use and then
points the catalog at it, so a reader finds the old table or the new one at any moment, and
a refresh that stops midway changes nothing. descriptions
travel as ``comment`` metadata inside the Parquet schema; the table is also
registered in the session catalog with its description.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def with_comments(df: DataFrame, column_docs: Mapping[str, str] | None) -> DataFrame:
    """Attach ``comment`` metadata to every documented column."""
    if not column_docs:
        return df
    for name in df.columns:
        text = column_docs.get(name)
        if text:
            df = df.withMetadata(name, {"comment": text})
    return df


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def write_table(
    df: DataFrame,
    path: str,
    name: str | None = None,
    database: str | None = None,
    description: str | None = None,
    column_docs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Full replace of a stored Parquet table; returns the stored table.

    With ``name`` the table is registered in the catalog as ``database.name``, and readers
    should use that name. Without it, the folder in use is ``path`` itself, which is
    replaced in place.
    """
    spark = df.sparkSession
    if name is None:
        with_comments(df, column_docs).write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)
    qualified = f"{database}.{name}" if database else name
    first, second = (f"{path.rstrip('/')}/{folder}" for folder in ("first", "second"))
    in_use = _location(spark, qualified) if spark.catalog.tableExists(qualified) else None
    target = second if in_use == _location_of(first) else first
    with_comments(df, column_docs).write.mode("overwrite").parquet(target)
    register_table(spark, target, name, database, description)
    return spark.read.parquet(target)


def register_table(
    spark: SparkSession, path: str, name: str, database: str | None, description: str | None
) -> None:
    """Let the catalog's name stand for the files at ``path``, in one step if the columns stay the same."""
    qualified = f"`{database}`.`{name}`" if database else f"`{name}`"
    if database:
        # Tables name their own locations; the database folder only needs to
        # lie in the warehouse rather than in the working directory.
        folder = path.rstrip("/").rsplit("/", 2)[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{_quote(folder)}'")
    plain = qualified.replace("`", "")
    if spark.catalog.tableExists(plain) and spark.table(plain).schema == spark.read.parquet(path).schema:
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{_quote(path)}'")
        spark.catalog.refreshTable(plain)
        return
    comment = f" COMMENT '{_quote(description)}'" if description else ""
    # The entry is external (it names a location), so dropping it forgets
    # only the catalog entry, never the files.
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{_quote(path)}'{comment}")


def _location_of(path: str) -> str:
    return path.rstrip("/").removeprefix("file:")


def _location(spark: SparkSession, qualified: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").filter("col_name = 'Location'").collect()
    return _location_of(rows[0]["data_type"]) if rows else None


def publish_view(df: DataFrame, name: str, column_docs: Mapping[str, str] | None = None) -> DataFrame:
    """Publish a lazy, re-runnable view of ``df`` under ``name``."""
    documented = with_comments(df, column_docs)
    documented.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
