"""Many checks of several tables, reading every table once.

Each row of a table gives an entry for every check it takes part in: the check, the value
that matters there (a key, say) and what the row counts for. The entries of all tables are
grouped by check and value, which combines them before their shuffle, and a second, small
aggregation turns the groups into one figure a check. So repeated keys, references to another
table, and rows lost between two tables all come from the same pass. Keys that are whole
numbers in every table of a check stay numbers, which are grouped faster than text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

# Figures of a check, from its groups of entries.
_ROWS = "rows"
_REPEATED = "repeated"
_UNKNOWN = "unknown"
_UNBALANCED = "unbalanced"


class Tally:
    """Collects the checks of ``tables``; ``summary`` runs them."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        self._tables = tables
        self._checks: list[tuple[int, str, str, str]] = []
        self._entries: dict[str, list[tuple[Column, int, Column | None, Column | None]]] = {name: [] for name in tables}

    def _check(self, table: str, name: str, figure: str) -> int:
        self._checks.append((len(self._checks), table, name, figure))
        return len(self._checks) - 1

    def _enter(
        self,
        table: str,
        check: int,
        value: Column | None = None,
        where: Column | None = None,
        rows: int = 1,
        kept: int = 0,
        known: bool = False,
    ) -> None:
        counts = F.struct(
            F.lit(rows).cast("bigint").alias("rows"), F.lit(kept).cast("bigint").alias("kept"), F.lit(known).alias("known")
        )
        self._entries[table].append((counts, check, value, where))

    def _named_by_text(self) -> set[int]:
        """Checks with a value that is no whole number."""
        found = set()
        for name, entries in self._entries.items():
            values = [(check, value) for _, check, value, _ in entries if value is not None]
            types = self._tables[name].select(*[value.alias(str(i)) for i, (_, value) in enumerate(values)]).schema
            found |= {check for (check, _), f in zip(values, types) if not isinstance(f.dataType, IntegralType)}
        return found

    def failing(self, table: str, name: str, where: Column) -> None:
        """Rows for which ``where`` is true."""
        self._enter(table, self._check(table, name, _ROWS), where=where)

    def repeated_keys(self, table: str, name: str, key: str) -> None:
        """Distinct non-NULL keys that occur more than once."""
        self._enter(table, self._check(table, name, _REPEATED), F.col(key), F.col(key).isNotNull())

    def orphans(self, table: str, name: str, key: str, parent: str, parent_key: str) -> None:
        """Rows whose key is not NULL and absent from the parent table."""
        check = self._check(table, name, _UNKNOWN)
        self._enter(table, check, F.col(key), F.col(key).isNotNull())
        self._enter(parent, check, F.col(parent_key), F.col(parent_key).isNotNull(), rows=0, known=True)

    def references(self, table: str, name: str, key: str, parent: str, parent_key: str) -> None:
        """All rows, and those whose key is absent from the parent table or NULL."""
        check = self._check(table, name, _UNKNOWN)
        self._enter(table, check, F.col(key))
        self._enter(parent, check, F.col(parent_key), F.col(parent_key).isNotNull(), rows=0, known=True)

    def removed(self, table: str, name: str, source: str) -> None:
        """Rows of the source table minus rows of the table."""
        check = self._check(table, name, _ROWS)
        self._enter(source, check)
        self._enter(table, check, rows=-1)

    def unreconciled(
        self, table: str, name: str, source: str, rejected: Column, key: str | None = None, parent: str | None = None
    ) -> None:
        """1 if the table's rows and the source rows that a rule rejects don't add up to the source,
        else 0. With ``key``, source rows whose key is absent from ``parent`` are rejected too."""
        check = self._check(table, name, _UNBALANCED)
        value = None if key is None else F.col(key)
        self._enter(source, check, value, ~F.coalesce(rejected, F.lit(False)), known=key is None)
        self._enter(table, check, rows=0, kept=1)
        if key is not None:
            self._enter(parent, check, value, value.isNotNull(), rows=0, known=True)

    def figures(self, spark: SparkSession) -> DataFrame:
        """Every check's ``table_name``, ``check_name``, ``figure`` and the figures of all kinds."""
        by_text, nothing = self._named_by_text(), F.lit(None)

        def entry(counts: Column, check: int, value: Column | None, where: Column | None) -> Column:
            value = nothing if value is None else value
            number, text = (nothing, value) if check in by_text else (value, nothing)
            made = F.struct(
                F.lit(check).alias("check"),
                number.cast("bigint").alias("number"),
                text.cast("string").alias("text"),
                *[counts[name].alias(name) for name in ("rows", "kept", "known")],
            )
            return made if where is None else F.when(where, made)

        stacked = None
        for name, entries in self._entries.items():
            if entries:
                given = F.explode(F.array(*[entry(*e) for e in entries])).alias("entry")
                part = self._tables[name].select(given).filter("entry is not null").select("entry.*")
                stacked = part if stacked is None else stacked.unionByName(part)
        groups = stacked.groupBy("check", "number", "text").agg(
            F.sum("rows").alias("rows"), F.sum("kept").alias("kept"), F.max("known").alias("known")
        )
        counted = groups.groupBy("check").agg(
            F.sum("rows").alias(_ROWS),
            F.count_if(F.col("rows") > 1).alias(_REPEATED),
            F.sum(F.when(~F.col("known"), F.col("rows"))).alias(_UNKNOWN),
            (F.coalesce(F.sum(F.when(F.col("known"), F.col("rows"))), F.lit(0)) - F.sum("kept")).alias("_rest"),
        )
        counted = counted.withColumn(_UNBALANCED, (F.col("_rest") != 0).cast("bigint")).drop("_rest")
        checks = spark.createDataFrame(self._checks, "check int, table_name string, check_name string, figure string")
        # Checks without any entry have nothing to report.
        return checks.join(counted, "check", "left").fillna(0).drop("check")

    def summary(self, spark: SparkSession) -> DataFrame:
        """``table_name``, ``check_name`` and ``failing_rows``, one row a check."""
        kinds = (_ROWS, _REPEATED, _UNKNOWN, _UNBALANCED)
        failing = F.coalesce(*[F.when(F.col("figure") == kind, F.col(kind)) for kind in kinds])
        return self.figures(spark).select("table_name", "check_name", failing.cast("bigint").alias("failing_rows"))
