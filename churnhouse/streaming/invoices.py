"""Continuous invoice ingestion and running invoice aggregates.

Invoices are read as a file stream from a landing folder. Every query keeps
its progress in a checkpoint folder, and every sink is idempotent per
micro-batch (a per-batch partition overwrite, or a keyed upsert of absolute
totals), so a restart that replays the last batch neither loses nor doubles
rows.

No watermark is set: late invoices, booked months after issue, must still
count. The running aggregates therefore keep one state entry per group
(per contract, or per month and type); for large key spaces choose the
RocksDB state store provider.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnhouse.functions.codes import first_match
from churnhouse.operators.upsert import merge_into_store, read_store
from churnhouse.plans.core import kept_invoices
from churnhouse.plans.staging import stage_invoice
from churnhouse.schemas import raw_schema
from churnhouse.settings import DEFAULT_RULES, Rules

# Validation tests of an incoming invoice, in the order they are applied;
# the first failing test names the reason.
VALIDATION_TESTS = (
    ("null_id", "id_invoice"),
    ("null_contract", "invoice_id_contract"),
    ("null_issue_date", "date"),
)


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its progress and its stored results."""

    root: str

    def checkpoint(self, query: str) -> str:
        """Progress folder of one streaming query; each query has its own."""
        return f"{self.root}/checkpoints/{query}"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def read_invoice_stream(spark: SparkSession, landing_dir: str, file_glob: str = "*.parquet", max_files: int | None = None):
    """Stream the invoice files that land in ``landing_dir``."""
    reader = spark.readStream.schema(raw_schema("invoice")).option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing_dir)


def rejection_reason():
    """The first failing validation test of a row, NULL for a valid row."""
    return first_match([(F.col(column).isNull(), F.lit(reason)) for reason, column in VALIDATION_TESTS])


def _run(query_builder, paths: StreamPaths, query: str, available_now: bool):
    writer = query_builder.queryName(query).option("checkpointLocation", paths.checkpoint(query))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch as its own ``batch_id`` partition. Dynamic
    overwrite replaces only that partition, so a replayed batch replaces
    itself instead of adding its rows twice."""
    (
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def ingest_invoices(
    spark: SparkSession,
    stream_factory,
    paths: StreamPaths,
    rules: Rules = DEFAULT_RULES,
    available_now: bool = True,
):
    """Validate incoming invoices: valid ones go to the invoice store once per
    id, invalid ones, with the reason, to quarantine.

    ``stream_factory()`` returns a new stream over the feed; two streaming
    queries read it, each with its own progress. The valid rows are
    deduplicated by id in the state store (``dropDuplicates``), so each
    micro-batch costs work in proportion to the batch, not to the store, and
    no watermark drops a late invoice. Both sinks write each micro-batch as its
    own partition (see ``_write_batch``), which makes a replay after a restart
    harmless. Rows sharing an id are identical, so keeping the first is
    keeping the row."""
    store, quarantine = paths.table("invoice_store"), paths.table("invoice_quarantine")
    flagged = stream_factory().withColumn("_reason", rejection_reason())
    valid = flagged.filter(F.col("_reason").isNull()).drop("_reason").dropDuplicates(["id_invoice"])
    ingest = _run(
        valid.writeStream.foreachBatch(lambda batch, batch_id: _write_batch(batch, batch_id, store)),
        paths,
        "invoice_ingest",
        available_now,
    )
    rejected = stream_factory().withColumn("_reason", rejection_reason())
    invalid = rejected.filter(F.col("_reason").isNotNull()).select("id_invoice", F.col("_reason").alias("reason"))
    quarantined = _run(
        invalid.writeStream.foreachBatch(lambda batch, batch_id: _write_batch(batch, batch_id, quarantine)),
        paths,
        "invoice_quarantine",
        available_now,
    )
    return ingest, quarantined


def _read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path).drop("batch_id")
    except AnalysisException:
        return None


def stored_invoices(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    rows = _read_batches(spark, paths.table("invoice_store"))
    if rows is None:
        return spark.createDataFrame([], raw_schema("invoice"))
    return rows.select(*raw_schema("invoice").fieldNames())


def quarantined_invoices(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    rows = _read_batches(spark, paths.table("invoice_quarantine"))
    if rows is None:
        return spark.createDataFrame([], "id_invoice bigint, reason string")
    return rows.select("id_invoice", "reason")


def _upsert_totals(spark: SparkSession, path: str, keys: list[str], rules: Rules):
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # Update mode emits absolute running totals, so replaying a batch
        # writes the same values again; the batch id orders versions.
        versioned = batch.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        merge_into_store(spark, path, versioned, keys, ["_batch"], rules.store_buckets, drop_null_keys=False)

    return per_batch


def stream_contract_turnover(
    spark: SparkSession,
    stream: DataFrame,
    core_contracts: DataFrame,
    paths: StreamPaths,
    rules: Rules = DEFAULT_RULES,
    available_now: bool = True,
):
    """Keep each core contract's invoice count and net turnover current.

    Incoming rows are staged and filtered as the core invoice table is (a
    stream-static semi join against the core contracts), then summed per
    contract in the state store."""
    kept = kept_invoices(stage_invoice(stream, rules), core_contracts, rules)
    totals = kept.groupBy("contract_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("amount_wo_vat_usd").cast("decimal(38,9)").alias("contract_turnover_wo_vat_usd"),
    )
    sink = _upsert_totals(spark, paths.table("contract_turnover"), ["contract_id"], rules)
    return _run(totals.writeStream.outputMode("update").foreachBatch(sink), paths, "contract_turnover", available_now)


def stream_monthly_invoice_totals(
    spark: SparkSession,
    stream: DataFrame,
    paths: StreamPaths,
    rules: Rules = DEFAULT_RULES,
    available_now: bool = True,
):
    """Running invoice counts and gross amounts per issue month and type."""
    staged = stage_invoice(stream, rules)
    totals = staged.groupBy(
        F.trunc("date_issue", "month").alias("issue_month"), F.col("invoice_type")
    ).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_if(F.col("flag_invoice_issued")).alias("issued_invoices"),
        F.sum("amount_w_vat_usd").cast("decimal(38,9)").alias("gross_w_vat_usd"),
    )
    sink = _upsert_totals(spark, paths.table("monthly_invoice_totals"), ["issue_month", "invoice_type"], rules)
    return _run(
        totals.writeStream.outputMode("update").foreachBatch(sink), paths, "monthly_invoice_totals", available_now
    )


def stored_totals(spark: SparkSession, paths: StreamPaths, name: str, schema: str) -> DataFrame:
    rows = read_store(spark, paths.table(name))
    if rows is None:
        return spark.createDataFrame([], schema)
    return rows.drop("_batch")
