"""Runnable jobs: one function per published query, each ``(spark, source_dir)``.

``source_dir`` is the folder holding the six raw extracts as
``<table>.parquet``. Jobs that publish tables write them below the warehouse
folder of that source (see ``churnhouse.warehouse.warehouse_root``) and
return what they published; the others return a lazy DataFrame.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnhouse import docs
from churnhouse import warehouse as wh
from churnhouse.deliveries import load_customers, update_customers
from churnhouse.functions.codes import INVOICE_TYPES
from churnhouse.operators import quality as dq
from churnhouse.operators.chains import chain_summary, resolve_chains
from churnhouse.operators.upsert import merge_into_store
from churnhouse.plans import core, customers, estimates, forecast, metrics, model, movements, references, reports, suites
from churnhouse.plans.pipeline import Layers
from churnhouse.schemas import RAW_TABLES
from churnhouse.settings import DEFAULT_RULES, Rules
from churnhouse.sources.raw import detected_schema, extract_path, read_extracts
from churnhouse.sources.store import publish_view
from churnhouse.streaming import invoices as streams

RULES: Rules = DEFAULT_RULES


def layers(spark: SparkSession, source_dir: str, rules: Rules = RULES) -> Layers:
    """All warehouse layers over the extracts in ``source_dir``, built lazily."""
    return Layers(read_extracts(spark, source_dir), rules)


def _root(spark: SparkSession, source_dir: str) -> str:
    return wh.warehouse_root(spark, source_dir)


# ---------------------------------------------------------------- raw layer


def load_raw_extracts(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Land the six extracts (``parquet`` or ``csv``) as typed raw tables; rows read per extract."""
    stored = wh.load_raw_extracts(spark, source_dir, _root(spark, source_dir), fmt)
    return wh.raw_row_counts(spark, stored)


def raw_schema_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column names, order and types each extract itself carries."""
    rows = []
    for table in RAW_TABLES:
        schema = detected_schema(spark, extract_path(source_dir, table))
        for i, field in enumerate(schema.fields, start=1):
            rows.append((table, field.name, i, field.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, column_name string, ordinal int, data_type string")


def raw_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every column of every raw extract (the text 'NULL' is a value)."""
    raw = read_extracts(spark, source_dir).as_dict()
    parts = [
        dq.null_counts(df).select(F.lit(name).alias("table_name"), "column_name", "total_rows", "null_rows")
        for name, df in raw.items()
    ]
    return dq.union_all(spark, parts, "table_name string, column_name string, total_rows bigint, null_rows bigint")


def duplicate_invoice_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice ids delivered in more than one row, with their row counts."""
    return dq.duplicate_keys(read_extracts(spark, source_dir).invoice, ["id_invoice"])


def duplicate_product_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full lookup rows behind repeated product ids, to choose a cleaning rule."""
    return dq.duplicate_rows(read_extracts(spark, source_dir).product, ["id_product"])


def orphan_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw purchases whose contract is missing from the contract extract."""
    raw = read_extracts(spark, source_dir)
    return dq.orphans(raw.product_purchase, raw.contract, "id_contract", "id_contract").select(
        "id_package", "id_contract"
    )


def unexpected_invoice_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice type codes outside the documented ones, with their row counts."""
    return dq.unexpected_values(read_extracts(spark, source_dir).invoice, "invoice_type", list(INVOICE_TYPES))


def previous_invoice_repeat_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earlier invoices named as replaced by more than one row, NULL included."""
    return dq.repeat_profile(read_extracts(spark, source_dir).invoice, "id_invoice_old")


def referential_integrity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matched and orphan child rows for every reference between the extracts."""
    return suites.referential_integrity_summary(spark, layers(spark, source_dir))


def product_category_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every category spelling of the product lookup and whether the core keeps it."""
    return reports.product_category_domain(read_extracts(spark, source_dir).product, RULES)


def late_invoice_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many days after issue invoices are booked, in bands, to size lateness allowances."""
    return reports.late_invoice_profile(read_extracts(spark, source_dir).invoice)


def orphan_invoice_boundary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest orphan contract ids of invoices beside the lowest known contract ids:
    orphans come from the contract extract's time cut-off."""
    raw = read_extracts(spark, source_dir)
    return dq.orphan_boundary(raw.invoice.select("invoice_id_contract"), raw.contract.select("id_contract"), 10)


# ------------------------------------------------------------ staging layer


def _staged(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    df = getattr(layers(spark, source_dir), name)
    return publish_view(df, name, docs.column_docs(name, df.columns))


def stage_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged branch lookup, published as a view."""
    return _staged(spark, source_dir, "stage_branch")


def stage_package_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged purchase-status lookup, published as a view."""
    return _staged(spark, source_dir, "stage_package_status")


def stage_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged package-template lookup, published as a view."""
    return _staged(spark, source_dir, "stage_product")


def stage_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged contracts, published as a view."""
    return _staged(spark, source_dir, "stage_contract")


def stage_invoice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged invoices, published as a view."""
    return _staged(spark, source_dir, "stage_invoice")


def stage_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged purchases with status and product attributes, published as a view."""
    return _staged(spark, source_dir, "stage_purchase")


def staging_quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging-layer checks as one stored summary."""
    df = suites.staging_quality_suite(spark, layers(spark, source_dir))
    return wh._store(df, _root(spark, source_dir), "quality", "quality", "staging_quality_suite")


def raw_quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw-layer checks as one stored summary; findings never stop the run."""
    df = suites.raw_quality_suite(spark, layers(spark, source_dir))
    return wh._store(df, _root(spark, source_dir), "quality", "quality", "raw_quality_suite")


def layer_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of each entity in the raw, staging and core layers."""
    L = layers(spark, source_dir)
    frames = [
        ("branch", "L0", L.raw.branch),
        ("branch", "L1", L.stage_branch),
        ("status", "L0", L.raw.package_status),
        ("status", "L1", L.stage_package_status),
        ("product", "L0", L.raw.product),
        ("product", "L1", L.stage_product),
        ("product", "L2", L.core_product),
        ("contract", "L0", L.raw.contract),
        ("contract", "L1", L.stage_contract),
        ("contract", "L2", L.core_contract),
        ("purchase", "L0", L.raw.product_purchase),
        ("purchase", "L1", L.stage_purchase),
        ("purchase", "L2", L.core_purchase),
        ("invoice", "L0", L.raw.invoice),
        ("invoice", "L1", L.stage_invoice),
        ("invoice", "L2", L.invoices_for_turnover),
    ]
    return dq.layer_counts(spark, frames)


def layer_documentation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the staged views with their column descriptions and return the
    descriptions, key roles and lineage of every object of every layer.
    Stored tables receive theirs whenever they are written."""
    L = layers(spark, source_dir)
    wh.publish_staging(L)
    return wh.layer_documentation(spark, L)


# --------------------------------------------------------------- core layer


def _core_table(spark: SparkSession, source_dir: str, name: str, df: DataFrame) -> DataFrame:
    return wh._store(df, _root(spark, source_dir), "L2", "core", name)


def core_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the core contract table (registered contracts, filled start)."""
    return _core_table(spark, source_dir, "core_contract", layers(spark, source_dir).core_contract)


def core_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the core product table (kept categories only)."""
    return _core_table(spark, source_dir, "core_product", layers(spark, source_dir).core_product)


def core_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the core purchase table (kept categories, filled ends, gross price)."""
    return _core_table(spark, source_dir, "core_purchase", layers(spark, source_dir).core_purchase)


def core_invoice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores core contracts first, then the invoices of stored contracts."""
    L = layers(spark, source_dir)
    contracts = _core_table(spark, source_dir, "core_contract", L.core_contract)
    return _core_table(spark, source_dir, "core_invoice", core.core_invoice(L.stage_invoice, contracts, L.rules))


def contract_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net invoiced turnover of every core contract (NULL without invoices)."""
    return layers(spark, source_dir).contract_turnover


def core_invoice_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept plus independently rejected invoice rows equal the staged rows."""
    L = layers(spark, source_dir)
    return core.invoice_reconciliation(L.stage_invoice, L.invoices_for_turnover, L.core_contract)


def core_purchase_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept plus independently rejected purchase rows equal the staged rows."""
    L = layers(spark, source_dir)
    return core.category_reconciliation(L.stage_purchase, L.core_purchase, L.rules)


def core_product_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept plus independently rejected product rows equal the staged rows."""
    L = layers(spark, source_dir)
    return core.category_reconciliation(L.stage_product, L.core_product, L.rules)


def core_quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Core-layer checks (keys, NULLs, orphans, reconciliation) as one stored summary."""
    L = layers(spark, source_dir)
    df = suites.core_quality_suite(spark, L)
    return wh._store(df, _root(spark, source_dir), "quality", "quality", "core_quality_suite")


def layer_lookup_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known, missing and unknown branches and products of the staged and core tables."""
    return references.layer_lookup_references(layers(spark, source_dir))


def product_attribute_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products without a name, type or category, and the purchases each gap touches."""
    return references.product_attribute_gaps(layers(spark, source_dir))


def orphan_purchase_boundary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest orphan contract ids of core purchases beside the lowest core contract ids."""
    L = layers(spark, source_dir)
    return dq.orphan_boundary(L.core_purchase.select("contract_id"), L.core_contract.select("contract_id"), 10)


def purchase_status_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept-category purchases per status label, and those of known contracts."""
    L = layers(spark, source_dir)
    return reports.purchase_status_breakdown(L.stage_purchase, L.core_contract, L.rules)


def monthly_net_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net and gross turnover, invoices and contracts per issue month."""
    L = layers(spark, source_dir)
    return reports.monthly_net_turnover(L.issued_invoices, L.core_contract)


def branch_turnover_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net turnover per contract branch and issue year."""
    L = layers(spark, source_dir)
    return reports.branch_turnover_by_year(L.issued_invoices, L.core_contract, L.stage_branch)


def contract_invoice_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per contract: invoices, first and latest issue, and the longest gap between issues."""
    L = layers(spark, source_dir)
    return reports.contract_invoice_sequence(L.issued_invoices, L.core_contract)


# ------------------------------------------------------------ serving layer


def _contracts(spark: SparkSession, source_dir: str, with_turnover: bool = True) -> DataFrame:
    L = layers(spark, source_dir)
    return (L.churn_model if with_turnover else L.churn_model_without_turnover).contracts


def contract_activity_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per report contract: first purchase start and last purchase end, with fallbacks."""
    return _contracts(spark, source_dir, False).select(
        "contract_id", "contract_valid_from", "min_product_valid_from", "max_product_valid_to"
    )


def churn_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lost or existing, per report contract."""
    return _contracts(spark, source_dir, False).select(
        "contract_id", "contract_valid_to", "max_product_valid_to", "lost_or_existing"
    )


def contract_tenure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract tenure in calendar months and its bin, per report contract."""
    return _contracts(spark, source_dir, False).select(
        "contract_id", "contract_length_in_months", "contract_length_in_months_category"
    )


def purchase_tenure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months a report contract held products (150 when unlimited) and its bin."""
    return _contracts(spark, source_dir, False).select(
        "contract_id", "product_purchase_length_in_months", "product_purchase_length_category"
    )


def churn_cause(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why each lost contract left: its last products were discontinued, or not."""
    return _contracts(spark, source_dir, False).select(
        "contract_id", "lost_or_existing", "impact_of_product_cancellation_to_customer"
    )


def product_lifetime(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: earliest and latest purchase end, and whether it is discontinued."""
    return layers(spark, source_dir).churn_model_without_turnover.lifetime


def product_lifetime_by_start(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: first purchase start, last purchase end and purchases still active."""
    L = layers(spark, source_dir)
    return metrics.product_lifetime_by_start(metrics.report_purchases(L.core_purchase, L.core_contract), L.rules)


def discontinuation_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per report purchase: whether its discontinued product made the customer leave."""
    effects = metrics.purchase_effects(layers(spark, source_dir).churn_model_without_turnover)
    return effects.select(
        "product_purchase_id",
        "contract_id",
        "product_id",
        "is_product_finished",
        "is_last_product",
        "products_finished_leading_to_customer_left",
    )


def purchase_intensity_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per report contract: purchases, purchases per 1,000 USD of turnover, and bins."""
    return _contracts(spark, source_dir).select(
        "contract_id",
        "product_purchase_count",
        "turnover_weighted_product_purchase_count",
        "count_product_purchase_category",
        "turnover_weighted_product_purchase_count_category",
    )


def contract_turnover_bins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per report contract: net turnover and its bin."""
    return _contracts(spark, source_dir).select(
        "contract_id", "contract_turnover_wo_vat_usd", "contract_turnover_wo_vat_category"
    )


def purchase_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the serving table with one row per purchase of a known contract."""
    df = layers(spark, source_dir).purchase_report
    return wh._store(df, _root(spark, source_dir), "L3", "serving", "purchase_report")


def customer_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the serving table with one row per report contract."""
    df = layers(spark, source_dir).customer_report
    return wh._store(df, _root(spark, source_dir), "L3", "serving", "customer_report")


def serving_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export both serving tables as CSV files with a header row for dashboards."""
    L = layers(spark, source_dir)
    return wh.export_serving(
        spark, {"purchase_report": L.purchase_report, "customer_report": L.customer_report}, _root(spark, source_dir)
    )


# ------------------------------------------------------------------ reports


def churn_turnover_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lost and existing customers and the net turnover each group brought."""
    return reports.churn_turnover_summary(_contracts(spark, source_dir))


def churn_profile_by_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contracts, lost contracts and churn share per branch."""
    L = layers(spark, source_dir)
    return reports.churn_profile_by_branch(L.churn_model_without_turnover.contracts, L.stage_branch)


def churn_by_loss_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lost contracts per calendar month of loss."""
    return reports.churn_by_loss_month(_contracts(spark, source_dir, False), RULES)


def tenure_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median and mean contract and purchase tenure of lost and existing customers."""
    return reports.tenure_summary(_contracts(spark, source_dir, False))


def purchase_intensity_by_bin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contracts, lost contracts, purchases and turnover per purchase-intensity bin."""
    return reports.purchase_intensity_by_bin(_contracts(spark, source_dir))


def product_discontinuation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: last valid date, discontinued or not, and the contracts lost through it."""
    L = layers(spark, source_dir)
    return reports.product_discontinuation(L.churn_model_without_turnover, L.core_product)


def top_products_by_lost_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products whose discontinuation lost the most customers."""
    return reports.top_products_by_lost_contracts(product_discontinuation(spark, source_dir), 10)


def churn_cause_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lost customers split by cause, with each cause's share."""
    return reports.churn_cause_summary(_contracts(spark, source_dir, False))


def registration_cohort_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lost and existing report contracts per month of registration."""
    return reports.registration_cohort_churn(_contracts(spark, source_dir, False))


def end_reason_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contracts and lost contracts per normalised end reason."""
    return reports.end_reason_profile(_contracts(spark, source_dir, False))


def churn_by_tenure_bin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contracts, lost contracts and churn share per contract-tenure bin."""
    return reports.churn_by_tenure_bin(_contracts(spark, source_dir, False))


def last_product_type_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contracts and lost contracts per type of their last products."""
    return reports.last_product_type_churn(layers(spark, source_dir).churn_model_without_turnover)


def payment_delay_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per issue year: issued, paid, late-paid and unpaid invoices and days to pay."""
    return reports.payment_delay_profile(layers(spark, source_dir).stage_invoice)


def contract_turnover_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per report contract: turnover of its last 12 active months against the 12 before."""
    L = layers(spark, source_dir)
    return customers.contract_turnover_trend(L.churn_model_without_turnover.contracts, L.issued_invoices, L.rules)


def customer_survival_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of customers remaining after each month of tenure."""
    return customers.customer_survival_curve(_contracts(spark, source_dir, False), RULES)


def recurring_revenue_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's change in recurring revenue by new, returning, growing, shrinking and lost customers."""
    L = layers(spark, source_dir)
    return movements.recurring_revenue_bridge(L.core_purchase, L.core_contract, L.rules)


def discontinued_product_successors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the customers of discontinued products went next."""
    L = layers(spark, source_dir)
    products = L.churn_model_without_turnover.products
    return movements.discontinued_product_successors(products, L.core_purchase, L.core_contract)


def approx_invoiced_contracts_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices and an estimate of distinct invoiced contracts per local issue month."""
    return estimates.approx_invoiced_contracts_by_month(read_extracts(spark, source_dir).invoice, RULES)


def approx_tenure_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate tenure quartiles of lost and existing customers."""
    return estimates.approx_tenure_quantiles(_contracts(spark, source_dir, False))


def approx_invoice_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of gross amounts per invoice type."""
    return estimates.approx_invoice_value_quantiles(layers(spark, source_dir).stage_invoice)


def churn_propensity_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Existing customers scored by their modelled probability of being lost."""
    return model.churn_propensity(_contracts(spark, source_dir), RULES.churn_cutoff).scores


def churn_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each active customer's chance to leave within a year, for this year and the last."""
    L = layers(spark, source_dir)
    return forecast.churn_forecast(L.core_contract, L.core_purchase, L.issued_invoices, L.rules)


def churn_forecast_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well last year's forecast told the customers that left from those that stayed."""
    return forecast.forecast_accuracy(churn_forecast(spark, source_dir))


# --------------------------------------------------------- invoice chains


def invoice_replacement_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each invoice's original (root), chain depth and dangling link; cycles get NULL."""
    chains = resolve_chains(read_extracts(spark, source_dir).invoice, "id_invoice", "id_invoice_old")
    return chains.select(
        F.col("id").alias("id_invoice"),
        F.col("root").alias("root_invoice_id"),
        "depth",
        F.col("dangling").alias("dangling_previous_id"),
    )


def invoice_chain_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per original invoice: members, depth and heads of its replacement tree."""
    invoice = read_extracts(spark, source_dir).invoice
    chains = resolve_chains(invoice, "id_invoice", "id_invoice_old")
    return chain_summary(chains, invoice, "id_invoice", "id_invoice_old").select(
        F.col("root").alias("root_invoice_id"), "members", "max_depth", "heads"
    )


# ------------------------------------------------------ upserts and streams


def invoice_dedup_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the invoice delivery into the keyed invoice store."""
    path = f"{_root(spark, source_dir)}/stores/invoice"
    delivery = read_extracts(spark, source_dir).invoice
    return merge_into_store(spark, path, delivery, ["id_invoice"], ["date_update"], RULES.store_buckets)


def contract_delivery_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the contract deliveries to the stored contract extract.

    The newest ``load_date`` wins per contract; since "newest wins" does not
    depend on the order deliveries arrive in, all deliveries merge at once."""
    path = f"{_root(spark, source_dir)}/stores/contract"
    delivery = read_extracts(spark, source_dir).contract
    return merge_into_store(spark, path, delivery, ["id_contract"], ["load_date"], RULES.store_buckets)


def serving_delivery_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the customer table up to date with the latest delivery; the customers it changed.

    The table is first loaded from all earlier deliveries, in a folder of its own for each run."""
    extracts = read_extracts(spark, source_dir)
    tables = {"contract": extracts.contract, "product_purchase": extracts.product_purchase}
    latest = max((day for df in tables.values() if (day := df.agg(F.max("load_date")).first()[0])), default=None)
    new = F.col("load_date").eqNullSafe(F.lit(latest).cast("date"))
    earlier = Layers(replace(extracts, **{name: df.filter(~new) for name, df in tables.items()}), RULES)
    path = f"{_root(spark, source_dir)}/stores/customer_report/{uuid.uuid4().hex}"
    load_customers(spark, path, earlier)
    named = [df.filter(new).select(F.col("id_contract").alias("contract_id")) for df in tables.values()]
    return update_customers(spark, path, Layers(extracts, RULES), named[0].union(named[1]))


def _stream_paths(spark: SparkSession, source_dir: str, job: str) -> streams.StreamPaths:
    # One folder per job, so jobs that read the same feed never share progress.
    return streams.StreamPaths(f"{_root(spark, source_dir)}/streams/{job}")


def _invoice_stream(spark: SparkSession, source_dir: str):
    # As a pattern, the path names a single file and a folder of files alike.
    return streams.read_invoice_stream(spark, f"{source_dir}/invoice.parque[t]")


def invoice_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the invoice feed into the deduplicated invoice store; returns the store."""
    paths = _stream_paths(spark, source_dir, "invoice_stream_ingest")
    streams.ingest_invoices(spark, lambda: _invoice_stream(spark, source_dir), paths, RULES)
    return streams.stored_invoices(spark, paths)


def invoice_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the invoice feed; returns the rows that failed validation, with the reason."""
    paths = _stream_paths(spark, source_dir, "invoice_quarantine")
    streams.ingest_invoices(spark, lambda: _invoice_stream(spark, source_dir), paths, RULES)
    return streams.quarantined_invoices(spark, paths)


def stream_contract_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep each core contract's invoice count and net turnover current from the feed."""
    paths = _stream_paths(spark, source_dir, "stream_contract_turnover")
    contracts = layers(spark, source_dir).core_contract
    streams.stream_contract_turnover(spark, _invoice_stream(spark, source_dir), contracts, paths, RULES)
    return streams.stored_totals(
        spark, paths, "contract_turnover", "contract_id bigint, invoices bigint, contract_turnover_wo_vat_usd decimal(38,9)"
    ).select("contract_id", "invoices", "contract_turnover_wo_vat_usd")


def stream_monthly_invoice_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running invoice counts and gross amounts per issue month and type from the feed."""
    paths = _stream_paths(spark, source_dir, "stream_monthly_invoice_totals")
    streams.stream_monthly_invoice_totals(spark, _invoice_stream(spark, source_dir), paths, RULES)
    return streams.stored_totals(
        spark,
        paths,
        "monthly_invoice_totals",
        "issue_month date, invoice_type string, invoices bigint, issued_invoices bigint, gross_w_vat_usd decimal(38,9)",
    ).select("issue_month", "invoice_type", "invoices", "issued_invoices", "gross_w_vat_usd")


# ------------------------------------------------------------ whole refresh


def warehouse_data_dictionary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the core and serving tables, then document every column from what is stored."""
    root = _root(spark, source_dir)
    wh.build_serving(wh.build_core(layers(spark, source_dir), root), root, RULES)
    return wh.data_dictionary(spark)


def warehouse_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild every layer in order and the quality suites; rows per published object."""
    return wh.full_refresh(spark, source_dir, _root(spark, source_dir), RULES)
