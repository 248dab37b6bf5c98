"""Building, storing and describing the warehouse layers.

Layout below a warehouse root folder::

    raw/<extract>            L0 tables, exactly as delivered
    core/<core table>        L2 tables
    serving/<report>         L3 tables
    quality/<suite>          quality summaries
    export/<report>          CSV exports of the serving tables

Staged L1 data are views: lazy, re-runnable and never stored. Every stored
table is a full replace, so a rerun (also after a run that stopped midway)
leaves the same tables.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnhouse import docs
from churnhouse.operators.quality import null_counts, union_all
from churnhouse.plans import suites
from churnhouse.plans.pipeline import Layers
from churnhouse.plans.core import core_invoice
from churnhouse.plans.metrics import build_churn_model, purchase_summary
from churnhouse.plans.serving import customer_report, purchase_report
from churnhouse.schemas import RAW_TABLES
from churnhouse.session import materialize, shared_dir
from churnhouse.settings import DEFAULT_RULES, Rules
from churnhouse.sources.raw import Extracts, extract_path, read_extract
from churnhouse.sources.store import publish_view, write_table

WAREHOUSE_DIR_CONF = "churnhouse.warehouse.dir"
# Version of the stored layout (tables, stores, stream progress). A change of
# layout bumps it, so new code never resumes from folders it cannot read.
LAYOUT_VERSION = 2
STAGED_VIEWS = (
    "stage_branch",
    "stage_package_status",
    "stage_product",
    "stage_contract",
    "stage_invoice",
    "stage_purchase",
)
CORE_TABLES = ("core_contract", "core_product", "core_purchase", "core_invoice")
SERVING_TABLES = ("purchase_report", "customer_report")
QUALITY_SUITES = ("raw_quality_suite", "staging_quality_suite", "core_quality_suite")
# Catalog database of each layer.
DATABASES = {"L0": "raw", "L2": "core", "L3": "serving", "quality": "quality"}


def warehouse_root(spark: SparkSession, source_dir: str) -> str:
    """The warehouse folder for one source folder.

    ``churnhouse.warehouse.dir`` names the base folder; without it the base
    lies under the shared checkpoint folder. Each source folder gets its own
    warehouse, so two sources never overwrite each other's tables."""
    base = spark.conf.get(WAREHOUSE_DIR_CONF, None) or f"{shared_dir(spark)}/churnhouse-warehouse"
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/v{LAYOUT_VERSION}/{tag}"


def _store(df: DataFrame, root: str, layer: str, folder: str, name: str) -> DataFrame:
    description = docs.TABLES.get(name, ("", "", None, ()))[2]
    return write_table(
        df,
        f"{root}/{folder}/{name}",
        name=name,
        database=DATABASES.get(layer),
        description=description,
        column_docs=docs.column_docs(name, df.columns),
    )


def load_raw_extracts(spark: SparkSession, source_dir: str, root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Land the six extracts unchanged as raw tables; returns the stored tables."""
    stored = {}
    for table in RAW_TABLES:
        df = read_extract(spark, extract_path(source_dir, table, fmt), table, fmt, verify=True)
        stored[table] = _store(df, root, "L0", "raw", table)
    return stored


def raw_row_counts(spark: SparkSession, stored: dict[str, DataFrame]) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows_read")).select(F.lit(name).alias("table_name"), "rows_read")
        for name, df in stored.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_staging(layers: Layers) -> dict[str, DataFrame]:
    """Publish the six staged views; returns them."""
    return {
        name: publish_view(getattr(layers, name), name, docs.column_docs(name, getattr(layers, name).columns))
        for name in STAGED_VIEWS
    }


def build_core(layers: Layers, root: str) -> dict[str, DataFrame]:
    """Store the core tables in dependency order: contracts first, since the
    invoice table keeps only invoices of stored core contracts."""
    contract = _store(layers.core_contract, root, "L2", "core", "core_contract")
    product = _store(layers.core_product, root, "L2", "core", "core_product")
    purchase = _store(layers.core_purchase, root, "L2", "core", "core_purchase")
    invoice = _store(core_invoice(layers.stage_invoice, contract, layers.rules), root, "L2", "core", "core_invoice")
    return {"core_contract": contract, "core_product": product, "core_purchase": purchase, "core_invoice": invoice}


def build_serving(core: dict[str, DataFrame], root: str, rules: Rules = DEFAULT_RULES) -> dict[str, DataFrame]:
    summary = materialize(purchase_summary(core["core_purchase"], core["core_contract"]))
    model = build_churn_model(core["core_contract"], core["core_purchase"], core["core_invoice"], rules, summary)
    purchases = _store(purchase_report(model), root, "L3", "serving", "purchase_report")
    customers = _store(customer_report(model), root, "L3", "serving", "customer_report")
    return {"purchase_report": purchases, "customer_report": customers}


def build_quality(spark: SparkSession, layers: Layers, core: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    built = {
        "raw_quality_suite": suites.raw_quality_suite(spark, layers),
        "staging_quality_suite": suites.staging_quality_suite(spark, layers),
        "core_quality_suite": suites.core_quality_suite(spark, layers, core),
    }
    return {name: _store(df, root, "quality", "quality", name) for name, df in built.items()}


def full_refresh(spark: SparkSession, source_dir: str, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rebuild every layer in order (raw, staging, core, serving) and the three
    quality suites; one row per published table or view with its row count."""
    raw = load_raw_extracts(spark, source_dir, root)
    layers = Layers(Extracts(**raw), rules)
    staged = publish_staging(layers)
    core = build_core(layers, root)
    serving = build_serving(core, root, rules)
    quality = build_quality(spark, layers, core, root)
    published = (
        [("L0", n, df) for n, df in raw.items()]
        + [("L1", n, df) for n, df in staged.items()]
        + [("L2", n, df) for n, df in core.items()]
        + [("L3", n, df) for n, df in serving.items()]
        + [("quality", n, df) for n, df in quality.items()]
    )
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
        )
        for layer, name, df in published
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Marker written for NULL in CSV exports, so NULL and empty text stay apart.
CSV_NULL = "\\N"
# Texts may span lines, so one task reads a whole CSV file; larger tables get more files.
CSV_FILE_ROWS = 200_000


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV files with one header row, replacing earlier exports.

    NULL is written as ``\\N`` and empty text as ``""``, and white space is
    kept, so reading back with the same schema gives the same rows. Returns
    the rows read back.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", CSV_NULL)
        .option("maxRecordsPerFile", CSV_FILE_ROWS)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return read_csv_export(df.sparkSession, path, df.schema)


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", CSV_NULL)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def export_serving(spark: SparkSession, serving: dict[str, DataFrame], root: str) -> DataFrame:
    """Export both serving tables as CSV; one row per table with data rows written."""
    parts = []
    for name in SERVING_TABLES:
        back = export_csv(serving[name], f"{root}/export/{name}")
        parts.append(back.agg(F.count(F.lit(1)).alias("rows_written")).select(F.lit(name).alias("table_name"), "rows_written"))
    return parts[0].unionByName(parts[1])


def layer_documentation(spark: SparkSession, layers: Layers) -> DataFrame:
    """Descriptions, key roles, lineage and filling of every table, view and column.

    One row per object (``column_name`` NULL) and one per column, with the object's rows and
    the column's NULLs, counted in one pass over each object."""
    frames = dict(layers.raw.as_dict())
    frames.update({name: getattr(layers, name) for name in STAGED_VIEWS + CORE_TABLES + SERVING_TABLES})
    # Nothing to count depends on the invoices' numbers.
    counted = frames | {"core_invoice": layers.invoices_for_turnover.withColumn("invoice_order", F.lit(1))}
    rows, counts = [], []
    for name, df in frames.items():
        layer, kind, description, sources = docs.TABLES[name]
        lineage = ", ".join(sources) if sources else None
        rows.append((layer, name, kind, None, None, None, None, lineage, description))
        column_docs = docs.column_docs(name, df.columns)
        for i, field in enumerate(df.schema.fields, start=1):
            role = docs.KEY_ROLES.get((name, field.name))
            data_type = field.dataType.simpleString()
            rows.append((layer, name, kind, field.name, i, data_type, role, lineage, column_docs.get(field.name)))
        counts.append(null_counts(counted[name]).select(F.lit(name).alias("name"), "ordinal", "total_rows", "null_rows"))
    schema = (
        "layer string, object_name string, object_kind string, column_name string, ordinal int, "
        "data_type string, key_role string, lineage string, description string"
    )
    filled = union_all(spark, counts)
    documented = spark.createDataFrame(rows, schema).withColumnRenamed("ordinal", "place")
    # The row of an object takes the count of its first column.
    place = (F.col("name") == F.col("object_name")) & (F.col("ordinal") == F.coalesce("place", F.lit(1)))
    return documented.join(filled, place, "left").select(
        "layer",
        "object_name",
        "object_kind",
        "column_name",
        F.col("place").alias("ordinal"),
        "data_type",
        "key_role",
        "lineage",
        "description",
        F.col("total_rows").alias("row_count"),
        F.when(F.col("column_name").isNotNull(), F.col("null_rows")).alias("null_rows"),
    )


def data_dictionary(spark: SparkSession) -> DataFrame:
    """Every column of the stored core and serving tables as the catalog has it: type, key role and
    description, with the table's rows and the column's NULLs and distinct values.

    Each table is read once: its values are stacked by column and counted where they are
    before they move."""
    parts = []
    for layer, names in (("L2", CORE_TABLES), ("L3", SERVING_TABLES)):
        for name in names:
            table = spark.table(f"{DATABASES[layer]}.{name}")
            parts.append(_described(spark, name, table).join(_column_profile(table), "column_name"))
    return union_all(spark, parts)


def _described(spark: SparkSession, name: str, table: DataFrame) -> DataFrame:
    rows = []
    for field in table.schema.fields:
        role = "PK" if docs.KEY_ROLES.get((name, field.name)) == "PK" else "FK" if field.name.endswith("_id") else None
        rows.append((name, field.name, field.dataType.simpleString(), role, field.metadata.get("comment")))
    schema = "table_name string, column_name string, data_type string, key_role string, description string"
    return spark.createDataFrame(rows, schema)


def _column_profile(table: DataFrame) -> DataFrame:
    """``column_name``, ``row_count``, ``null_rows`` and ``distinct_values`` of every column."""
    cells = F.array(
        *[F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("value")) for name in table.columns]
    )
    values = table.select(F.explode(cells).alias("cell")).groupBy("cell.column_name", "cell.value")
    rows = values.agg(F.count(F.lit(1)).alias("rows")).groupBy("column_name").agg(
        F.sum("rows").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).alias("null_rows"),
        F.count("value").alias("distinct_values"),
    )
    # Empty tables have columns too.
    columns = table.sparkSession.createDataFrame([(name,) for name in table.columns], "column_name string")
    return columns.join(rows, "column_name", "left").fillna(0)
