"""Keeping the stored customer table current, delivery by delivery.

A delivery changes more customers than it names. Whether a product is discontinued depends on
everybody's purchases, so one new purchase can change why another customer left. The
update follows these steps: the contracts named by the delivery, the lifetimes of their
products, the other holders of products that became or ceased to be discontinued. Only these
customers are computed anew, and only rows that differ are written.

Two stores are kept below one folder: the customers, and one row per product with its
lifetime. Their rows carry a revision, and the newest wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnhouse.operators.upsert import latest_per_key, merge_into_store, read_store
from churnhouse.plans.metrics import build_churn_model, product_lifetime, purchase_summary
from churnhouse.plans.pipeline import Layers
from churnhouse.plans.serving import CUSTOMER_REPORT_COLUMNS, customer_report
from churnhouse.session import materialize

REVISION = "revision"
#: What the update reports of a customer, before and after.
REPORTED = ("lost_or_existing", "product_purchase_count")


def stored_customers(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored customer table, or None before its first load."""
    store = read_store(spark, f"{path}/customers")
    return None if store is None else store.select(*CUSTOMER_REPORT_COLUMNS)


def _merge(spark: SparkSession, path: str, rows: DataFrame, key: str, buckets: int) -> None:
    """Let ``rows`` replace the stored rows of their keys."""
    before = read_store(spark, path)
    newest = 0 if before is None else before.agg(F.max(REVISION)).first()[0] or 0
    merge_into_store(spark, path, rows.withColumn(REVISION, F.lit(newest + 1)), [key], [REVISION], buckets)


def load_customers(spark: SparkSession, path: str, layers: Layers) -> None:
    """First load: every customer and product lifetime."""
    model = layers.churn_model
    buckets = layers.rules.store_buckets
    _merge(spark, f"{path}/customers", customer_report(model), "contract_id", buckets)
    _merge(spark, f"{path}/lifetimes", model.lifetime, "product_id", buckets)


def update_customers(spark: SparkSession, path: str, layers: Layers, delivered: DataFrame) -> DataFrame:
    """Bring the stored customers up to date and return those that changed.

    ``layers`` holds all rows, the new ones included, and ``delivered`` the ``contract_id`` of
    every new contract or purchase. Returns ``contract_id``, ``change`` (``added`` or ``changed``) and
    the status and number of purchases before and after. Deliveries add contracts and
    purchases; they take none away. Applying one again changes nothing, and after an update that
    stopped midway the next one finishes its work.
    """
    rules = layers.rules
    named = materialize(delivered.select("contract_id").filter("contract_id is not null").distinct())

    def of(rows: DataFrame, contracts: DataFrame) -> DataFrame:
        return rows.join(contracts, "contract_id", "left_semi")

    # Lifetimes are minima and maxima, so the named contracts' purchases extend the stored ones.
    before = read_store(spark, f"{path}/lifetimes").drop(REVISION)
    known = before.select(
        "product_id",
        F.col("min_product_template_valid_from").alias("first_end"),
        F.col("max_product_template_valid_to").alias("last_end"),
    )
    theirs = purchase_summary(of(layers.core_purchase, named), layers.core_contract)
    lifetimes = materialize(product_lifetime(known.unionByName(theirs.select(*known.columns)), rules))
    turned = lifetimes.join(before, ["product_id", "is_product_finished"], "left_anti").select("product_id")
    affected = named
    if not turned.isEmpty():
        holders = layers.core_purchase.join(turned, "product_id", "left_semi").select("contract_id")
        affected = materialize(named.union(holders.filter("contract_id is not null")).distinct())

    model = build_churn_model(
        of(layers.core_contract, affected),
        of(layers.core_purchase, affected),
        of(layers.issued_invoices, affected),
        rules,
        lifetime=lifetimes,
    )
    now = latest_per_key(customer_report(model), ["contract_id"], [])

    def row(side: str):
        return F.struct(*[F.col(f"{side}.{column}") for column in CUSTOMER_REPORT_COLUMNS])

    compared = now.alias("now").join(
        stored_customers(spark, path).alias("old"), F.col("now.contract_id") == F.col("old.contract_id"), "left"
    )
    changed = materialize(
        compared.filter(~row("now").eqNullSafe(row("old"))).select(
            "now.*",
            F.when(F.col("old.contract_id").isNull(), "added").otherwise("changed").alias("change"),
            *[F.col(f"old.{column}").alias(f"{column}_before") for column in REPORTED],
        )
    )
    # Customers first: should the run stop between the two, the products turn again next time.
    if not changed.isEmpty():
        _merge(spark, f"{path}/customers", changed.select(*CUSTOMER_REPORT_COLUMNS), "contract_id", rules.store_buckets)
    new_lifetimes = lifetimes.join(before, lifetimes.columns, "left_anti")
    if not new_lifetimes.isEmpty():
        _merge(spark, f"{path}/lifetimes", new_lifetimes, "product_id", rules.store_buckets)
    sides = [
        F.col(column if side == "after" else f"{column}_before").alias(f"{column}_{side}")
        for column in REPORTED
        for side in ("before", "after")
    ]
    return changed.select("contract_id", "change", *sides)
