"""How recurring revenue moves from month to month, and customers from product to product."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnhouse.functions.money import MONEY_SUM
from churnhouse.settings import DEFAULT_RULES, Rules

REVENUE_CHANGES = ("new", "returned", "expansion", "contraction", "lost")


def recurring_revenue_bridge(
    purchases: DataFrame, core_contracts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Per month, what changed recurring revenue: new, returning, growing, shrinking
    and lost customers. A purchase counts in the months whose last day it covers.

    Only the months in which a contract's fees change are kept, as signed sums, so a
    purchase is two rows however long it runs and a contract at most one a month."""
    last_month = F.trunc(F.lit(rules.churn_cutoff - dt.timedelta(days=1)), "month")
    end = F.least("product_valid_to", "contract_valid_to")
    runs = purchases.join(core_contracts.select("contract_id", "contract_valid_to"), "contract_id").select(
        "contract_id",
        F.trunc("product_valid_from", "month").alias("first"),
        F.trunc(F.date_add(end, 1), "month").alias("stop"),
        F.coalesce("price_wo_vat_usd", F.lit(0)).alias("fee"),
    )

    def change(month: str, fee, running: int):
        return F.struct(F.col(month).alias("month"), fee.alias("change"), F.lit(running).alias("running"))

    steps = (
        runs.filter(F.col("stop").isNull() | (F.col("first") < F.col("stop")))
        .select("contract_id", F.inline(F.array(change("first", F.col("fee"), 1), change("stop", -F.col("fee"), -1))))
        .filter(F.col("month") <= last_month)
        .groupBy("contract_id", "month")
        .agg(F.sum("change").alias("change"), F.sum("running").alias("running"))
    )
    history = Window.partitionBy("contract_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    steps = steps.withColumn("now", F.sum("running").over(history)).withColumn("before", F.col("now") - F.col("running"))
    kind = (
        F.when(F.col("before") == 0, F.when(F.count("*").over(history) == 1, "new").otherwise("returned"))
        .when(F.col("now") == 0, "lost")
        .when(F.col("change") > 0, "expansion")
        .otherwise("contraction")
    )
    per_month = steps.withColumn("kind", kind).groupBy("month").agg(
        (F.count_if(F.col("before") == 0) - F.count_if(F.col("now") == 0)).alias("contracts"),
        F.sum("change").alias("change"),
        *[F.sum(F.when(F.col("kind") == name, F.col("change"))).alias(name) for name in REVENUE_CHANGES],
    )
    months = runs.agg(F.min(F.when(F.col("first") <= last_month, F.col("first"))).alias("first")).select(
        F.explode(F.sequence("first", last_month, F.expr("interval 1 month"))).alias("month")
    )
    # One row per calendar month from here on.
    until = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)

    def usd(amount, name: str):
        return F.coalesce(amount, F.lit(0)).cast(MONEY_SUM).alias(f"{name}_usd")

    return months.join(per_month, "month", "left").select(
        "month",
        F.coalesce(F.sum("contracts").over(until), F.lit(0)).cast("bigint").alias("active_contracts"),
        usd(F.sum("change").over(earlier), "opening"),
        *[usd(F.col(name), name) for name in REVENUE_CHANGES],
        usd(F.sum("change").over(until), "closing"),
    )


def discontinued_product_successors(
    products: DataFrame, purchases: DataFrame, core_contracts: DataFrame
) -> DataFrame:
    """Where the customers of each discontinued product went: to a next product, to
    others they kept, or away.

    ``products`` holds a row per contract and product. ``purchases`` are reduced to two
    products per contract and start day (one of them is never the product left), before a
    contract's rows meet each other."""
    held = products.withColumnRenamed("last_end", "end")
    exits = held.filter(F.col("is_product_finished") & F.col("end").isNotNull()).select(
        "contract_id", F.col("product_id").alias("left_id"), F.col("end").alias("exit")
    )
    other = F.col("product_id") != F.col("left_id")
    pair = ["contract_id", "left_id"]

    first_two = F.slice(F.array_sort(F.collect_set("product_id")), 1, 2)
    starts = (
        purchases.filter(F.col("product_valid_from").isNotNull())
        .groupBy("contract_id", F.col("product_valid_from").alias("start"))
        .agg(first_two.alias("products"))
        .select("contract_id", "start", F.explode("products").alias("product_id"))
    )
    following = (
        exits.join(starts, "contract_id")
        .filter(other & (F.col("start") >= F.col("exit")))
        .groupBy(*pair)
        .agg(F.min(F.struct("start", "product_id"))["product_id"].alias("next_product_id"))
    )
    kept = (
        exits.join(held.select("contract_id", "product_id", "end"), "contract_id")
        .filter(other & (F.col("end") > F.col("exit")))
        .select(*pair, F.lit(True).alias("keeps"))
        .distinct()
    )
    stays = F.col("contract_valid_to").isNull() | (F.col("contract_valid_to") > F.col("exit"))
    outcome = (
        F.when(F.col("next_product_id").isNotNull(), "switched")
        .when(F.col("keeps") & stays, "kept others")
        .otherwise("left")
    )
    return (
        exits.join(core_contracts.select("contract_id", "contract_valid_to"), "contract_id")
        .join(following, pair, "left")
        .join(kept, pair, "left")
        .groupBy(F.col("left_id").alias("product_id"), outcome.alias("outcome"), "next_product_id")
        .agg(F.count("*").alias("contracts"))
    )
