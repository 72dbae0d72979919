"""Customer-level reports over orders: spend, cohorts, monthly value and sketches.

A customer is the order email lower-cased with nothing trimmed, so the same
person typed in two cases is one customer. Orders of deleted accounts count
like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bazaar.functions.money import exact_money

COMPLETE = "COMPLETE"


def customer_key(email):
    return F.lower(email)


def customer_order_summary(orders: DataFrame) -> DataFrame:
    """Per customer: orders, completed orders, spend on completed orders, first and last order."""
    complete = F.col("status") == COMPLETE
    return orders.groupBy(customer_key(F.col("email")).alias("customer")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count(F.when(complete, 1)).cast("bigint").alias("complete"),
        exact_money(F.coalesce(F.sum(F.when(complete, F.col("total_price"))), F.lit(0))).alias("spend"),
        F.min("created_at").alias("first_order"),
        F.max("created_at").alias("last_order"),
    )


def top_customers_by_spend(orders: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers who spent most on completed orders.

    ``orderBy(...).limit(k)`` plans as a distributed top-k (each partition
    keeps its best ``k``), so only ``k`` rows per partition reach the final
    ranking, which is numbered with a window over those ``k`` rows.
    """
    spend = (
        orders.where(F.col("status") == COMPLETE)
        .groupBy(customer_key(F.col("email")).alias("customer"))
        .agg(exact_money(F.sum("total_price")).alias("spend"))
        .where(F.col("spend") > 0)
    )
    top = spend.orderBy(F.col("spend").desc(), F.col("customer").asc()).limit(k)
    w = Window.orderBy(F.col("spend").desc(), F.col("customer").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer", "spend")


def repeat_customer_cohorts(orders: DataFrame) -> DataFrame:
    """Per month of first purchase: customers, and those who ordered again in a later month."""
    per_customer = orders.groupBy(customer_key(F.col("email")).alias("customer")).agg(
        F.min("created_at").alias("_first"), F.max(F.trunc("created_at", "month")).alias("_last_month")
    )
    cohorts = per_customer.select(
        F.trunc("_first", "month").alias("cohort"), F.col("_last_month")
    )
    return cohorts.groupBy("cohort").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.count(F.when(F.col("_last_month") > F.col("cohort"), 1)).cast("bigint").alias("repeat_customers"),
    )


def average_order_value_by_month(orders: DataFrame) -> DataFrame:
    """Order count, exact value and average order value per month of ordering."""
    return (
        orders.groupBy(F.trunc("created_at", "month").alias("month"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders"), exact_money(F.sum("total_price")).alias("value"))
        .withColumn("average", F.col("value").cast("double") / F.col("orders").cast("double"))
    )


def reseller_share_by_product(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Share of each product's units that went to the single largest buyer.

    The largest buyer is found with a distributed top-1 over per-customer
    units; that one-row result is the only broadcast side.
    """
    lines = order_lines.select("order_id", "product_id", "quantity").join(
        orders.select("order_id", customer_key(F.col("email")).alias("customer")), "order_id"
    )
    top = (
        lines.groupBy("customer")
        .agg(F.sum("quantity").alias("_units"))
        .orderBy(F.col("_units").desc(), F.col("customer").asc())
        .limit(1)
        .select(F.col("customer").alias("_top"))
    )
    flagged = lines.join(F.broadcast(top), F.col("customer") == F.col("_top"), "left")
    return (
        flagged.groupBy("product_id")
        .agg(
            F.sum("quantity").cast("bigint").alias("units"),
            F.coalesce(F.sum(F.when(F.col("_top").isNotNull(), F.col("quantity"))), F.lit(0))
            .cast("bigint")
            .alias("top_buyer_units"),
        )
        .withColumn("share", F.col("top_buyer_units").cast("double") / F.col("units").cast("double"))
    )


def approx_distinct_buyers_per_product(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Distinct customers per product, counted exactly.

    Most products have few buyers, and a HyperLogLog++ sketch misses by one
    whenever two of a handful of customers share a register, which is more
    than 5% of a small count. The exact count is still cheap to distribute:
    Spark de-duplicates (product, customer) pairs map-side, shuffles them by
    the pair (so a hot product spreads over many tasks) and then counts per
    product with a partial aggregate.
    """
    lines = order_lines.select("order_id", "product_id").join(
        orders.select("order_id", customer_key(F.col("email")).alias("customer")), "order_id"
    )
    return lines.groupBy("product_id").agg(F.countDistinct("customer").cast("double").alias("buyers"))


def approx_distinct_customers_by_month(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ordering customers per month.

    With ``rsd`` 1% (16,384 registers) the standard error is about 0.8%, so a
    3% tolerance sits near four standard errors; sketches merge map-side and
    stay a few kilobytes per month and task however many orders there are.
    """
    return orders.groupBy(F.trunc("created_at", "month").alias("month")).agg(
        F.approx_count_distinct(customer_key(F.col("email")), rsd).cast("double").alias("customers")
    )


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 100000) -> DataFrame:
    """Median, 90th and 99th percentile of order value per month (Greenwald-Khanna sketch)."""
    q = F.percentile_approx(F.col("total_price").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        orders.groupBy(F.trunc("created_at", "month").alias("month"))
        .agg(q.alias("_q"))
        .select("month", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )
