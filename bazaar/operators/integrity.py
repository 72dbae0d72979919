"""Data-quality checks over the stored tables.

The shop's database keeps no foreign keys between orders, lines, products
and escrows, and its write paths are supposed to merge repeated products.
These checks find where the stored data breaks those rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.money import to_amount

# Order status and the escrow states it agrees with.
AGREEING_STATES = {"CREATED": ("CREATED", "PAID"), "PENDING": ("DELIVERED",), "COMPLETE": ("CLOSED",)}


def _agrees(status, state):
    cond = F.lit(False)
    for st, states in AGREEING_STATES.items():
        cond = cond | ((status == F.lit(st)) & state.isin(*states))
    return cond


def status_escrow_mismatch(orders: DataFrame, escrows: DataFrame) -> DataFrame:
    """Orders whose status and escrow disagree, or that lack one side (full outer match)."""
    o = orders.select("order_id", "status", "total_price", F.lit(True).alias("_o"))
    e = escrows.select("order_id", "state", "amount", F.lit(True).alias("_e"))
    both = o.join(e, "order_id", "full")
    problem = (
        F.when(F.col("_e").isNull(), F.lit("no escrow"))
        .when(F.col("_o").isNull(), F.lit("no order"))
        .when(~_agrees(F.col("status"), F.col("state")), F.lit("state"))
        .when(F.col("amount") != to_amount(F.col("total_price")), F.lit("amount"))
    )
    return (
        both.select("order_id", "status", "state", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def orphan_order_lines(order_lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines pointing at a missing order, a missing product, or both; repeats kept."""
    o = orders.select("order_id", F.lit(True).alias("_o"))
    p = products.select("product_id", F.lit(True).alias("_p"))
    lines = order_lines.select("order_id", "product_id", "quantity")
    flagged = lines.join(o, "order_id", "left").join(p, "product_id", "left")
    missing = (
        F.when(F.col("_o").isNull() & F.col("_p").isNull(), F.lit("both"))
        .when(F.col("_o").isNull(), F.lit("order"))
        .when(F.col("_p").isNull(), F.lit("product"))
    )
    return flagged.select("order_id", "product_id", "quantity", missing.alias("missing")).where(
        F.col("missing").isNotNull()
    )


def order_total_drift(orders: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Orders whose stored total differs from their lines at today's prices.

    Lines are priced and summed per order before meeting the orders table; a
    line whose product is missing marks the order as drifted.
    """
    priced = (
        order_lines.select("order_id", "product_id", "quantity")
        .join(products.select("product_id", "price", F.lit(True).alias("_p")), "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.sum(F.col("quantity").cast("decimal(20,0)") * F.col("price")).alias("_sum"),
            F.count(F.when(F.col("_p").isNull(), 1)).alias("_missing"),
        )
    )
    joined = orders.select("order_id", "total_price").join(priced, "order_id", "left")
    recomputed = F.coalesce(F.col("_sum"), F.lit(0)).cast("decimal(38,2)")
    return joined.select(
        "order_id",
        F.col("total_price").alias("stored"),
        recomputed.alias("recomputed"),
        (recomputed - F.col("total_price")).cast("decimal(38,2)").alias("difference"),
        F.coalesce(F.col("_missing"), F.lit(0)).alias("_missing"),
    ).where((F.col("recomputed") != F.col("stored")) | (F.col("_missing") > 0)).drop("_missing")


def duplicate_order_lines(order_lines: DataFrame) -> DataFrame:
    """(order, product) pairs stored on more than one line, which should have been merged."""
    return (
        order_lines.groupBy("order_id", "product_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.sum("quantity").cast("bigint").alias("quantity"))
        .where(F.col("rows") > 1)
    )


def orders_of_deleted_accounts(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Orders whose email matches no current account, ignoring case."""
    known = accounts.select(F.lower("email").alias("_email"))
    return (
        orders.select("order_id", "email", "status", "total_price")
        .join(known, F.lower(F.col("email")) == F.col("_email"), "left_anti")
    )
