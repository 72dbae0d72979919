"""Market-basket reports: products and categories bought together, and heavy hitters.

Counting pairs naively emits every pair of items within each order, which is
quadratic in the size of the largest order. ``basket_pairs`` instead uses the
a-priori bound: a pair can be in ``t`` orders only if both of its products
are. A first pass over the most ordered products finds ``k`` pairs; the
``k``-th of them bounds the second pass, which pairs only products that are in
at least that many orders.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bazaar.session import cut_lineage


def _pairs_among(baskets: DataFrame, products: DataFrame) -> DataFrame:
    f = baskets.join(products.select("product_id"), "product_id", "left_semi")
    a = f.select("order_id", F.col("product_id").alias("product_a"))
    b = f.select("order_id", F.col("product_id").alias("product_b"))
    return (
        a.join(b, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
    )


def basket_pairs(order_lines: DataFrame, k: int = 100, first_candidates: int = 256) -> DataFrame:
    """The ``k`` product pairs found together in the most orders, exactly.

    Ranked by orders descending, then the smaller and the larger product id.
    Repeated lines count once per order; order status does not matter.
    """
    baskets = order_lines.select("order_id", "product_id").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    support = cut_lineage(baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")))
    ranking = [F.col("orders").desc(), F.col("product_a"), F.col("product_b")]
    most_ordered = support.orderBy(F.col("n").desc(), "product_id").limit(first_candidates)
    first = _pairs_among(baskets, most_ordered).orderBy(*ranking).limit(k)
    found, least = first.agg(F.count(F.lit(1)), F.min("orders")).first()
    bound = least if found == k else 1
    top = cut_lineage(_pairs_among(baskets, support.where(F.col("n") >= bound)).orderBy(*ranking).limit(k))
    baskets.unpersist()
    return top.select(
        F.row_number().over(Window.orderBy(*ranking)).cast("int").alias("rank"), "product_a", "product_b", "orders"
    )


def category_co_purchase(
    order_lines: DataFrame, orders: DataFrame, product_categories: DataFrame
) -> DataFrame:
    """Pairs of categories bought together in completed orders, with their order count.

    Each order is first reduced to its distinct categories, so an order emits
    at most one pair per two categories of the (small) category dimension,
    however many lines it has.
    """
    complete = orders.where(F.col("status") == "COMPLETE").select("order_id")
    order_products = (
        order_lines.select("order_id", "product_id").join(complete, "order_id", "left_semi").distinct()
    )
    order_categories = (
        order_products.join(product_categories.select("product_id", "category_id"), "product_id")
        .select("order_id", "category_id")
        .distinct()
    )
    a = order_categories.select("order_id", F.col("category_id").alias("category_a"))
    b = order_categories.select("order_id", F.col("category_id").alias("category_b"))
    return (
        a.join(b, "order_id")
        .where(F.col("category_a") < F.col("category_b"))
        .groupBy("category_a", "category_b")
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
    )


def heavy_hitter_products(order_lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of all order lines, with their exact share.

    Per-product counts are a partial aggregate; the total is one scalar.
    """
    total = order_lines.count()
    if total == 0:
        return order_lines.select(F.col("product_id"), F.lit(0.0).alias("share")).where(F.lit(False))
    counts = order_lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    return counts.select(
        "product_id", (F.col("_n").cast("double") / F.lit(float(total))).alias("share")
    ).where(F.col("share") >= F.lit(min_share))
