"""Sales reports: units sold and waiting per product and per category.

Every report joins order lines to their order's status. Lines are the
largest table, so each report aggregates per product (a partial, map-side
aggregate that also absorbs hot products) before it meets the catalog, and
fans sales out to categories only after that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bazaar.functions.money import exact_money

COMPLETE = "COMPLETE"
CREATED = "CREATED"
PENDING = "PENDING"
OPEN_STATUSES = (CREATED, PENDING)
COUNTED_STATUSES = (COMPLETE, CREATED, PENDING)


def status_lines(order_lines: DataFrame, orders: DataFrame, statuses=COUNTED_STATUSES) -> DataFrame:
    """Order lines with their order's status; lines of missing orders drop out."""
    o = orders.select("order_id", "status").where(F.col("status").isin(*statuses))
    return order_lines.select("order_id", "product_id", "quantity").join(o, "order_id")


def _sold_waiting(status_lines_df: DataFrame):
    sold = F.when(F.col("status") == COMPLETE, F.col("quantity")).otherwise(F.lit(0))
    waiting = F.when(F.col("status").isin(*OPEN_STATUSES), F.col("quantity")).otherwise(F.lit(0))
    return sold, waiting


def product_units(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product id: units in complete orders and units in open orders."""
    lines = status_lines(order_lines, orders)
    sold, waiting = _sold_waiting(lines)
    return lines.groupBy("product_id").agg(
        F.sum(sold).cast("bigint").alias("sold"), F.sum(waiting).cast("bigint").alias("waiting")
    )


def product_statistics(products: DataFrame, order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Owner's product report: (name, sold, waiting) per ordered product name.

    ``sold`` counts COMPLETE orders, ``waiting`` CREATED and PENDING ones; a
    name with neither is left out. Lines of missing products or orders are
    ignored, and a repeated line counts each time.
    """
    per_product = product_units(order_lines, orders)
    return (
        per_product.join(products.select("product_id", "name"), "product_id")
        .groupBy("name")
        .agg(F.sum("sold").cast("bigint").alias("sold"), F.sum("waiting").cast("bigint").alias("waiting"))
        .where((F.col("sold") >= 1) | (F.col("waiting") >= 1))
    )


def complete_units_per_product(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    lines = status_lines(order_lines, orders, (COMPLETE,))
    return lines.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("sold"))


def category_statistics(
    categories: DataFrame,
    product_categories: DataFrame,
    order_lines: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """Every category with its units in complete orders and a 1-based rank.

    A product in several categories adds its full quantity to each; repeated
    link or line rows count each time. Rank orders by sold descending, then
    name by code point. The ranking window has one row per category, a small
    dimension, so a single ordered partition is acceptable here.
    """
    per_product = complete_units_per_product(order_lines, orders)
    per_category = (
        product_categories.select("product_id", "category_id")
        .join(per_product, "product_id")
        .groupBy("category_id")
        .agg(F.sum("sold").alias("sold"))
    )
    ranked = categories.select("category_id", "name").join(per_category, "category_id", "left")
    ranked = ranked.select("name", F.coalesce(F.col("sold"), F.lit(0)).cast("bigint").alias("sold"))
    order = Window.orderBy(F.col("sold").desc(), F.col("name").asc())
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"), "name", "sold")


def product_sales_by_day(products: DataFrame, order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Daily sold and waiting units per product id, for sales trend dashboards."""
    o = orders.select("order_id", "status", F.to_date("created_at").alias("day")).where(
        F.col("status").isin(*COUNTED_STATUSES)
    )
    lines = order_lines.select("order_id", "product_id", "quantity").join(o, "order_id")
    lines = lines.join(products.select("product_id"), "product_id", "left_semi")
    sold, waiting = _sold_waiting(lines)
    return (
        lines.groupBy("product_id", "day")
        .agg(F.sum(sold).cast("bigint").alias("sold"), F.sum(waiting).cast("bigint").alias("waiting"))
        .where((F.col("sold") + F.col("waiting")) >= 1)
    )


def category_sales_by_month(
    categories: DataFrame,
    product_categories: DataFrame,
    products: DataFrame,
    order_lines: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """Monthly units and revenue at current prices per category, complete orders only.

    Lines are first summed per (product, month) so the category fan-out
    multiplies a small table, not the line table.
    """
    o = orders.where(F.col("status") == COMPLETE).select(
        "order_id", F.trunc("created_at", "month").alias("month")
    )
    per_product = (
        order_lines.select("order_id", "product_id", "quantity")
        .join(o, "order_id")
        .groupBy("product_id", "month")
        .agg(F.sum("quantity").alias("units"))
        .join(products.select("product_id", "price"), "product_id")
        .withColumn("revenue", F.col("units").cast("decimal(28,0)") * F.col("price"))
    )
    links = product_categories.select("product_id", "category_id").join(
        categories.select("category_id"), "category_id", "left_semi"
    )
    return (
        links.join(per_product, "product_id")
        .groupBy("category_id", "month")
        .agg(
            F.sum("units").cast("bigint").alias("units"),
            exact_money(F.sum("revenue")).alias("revenue"),
        )
    )


def top_products_per_category(
    categories: DataFrame,
    product_categories: DataFrame,
    products: DataFrame,
    order_lines: DataFrame,
    orders: DataFrame,
    k: int = 10,
) -> DataFrame:
    """The ``k`` best-selling products of each category by units in complete orders.

    Ties break on product name by code point, then product id. A product
    linked twice to one category is ranked once; unsold products are not
    ranked.
    """
    sold = complete_units_per_product(order_lines, orders).where(F.col("sold") > 0)
    ranked_input = (
        product_categories.select("category_id", "product_id")
        .distinct()
        .join(categories.select("category_id"), "category_id", "left_semi")
        .join(sold, "product_id")
        .join(products.select("product_id", "name"), "product_id")
    )
    order = (F.col("sold").desc(), F.col("name").asc(), F.col("product_id").asc())
    # A hot category can hold a large share of all products. Rank first within
    # (category, product hash bucket) and keep each bucket's top k, so the
    # final per-category ranking sees at most k rows per bucket.
    salted = ranked_input.withColumn("_bucket", F.pmod(F.xxhash64("product_id"), F.lit(_TOP_K_BUCKETS)))
    w_bucket = Window.partitionBy("category_id", "_bucket").orderBy(*order)
    candidates = salted.withColumn("_r", F.row_number().over(w_bucket)).where(F.col("_r") <= k)
    w = Window.partitionBy("category_id").orderBy(*order)
    return (
        candidates.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("category_id", "rank", "product_id", "name", "sold")
    )


_TOP_K_BUCKETS = 16


# Price bands by current product price; each band is its lower bound inclusive.
PRICE_BANDS = [("0-9.99", 0), ("10-49.99", 10), ("50-199.99", 50), ("200-999.99", 200), ("1000+", 1000)]


def price_band(price):
    expr = F.lit(PRICE_BANDS[0][0])
    for label, lower in PRICE_BANDS[1:]:
        expr = F.when(price >= F.lit(lower), F.lit(label)).otherwise(expr)
    return expr


def price_band_sales(products: DataFrame, order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Units sold, revenue and distinct products sold per price band (complete orders)."""
    per_product = complete_units_per_product(order_lines, orders).join(
        products.select("product_id", "price"), "product_id"
    )
    return (
        per_product.withColumn("band", price_band(F.col("price")))
        .groupBy("band")
        .agg(
            F.sum("sold").cast("bigint").alias("units"),
            exact_money(F.sum(F.col("sold").cast("decimal(28,0)") * F.col("price"))).alias("revenue"),
            F.count(F.lit(1)).cast("bigint").alias("products"),
        )
    )


def products_never_ordered(products: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Catalog products that appear on no order line at all."""
    return products.select("product_id", "name", "price").join(
        order_lines.select("product_id").distinct(), "product_id", "left_anti"
    )


def categories_without_products(
    categories: DataFrame, product_categories: DataFrame, products: DataFrame
) -> DataFrame:
    """Categories with no link to an existing product."""
    live_links = product_categories.select("category_id", "product_id").join(
        products.select("product_id"), "product_id", "left_semi"
    )
    return categories.select("category_id", "name").join(
        live_links.select("category_id").distinct(), "category_id", "left_anti"
    )


def products_in_category(
    products: DataFrame, product_categories: DataFrame, category_id: int
) -> DataFrame:
    """Products linked to one category; a repeated link counts once."""
    linked = product_categories.where(F.col("category_id") == F.lit(category_id)).select("product_id")
    return products.select("product_id", "name", "price").join(linked, "product_id", "left_semi")


def unlinked_products(
    products: DataFrame, product_categories: DataFrame, categories: DataFrame
) -> DataFrame:
    """Products with no link to an existing category; search never returns them."""
    live_links = product_categories.select("product_id", "category_id").join(
        categories.select("category_id"), "category_id", "left_semi"
    )
    return products.select("product_id", "name", "price").join(
        live_links.select("product_id").distinct(), "product_id", "left_anti"
    )
