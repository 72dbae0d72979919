"""Customer-facing catalog views: search and order history.

Search filters (product, category) link pairs: a product matches when one of
its links joins a category whose name contains the category term while its
own name contains the name term. Both filters are applied to their own table
before the joins, so they reach the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.text import contains_term

LINE_TYPE = "array<struct<name:string,categories:array<string>,price:decimal(10,2),quantity:bigint>>"


def matching_pairs(
    products: DataFrame,
    categories: DataFrame,
    product_categories: DataFrame,
    name: str | None,
    category: str | None,
) -> DataFrame:
    """(product_id, category_id, category name) of link pairs matching both terms."""
    p = products.where(contains_term(F.col("name"), name)).select("product_id")
    c = categories.where(contains_term(F.col("name"), category)).select(
        "category_id", F.col("name").alias("category")
    )
    return product_categories.select("product_id", "category_id").join(c, "category_id").join(
        p, "product_id", "left_semi"
    )


def product_category_names(categories: DataFrame, product_categories: DataFrame) -> DataFrame:
    """Per product: sorted distinct names of its existing categories.

    A product has at most as many names as the category dimension has rows,
    so the collected set is bounded by that small table.
    """
    return (
        product_categories.select("product_id", "category_id")
        .join(categories.select("category_id", "name"), "category_id")
        .groupBy("product_id")
        .agg(F.sort_array(F.collect_set("name")).alias("categories"))
    )


def search_products(
    products: DataFrame,
    categories: DataFrame,
    product_categories: DataFrame,
    name: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Products matching both terms, each with all of its categories."""
    hits = matching_pairs(products, categories, product_categories, name, category).select("product_id")
    return (
        products.select("product_id", "name", "price")
        .join(hits, "product_id", "left_semi")
        .join(product_category_names(categories, product_categories), "product_id")
    )


def search_categories(
    products: DataFrame,
    categories: DataFrame,
    product_categories: DataFrame,
    name: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Distinct category names of the matching pairs only."""
    return (
        matching_pairs(products, categories, product_categories, name, category)
        .select(F.col("category").alias("name"))
        .distinct()
    )


def order_history(
    orders: DataFrame,
    order_lines: DataFrame,
    products: DataFrame,
    product_categories: DataFrame,
    categories: DataFrame,
    email: str | None = None,
) -> DataFrame:
    """Orders with nested lines {name, categories, price, quantity}, for one customer or all.

    The email filter (ignoring case) is applied to orders first and the lines
    are reduced to those orders with a semi join before any nesting. Lines
    are sorted by name, then quantity; prices are today's catalog prices and
    the order's own price is its stored total.
    """
    o = orders.select("order_id", "email", "total_price", "status", "created_at")
    lines = order_lines.select("order_id", "product_id", "quantity")
    if email is not None:
        o = o.where(F.lower(F.col("email")) == F.lit(email.lower()))
        lines = lines.join(o.select("order_id"), "order_id", "left_semi")
    names = product_category_names(categories, product_categories)
    priced = (
        lines.join(products.select("product_id", "name", "price"), "product_id")
        .join(names, "product_id", "left")
        .select(
            "order_id",
            F.struct(
                F.col("name"),
                F.col("quantity"),
                F.coalesce(F.col("categories"), F.array().cast("array<string>")).alias("categories"),
                F.col("price"),
            ).alias("_line"),
        )
    )
    nested = priced.groupBy("order_id").agg(F.sort_array(F.collect_list("_line")).alias("_lines"))
    shaped = F.transform(
        F.col("_lines"),
        lambda x: F.struct(
            x["name"].alias("name"),
            x["categories"].alias("categories"),
            x["price"].alias("price"),
            x["quantity"].alias("quantity"),
        ),
    )
    return o.join(nested, "order_id", "left").select(
        "order_id",
        "email",
        F.coalesce(shaped, F.array().cast(LINE_TYPE)).cast(LINE_TYPE).alias("products"),
        F.col("total_price").alias("price"),
        "status",
        F.col("created_at").alias("timestamp"),
    )
