"""Parallel scans of the shop's relational database over JDBC.

The shop keeps its tables in a relational database whose column names are
camel-cased (``productId``, ``totalPrice``) and whose order email column is
called ``user``. Each table is read in ``num_partitions`` parallel range
scans over its integer primary key, with the bounds taken from one small
``MIN``/``MAX`` query, and renamed to the schemas in ``bazaar.sources.tables``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.sources.tables import SCHEMAS

# Database table -> (our table, {our column: database column}); key column first.
SHOP_TABLES = {
    "products": ("products", {"product_id": "id", "name": "name", "price": "price"}),
    "categories": ("categories", {"category_id": "id", "name": "name"}),
    "productcategory": ("product_categories", {"product_id": "productId", "category_id": "categoryId"}),
    "orders": (
        "shop_orders",
        {"order_id": "id", "total_price": "totalPrice", "status": "status", "created_at": "timestamp", "email": "user"},
    ),
    "productorder": ("order_lines", {"order_id": "orderId", "product_id": "productId", "quantity": "quantity"}),
}


def conform(raw: DataFrame, ours: str, columns: dict[str, str]) -> DataFrame:
    """Rename and cast a scanned table to our declared schema."""
    fields = [f.strip().split(" ", 1) for f in SCHEMAS[ours].split(", ")]
    types = {name: dtype for name, dtype in fields}
    return raw.select(*[F.col(f"`{src}`").cast(types[dst]).alias(dst) for dst, src in columns.items()])


def _bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict) -> tuple[int, int]:
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    if row is None or row[0] is None:
        return 0, 0
    return int(row[0]), int(row[1])


def read_shop_tables_jdbc(
    spark: SparkSession, url: str, properties: dict, num_partitions: int = 8
) -> dict[str, DataFrame]:
    """Scan the five shop tables in parallel; returns our table name -> DataFrame."""
    out = {}
    for table, (ours, columns) in SHOP_TABLES.items():
        lo, hi = _bounds(spark, url, table, "id", properties)
        raw = spark.read.jdbc(
            url,
            table,
            column="id",
            lowerBound=lo,
            upperBound=max(hi, lo + 1),
            numPartitions=num_partitions,
            properties=properties,
        )
        out[ours] = conform(raw, ours, columns)
    return out
