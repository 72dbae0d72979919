"""Explicit schemas for the shop's stored tables and raw inputs, and their readers.

Schemas are declared, never inferred: a reader that guesses types would turn
money into doubles and timestamps into strings. Every table is one Parquet
dataset named after the table below a root folder.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

# Stored state.
CATEGORIES = "category_id BIGINT, name STRING"
PRODUCTS = "product_id BIGINT, name STRING, price DECIMAL(10,2)"
PRODUCT_CATEGORIES = "product_id BIGINT, category_id BIGINT"
ACCOUNTS = "user_id BIGINT, email STRING, forename STRING, surname STRING"
ACCOUNT_ROLES = "user_id BIGINT, role_id BIGINT"
SHOP_ORDERS = (
    "order_id BIGINT, total_price DECIMAL(10,2), status STRING, "
    "created_at TIMESTAMP_NTZ, email STRING"
)
ORDER_LINES = "order_id BIGINT, product_id BIGINT, quantity BIGINT"
ESCROWS = (
    "order_id BIGINT, buyer STRING, courier STRING, owner STRING, amount BIGINT, state STRING"
)

# Raw inputs.
CATALOG_LINES = "file STRING, line_no BIGINT, value STRING"
ORDER_REQUESTS = "request_id BIGINT, email STRING, ts TIMESTAMP_NTZ, body STRING"
LIFECYCLE_EVENTS = (
    "seq BIGINT, ts TIMESTAMP_NTZ, kind STRING, email STRING, sender STRING, body STRING"
)
ACCOUNT_REQUESTS = (
    "seq BIGINT, action STRING, role STRING, forename STRING, surname STRING, "
    "email STRING, password STRING"
)
ACTION_LOG = "action_id BIGINT, ts TIMESTAMP_NTZ, email STRING, action STRING"
BALANCES = "balance_id BIGINT, wallet STRING, balance BIGINT"

SCHEMAS = {
    "action_log": ACTION_LOG,
    "categories": CATEGORIES,
    "products": PRODUCTS,
    "product_categories": PRODUCT_CATEGORIES,
    "accounts": ACCOUNTS,
    "account_roles": ACCOUNT_ROLES,
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "escrows": ESCROWS,
    "catalog_lines": CATALOG_LINES,
    "order_requests": ORDER_REQUESTS,
    "lifecycle_events": LIFECYCLE_EVENTS,
    "account_requests": ACCOUNT_REQUESTS,
    "balances": BALANCES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table below ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class Shop:
    """The stored state of the shop, one DataFrame per table.

    Operators that change data return a new ``Shop`` (built with ``replace``)
    next to a table of rejects or outcomes; the inputs are never modified.
    """

    categories: DataFrame
    products: DataFrame
    product_categories: DataFrame
    accounts: DataFrame
    account_roles: DataFrame
    orders: DataFrame
    order_lines: DataFrame
    escrows: DataFrame

    def with_tables(self, **tables: DataFrame) -> "Shop":
        return replace(self, **tables)


def load_shop(spark: SparkSession, root: str) -> Shop:
    """Bind every stored table below ``root``; nothing is read until an action."""
    return Shop(
        categories=read_table(spark, root, "categories"),
        products=read_table(spark, root, "products"),
        product_categories=read_table(spark, root, "product_categories"),
        accounts=read_table(spark, root, "accounts"),
        account_roles=read_table(spark, root, "account_roles"),
        orders=read_table(spark, root, "shop_orders"),
        order_lines=read_table(spark, root, "order_lines"),
        escrows=read_table(spark, root, "escrows"),
    )


SHOP_TABLE_NAMES = {
    "categories": "categories",
    "products": "products",
    "product_categories": "product_categories",
    "accounts": "accounts",
    "account_roles": "account_roles",
    "orders": "shop_orders",
    "order_lines": "order_lines",
    "escrows": "escrows",
}


def write_shop(shop: Shop, target: str, only: tuple[str, ...] | None = None) -> None:
    """Persist the shop's tables as Parquet below ``target`` (a new folder).

    ``only`` limits the write to the named ``Shop`` fields, for jobs that
    change a few tables. The target must not be a folder that is being read.
    """
    for field, name in SHOP_TABLE_NAMES.items():
        if only is not None and field not in only:
            continue
        getattr(shop, field).write.mode("errorifexists").parquet(table_path(target, name))


def stream_path(root: str, name: str) -> str:
    """A path the file stream source accepts for a table stored as one Parquet file.

    The stream source needs a folder or a glob; the glob matches the single
    file. A table stored as a folder of part files is streamed by its folder.
    """
    return f"{root.rstrip('/')}/{name}.parquet*"


def register_views(shop: Shop) -> list[str]:
    """Make the shop's tables queryable from Spark SQL as temporary views under their own names, which are returned."""
    for field, name in SHOP_TABLE_NAMES.items():
        getattr(shop, field).createOrReplaceTempView(name)
    return list(SHOP_TABLE_NAMES.values())
