"""Sales report jobs over the tables stored below a root folder.

Each job takes the session and the folder holding the tables and returns a
DataFrame. Jobs that must leave a file behind (the owner's report files)
publish it under a lasting address below the session's shared checkpoint folder,
replacing the edition before, and answer from the file they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import sales
from bazaar.plans.lifecycle import update_order_status
from bazaar.session import cut_lineage, shared_root
from bazaar.sources import reports
from bazaar.sources.editions import current_edition, publish
from bazaar.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _product_report(spark: SparkSession, root: str, orders: DataFrame) -> DataFrame:
    return sales.product_statistics(_t(spark, root, "products"), _t(spark, root, "order_lines"), orders)


def _category_ranking(spark: SparkSession, root: str, orders: DataFrame) -> DataFrame:
    return sales.category_statistics(_t(spark, root, "categories"), _t(spark, root, "product_categories"), _t(spark, root, "order_lines"), orders)


def report_address(spark: SparkSession, name: str) -> str:
    """Where a report is always found; each run replaces the edition before."""
    return f"{shared_root(spark)}/{name}"


def product_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Owner's product report, published as ``name|sold|waiting`` lines and read back."""
    report = _product_report(spark, root, _t(spark, root, "shop_orders"))
    edition = publish(spark, report_address(spark, "product-report"), lambda folder: reports.write_product_report(report, folder))
    return reports.read_product_report(spark, edition)


def _published_ranking(spark: SparkSession, root: str) -> tuple[DataFrame, str]:
    """The category ranking, and the edition that its names were published in."""
    ranking = cut_lineage(_category_ranking(spark, root, _t(spark, root, "shop_orders")))
    return ranking, publish(spark, report_address(spark, "category-report"), lambda folder: reports.write_category_report(ranking, folder))


def category_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Owner's category ranking; the ranked names are published as a single file."""
    return _published_ranking(spark, root)[0]


def read_product_report(spark: SparkSession, root: str) -> DataFrame:
    """Publish the product report and parse it back."""
    return product_statistics(spark, root)


def read_category_report(spark: SparkSession, root: str) -> DataFrame:
    """Publish the category ranking and read it back by line position."""
    return reports.read_category_report(spark, _published_ranking(spark, root)[1])


def publish_sales_reports(products: DataFrame, ranking: DataFrame, address: str) -> str:
    """Publish both reports as one edition and return its folder."""

    def write(folder: str) -> None:
        reports.write_product_report(products, f"{folder}/products")
        reports.write_category_report(ranking, f"{folder}/categories")

    return publish(products.sparkSession, address, write)


def read_sales_reports(spark: SparkSession, edition: str) -> DataFrame:
    """The lines of both reports: report ('product' or 'category'), name, rank, sold and waiting."""
    products = reports.read_product_report(spark, f"{edition}/products").withColumns({"report": F.lit("product"), "rank": F.lit(None).cast("int")})
    nothing = F.lit(None).cast("bigint")
    categories = reports.read_category_report(spark, f"{edition}/categories", trim=False).withColumns({"report": F.lit("category"), "sold": nothing, "waiting": nothing})
    return products.unionByName(categories).select("report", "name", "rank", "sold", "waiting")


def answer_from_reports(products: DataFrame, ranking: DataFrame, address: str) -> DataFrame:
    """Publish both reports and answer from their files.

    Category sold counts are not in the ranking file, so they are joined back
    from the ranking just computed (one row per category).
    """
    ranking = cut_lineage(ranking)
    spark, edition = ranking.sparkSession, publish_sales_reports(products, ranking, address)
    sold = ranking.select("rank", F.col("sold").alias("_sold"))
    lines = read_sales_reports(spark, edition).join(sold, "rank", "left")
    return lines.select("report", "name", "rank", F.coalesce("sold", "_sold").alias("sold"), "waiting")


def owner_report_entry(spark: SparkSession, root: str) -> DataFrame:
    """The owner's report endpoint: both reports in one application."""
    orders = _t(spark, root, "shop_orders")
    return answer_from_reports(_product_report(spark, root, orders), _category_ranking(spark, root, orders), report_address(spark, "sales-reports"))


def replace_sales_reports(spark: SparkSession, root: str) -> DataFrame:
    """Both reports as published before and after the event log moved orders, read once the later edition is out."""
    address, opened = report_address(spark, "sales-reports"), []
    stored = _t(spark, root, "shop_orders")
    for orders in (stored, cut_lineage(update_order_status(spark, root))):
        publish_sales_reports(_product_report(spark, root, orders), _category_ranking(spark, root, orders), address)
        opened.append(current_edition(spark, address))
    before, after = (read_sales_reports(spark, edition).select(F.lit(number).alias("edition"), "*") for number, edition in enumerate(opened, 1))
    return before.union(after)


def product_sales_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily sold and waiting units per product."""
    return sales.product_sales_by_day(
        _t(spark, root, "products"), _t(spark, root, "order_lines"), _t(spark, root, "shop_orders")
    )


def category_sales_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly units and revenue at current prices per category, complete orders only."""
    return sales.category_sales_by_month(
        _t(spark, root, "categories"),
        _t(spark, root, "product_categories"),
        _t(spark, root, "products"),
        _t(spark, root, "order_lines"),
        _t(spark, root, "shop_orders"),
    )


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-selling products of each category."""
    return sales.top_products_per_category(
        _t(spark, root, "categories"),
        _t(spark, root, "product_categories"),
        _t(spark, root, "products"),
        _t(spark, root, "order_lines"),
        _t(spark, root, "shop_orders"),
    )


def price_band_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units sold, revenue and products sold per price band."""
    return sales.price_band_sales(
        _t(spark, root, "products"), _t(spark, root, "order_lines"), _t(spark, root, "shop_orders")
    )


def products_never_ordered(spark: SparkSession, root: str) -> DataFrame:
    """Catalog products on no order line."""
    return sales.products_never_ordered(_t(spark, root, "products"), _t(spark, root, "order_lines"))


def categories_without_products(spark: SparkSession, root: str) -> DataFrame:
    """Categories with no link to an existing product."""
    return sales.categories_without_products(
        _t(spark, root, "categories"), _t(spark, root, "product_categories"), _t(spark, root, "products")
    )


def products_in_category(spark: SparkSession, root: str, category_id: int = 1) -> DataFrame:
    """Products of one category page (category 1 unless told otherwise)."""
    return sales.products_in_category(
        _t(spark, root, "products"), _t(spark, root, "product_categories"), category_id
    )


def unlinked_products(spark: SparkSession, root: str) -> DataFrame:
    """Products with no link to an existing category."""
    return sales.unlinked_products(
        _t(spark, root, "products"), _t(spark, root, "product_categories"), _t(spark, root, "categories")
    )


# Reference SQL (DuckDB) for the reports above, over views named after the tables.

PRODUCT_STATISTICS_SQL = """
SELECT p.name,
       CAST(SUM(CASE WHEN o.status = 'COMPLETE' THEN l.quantity ELSE 0 END) AS BIGINT) AS sold,
       CAST(SUM(CASE WHEN o.status IN ('CREATED', 'PENDING') THEN l.quantity ELSE 0 END) AS BIGINT) AS waiting
FROM order_lines l
JOIN products p ON p.product_id = l.product_id
JOIN shop_orders o ON o.order_id = l.order_id
GROUP BY p.name
HAVING sold >= 1 OR waiting >= 1
"""

CATEGORY_STATISTICS_SQL = """
WITH shop_sold AS (
  SELECT pc.category_id, SUM(l.quantity) AS sold
  FROM product_categories pc
  JOIN order_lines l ON l.product_id = pc.product_id
  JOIN shop_orders o ON o.order_id = l.order_id
  WHERE o.status = 'COMPLETE'
  GROUP BY pc.category_id
), shop_cat AS (
  SELECT c.name, CAST(COALESCE(s.sold, 0) AS BIGINT) AS sold
  FROM categories c LEFT JOIN shop_sold s ON s.category_id = c.category_id
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY sold DESC, name COLLATE "binary" ASC) AS INTEGER) AS rank, name, sold
FROM shop_cat
"""

READ_CATEGORY_REPORT_SQL = """
WITH shop_sold AS (
  SELECT pc.category_id, SUM(l.quantity) AS sold
  FROM product_categories pc
  JOIN order_lines l ON l.product_id = pc.product_id
  JOIN shop_orders o ON o.order_id = l.order_id
  WHERE o.status = 'COMPLETE'
  GROUP BY pc.category_id
), shop_cat AS (
  SELECT c.name, CAST(COALESCE(s.sold, 0) AS BIGINT) AS sold
  FROM categories c LEFT JOIN shop_sold s ON s.category_id = c.category_id
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY sold DESC, name COLLATE "binary" ASC) AS INTEGER) AS rank,
       TRIM(name) AS name
FROM shop_cat
"""

PRODUCT_SALES_BY_DAY_SQL = """
SELECT l.product_id, CAST(o.created_at AS DATE) AS day,
       CAST(SUM(CASE WHEN o.status = 'COMPLETE' THEN l.quantity ELSE 0 END) AS BIGINT) AS sold,
       CAST(SUM(CASE WHEN o.status IN ('CREATED', 'PENDING') THEN l.quantity ELSE 0 END) AS BIGINT) AS waiting
FROM order_lines l
JOIN products p ON p.product_id = l.product_id
JOIN shop_orders o ON o.order_id = l.order_id
GROUP BY l.product_id, CAST(o.created_at AS DATE)
HAVING sold + waiting >= 1
"""

CATEGORY_SALES_BY_MONTH_SQL = """
SELECT pc.category_id, CAST(date_trunc('month', o.created_at) AS DATE) AS month,
       CAST(SUM(l.quantity) AS BIGINT) AS units,
       CAST(SUM(l.quantity * p.price) AS DECIMAL(38,2)) AS revenue
FROM product_categories pc
JOIN categories c ON c.category_id = pc.category_id
JOIN products p ON p.product_id = pc.product_id
JOIN order_lines l ON l.product_id = pc.product_id
JOIN shop_orders o ON o.order_id = l.order_id
WHERE o.status = 'COMPLETE'
GROUP BY pc.category_id, month
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH shop_sold AS (
  SELECT l.product_id, SUM(l.quantity) AS sold
  FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id
  WHERE o.status = 'COMPLETE' GROUP BY l.product_id
), shop_links AS (
  SELECT DISTINCT pc.category_id, pc.product_id
  FROM product_categories pc JOIN categories c ON c.category_id = pc.category_id
), shop_ranked AS (
  SELECT k.category_id, k.product_id, p.name, CAST(s.sold AS BIGINT) AS sold,
         ROW_NUMBER() OVER (PARTITION BY k.category_id
                            ORDER BY s.sold DESC, p.name COLLATE "binary" ASC, k.product_id ASC) AS rank
  FROM shop_links k JOIN shop_sold s ON s.product_id = k.product_id
  JOIN products p ON p.product_id = k.product_id
  WHERE s.sold > 0
)
SELECT category_id, CAST(rank AS INTEGER) AS rank, product_id, name, sold FROM shop_ranked WHERE rank <= 10
"""

PRICE_BAND_SALES_SQL = """
SELECT CASE WHEN p.price >= 1000 THEN '1000+' WHEN p.price >= 200 THEN '200-999.99'
            WHEN p.price >= 50 THEN '50-199.99' WHEN p.price >= 10 THEN '10-49.99' ELSE '0-9.99' END AS band,
       CAST(SUM(l.quantity) AS BIGINT) AS units,
       CAST(SUM(l.quantity * p.price) AS DECIMAL(38,2)) AS revenue,
       CAST(COUNT(DISTINCT p.product_id) AS BIGINT) AS products
FROM order_lines l JOIN products p ON p.product_id = l.product_id
JOIN shop_orders o ON o.order_id = l.order_id
WHERE o.status = 'COMPLETE'
GROUP BY band
"""

PRODUCTS_NEVER_ORDERED_SQL = """
SELECT product_id, name, price FROM products
WHERE product_id NOT IN (SELECT product_id FROM order_lines)
"""

CATEGORIES_WITHOUT_PRODUCTS_SQL = """
SELECT category_id, name FROM categories c
WHERE NOT EXISTS (SELECT 1 FROM product_categories pc JOIN products p ON p.product_id = pc.product_id
                  WHERE pc.category_id = c.category_id)
"""

PRODUCTS_IN_CATEGORY_SQL = """
SELECT product_id, name, price FROM products
WHERE product_id IN (SELECT product_id FROM product_categories WHERE category_id = 1)
"""

UNLINKED_PRODUCTS_SQL = """
SELECT product_id, name, price FROM products p
WHERE NOT EXISTS (SELECT 1 FROM product_categories pc JOIN categories c ON c.category_id = pc.category_id
                  WHERE pc.product_id = p.product_id)
"""
