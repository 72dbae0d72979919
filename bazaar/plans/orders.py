"""Order, escrow, customer and data-quality jobs over the tables below a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import baskets, customers, integrity, settlement
from bazaar.operators import catalog_views
from bazaar.session import fresh_dir
from bazaar.sources.json_io import read_order_history_json, write_order_history_json
from bazaar.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# --- escrow and payout -------------------------------------------------------


def settle_orders(spark: SparkSession, root: str) -> DataFrame:
    """Payout of every closed escrow: owner's 80% rounded down, the courier the rest."""
    return settlement.settle_orders(_t(spark, root, "escrows"))


def escrow_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Money legs of the escrows: buyer to escrow once paid; escrow to owner and courier once closed."""
    return settlement.escrow_ledger(_t(spark, root, "escrows"))


def courier_earnings(spark: SparkSession, root: str) -> DataFrame:
    """Per courier wallet: orders in transit, orders delivered and the courier share earned."""
    return settlement.courier_earnings(_t(spark, root, "escrows"))


def owner_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Owner and courier payouts of closed escrows by month of ordering."""
    return settlement.owner_revenue_by_month(_t(spark, root, "escrows"), _t(spark, root, "shop_orders"))


def delivery_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Orders waiting for pickup (status CREATED), paid or not."""
    return settlement.delivery_backlog(_t(spark, root, "shop_orders"))


def backlog_aging(spark: SparkSession, root: str) -> DataFrame:
    """The pickup backlog by waiting time bucket and paid flag."""
    return settlement.backlog_aging(_t(spark, root, "shop_orders"), _t(spark, root, "escrows"))


def pending_confirmations(spark: SparkSession, root: str) -> DataFrame:
    """Picked-up orders still waiting for the buyer's confirmation."""
    return settlement.pending_confirmations(_t(spark, root, "escrows"), _t(spark, root, "shop_orders"))


def unpaid_amount_by_buyer(spark: SparkSession, root: str) -> DataFrame:
    """What each buyer wallet owes for escrows not yet paid."""
    return settlement.unpaid_amount_by_buyer(_t(spark, root, "escrows"))


def order_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Orders and their value per (order status, escrow state)."""
    return settlement.order_funnel(_t(spark, root, "shop_orders"), _t(spark, root, "escrows"))


# --- customers -----------------------------------------------------------------


def customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: orders, completed orders, spend, first and last order time."""
    return customers.customer_order_summary(_t(spark, root, "shop_orders"))


def top_customers_by_spend(spark: SparkSession, root: str) -> DataFrame:
    """The hundred customers who spent most on completed orders."""
    return customers.top_customers_by_spend(_t(spark, root, "shop_orders"))


def repeat_customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Per month of first order: customers, and those who ordered again in a later month."""
    return customers.repeat_customer_cohorts(_t(spark, root, "shop_orders"))


def average_order_value_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Order count, value and average order value per month."""
    return customers.average_order_value_by_month(_t(spark, root, "shop_orders"))


def reseller_share_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Share of each product's units that went to the single largest buyer."""
    return customers.reseller_share_by_product(_t(spark, root, "shop_orders"), _t(spark, root, "order_lines"))


def approx_distinct_buyers_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers per product (counted exactly, see the operator)."""
    return customers.approx_distinct_buyers_per_product(
        _t(spark, root, "shop_orders"), _t(spark, root, "order_lines")
    )


def approx_distinct_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ordering customers per month, from a HyperLogLog++ sketch."""
    return customers.approx_distinct_customers_by_month(_t(spark, root, "shop_orders"))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile order value per month, from a quantile sketch."""
    return customers.approx_order_value_quantiles(_t(spark, root, "shop_orders"))


# --- baskets -----------------------------------------------------------------


def basket_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The hundred product pairs found together in the most orders, exactly."""
    return baskets.basket_pairs(_t(spark, root, "order_lines"))


def category_co_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of categories bought together in completed orders."""
    return baskets.category_co_purchase(
        _t(spark, root, "order_lines"), _t(spark, root, "shop_orders"), _t(spark, root, "product_categories")
    )


def heavy_hitter_products(spark: SparkSession, root: str) -> DataFrame:
    """Products on at least 1% of all order lines, with their share."""
    return baskets.heavy_hitter_products(_t(spark, root, "order_lines"))


# --- data quality ------------------------------------------------------------


def status_escrow_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose status and escrow disagree, or that lack one side."""
    return integrity.status_escrow_mismatch(_t(spark, root, "shop_orders"), _t(spark, root, "escrows"))


def orphan_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines pointing at a missing order or product."""
    return integrity.orphan_order_lines(
        _t(spark, root, "order_lines"), _t(spark, root, "shop_orders"), _t(spark, root, "products")
    )


def order_total_drift(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose stored total differs from their lines at today's prices."""
    return integrity.order_total_drift(
        _t(spark, root, "shop_orders"), _t(spark, root, "order_lines"), _t(spark, root, "products")
    )


def duplicate_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """(order, product) pairs stored on more than one line."""
    return integrity.duplicate_order_lines(_t(spark, root, "order_lines"))


def orders_of_deleted_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose email matches no current account."""
    return integrity.orders_of_deleted_accounts(_t(spark, root, "shop_orders"), _t(spark, root, "accounts"))


# --- search and history ------------------------------------------------------

SEARCH_NAME_TERM = "la"
SEARCH_CATEGORY_TERM = "Ki"
BUSIEST_BUYER = "bulk.reseller@wholesale.test"


def product_search(
    spark: SparkSession, root: str, name: str | None = SEARCH_NAME_TERM, category: str | None = SEARCH_CATEGORY_TERM
) -> DataFrame:
    """Catalog search: products matching a name and a category substring, with all their categories."""
    return catalog_views.search_products(
        _t(spark, root, "products"),
        _t(spark, root, "categories"),
        _t(spark, root, "product_categories"),
        name,
        category,
    )


def category_search(
    spark: SparkSession, root: str, name: str | None = SEARCH_NAME_TERM, category: str | None = SEARCH_CATEGORY_TERM
) -> DataFrame:
    """Category search: distinct categories of the matching product-category pairs."""
    return catalog_views.search_categories(
        _t(spark, root, "products"),
        _t(spark, root, "categories"),
        _t(spark, root, "product_categories"),
        name,
        category,
    )


def order_history(spark: SparkSession, root: str, email: str | None = None) -> DataFrame:
    """Every order (or one customer's) with its lines, their categories and current prices."""
    return catalog_views.order_history(
        _t(spark, root, "shop_orders"),
        _t(spark, root, "order_lines"),
        _t(spark, root, "products"),
        _t(spark, root, "product_categories"),
        _t(spark, root, "categories"),
        email,
    )


def order_history_for_customer(spark: SparkSession, root: str, email: str = BUSIEST_BUYER) -> DataFrame:
    """One customer's order history, matched by email ignoring case."""
    return order_history(spark, root, email)


def export_order_history_json(spark: SparkSession, root: str) -> DataFrame:
    """Write every order history as nested JSON to a fresh folder and read it back."""
    path = fresh_dir(spark, "order-history-json")
    write_order_history_json(order_history(spark, root), path)
    return read_order_history_json(spark, path)


# Reference SQL (DuckDB), over views named after the tables.

SETTLE_ORDERS_SQL = """
SELECT order_id, amount, CAST(amount * 80 // 100 AS BIGINT) AS owner_share,
       CAST(amount - amount * 80 // 100 AS BIGINT) AS courier_share
FROM escrows WHERE state = 'CLOSED'
"""

ESCROW_LEDGER_SQL = """
SELECT order_id, 'payment' AS leg, buyer AS payer, 'escrow' AS payee, amount FROM escrows
WHERE state IN ('PAID', 'DELIVERED', 'CLOSED')
UNION ALL
SELECT order_id, 'owner_payout', 'escrow', owner, CAST(amount * 80 // 100 AS BIGINT) FROM escrows WHERE state = 'CLOSED'
UNION ALL
SELECT order_id, 'courier_payout', 'escrow', courier, CAST(amount - amount * 80 // 100 AS BIGINT) FROM escrows
WHERE state = 'CLOSED'
"""

COURIER_EARNINGS_SQL = """
SELECT lower(courier) AS courier,
       CAST(COUNT(*) FILTER (WHERE state = 'DELIVERED') AS BIGINT) AS in_transit,
       CAST(COUNT(*) FILTER (WHERE state = 'CLOSED') AS BIGINT) AS delivered,
       CAST(COALESCE(SUM(amount - amount * 80 // 100) FILTER (WHERE state = 'CLOSED'), 0) AS BIGINT) AS earned
FROM escrows WHERE state IN ('DELIVERED', 'CLOSED')
GROUP BY lower(courier)
"""

OWNER_REVENUE_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', o.created_at) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS closed,
       CAST(SUM(e.amount * 80 // 100) AS BIGINT) AS owner_total,
       CAST(SUM(e.amount - e.amount * 80 // 100) AS BIGINT) AS courier_total
FROM escrows e JOIN shop_orders o ON o.order_id = e.order_id
WHERE e.state = 'CLOSED' GROUP BY month
"""

DELIVERY_BACKLOG_SQL = "SELECT order_id, email FROM shop_orders WHERE status = 'CREATED'"

BACKLOG_AGING_SQL = """
WITH shop_aged AS (
  SELECT o.order_id, o.total_price,
         date_diff('second', o.created_at, (SELECT MAX(created_at) FROM shop_orders)) AS age,
         COALESCE(e.state = 'PAID', FALSE) AS paid
  FROM shop_orders o LEFT JOIN escrows e ON e.order_id = o.order_id
  WHERE o.status = 'CREATED'
)
SELECT CASE WHEN age < 86400 THEN '<1d' WHEN age < 604800 THEN '1-7d' WHEN age < 2592000 THEN '7-30d'
            ELSE '30d+' END AS bucket, paid,
       CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(total_price) AS DECIMAL(38,2)) AS value
FROM shop_aged GROUP BY bucket, paid
"""

PENDING_CONFIRMATIONS_SQL = """
SELECT e.order_id, o.email, o.created_at, lower(e.courier) AS courier
FROM escrows e LEFT JOIN shop_orders o ON o.order_id = e.order_id
WHERE e.state = 'DELIVERED'
"""

UNPAID_AMOUNT_BY_BUYER_SQL = """
SELECT lower(buyer) AS buyer, CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(amount) AS BIGINT) AS amount
FROM escrows WHERE state = 'CREATED' GROUP BY lower(buyer)
"""

ORDER_FUNNEL_SQL = """
SELECT o.status, e.state, CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(o.total_price) AS DECIMAL(38,2)) AS value
FROM shop_orders o LEFT JOIN escrows e ON e.order_id = o.order_id
GROUP BY o.status, e.state
"""

CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT lower(email) AS customer, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COUNT(*) FILTER (WHERE status = 'COMPLETE') AS BIGINT) AS complete,
       CAST(COALESCE(SUM(total_price) FILTER (WHERE status = 'COMPLETE'), 0) AS DECIMAL(38,2)) AS spend,
       MIN(created_at) AS first_order, MAX(created_at) AS last_order
FROM shop_orders GROUP BY lower(email)
"""

TOP_CUSTOMERS_BY_SPEND_SQL = """
WITH shop_spend AS (
  SELECT lower(email) AS customer, CAST(SUM(total_price) AS DECIMAL(38,2)) AS spend
  FROM shop_orders WHERE status = 'COMPLETE' GROUP BY lower(email)
), shop_ranked AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY spend DESC, customer COLLATE "binary" ASC) AS INTEGER) AS rank,
         customer, spend
  FROM shop_spend WHERE spend > 0
)
SELECT * FROM shop_ranked WHERE rank <= 100
"""

REPEAT_CUSTOMER_COHORTS_SQL = """
WITH shop_c AS (
  SELECT lower(email) AS customer, CAST(date_trunc('month', MIN(created_at)) AS DATE) AS cohort,
         CAST(date_trunc('month', MAX(created_at)) AS DATE) AS last_month
  FROM shop_orders GROUP BY lower(email)
)
SELECT cohort, CAST(COUNT(*) AS BIGINT) AS customers,
       CAST(COUNT(*) FILTER (WHERE last_month > cohort) AS BIGINT) AS repeat_customers
FROM shop_c GROUP BY cohort
"""

AVERAGE_ORDER_VALUE_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(SUM(total_price) AS DECIMAL(38,2)) AS value,
       CAST(SUM(total_price) AS DOUBLE) / COUNT(*) AS average
FROM shop_orders GROUP BY month
"""

RESELLER_SHARE_BY_PRODUCT_SQL = """
WITH shop_l AS (
  SELECT l.product_id, l.quantity, lower(o.email) AS customer
  FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id
), shop_top AS (
  SELECT customer FROM shop_l GROUP BY customer
  ORDER BY SUM(quantity) DESC, customer COLLATE "binary" ASC LIMIT 1
)
SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(COALESCE(SUM(quantity) FILTER (WHERE customer = (SELECT customer FROM shop_top)), 0) AS BIGINT)
         AS top_buyer_units,
       CAST(COALESCE(SUM(quantity) FILTER (WHERE customer = (SELECT customer FROM shop_top)), 0) AS DOUBLE)
         / SUM(quantity) AS share
FROM shop_l GROUP BY product_id
"""

CATEGORY_CO_PURCHASE_SQL = """
WITH shop_oc AS (
  SELECT DISTINCT l.order_id, pc.category_id
  FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id
  JOIN product_categories pc ON pc.product_id = l.product_id
  WHERE o.status = 'COMPLETE'
)
SELECT a.category_id AS category_a, b.category_id AS category_b, CAST(COUNT(*) AS BIGINT) AS orders
FROM shop_oc a JOIN shop_oc b ON a.order_id = b.order_id AND a.category_id < b.category_id
GROUP BY a.category_id, b.category_id
"""

BASKET_PAIRS_SQL = """
WITH shop_b AS (SELECT DISTINCT order_id, product_id FROM order_lines),
shop_p AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders
  FROM shop_b a JOIN shop_b b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY a.product_id, b.product_id
), shop_r AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY orders DESC, product_a, product_b) AS INTEGER) AS rank,
         product_a, product_b, CAST(orders AS BIGINT) AS orders FROM shop_p
)
SELECT * FROM shop_r WHERE rank <= 100
"""

HEAVY_HITTER_PRODUCTS_SQL = """
SELECT product_id, COUNT(*) / (SELECT COUNT(*) FROM order_lines) AS share
FROM order_lines GROUP BY product_id
HAVING COUNT(*) / (SELECT COUNT(*) FROM order_lines) >= 0.01
"""

STATUS_ESCROW_MISMATCH_SQL = """
WITH shop_m AS (
  SELECT COALESCE(o.order_id, e.order_id) AS order_id, o.status, e.state,
    CASE WHEN e.order_id IS NULL THEN 'no escrow'
         WHEN o.order_id IS NULL THEN 'no order'
         WHEN NOT ((o.status = 'CREATED' AND e.state IN ('CREATED', 'PAID'))
                OR (o.status = 'PENDING' AND e.state = 'DELIVERED')
                OR (o.status = 'COMPLETE' AND e.state = 'CLOSED')) THEN 'state'
         WHEN e.amount <> CAST(floor(o.total_price) AS BIGINT) THEN 'amount' END AS problem
  FROM shop_orders o FULL OUTER JOIN escrows e ON e.order_id = o.order_id
)
SELECT * FROM shop_m WHERE problem IS NOT NULL
"""

ORPHAN_ORDER_LINES_SQL = """
SELECT l.order_id, l.product_id, l.quantity,
  CASE WHEN o.order_id IS NULL AND p.product_id IS NULL THEN 'both'
       WHEN o.order_id IS NULL THEN 'order' ELSE 'product' END AS missing
FROM order_lines l LEFT JOIN shop_orders o ON o.order_id = l.order_id
LEFT JOIN products p ON p.product_id = l.product_id
WHERE o.order_id IS NULL OR p.product_id IS NULL
"""

ORDER_TOTAL_DRIFT_SQL = """
WITH shop_r AS (
  SELECT l.order_id, SUM(l.quantity * p.price) AS s, COUNT(*) FILTER (WHERE p.product_id IS NULL) AS missing
  FROM order_lines l LEFT JOIN products p ON p.product_id = l.product_id GROUP BY l.order_id
)
SELECT o.order_id, o.total_price AS stored, CAST(COALESCE(r.s, 0) AS DECIMAL(38,2)) AS recomputed,
       CAST(COALESCE(r.s, 0) - o.total_price AS DECIMAL(38,2)) AS difference
FROM shop_orders o LEFT JOIN shop_r r ON r.order_id = o.order_id
WHERE COALESCE(r.s, 0) <> o.total_price OR COALESCE(r.missing, 0) > 0
"""

DUPLICATE_ORDER_LINES_SQL = """
SELECT order_id, product_id, CAST(COUNT(*) AS BIGINT) AS rows, CAST(SUM(quantity) AS BIGINT) AS quantity
FROM order_lines GROUP BY order_id, product_id HAVING COUNT(*) > 1
"""

ORDERS_OF_DELETED_ACCOUNTS_SQL = """
SELECT order_id, email, status, total_price FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE lower(a.email) = lower(o.email))
"""

PRODUCT_SEARCH_SQL = """
WITH shop_hits AS (
  SELECT DISTINCT pc.product_id
  FROM product_categories pc JOIN products p ON p.product_id = pc.product_id
  JOIN categories c ON c.category_id = pc.category_id
  WHERE lower(p.name) LIKE '%la%' ESCAPE '\\' AND lower(c.name) LIKE '%ki%' ESCAPE '\\'
)
SELECT p.product_id, p.name, p.price,
       list_sort(list_distinct(list(c.name))) AS categories
FROM products p JOIN shop_hits h ON h.product_id = p.product_id
JOIN product_categories pc ON pc.product_id = p.product_id
JOIN categories c ON c.category_id = pc.category_id
GROUP BY p.product_id, p.name, p.price
"""

CATEGORY_SEARCH_SQL = """
SELECT DISTINCT c.name
FROM product_categories pc JOIN products p ON p.product_id = pc.product_id
JOIN categories c ON c.category_id = pc.category_id
WHERE lower(p.name) LIKE '%la%' ESCAPE '\\' AND lower(c.name) LIKE '%ki%' ESCAPE '\\'
"""
