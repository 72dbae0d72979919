"""Reports published under a lasting address."""

from collections import Counter

import pytest

from bazaar.operators import sales as operators
from bazaar.plans import lifecycle, sales
from bazaar.sources.tables import read_table


def test_both_editions_stay_whole(spark, odd_root):
    got = sales.replace_sales_reports(spark, odd_root).collect()
    table = lambda name: read_table(spark, odd_root, name)
    want = []
    for edition, orders in ((1, table("shop_orders")), (2, lifecycle.update_order_status(spark, odd_root))):
        want += [(edition, "product", r["name"], None, r["sold"], r["waiting"]) for r in operators.product_statistics(table("products"), table("order_lines"), orders).collect()]
        ranking = operators.category_statistics(table("categories"), table("product_categories"), table("order_lines"), orders)
        want += [(edition, "category", r["name"], r["rank"], None, None) for r in ranking.collect()]
    assert Counter(map(tuple, got)) == Counter(want)
    assert {tuple(r)[1:] for r in got if r["edition"] == 1} != {tuple(r)[1:] for r in got if r["edition"] == 2}
