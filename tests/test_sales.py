import pytest

from bazaar.plans import sales
from tests.oracle import assert_same

CASES = [
    ("product_statistics", sales.PRODUCT_STATISTICS_SQL),
    ("category_statistics", sales.CATEGORY_STATISTICS_SQL),
    ("read_category_report", sales.READ_CATEGORY_REPORT_SQL),
    ("read_product_report", sales.PRODUCT_STATISTICS_SQL),
    ("product_sales_by_day", sales.PRODUCT_SALES_BY_DAY_SQL),
    ("category_sales_by_month", sales.CATEGORY_SALES_BY_MONTH_SQL),
    ("top_products_per_category", sales.TOP_PRODUCTS_PER_CATEGORY_SQL),
    ("price_band_sales", sales.PRICE_BAND_SALES_SQL),
    ("products_never_ordered", sales.PRODUCTS_NEVER_ORDERED_SQL),
    ("categories_without_products", sales.CATEGORIES_WITHOUT_PRODUCTS_SQL),
    ("products_in_category", sales.PRODUCTS_IN_CATEGORY_SQL),
    ("unlinked_products", sales.UNLINKED_PRODUCTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["small_root", "odd_root"])
def test_matches_reference_sql(spark, request, scale, name, sql):
    root = request.getfixturevalue(scale)
    assert_same(getattr(sales, name)(spark, root), root, sql)


def test_owner_report_entry_matches_both_reports(spark, odd_root):
    from tests.oracle import duck_rows, spark_rows

    got = sales.owner_report_entry(spark, odd_root)
    products = [r for r in spark_rows(got) if r[0] == "product"]
    categories = [r for r in spark_rows(got) if r[0] == "category"]
    want_p = duck_rows(odd_root, sales.PRODUCT_STATISTICS_SQL, ["name", "sold", "waiting"])
    assert sorted((r[1], r[3], r[4]) for r in products) == sorted(want_p)
    want_c = duck_rows(odd_root, sales.CATEGORY_STATISTICS_SQL, ["name", "rank", "sold"])
    assert sorted((r[1], r[2], r[3]) for r in categories) == sorted(want_c)
