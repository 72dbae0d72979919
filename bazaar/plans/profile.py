"""Column profile of the shop's stored tables, run through their SQL views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.sources.tables import load_shop, register_views


def profile_shop_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULLs and exact distinct values of every column.

    Each column is counted by a query of its own, which reads that column
    only; Spark runs them as one job.
    """
    counts = [
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS `rows`, "
        f"count_if(`{column}` IS NULL) AS nulls, count(DISTINCT `{column}`) AS distinct_values FROM `{table}`"
        for table in register_views(load_shop(spark, root))
        for column in spark.table(table).columns
    ]
    return spark.sql(" UNION ALL ".join(counts))
