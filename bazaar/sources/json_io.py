"""Nested JSON documents: one object per row, keys named after the columns.

Decimals are written as JSON numbers and read back through an explicit
schema, so they come back as the same DECIMAL(10,2) values; timestamps are
written in ISO form without a zone, matching TIMESTAMP_NTZ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_HISTORY = (
    "order_id BIGINT, email STRING, "
    "products ARRAY<STRUCT<name: STRING, categories: ARRAY<STRING>, price: DECIMAL(10,2), quantity: BIGINT>>, "
    "price DECIMAL(10,2), status STRING, timestamp TIMESTAMP_NTZ"
)

_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_json(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines to a new folder (fails if it exists)."""
    (
        df.write.mode("errorifexists")
        .option("timestampNTZFormat", _TS_FORMAT)
        .option("ignoreNullFields", "false")
        .option("encoding", "UTF-8")
        .json(path)
    )


def read_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON lines with a declared schema; malformed records fail the read."""
    return (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .option("timestampNTZFormat", _TS_FORMAT)
        .option("prefersDecimal", "true")
        .json(path)
    )


def write_order_history_json(history: DataFrame, path: str) -> None:
    write_json(history, path)


def read_order_history_json(spark: SparkSession, path: str) -> DataFrame:
    return read_json(spark, path, ORDER_HISTORY)
