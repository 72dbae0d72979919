"""One odd row must neither end a job nor take others with it. All rows here are made up for the tests."""

import json
import os

from pyspark.sql import functions as F
from bazaar.plans.lifecycle import late_events
from bazaar.plans.profile import profile_shop_tables
from bazaar.session import shared_root
from bazaar.streaming.batch_jobs import SignupBatches
from bazaar.streaming.store import VersionedStore

PRODUCTS = "product_id bigint, name string, price decimal(10,2)"
LINES = "file string, line_no bigint, value string"


def _products(spark):
    return spark.sql("SELECT 1L product_id, 'old' name, CAST(2 AS DECIMAL(10,2)) price")


def test_half_a_second_too_late_is_late(spark):
    rows = [(1, "2025-01-01 02:00:00"), (2, "2025-01-01 00:59:59.5"), (3, "2025-01-01 01:00:00")]
    events = spark.createDataFrame(rows, "seq bigint, ts string").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    assert [(r["seq"], r["lag_seconds"]) for r in late_events(events).collect()] == [(2, 3600)]


def test_no_password_is_written(spark, tmp_path):
    known = "pass-word-made-up-for-this-test"
    rows = [(k, "SIGNUP", "customer", "F", "S", f"u{k}@shop.com", known) for k in range(3)]
    batch = spark.createDataFrame(rows, "seq bigint, action string, role string, forename string, surname string, email string, password string")
    accounts = spark.createDataFrame([], "user_id bigint, email string, forename string, surname string")
    shared = shared_root(spark).removeprefix("file:")
    spark.conf.set("spark.sql.parquet.compression.codec", "none")
    try:
        SignupBatches(accounts, str(tmp_path))(batch, 0)
    finally:
        spark.conf.unset("spark.sql.parquet.compression.codec")
    files = [os.path.join(d, f) for top in (tmp_path, shared) for d, _, names in os.walk(top) for f in names]
    contents = [open(f, "rb").read() for f in files]
    assert any(b"u1@shop.com" in c for c in contents)
    assert not any(known.encode() in c for c in contents)


def test_a_batch_without_rows_leaves_no_earlier_state(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    empty = spark.createDataFrame([], "order_id bigint")
    store.write(empty, "changes", 0)
    assert store.all_before("changes", 1) is None
    assert store.at("changes", 0, empty.schema).count() == 0
    store.write(spark.range(2).toDF("order_id"), "changes", 1)
    assert store.all_before("changes", 2).count() == 2


def test_profile_counts_every_column(spark, odd_root):
    got = {(r["table_name"], r["column_name"]): r for r in profile_shop_tables(spark, odd_root).collect()}
    emails = spark.read.parquet(f"{odd_root}/accounts.parquet")
    assert len(got) == 27
    row = got["accounts", "email"]
    assert (row["rows"], row["nulls"], row["distinct_values"]) == (
        emails.count(), emails.where("email IS NULL").count(), emails.select("email").where("email IS NOT NULL").distinct().count()
    )
