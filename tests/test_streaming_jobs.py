import os
import tempfile
import time

from pyspark.sql import functions as F
from bazaar.sources.tables import read_table
from bazaar.streaming import jobs
from bazaar.streaming.store import VersionedStore


def _files(df, folder, key, parts):
    """Write ``df`` as ``parts`` files split on ``key`` order, oldest first."""
    keys = [r[0] for r in df.select(key).distinct().orderBy(key).collect()]
    size = (len(keys) + parts - 1) // parts
    paths = []
    for i in range(parts):
        chunk = keys[i * size : (i + 1) * size]
        if not chunk:
            continue
        path = os.path.join(folder, f"part-{i:03d}")
        df.where(F.col(key).isin(chunk)).coalesce(1).write.parquet(path)
        stamp = time.time() - 1000 + i
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (stamp, stamp))
        paths.append(path)
    return paths


def _run_in_two_starts(spark, df, key, name, sink, parts=4):
    scratch = tempfile.mkdtemp(prefix="stream-")
    staged, source = os.path.join(scratch, "staged"), os.path.join(scratch, "source")
    os.makedirs(staged)
    os.makedirs(source)
    paths = _files(df, staged, key, parts)
    checkpoint = os.path.join(scratch, "checkpoint")
    for group in (paths[:2], paths[2:]):
        for p in group:
            os.rename(p, os.path.join(source, os.path.basename(p)))
        stream = jobs.table_stream(spark, source + "/*", name, max_files_per_trigger=1)
        jobs.drain(stream, sink, checkpoint)


def _same(a, b):
    rows = lambda df: sorted(tuple(str(x) for x in r) for r in df.collect())
    return rows(a) == rows(b)


def test_hourly_totals_match_batch(spark, odd_root):
    got = jobs.hourly_orders_stream(spark, odd_root)
    orders = read_table(spark, odd_root, "shop_orders")
    lines = read_table(spark, odd_root, "order_lines")
    units = lines.groupBy("order_id").agg(F.sum("quantity").alias("u"))
    want = (
        orders.join(units, "order_id", "left")
        .groupBy(F.concat(F.date_format("created_at", "yyyy-MM-dd HH"), F.lit(":00:00")).cast("timestamp_ntz").alias("window_start"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("orders"),
            F.coalesce(F.sum("u"), F.lit(0)).cast("bigint").alias("units"),
            F.sum("total_price").cast("decimal(38,2)").alias("value"),
        )
    )
    assert _same(got, want)


def test_lifecycle_derived_streams(spark, small_root):
    counts = {r["state"]: r["escrows"] for r in jobs.escrow_state_counts_stream(spark, small_root).collect()}
    assert sum(counts.values()) == read_table(spark, small_root, "escrows").count()
    from bazaar.operators import lifecycle as L
    from bazaar.operators import sales

    orders = read_table(spark, small_root, "shop_orders")
    escrows = read_table(spark, small_root, "escrows")
    events = read_table(spark, small_root, "lifecycle_events")
    from bazaar.plans.lifecycle import late_events

    kept = events.join(late_events(events, 3 * 86400).select("seq"), "seq", "left_anti")
    updated = L.apply_to_orders(orders, L.final_states(L.replay(kept, escrows)))
    backlog = jobs.backlog_stream(spark, small_root)
    assert _same(backlog, updated.where("status = 'CREATED'").select("order_id", "email"))
    report = jobs.product_statistics_stream(spark, small_root)
    want = sales.product_statistics(
        read_table(spark, small_root, "products"), read_table(spark, small_root, "order_lines"), updated
    )
    assert _same(report, want)
