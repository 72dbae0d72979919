"""Streaming jobs over the tables below a root folder.

Each job reads its input table as a file stream, runs until what is
available now is drained (``availableNow``), and answers from the outputs
its ``foreachBatch`` sink wrote below a fresh folder in the shared
checkpoint folder. The same classes run unchanged on a stream that keeps
receiving files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.time import to_hour
from bazaar.plans.intake import owner_wallet
from bazaar.session import fresh_dir
from bazaar.operators import sales
from bazaar.sources.tables import SCHEMAS, read_table, stream_path
from bazaar.streaming import lifecycle as LS
from bazaar.streaming.batch_jobs import CatalogUploadBatches, OrderIntakeBatches, SignupBatches
from bazaar.streaming.store import VersionedStore


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _run_lifecycle(spark: SparkSession, root: str, with_report: bool = False) -> str:
    out = fresh_dir(spark, "lifecycle-stream")
    batches = LS.LifecycleBatches(
        _t(spark, root, "escrows"),
        out,
        orders=_t(spark, root, "shop_orders") if with_report else None,
        products=_t(spark, root, "products") if with_report else None,
        order_lines=_t(spark, root, "order_lines") if with_report else None,
    )
    LS.run_lifecycle_stream(spark, stream_path(root, "lifecycle_events"), batches, out + "/checkpoint")
    return out


def lifecycle_stream(spark: SparkSession, root: str) -> DataFrame:
    return LS.outcomes(spark, _run_lifecycle(spark, root))


def escrow_state_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    out = _run_lifecycle(spark, root)
    counts = VersionedStore(spark, out).latest("state_counts")
    return LS.state_counts(_t(spark, root, "escrows")) if counts is None else counts


def backlog_stream(spark: SparkSession, root: str) -> DataFrame:
    out = _run_lifecycle(spark, root)
    orders = _t(spark, root, "shop_orders")
    current = LS.statuses(orders, LS.latest_state(spark, out, _t(spark, root, "escrows")))
    return current.where(F.col("status") == "CREATED").select("order_id", "email")


def product_statistics_stream(spark: SparkSession, root: str) -> DataFrame:
    out = _run_lifecycle(spark, root, with_report=True)
    latest = VersionedStore(spark, out).latest("product_report")
    if latest is None:
        return sales.product_statistics(
            _t(spark, root, "products"), _t(spark, root, "order_lines"), _t(spark, root, "shop_orders")
        )
    return latest


# --- order placement, catalog upload, sign-ups and hourly order totals ------

def drain(stream: DataFrame, sink, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def table_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def placed_orders(spark: SparkSession, out: str) -> DataFrame:
    """Accepted requests as placed orders, from the outputs of the intake stream."""
    store = VersionedStore(spark, out)
    placed = store.everything("orders")
    if placed is None:
        return spark.createDataFrame(
            [], "request_id bigint, email string, created_at timestamp_ntz, lines int, units bigint, total_price decimal(10,2)"
        )
    lines = store.everything("order_lines")
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("int").alias("lines"), F.sum("quantity").cast("bigint").alias("units")
    )
    return placed.join(per_order, "order_id", "left").select(
        "request_id",
        "email",
        "created_at",
        F.coalesce(F.col("lines"), F.lit(0)).cast("int").alias("lines"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
        "total_price",
    )


def order_intake_stream(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_dir(spark, "order-intake-stream")
    escrows = _t(spark, root, "escrows")
    sink = OrderIntakeBatches(
        _t(spark, root, "products"), _t(spark, root, "shop_orders"), escrows, owner_wallet(escrows), out
    )
    drain(table_stream(spark, stream_path(root, "order_requests"), "order_requests"), sink, out + "/checkpoint")
    return placed_orders(spark, out)


def catalog_upload_stream(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_dir(spark, "catalog-upload-stream")
    sink = CatalogUploadBatches(
        _t(spark, root, "products"), _t(spark, root, "categories"), _t(spark, root, "product_categories"), out
    )
    drain(table_stream(spark, stream_path(root, "catalog_lines"), "catalog_lines"), sink, out + "/checkpoint")
    imported = VersionedStore(spark, out).everything("imported")
    if imported is None:
        return spark.createDataFrame([], "name string, price decimal(10,2), categories array<string>")
    return imported


def account_registration_stream(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_dir(spark, "signup-stream")
    sink = SignupBatches(_t(spark, root, "accounts"), out)
    drain(table_stream(spark, stream_path(root, "account_requests"), "account_requests"), sink, out + "/checkpoint")
    accepted = VersionedStore(spark, out).everything("accounts")
    if accepted is None:
        return spark.createDataFrame([], "seq bigint, email string, forename string, surname string, role string")
    return accepted.select("seq", "email", "forename", "surname", "role")


def hourly_order_totals(orders_stream: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Orders, units and value per whole hour of ordering, as a streaming aggregate.

    Order lines are summed per order once (a static table) and joined to the
    order stream; no watermark is set, so no order is ever dropped as late
    and each hour's totals are updated whenever more of its orders arrive.
    """
    units = order_lines.groupBy("order_id").agg(F.sum("quantity").alias("_units"))
    return (
        orders_stream.join(units, "order_id", "left")
        .groupBy(to_hour(F.col("created_at")).alias("window_start"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("orders"),
            F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("units"),
            F.sum("total_price").cast("decimal(38,2)").alias("value"),
        )
    )


class _LatestTotals:
    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        VersionedStore(batch.sparkSession, self.root).write(batch, "hourly", batch_id)


def hourly_orders_stream(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_dir(spark, "hourly-orders-stream")
    totals = hourly_order_totals(
        table_stream(spark, stream_path(root, "shop_orders"), "shop_orders"), _t(spark, root, "order_lines")
    )
    query = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(_LatestTotals(out))
        .option("checkpointLocation", out + "/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    latest = VersionedStore(spark, out).latest("hourly")
    if latest is None:
        return spark.createDataFrame([], "window_start timestamp_ntz, orders bigint, units bigint, value decimal(38,2)")
    return latest
