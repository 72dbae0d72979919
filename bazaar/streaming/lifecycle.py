"""The escrow state machine run continuously over the lifecycle event log.

Events are read as a file stream. Each micro-batch:

1. drops copies of an event (same ``seq``) with Spark's stateful
   ``dropDuplicatesWithinWatermark``;
2. drops late events: an event is late when its ``ts`` lies more than the
   delay before the largest ``ts`` of any event with a smaller ``seq``. The
   running maximum combines the maximum carried from earlier batches with a
   within-batch running maximum computed without a single-task window;
3. replays the remaining events with the batch replay, starting from the
   escrow states the previous batch left;
4. writes the outcomes, the changes of the orders it moved, the carried
   maximum, the escrow counts per state and (when asked) the product report
   with the statuses reached as version ``v=<batch id>`` of their folders;
   the latest version of the report is the current one;
5. saves the changes to the escrow states.

Escrow states are stored in parts by order. A batch reads the parts of the
orders that its events name, and rewrites those of the orders it moved. The
counts per state are carried forward by these moves.

Spark's own watermark runs a day behind the delay, so every event it drops
is late by the rule above as well; the exact rule is applied in step 2.
A batch stopped before its last step finds the states as they were and
rewrites its own version; one stopped after it has nothing left to do. So a
batch repeated after a restart emits its outcomes exactly once.
Closed orders stay in the state, so later events for them are rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.time import naive_literal
from bazaar.operators import lifecycle as L
from bazaar.operators import sales
from bazaar.operators.ordered import prior_max
from bazaar.operators.table_ops import update_by_key
from bazaar.sources.editions import current_edition
from bazaar.sources.parted import PARTS, PartedTables
from bazaar.sources.tables import LIFECYCLE_EVENTS
from bazaar.streaming.store import VersionedStore

DEFAULT_DELAY_SECONDS = 3 * 86400
_WATERMARK_MARGIN_SECONDS = 86400
ESCROW_STATES = (L.CREATED, L.PAID, L.DELIVERED, L.CLOSED)


def event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LIFECYCLE_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def statuses(orders: DataFrame, state: DataFrame) -> DataFrame:
    """Orders with the status their escrow state implies, for orders touched by an accepted event."""
    s = state.select("order_id", F.col("state").alias("_state"), "touched")
    return orders.join(s, "order_id", "left").select(
        "order_id",
        "total_price",
        F.when(F.coalesce(F.col("touched"), F.lit(False)), L.status_of_state(F.col("_state")))
        .otherwise(F.col("status"))
        .alias("status"),
        "created_at",
        "email",
    )


class LifecycleBatches:
    """The per-batch step of the lifecycle stream (a ``foreachBatch`` function)."""

    def __init__(
        self,
        escrows: DataFrame,
        output_root: str,
        delay_seconds: int = DEFAULT_DELAY_SECONDS,
        orders: DataFrame | None = None,
        products: DataFrame | None = None,
        order_lines: DataFrame | None = None,
        parts: int = PARTS,
    ):
        self.escrows = escrows
        self.output_root = output_root
        self.delay = delay_seconds
        self.orders = orders
        self.products = products
        self.order_lines = order_lines
        self.parts = parts

    def states(self, spark: SparkSession) -> PartedTables:
        """The escrow states as left by the batches so far; a copy of the stored escrows before the first."""
        address = f"{self.output_root}/states"
        if current_edition(spark, address) is None:
            return PartedTables.create(spark, address, "order_id", {"escrows": self.escrows}, self.parts)
        return PartedTables(spark, address, "order_id")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store, states = VersionedStore(spark, self.output_root), self.states(spark)
        if batch_id < states.batch():
            return
        events = batch.drop("_wts").dropDuplicates(["seq"]).persist()
        meta = store.latest_before("meta", batch_id)
        carried = meta.first()["max_ts"] if meta is not None else None
        ranked = prior_max(events.select("seq", "ts"), "seq", "ts", "_earlier")
        limit = F.greatest(F.col("_earlier"), naive_literal(carried))
        on_time = ranked.where(
            limit.isNull() | (F.col("ts") + F.make_dt_interval(secs=F.lit(self.delay)) >= limit)
        ).select("seq")
        kept = events.join(on_time, "seq", "left_semi")
        named = L.parsed_events(events).where("_id IS NOT NULL").select(F.col("_id").alias("order_id"))
        state = states.read("escrows", states.parts_of(named))
        out = L.replay(kept, state, hot_keys=L.hot_orders(events)).persist()
        changes = L.escrow_changes(L.final_states(out)).withColumn("touched", F.lit(True))
        store.write(L.outcomes_only(out), "outcomes", batch_id)
        store.write(changes, "changes", batch_id)
        changes = store.at("changes", batch_id, changes.schema)
        batch_max = events.agg(F.max("ts").alias("m")).first()["m"]
        out.unpersist()
        events.unpersist()
        maxima = [t for t in (carried, batch_max) if t is not None]
        store.write(
            spark.createDataFrame([(max(maxima) if maxima else None,)], "max_ts timestamp_ntz"), "meta", batch_id
        )
        previous_counts = store.latest_before("state_counts", batch_id)
        if previous_counts is None:
            previous_counts = state_counts(self.escrows)
        moves = changes.select("order_id", F.col("state").alias("_new")).join(
            state.select("order_id", F.col("state").alias("_old")), "order_id"
        )
        delta = (
            moves.select(F.col("_new").alias("state"), F.lit(1).alias("_d"))
            .unionByName(moves.select(F.col("_old").alias("state"), F.lit(-1).alias("_d")))
            .groupBy("state")
            .agg(F.sum("_d").alias("_d"))
        )
        counts = previous_counts.join(delta, "state", "left").select(
            "state", (F.col("escrows") + F.coalesce(F.col("_d"), F.lit(0))).cast("bigint").alias("escrows")
        )
        store.write(counts, "state_counts", batch_id)
        if self.orders is not None and self.products is not None and self.order_lines is not None:
            now = update_by_key(current_state(self.escrows, store.versions_before("changes", batch_id)), changes, "order_id")
            report = sales.product_statistics(self.products, self.order_lines, statuses(self.orders, now))
            store.write(report, "product_report", batch_id)
        states.change({"escrows": changes.drop("touched")}, batch_id + 1)


def state_counts(escrows: DataFrame) -> DataFrame:
    """Escrows per state, every state listed (0 when none)."""
    spark = escrows.sparkSession
    n = escrows.groupBy("state").agg(F.count(F.lit(1)).alias("_n"))
    return (
        spark.createDataFrame([(s,) for s in ESCROW_STATES], "state string")
        .join(n, "state", "left")
        .select("state", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("escrows"))
    )


def current_state(escrows: DataFrame, changes: DataFrame | None) -> DataFrame:
    """Stored escrows overlaid with the latest change of each order (``changes`` carries ``v``)."""
    base = escrows.select(
        "order_id", "buyer", "courier", "owner", "amount", "state", F.lit(False).alias("touched")
    )
    if changes is None:
        return base
    # The latest state wins; the courier is the one of the latest change that set one.
    latest = changes.groupBy("order_id").agg(
        F.max_by("state", "v").alias("state"),
        F.max_by("courier", F.when(F.col("courier").isNotNull(), F.col("v"))).alias("courier"),
        F.max("touched").alias("touched"),
    )
    return update_by_key(base, latest, "order_id")


def run_lifecycle_stream(
    spark: SparkSession,
    events_path: str,
    batches: LifecycleBatches,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Run the stream until the events available now are drained."""
    margin = batches.delay + _WATERMARK_MARGIN_SECONDS
    stream = (
        event_stream(spark, events_path, max_files_per_trigger)
        .withColumn("_wts", F.col("ts").cast("timestamp"))
        .withWatermark("_wts", f"{margin} seconds")
        .dropDuplicatesWithinWatermark(["seq"])
    )
    query = (
        stream.writeStream.foreachBatch(batches)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def outcomes(spark: SparkSession, output_root: str) -> DataFrame:
    df = VersionedStore(spark, output_root).everything("outcomes")
    if df is None:
        return spark.createDataFrame(
            [], "seq bigint, order_id bigint, kind string, state_before string, state_after string, error string"
        )
    return df


def latest_state(spark: SparkSession, output_root: str, escrows: DataFrame) -> DataFrame:
    """Escrow states after every batch written so far."""
    return current_state(escrows, VersionedStore(spark, output_root).versions_before("changes", 1 << 62))
