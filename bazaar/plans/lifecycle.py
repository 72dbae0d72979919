"""Lifecycle jobs: replay pay, pick-up and confirm events over the stored escrows.

A replay writes the new escrows (and, where statuses change, the new orders)
into a fresh folder below the shared checkpoint folder; it never overwrites
the tables it reads. The replayed outcomes are checkpointed once because the
outcome table, the new escrows and the new orders all derive from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import funds
from bazaar.operators import lifecycle as L
from bazaar.operators.ordered import prior_max
from bazaar.session import cut_lineage, fresh_dir
from bazaar.sources.parted import PartedTables
from bazaar.sources.tables import load_shop, read_table, write_shop

LATE_AFTER_SECONDS = 3600


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def replayed(spark: SparkSession, root: str, kinds: tuple[str, ...] = L.KINDS) -> DataFrame:
    """The replay, with orders found to hold very many events folded by aggregates."""
    events = _t(spark, root, "lifecycle_events")
    return L.replay(events, _t(spark, root, "escrows"), kinds, hot_keys=L.hot_orders(events, kinds))


def run_replay(
    spark: SparkSession, root: str, target: str, kinds: tuple[str, ...] = L.KINDS, write_orders: bool = True
) -> DataFrame:
    """Replay events of ``kinds``, write new escrows (and orders) below ``target``, return outcomes."""
    shop = load_shop(spark, root)
    out = cut_lineage(replayed(spark, root, kinds))
    finals = L.final_states(out)
    updated = shop.with_tables(
        escrows=L.apply_to_escrows(shop.escrows, finals), orders=L.apply_to_orders(shop.orders, finals)
    )
    write_shop(updated, target, only=("escrows", "orders") if write_orders else ("escrows",))
    return L.outcomes_only(out)


def lifecycle_replay(spark: SparkSession, root: str) -> DataFrame:
    """Replay of the whole event log; writes new escrows and orders and returns one outcome per event."""
    return run_replay(spark, root, fresh_dir(spark, "lifecycle-replay"))


def pay_orders(spark: SparkSession, root: str) -> DataFrame:
    """Replay of payment events only; writes the new escrows."""
    return run_replay(spark, root, fresh_dir(spark, "payments"), (L.PAY,), write_orders=False)


def pick_up_orders(spark: SparkSession, root: str) -> DataFrame:
    """Replay of pickup events only; writes new escrows and orders."""
    return run_replay(spark, root, fresh_dir(spark, "pickups"), (L.PICK_UP,))


def confirm_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Replay of confirmation events only; writes new escrows and orders."""
    return run_replay(spark, root, fresh_dir(spark, "confirmations"), (L.CONFIRM,))


def _replayed_with_funds(spark: SparkSession, root: str, kinds: tuple[str, ...] = L.KINDS) -> DataFrame:
    events = _t(spark, root, "lifecycle_events")
    return funds.replay_with_funds(events, _t(spark, root, "escrows"), _t(spark, root, "balances"), kinds, hot_keys=L.hot_orders(events, kinds))


def apply_payments_with_funds(spark: SparkSession, root: str) -> DataFrame:
    """Replay of payment events in which a payment also needs the money in its wallet."""
    return L.outcomes_only(_replayed_with_funds(spark, root, (L.PAY,)))


def wallet_statement(spark: SparkSession, root: str) -> DataFrame:
    """What each wallet held before the event log, paid and earned in it, and holds afterwards."""
    return funds.wallet_statement(_replayed_with_funds(spark, root), _t(spark, root, "escrows"), _t(spark, root, "balances"))


def escrow_balance_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Customers' money in escrow at the end of each day of the event log."""
    return funds.escrow_balance_by_day(replayed(spark, root), _t(spark, root, "escrows"))


def update_order_status(spark: SparkSession, root: str) -> DataFrame:
    """Orders with statuses following the escrow states the replay reaches."""
    return L.apply_to_orders(_t(spark, root, "shop_orders"), L.final_states(replayed(spark, root)))


def save_batch(tables: PartedTables, events: DataFrame, batch: int) -> None:
    """Judge a batch of events by the stored escrows, and save what it changes, unless that is done already."""
    if batch <= tables.batch():
        return
    named = L.parse_events(events).where("_id IS NOT NULL").select(F.col("_id").alias("order_id"))
    finals = cut_lineage(L.final_states(L.replay(events, tables.read("escrows", tables.parts_of(named)), hot_keys=L.hot_orders(events))))
    status = finals.select("order_id", L.status_of_state(F.col("_final")).alias("status"))
    tables.change({"escrows": L.escrow_changes(finals), "shop_orders": status}, batch)


def save_order_changes(spark: SparkSession, root: str, batches: int = 4) -> DataFrame:
    """The event log taken in as batches, each saved to stored copies of orders and escrows; what these hold at last."""
    copies = {name: _t(spark, root, name) for name in ("shop_orders", "escrows")}
    tables = PartedTables.create(spark, fresh_dir(spark, "orders"), "order_id", copies)
    events = _t(spark, root, "lifecycle_events")
    ends = events.agg(F.percentile_approx("seq", [k / batches for k in range(1, batches)]).alias("ends")).first()["ends"] or []
    number = sum((F.when(F.col("seq") > end, 1).otherwise(0) for end in ends), F.lit(1))
    for batch in range(1, batches + 1):
        save_batch(tables, events.where(number == batch), batch)
    escrows = tables.read("escrows").select("order_id", "state", "courier", "amount")
    return tables.read("shop_orders").select("order_id", "status").join(escrows, "order_id", "left")


def event_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """Replayed events per kind and outcome message."""
    return L.event_outcome_summary(replayed(spark, root))


def delivery_times(spark: SparkSession, root: str) -> DataFrame:
    """Per order, when payment, pickup and confirmation were accepted, and hours from payment to pickup."""
    return L.delivery_times(replayed(spark, root))


def wallet_activity(spark: SparkSession, root: str) -> DataFrame:
    """Lifecycle events per wallet by kind, and the distinct orders they name."""
    return L.wallet_activity(_t(spark, root, "lifecycle_events"))


def buyer_wallet_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Payments and confirmations sent from a wallet other than the order's buyer."""
    return L.buyer_wallet_mismatch(_t(spark, root, "lifecycle_events"), _t(spark, root, "escrows"))


def late_events(events: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Events stamped more than ``late_after_seconds`` before some event with a smaller seq."""
    ev = events.select("seq", "ts").dropDuplicates(["seq"])
    ev = prior_max(ev, "seq", "ts", "max_earlier_ts")
    lag = F.timestamp_diff("SECOND", F.col("ts"), F.col("max_earlier_ts"))
    return ev.select("seq", "ts", "max_earlier_ts", lag.cast("bigint").alias("lag_seconds")).where(
        F.col("ts") + F.make_dt_interval(secs=F.lit(late_after_seconds)) < F.col("max_earlier_ts")
    )


def late_lifecycle_events(spark: SparkSession, root: str) -> DataFrame:
    """Events stamped more than an hour before an earlier-arriving event."""
    return late_events(_t(spark, root, "lifecycle_events"))


# Reference SQL (DuckDB) for the simpler lifecycle reports.

LATE_LIFECYCLE_EVENTS_SQL = """
WITH shop_e AS (SELECT DISTINCT seq, ts FROM lifecycle_events),
shop_m AS (
  SELECT seq, ts, MAX(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier_ts
  FROM shop_e
)
SELECT seq, ts, max_earlier_ts, CAST(date_diff('second', ts, max_earlier_ts) AS BIGINT) AS lag_seconds
FROM shop_m WHERE date_diff('second', ts, max_earlier_ts) > 3600
"""

WALLET_ACTIVITY_SQL = """
WITH shop_e AS (SELECT DISTINCT ON (seq) * FROM lifecycle_events),
shop_i AS (
  SELECT lower(sender) AS wallet, kind,
         CASE WHEN json_type(try(json(body)), '$.id') IN ('UBIGINT', 'BIGINT')
                   AND CAST(json_extract(try(json(body)), '$.id') AS HUGEINT) > 0
              THEN CAST(json_extract(try(json(body)), '$.id') AS HUGEINT) END AS order_id
  FROM shop_e
)
SELECT wallet, CAST(COUNT(*) FILTER (WHERE kind = 'PAY') AS BIGINT) AS pay_events,
       CAST(COUNT(*) FILTER (WHERE kind = 'PICK_UP') AS BIGINT) AS pickup_events,
       CAST(COUNT(*) FILTER (WHERE kind = 'CONFIRM') AS BIGINT) AS confirm_events,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders
FROM shop_i GROUP BY wallet
"""


def courier_handover_times(spark: SparkSession, root: str) -> DataFrame:
    """Couriers' delivery speed: hours from accepted pickup to the buyer's confirmation."""
    return L.courier_handover_times(replayed(spark, root))
