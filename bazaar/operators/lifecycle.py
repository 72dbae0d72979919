"""The escrow state machine: pay, pick up, confirm, replayed over an event log.

An order's escrow moves CREATED -> PAID -> DELIVERED -> CLOSED; DELIVERED
means a courier picked it up. Events apply in ``seq`` order and a rejected
event changes nothing. Because the machine is linear and each transition
has its own event kind, the log needs no sequential fold: per order, the
accepted payment is the first valid payment while CREATED, the accepted
pickup is the first valid pickup after it, and the accepted confirmation is
the first valid confirmation after that. Three conditional minimums over a
window partitioned by order give those three ``seq`` values, and comparing
an event's ``seq`` with them gives the state it met. Orders that already
passed a step before the log starts carry -1 for that step.

Checks, first failing wins. Every event: body not a JSON object
('Malformed request.'), no id ('Missing order id.'), id not a JSON integer
above 0 or not an order with an escrow ('Invalid order id.'). Then:

* PAY: sender is not the buyer ('Invalid customer account.'); already PAID
  ('Transfer already complete.'); DELIVERED or CLOSED ('Some other error...').
* PICK_UP: DELIVERED or CLOSED ('Invalid order id.'); address absent, null or
  empty ('Missing address.'); not 0x plus 40 hex digits ('Invalid address.');
  still CREATED, that is unpaid ('Transfer not complete.').
* CONFIRM: not DELIVERED ('Invalid order id.'); sender is not the buyer
  ('Invalid customer account.').

Wallets are compared lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bazaar.functions import json as J
from bazaar.functions.predicates import is_address, same_wallet
from bazaar.operators.table_ops import update_by_key
from bazaar.session import cut_lineage

PAY, PICK_UP, CONFIRM = "PAY", "PICK_UP", "CONFIRM"
KINDS = (PAY, PICK_UP, CONFIRM)
CREATED, PAID, DELIVERED, CLOSED = "CREATED", "PAID", "DELIVERED", "CLOSED"

MSG_MALFORMED = "Malformed request."
MSG_MISSING_ID = "Missing order id."
MSG_INVALID_ID = "Invalid order id."
MSG_WRONG_WALLET = "Invalid customer account."
MSG_ALREADY_PAID = "Transfer already complete."
MSG_TOO_LATE = "Some other error..."
MSG_MISSING_ADDRESS = "Missing address."
MSG_INVALID_ADDRESS = "Invalid address."
MSG_UNPAID = "Transfer not complete."

OUTCOME_COLUMNS = ["seq", "order_id", "kind", "state_before", "state_after", "error"]

# Order status that follows from an escrow state.
STATUS_OF_STATE = {CREATED: "CREATED", PAID: "CREATED", DELIVERED: "PENDING", CLOSED: "COMPLETE"}


def status_of_state(state: Column) -> Column:
    expr = F.lit(None).cast("string")
    for st, status in STATUS_OF_STATE.items():
        expr = F.when(state == st, F.lit(status)).otherwise(expr)
    return expr


def parsed_events(events: DataFrame, kinds: tuple[str, ...] = KINDS) -> DataFrame:
    """Events of the given kinds with their body fields extracted (copies kept).

    ``_wkey`` is the order id for a body naming a positive integer id, and
    ``-1 - seq`` otherwise, so every event has a key and bad ids never share
    one.
    """
    ev = events.where(F.col("kind").isin(*kinds))
    v = J.parse_body(F.col("body"))
    ev = ev.withColumn("_v", v)
    idv = J.field(F.col("_v"), "id")
    addr = J.field(F.col("_v"), "address")
    addr_text = J.as_string(addr)
    parsed = ev.select(
        "seq",
        "ts",
        "kind",
        "sender",
        J.is_object(F.col("_v")).alias("_obj"),
        idv.isNotNull().alias("_has_id"),
        F.when(J.is_positive_integer(idv), J.as_long(idv)).alias("_id"),
        (addr.isNull() | (F.schema_of_variant(addr) == "VOID") | (F.coalesce(addr_text, F.lit("")) == "")).alias(
            "_addr_missing"
        ),
        is_address(addr_text).alias("_addr_ok"),
        addr_text.alias("address"),
    )
    return parsed.withColumn("_wkey", F.coalesce(F.col("_id"), F.lit(-1) - F.col("seq")))


def parse_events(events: DataFrame, kinds: tuple[str, ...] = KINDS) -> DataFrame:
    """Events once per seq, of the given kinds, with their body fields extracted."""
    return parsed_events(events.dropDuplicates(["seq"]), kinds)


def _state_at(seq: Column, start: Column, p: Column, u: Column, c: Column) -> Column:
    return (
        F.when(c.isNotNull() & (seq > c), F.lit(CLOSED))
        .when(u.isNotNull() & (seq > u), F.lit(DELIVERED))
        .when(p.isNotNull() & (seq > p), F.lit(PAID))
        .otherwise(start)
    )


def _next_state(kind: Column) -> Column:
    return F.when(kind == PAY, F.lit(PAID)).when(kind == PICK_UP, F.lit(DELIVERED)).when(kind == CONFIRM, F.lit(CLOSED))


HOT_ORDER_EVENTS = 200_000  # events of one order above which it takes the aggregate path
HOT_SAMPLE_FRACTION = 0.01  # share of raw events sampled to find hot orders


def _flags():
    kind = F.col("kind")
    pay_ok = (kind == PAY) & same_wallet(F.col("sender"), F.col("buyer"))
    pick_ok = (kind == PICK_UP) & ~F.col("_addr_missing") & F.col("_addr_ok")
    confirm_ok = (kind == CONFIRM) & same_wallet(F.col("sender"), F.col("buyer"))
    return pay_ok, pick_ok, confirm_ok


def _step_columns(start, p_min, u_min, c_min):
    """The accepted payment, pickup and confirmation seq, -1 for steps taken before the log."""
    minus_one = F.lit(-1).cast("bigint")
    p = F.when(start == CREATED, p_min).otherwise(minus_one)
    u = F.when(start.isin(DELIVERED, CLOSED), minus_one).otherwise(u_min)
    c = F.when(start == CLOSED, minus_one).otherwise(c_min)
    return p, u, c


def _outcomes(steps: DataFrame) -> DataFrame:
    """Outcome rows from events carrying ``_p``, ``_u`` and ``_c``."""
    kind, seq, start = F.col("kind"), F.col("seq"), F.col("_start")
    pay_ok, pick_ok, confirm_ok = _flags()
    before = _state_at(seq, start, F.col("_p"), F.col("_u"), F.col("_c"))
    error = (
        F.when(
            kind == PAY,
            F.when(~pay_ok, F.lit(MSG_WRONG_WALLET))
            .when(before == PAID, F.lit(MSG_ALREADY_PAID))
            .when(before.isin(DELIVERED, CLOSED), F.lit(MSG_TOO_LATE)),
        )
        .when(
            kind == PICK_UP,
            F.when(before.isin(DELIVERED, CLOSED), F.lit(MSG_INVALID_ID))
            .when(F.col("_addr_missing"), F.lit(MSG_MISSING_ADDRESS))
            .when(~F.col("_addr_ok"), F.lit(MSG_INVALID_ADDRESS))
            .when(before == CREATED, F.lit(MSG_UNPAID)),
        )
        .when(
            kind == CONFIRM,
            F.when(before != DELIVERED, F.lit(MSG_INVALID_ID)).when(~confirm_ok, F.lit(MSG_WRONG_WALLET)),
        )
    )
    base = F.col("_base_error")
    return steps.select(
        "seq",
        "order_id",
        "kind",
        F.when(base.isNull(), before).alias("state_before"),
        F.when(base.isNull(), F.when(error.isNull(), _next_state(kind)).otherwise(before)).alias("state_after"),
        F.coalesce(base, error).alias("error"),
        "ts",
        "address",
    )


def _with_states(ev: DataFrame, states: DataFrame) -> DataFrame:
    base_error = (
        F.when(~F.col("_obj"), F.lit(MSG_MALFORMED))
        .when(~F.col("_has_id"), F.lit(MSG_MISSING_ID))
        .when(F.col("_id").isNull() | F.col("_start").isNull(), F.lit(MSG_INVALID_ID))
    )
    return (
        ev.join(states, "_wkey", "left")
        .withColumn("_base_error", base_error)
        .withColumn("order_id", F.when(F.col("_base_error").isNull(), F.col("_id")))
    )


def _window_path(ev: DataFrame, states: DataFrame) -> DataFrame:
    """Three conditional minimums over a window per order; one shuffle of the events."""
    known = _with_states(ev, states)
    seq, start = F.col("seq"), F.col("_start")
    pay_ok, pick_ok, confirm_ok = _flags()
    # Events without a usable id each get a window partition of their own,
    # so a flood of malformed bodies never piles into one partition.
    w = Window.partitionBy("_wkey")
    p, _, _ = _step_columns(start, F.min(F.when(pay_ok, seq)).over(w), None, None)
    steps = known.withColumn("_p", p)
    _, u, _ = _step_columns(start, None, F.min(F.when(pick_ok & (seq > F.col("_p")), seq)).over(w), None)
    steps = steps.withColumn("_u", u)
    _, _, c = _step_columns(start, None, None, F.min(F.when(confirm_ok & (seq > F.col("_u")), seq)).over(w))
    return _outcomes(steps.withColumn("_c", c))


def _aggregate_path(ev: DataFrame, states: DataFrame) -> DataFrame:
    """The same minimums as grouped aggregates, for orders with very many events.

    Each minimum is a partial (map-side) aggregate, so an order holding a
    large share of the log is folded by every task that reads it instead of
    landing in one window partition. The per-order tables have one row per
    hot order; their measured size decides how they are joined back.
    """
    known = _with_states(ev, states)
    seq, start = F.col("seq"), F.col("_start")
    pay_ok, pick_ok, confirm_ok = _flags()
    valid = known.where(F.col("_base_error").isNull())
    p_tab = valid.groupBy("_wkey", "_start").agg(F.min(F.when(pay_ok, seq)).alias("_pm"))
    p_tab = p_tab.select("_wkey", _step_columns(start, F.col("_pm"), None, None)[0].alias("_p"))
    with_p = valid.join(p_tab, "_wkey")
    u_tab = with_p.groupBy("_wkey", "_start").agg(F.min(F.when(pick_ok & (seq > F.col("_p")), seq)).alias("_um"))
    u_tab = u_tab.select("_wkey", _step_columns(start, None, F.col("_um"), None)[1].alias("_u"))
    with_u = valid.join(u_tab, "_wkey")
    c_tab = with_u.groupBy("_wkey", "_start").agg(F.min(F.when(confirm_ok & (seq > F.col("_u")), seq)).alias("_cm"))
    c_tab = c_tab.select("_wkey", _step_columns(start, None, None, F.col("_cm"))[2].alias("_c"))
    steps_tab = p_tab.join(u_tab, "_wkey").join(c_tab, "_wkey")
    return _outcomes(known.join(steps_tab, "_wkey", "left"))


def hot_orders(events: DataFrame, kinds: tuple[str, ...] = KINDS, threshold: int = HOT_ORDER_EVENTS,
               fraction: float = HOT_SAMPLE_FRACTION) -> DataFrame:
    """Order keys estimated, from a sample of the raw log, to hold more than ``threshold`` events.

    Only the sampled rows are parsed. Which path an order takes never changes
    its outcomes, only how they are computed.
    """
    sample = events.sample(fraction=fraction, seed=17) if fraction < 1.0 else events
    counts = parsed_events(sample, kinds).groupBy("_wkey").agg(F.count(F.lit(1)).alias("_n"))
    return cut_lineage(counts.where(F.col("_n") * (1.0 / fraction) > threshold).select("_wkey"))


def replay(
    events: DataFrame,
    escrows: DataFrame,
    kinds: tuple[str, ...] = KINDS,
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """One outcome row per distinct event ``seq`` of the given kinds.

    Columns: seq, order_id, kind, state_before, state_after, error, plus ts
    and address for callers that build on accepted events. Orders listed in
    ``hot_keys`` (see ``hot_orders``) take the aggregate path; all others
    the window path.
    """
    # Copies are dropped first, with a map-side partial aggregate, so even a
    # heavily repeated event is collapsed before any shuffle. One further
    # shuffle of the events, on ``_wkey``, then serves both the join with the
    # escrows and the per-order windows.
    ev = parsed_events(events, kinds).dropDuplicates(["_wkey", "seq"])
    states = escrows.select(F.col("order_id").alias("_wkey"), F.col("buyer"), F.col("state").alias("_start"))
    if hot_keys is None or hot_keys.isEmpty():
        return _window_path(ev, states)
    normal = _window_path(ev.join(hot_keys, "_wkey", "left_anti"), states)
    heavy = _aggregate_path(ev.join(hot_keys, "_wkey", "left_semi"), states.join(hot_keys, "_wkey", "left_semi"))
    return normal.unionByName(heavy)


def outcomes_only(replayed: DataFrame) -> DataFrame:
    return replayed.select(*OUTCOME_COLUMNS)


def final_states(replayed: DataFrame) -> DataFrame:
    """Per order touched by an accepted event: final state and the courier of an accepted pickup."""
    accepted = replayed.where(F.col("error").isNull() & F.col("order_id").isNotNull())
    return accepted.groupBy("order_id").agg(
        F.max_by("state_after", "seq").alias("_final"),
        F.max(F.when(F.col("kind") == PICK_UP, F.col("address"))).alias("_courier"),
    )


def escrow_changes(finals: DataFrame) -> DataFrame:
    """Per touched order: the new escrow state, and the courier when a pickup was accepted."""
    return finals.select("order_id", F.col("_final").alias("state"), F.col("_courier").alias("courier"))


def apply_to_escrows(escrows: DataFrame, finals: DataFrame) -> DataFrame:
    """Escrows with the final states reached; an accepted pickup records its courier."""
    return update_by_key(escrows, escrow_changes(finals), "order_id")


def apply_to_orders(orders: DataFrame, finals: DataFrame) -> DataFrame:
    """Orders whose status follows the final state of every touched order; others unchanged."""
    changes = finals.select("order_id", status_of_state(F.col("_final")).alias("status"))
    return update_by_key(orders, changes, "order_id")


def event_outcome_summary(replayed: DataFrame) -> DataFrame:
    return replayed.groupBy("kind", "error").agg(F.count(F.lit(1)).cast("bigint").alias("events"))


def delivery_times(replayed: DataFrame) -> DataFrame:
    """When payment, pickup and confirmation were accepted per order, and hours from payment to pickup."""
    accepted = replayed.where(F.col("error").isNull() & F.col("order_id").isNotNull())
    per_order = accepted.groupBy("order_id").agg(
        F.max(F.when(F.col("kind") == PAY, F.col("ts"))).alias("paid_at"),
        F.max(F.when(F.col("kind") == PICK_UP, F.col("ts"))).alias("picked_up_at"),
        F.max(F.when(F.col("kind") == CONFIRM, F.col("ts"))).alias("confirmed_at"),
    )
    return per_order.withColumn(
        "hours_to_pickup",
        F.timestamp_diff("SECOND", F.col("paid_at"), F.col("picked_up_at")).cast("double") / F.lit(3600.0),
    )


def wallet_activity(events: DataFrame) -> DataFrame:
    """Per lower-cased sender wallet: events by kind and distinct orders named by valid ids."""
    ev = events.dropDuplicates(["seq"])
    idv = J.field(J.parse_body(F.col("body")), "id")
    # Ids beyond the long range still count as distinct orders, so compare them as decimals.
    order_id = F.when(J.is_positive_integer(idv), F.try_variant_get(idv, "$", "decimal(38,0)"))
    return ev.groupBy(F.lower("sender").alias("wallet")).agg(
        F.count(F.when(F.col("kind") == PAY, 1)).cast("bigint").alias("pay_events"),
        F.count(F.when(F.col("kind") == PICK_UP, 1)).cast("bigint").alias("pickup_events"),
        F.count(F.when(F.col("kind") == CONFIRM, 1)).cast("bigint").alias("confirm_events"),
        F.count_distinct(order_id).cast("bigint").alias("orders"),
    )


def buyer_wallet_mismatch(events: DataFrame, escrows: DataFrame) -> DataFrame:
    """Payments and confirmations sent from a wallet other than the order's buyer."""
    ev = parse_events(events, (PAY, CONFIRM)).where(F.col("_id").isNotNull())
    buyers = escrows.select(F.col("order_id").alias("_id"), "buyer")
    return (
        ev.join(buyers, "_id")
        .where(~same_wallet(F.col("sender"), F.col("buyer")))
        .select("seq", F.col("_id").alias("order_id"), "sender")
    )


def courier_handover_times(replayed: DataFrame) -> DataFrame:
    """Per courier wallet (lower-cased): deliveries confirmed in the log and hours from pickup to confirmation.

    Only orders whose pickup and confirmation were both accepted in the log
    count; the courier is the address of the accepted pickup.
    """
    accepted = replayed.where(F.col("error").isNull() & F.col("order_id").isNotNull())
    per_order = accepted.groupBy("order_id").agg(
        F.max(F.when(F.col("kind") == PICK_UP, F.lower("address"))).alias("courier"),
        F.max(F.when(F.col("kind") == PICK_UP, F.col("ts"))).alias("_picked"),
        F.max(F.when(F.col("kind") == CONFIRM, F.col("ts"))).alias("_confirmed"),
    ).where(F.col("_picked").isNotNull() & F.col("_confirmed").isNotNull())
    hours = F.timestamp_diff("SECOND", F.col("_picked"), F.col("_confirmed")).cast("double") / F.lit(3600.0)
    return per_order.groupBy("courier").agg(
        F.count(F.lit(1)).cast("bigint").alias("deliveries"),
        F.avg(hours).alias("avg_hours"),
        F.max(hours).alias("max_hours"),
    )
