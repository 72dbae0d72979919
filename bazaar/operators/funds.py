"""The event replay with wallet balances, and each wallet's statement.

A payment moves money from the sender's wallet into the order's escrow. It is
refused with ``Insufficient funds.`` when the wallet holds less than the
escrow's amount after its earlier payments; that is checked before who pays and
whether the order is still unpaid.

Whether a payment is covered depends on which earlier ones went through. But a
wallet that holds enough for all it could ever pay in the log can't run short.
Sums tell which wallets these are, usually nearly all. Only the payments of the
others are gone through one after the other, each wallet in one pass over its
sorted events. The replay then runs as usual, with the uncovered payments as
ones that change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bazaar.functions.money import courier_share, owner_share
from bazaar.functions.predicates import same_wallet, wallet_key
from bazaar.operators import lifecycle as L
from bazaar.session import cut_lineage

MSG_INSUFFICIENT = "Insufficient funds."


def _totals(balances: DataFrame) -> DataFrame:
    return balances.groupBy(wallet_key(F.col("wallet")).alias("wallet")).agg(F.sum("balance").alias("balance"))


def _payments(events: DataFrame, escrows: DataFrame) -> DataFrame:
    """Payments that name an order: wallet, seq, order_id, amount, and whether it is the buyer's for an order still unpaid."""
    stored = escrows.select(F.col("order_id").alias("_id"), "buyer", "state", "amount")
    unpaid = same_wallet(F.col("sender"), F.col("buyer")) & (F.col("state") == L.CREATED)
    named = L.parse_events(events, (L.PAY,)).join(stored, "_id")
    return named.select(wallet_key(F.col("sender")).alias("wallet"), "seq", F.col("_id").alias("order_id"), "amount", unpaid.alias("payable"))


def _may_run_short(payments: DataFrame, balances: DataFrame) -> DataFrame:
    """Wallets, with their balance, that hold less than all they could pay and the dearest other attempt."""
    by_order = payments.groupBy("wallet", "order_id", "payable", "amount").agg(F.count("*").alias("tries"))
    owed, other = F.when(F.col("payable"), F.col("amount")), F.when(~F.col("payable") | (F.col("tries") > 1), F.col("amount"))
    needs = by_order.groupBy("wallet").agg((F.coalesce(F.sum(owed), F.lit(0)) + F.coalesce(F.max(other), F.lit(0))).alias("needs"))
    held = needs.join(_totals(balances), "wallet", "left").withColumn("balance", F.coalesce("balance", F.lit(0)))
    return held.where("balance < needs").select("wallet", "balance")


def uncovered_payments(events: DataFrame, escrows: DataFrame, balances: DataFrame) -> DataFrame:
    """seq of every payment that its wallet can't cover at that moment. ``balances`` has wallet and balance; others hold 0."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wallet, balance, paid = None, 0, set()
        for batch in batches:
            short = []
            for row in batch.to_pylist():
                if row["wallet"] != wallet:
                    wallet, balance, paid = row["wallet"], row["balance"], set()
                if balance < row["amount"]:
                    short.append(row["seq"])
                elif row["payable"] and row["order_id"] not in paid:
                    balance -= row["amount"]
                    paid.add(row["order_id"])
                if row["last_try"]:
                    paid.discard(row["order_id"])
            yield pa.record_batch([pa.array(short, pa.int64())], ["seq"])

    payments = _payments(events, escrows)
    tries = Window.partitionBy("wallet", "order_id").orderBy("seq")
    checked = payments.join(_may_run_short(payments, balances), "wallet").withColumn("last_try", F.lead("seq").over(tries).isNull())
    return cut_lineage(checked.repartition("wallet").sortWithinPartitions("wallet", "seq").mapInArrow(fold, "seq long"))


def replay_with_funds(
    events: DataFrame, escrows: DataFrame, balances: DataFrame, kinds: tuple[str, ...] = L.KINDS, hot_keys: DataFrame | None = None
) -> DataFrame:
    """As :func:`bazaar.operators.lifecycle.replay`, but payments also need the money."""
    uncovered = uncovered_payments(events, escrows, balances).withColumn("_short", F.lit(True))
    # A payment without a sender is refused and changes nothing.
    marked = events.join(uncovered, "seq", "left").withColumn("sender", F.when(F.col("_short"), None).otherwise(F.col("sender"))).drop("_short")
    replayed = L.replay(marked, escrows, kinds, hot_keys).join(uncovered, "seq", "left")
    return replayed.withColumn("error", F.when(F.col("_short"), MSG_INSUFFICIENT).otherwise(F.col("error"))).drop("_short")


def wallet_statement(replayed: DataFrame, escrows: DataFrame, balances: DataFrame) -> DataFrame:
    """Per wallet (lower-cased): opening balance, money paid into escrows, payouts earned, and the closing balance.

    ``replayed`` comes from :func:`replay_with_funds` on the same tables. An
    escrow closed in the log pays its owner and its courier; the share of a
    missing courier goes nowhere.
    """
    accepted = replayed.where(F.col("error").isNull() & F.col("order_id").isNotNull())
    steps = accepted.groupBy("order_id").agg(
        F.max(F.col("kind") == L.PAY).alias("is_paid"),
        F.max(F.col("kind") == L.CONFIRM).alias("is_closed"),
        F.max(F.when(F.col("kind") == L.PICK_UP, F.col("address"))).alias("picked_up_by"),
    )
    moved = escrows.join(steps, "order_id")
    move = lambda when, wallet, paid, earned: F.when(F.col(when), F.struct(wallet_key(wallet).alias("wallet"), paid.cast("long").alias("paid"), earned.cast("long").alias("earned")))
    amount, nothing = F.col("amount"), F.lit(0)
    moves = moved.select(
        F.explode(
            F.array(
                move("is_paid", F.col("buyer"), amount, nothing),
                move("is_closed", F.col("owner"), nothing, owner_share(amount)),
                move("is_closed", F.coalesce("picked_up_by", "courier"), nothing, courier_share(amount)),
            )
        ).alias("move")
    ).select("move.*")
    moves = moves.where("wallet IS NOT NULL").withColumn("opening", F.lit(0).cast("long"))
    opening = balances.select(wallet_key(F.col("wallet")).alias("wallet"), F.col("balance").alias("opening"), *[F.lit(0).cast("long").alias(c) for c in ("paid", "earned")])
    sums = opening.unionByName(moves).groupBy("wallet").agg(*[F.sum(c).alias(c) for c in ("opening", "paid", "earned")])
    return sums.withColumn("closing", F.expr("opening - paid + earned"))


def escrow_balance_by_day(replayed: DataFrame, escrows: DataFrame) -> DataFrame:
    """Money that came into escrow and left it on each day, and what lay there at the day's end.

    Takes the replayed events and the escrows as stored before them. Money
    moves on the day of the event. Days without a move lie between as well.
    """
    moves = replayed.where(F.col("error").isNull() & F.col("order_id").isNotNull() & F.col("kind").isin(L.PAY, L.CONFIRM))
    moves = moves.join(escrows.select("order_id", "amount"), "order_id")
    sums = moves.groupBy(F.to_date("ts").alias("day")).agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("amount"))), F.lit(0)).alias(name) for kind, name in ((L.PAY, "paid_in"), (L.CONFIRM, "paid_out"))]
    )
    span = sums.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day")).join(sums, "day", "left").fillna(0)
    before = escrows.agg(F.coalesce(F.sum(F.when(F.col("state").isin(L.PAID, L.DELIVERED), F.col("amount"))), F.lit(0)).alias("stored"))
    # One row for each calendar day, so a single task can add them up.
    so_far = F.sum(F.col("paid_in") - F.col("paid_out")).over(Window.orderBy("day"))
    return days.withColumn("so_far", so_far).join(F.broadcast(before)).select("day", "paid_in", "paid_out", (F.col("stored") + F.col("so_far")).alias("held"))
