"""Payments that need money, against a model that takes one event after the other."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from bazaar.operators import funds
from bazaar.plans import lifecycle
from bazaar.sources.tables import read_table
from tests import lifecycle_model

ESCROWS = "order_id bigint, buyer string, courier string, owner string, amount bigint, state string"


def _model(spark, root):
    """Outcomes of all events, the escrows, the opening balances and what is left after the payments."""
    rows = lambda name: [r.asDict() for r in read_table(spark, root, name).collect()]
    escrows, opening = {r["order_id"]: r for r in rows("escrows")}, Counter()
    for r in rows("balances"):
        opening[r["wallet"].lower()] += r["balance"]
    left = Counter(opening)
    amounts = {k: r["amount"] for k, r in escrows.items()}
    events = rows("lifecycle_events")
    outcomes, _ = lifecycle_model.run(events, {k: (r["buyer"], r["state"]) for k, r in escrows.items()}, balances=left, amounts=amounts)
    return {e["seq"]: e for e in events}, outcomes, escrows, opening, left


@pytest.mark.parametrize("scale", ["small_root", "odd_root"])
def test_statement_and_payments_equal_the_model(spark, request, scale):
    root = request.getfixturevalue(scale)
    events, outcomes, escrows, opening, left = _model(spark, root)
    refused = {seq for seq, out in outcomes.items() if out[4] == funds.MSG_INSUFFICIENT}
    assert refused and any(out[1] == "PAY" and not out[4] for out in outcomes.values())
    got = {r["seq"]: r["error"] for r in lifecycle.apply_payments_with_funds(spark, root).collect()}
    assert {seq for seq, error in got.items() if error == funds.MSG_INSUFFICIENT} == refused
    assert {seq for seq, error in got.items() if not error} == {seq for seq, out in outcomes.items() if out[1] == "PAY" and not out[4]}

    earned, couriers, wallets = Counter(), {}, set(opening)
    for seq in sorted(outcomes):
        order, kind, _, _, error = outcomes[seq]
        if error:
            continue
        escrow = escrows[order]
        if kind == "PAY":
            wallets.add(escrow["buyer"].lower())
        elif kind == "PICK_UP":
            couriers[order] = lifecycle_model.json.loads(events[seq]["body"])["address"]
        else:
            owner = escrow["amount"] * 80 // 100
            courier = couriers.get(order, escrow["courier"])
            for wallet, share in ((escrow["owner"], owner), (courier, escrow["amount"] - owner)):
                if wallet:
                    earned[wallet.lower()] += share
                    wallets.add(wallet.lower())
    want = {w: (opening[w], opening[w] - left[w], earned[w], left[w] + earned[w]) for w in wallets}
    statement = lifecycle.wallet_statement(spark, root)
    assert statement.columns == ["wallet", "opening", "paid", "earned", "closing"]
    assert {r["wallet"]: tuple(r)[1:] for r in statement.collect()} == want
    assert all(closing >= 0 for start, _, _, closing in want.values() if start >= 0)


def test_one_wallet_pays_until_it_runs_short(spark):
    # A made-up wallet with 200 in two rows pays orders of 179, 386 and 20, the last one twice, and tries one of a stranger.
    wallet = "0x" + "ab" * 20
    orders = [(1, wallet, 179), (2, wallet, 386), (3, wallet, 20), (4, "0x" + "cd" * 20, 1), (5, "0x" + "cd" * 20, 2)]
    escrows = spark.createDataFrame([(k, buyer, None, "0xo", amount, "CREATED") for k, buyer, amount in orders], ESCROWS)
    events = spark.createDataFrame(
        [(k, datetime(2025, 1, 1), "PAY", None, wallet, f'{{"id": {order}}}') for k, order in enumerate([1, 2, 3, 3, 5, 4])],
        "seq bigint, ts timestamp_ntz, kind string, email string, sender string, body string",
    )
    balances = spark.createDataFrame([(wallet.upper().replace("0X", "0x"), 150), (wallet, 50)], "wallet string, balance bigint")
    got = {r["seq"]: r["error"] for r in funds.replay_with_funds(events, escrows, balances).collect()}
    short = funds.MSG_INSUFFICIENT
    assert got == {0: None, 1: short, 2: None, 3: short, 4: short, 5: "Invalid customer account."}


def test_escrow_balance_by_day_equals_the_model(spark, odd_root):
    escrows = {r["order_id"]: r for r in read_table(spark, odd_root, "escrows").collect()}
    events = {r["seq"]: r.asDict() for r in read_table(spark, odd_root, "lifecycle_events").collect()}
    outcomes, final = lifecycle_model.run(events.values(), {k: (r["buyer"], r["state"]) for k, r in escrows.items()})
    paid_in, paid_out = Counter(), Counter()
    for seq, (order, kind, _, _, error) in outcomes.items():
        if not error and kind != "PICK_UP":
            (paid_in if kind == "PAY" else paid_out)[events[seq]["ts"].date()] += escrows[order]["amount"]
    held, want, day = sum(r["amount"] for r in escrows.values() if r["state"] in ("PAID", "DELIVERED")), {}, min([*paid_in, *paid_out])
    while day <= max([*paid_in, *paid_out]):
        held += paid_in[day] - paid_out[day]
        want[day] = (paid_in[day], paid_out[day], held)
        day += timedelta(days=1)
    assert held == sum(escrows[k]["amount"] for k, state in final.items() if state in ("PAID", "DELIVERED"))
    got = lifecycle.escrow_balance_by_day(spark, odd_root)
    assert {r["day"]: tuple(r)[1:] for r in got.collect()} == want
    assert isinstance(day, date)
    nothing = funds.escrow_balance_by_day(lifecycle.replayed(spark, odd_root).where(F.lit(False)), read_table(spark, odd_root, "escrows"))
    assert nothing.count() == 0
