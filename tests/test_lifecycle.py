import pytest

from bazaar.operators import lifecycle as L
from bazaar.plans import lifecycle as jobs
from bazaar.sources.tables import read_table
from tests import lifecycle_model
from tests.oracle import assert_same


def _model(spark, root, kinds=L.KINDS):
    events = [r.asDict() for r in read_table(spark, root, "lifecycle_events").collect()]
    escrows = {r["order_id"]: (r["buyer"], r["state"]) for r in read_table(spark, root, "escrows").collect()}
    return lifecycle_model.run(events, escrows, kinds)


def _rows(df):
    return {r["seq"]: (r["order_id"], r["kind"], r["state_before"], r["state_after"], r["error"]) for r in df.collect()}


@pytest.mark.parametrize("scale", ["small_root", "mid_root", "odd_root"])
def test_replay_matches_sequential_model(spark, request, scale):
    root = request.getfixturevalue(scale)
    want, final = _model(spark, root)
    assert _rows(jobs.lifecycle_replay(spark, root)) == want
    statuses = {r["order_id"]: r["status"] for r in jobs.update_order_status(spark, root).collect()}
    stored = {r["order_id"]: r["status"] for r in read_table(spark, root, "shop_orders").collect()}
    touched = {o for o, _, _, _, err in want.values() if o is not None and err is None}
    for oid, status in statuses.items():
        expect = L.STATUS_OF_STATE[final[oid]] if oid in touched else stored[oid]
        assert status == expect


@pytest.mark.parametrize("kind,job", [("PAY", "pay_orders"), ("PICK_UP", "pick_up_orders"), ("CONFIRM", "confirm_deliveries")])
def test_single_kind_replays(spark, odd_root, kind, job):
    want, _ = _model(spark, odd_root, (kind,))
    assert _rows(getattr(jobs, job)(spark, odd_root)) == want


@pytest.mark.parametrize("name", ["late_lifecycle_events", "wallet_activity"])
@pytest.mark.parametrize("scale", ["small_root", "odd_root"])
def test_matches_reference_sql(spark, request, scale, name):
    root = request.getfixturevalue(scale)
    assert_same(getattr(jobs, name)(spark, root), root, getattr(jobs, name.upper() + "_SQL"))


def test_derived_reports(spark, odd_root):
    want, _ = _model(spark, odd_root)
    summary = {(r["kind"], r["error"]): r["events"] for r in jobs.event_outcome_summary(spark, odd_root).collect()}
    counts = {}
    for _, k, _, _, err in want.values():
        counts[(k, err)] = counts.get((k, err), 0) + 1
    assert summary == counts
    events = {r["seq"]: r for r in read_table(spark, odd_root, "lifecycle_events").collect()}
    times = {r["order_id"]: r for r in jobs.delivery_times(spark, odd_root).collect()}
    for seq, (oid, kind, _, _, err) in want.items():
        if err is None and oid is not None:
            col = {"PAY": "paid_at", "PICK_UP": "picked_up_at", "CONFIRM": "confirmed_at"}[kind]
            assert times[oid][col] == events[seq]["ts"]
    mismatch = {r["seq"] for r in jobs.buyer_wallet_mismatch(spark, odd_root).collect()}
    buyers = {r["order_id"]: r["buyer"].lower() for r in read_table(spark, odd_root, "escrows").collect()}
    assert mismatch == {s for s, (oid, kind, *_) in want.items() if oid and kind != "PICK_UP" and events[s]["sender"].lower() != buyers[oid]}
    assert mismatch


def test_made_up_story(spark):
    # Made-up wallets and events walking one order through every rule.
    buyer, other = "0x" + "ab" * 20, "0x" + "cd" * 20
    courier = "0x" + "EF" * 20
    escrows = spark.createDataFrame(
        [(1, buyer, None, "0xowner", 386, "CREATED"), (2, buyer, None, "0xowner", 10, "CLOSED")],
        "order_id bigint, buyer string, courier string, owner string, amount bigint, state string",
    )
    rows = [
        (1, "PICK_UP", courier, '{"id": 1, "address": "%s"}' % courier),
        (2, "PAY", other, '{"id": 1}'),
        (3, "PAY", buyer.upper().replace("0X", "0x"), '{"id": 1}'),
        (4, "PAY", buyer, '{"id": 1}'),
        (5, "CONFIRM", buyer, '{"id": 1}'),
        (6, "PICK_UP", courier, '{"id": 1, "address": ""}'),
        (7, "PICK_UP", courier, '{"id": 1, "address": "aaaa"}'),
        (8, "PICK_UP", courier, '{"id": 1, "address": "%s"}' % courier),
        (9, "PAY", buyer, '{"id": 1}'),
        (10, "CONFIRM", other, '{"id": 1}'),
        (11, "CONFIRM", buyer, '{"id": 1}'),
        (12, "PICK_UP", courier, '{"id": 2, "address": "%s"}' % courier),
        (13, "PAY", buyer, '{"id": "1"}'),
        (14, "PAY", buyer, '{"x": 1}'),
        (15, "PAY", buyer, '{"id": 1'),
        (15, "PAY", buyer, '{"id": 1'),
    ]
    events = spark.createDataFrame(
        [(s, "2025-01-01 00:00:00", k, None, w, b) for s, k, w, b in rows],
        "seq bigint, ts string, kind string, email string, sender string, body string",
    ).selectExpr("seq", "cast(ts as timestamp_ntz) ts", "kind", "email", "sender", "body")
    got = {r["seq"]: (r["state_before"], r["error"]) for r in L.outcomes_only(L.replay(events, escrows)).collect()}
    assert got == {
        1: ("CREATED", "Transfer not complete."),
        2: ("CREATED", "Invalid customer account."),
        3: ("CREATED", None),
        4: ("PAID", "Transfer already complete."),
        5: ("PAID", "Invalid order id."),
        6: ("PAID", "Missing address."),
        7: ("PAID", "Invalid address."),
        8: ("PAID", None),
        9: ("DELIVERED", "Some other error..."),
        10: ("DELIVERED", "Invalid customer account."),
        11: ("DELIVERED", None),
        12: ("CLOSED", "Invalid order id."),
        13: (None, "Invalid order id."),
        14: (None, "Missing order id."),
        15: (None, "Malformed request."),
    }
    finals = {r["order_id"]: (r["state"], r["courier"]) for r in L.apply_to_escrows(escrows, L.final_states(L.replay(events, escrows))).collect()}
    assert finals[1] == ("CLOSED", courier)


def test_courier_handover_times_match_model(spark, odd_root):
    want, _ = _model(spark, odd_root)
    events = {r["seq"]: r for r in read_table(spark, odd_root, "lifecycle_events").collect()}
    import json

    picked, confirmed = {}, {}
    for seq, (oid, kind, _, _, err) in want.items():
        if err is None and oid is not None:
            if kind == "PICK_UP":
                picked[oid] = (json.loads(events[seq]["body"])["address"].lower(), events[seq]["ts"])
            elif kind == "CONFIRM":
                confirmed[oid] = events[seq]["ts"]
    per = {}
    for oid, (courier, t0) in picked.items():
        if oid in confirmed:
            per.setdefault(courier, []).append((confirmed[oid] - t0).total_seconds() / 3600)
    got = {r["courier"]: r for r in jobs.courier_handover_times(spark, odd_root).collect()}
    assert set(got) == set(per) and per
    for c, hs in per.items():
        assert got[c]["deliveries"] == len(hs)
        assert abs(got[c]["avg_hours"] - sum(hs) / len(hs)) < 1e-9
        assert abs(got[c]["max_hours"] - max(hs)) < 1e-9


def test_hot_orders_take_the_aggregate_path_with_equal_outcomes(spark, odd_root):
    events = read_table(spark, odd_root, "lifecycle_events")
    escrows = read_table(spark, odd_root, "escrows")
    hot = L.hot_orders(events, threshold=2, fraction=1.0)
    assert hot.count() > 10
    want, _ = _model(spark, odd_root)
    assert _rows(L.outcomes_only(L.replay(events, escrows, hot_keys=hot))) == want
