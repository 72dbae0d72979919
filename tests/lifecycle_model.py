"""An event-at-a-time model of the escrow state machine, used to check the replay."""

from __future__ import annotations

import json
import re

ADDRESS = re.compile(r"^0x[0-9a-fA-F]{40}\Z")
NEXT = {"PAY": "PAID", "PICK_UP": "DELIVERED", "CONFIRM": "CLOSED"}


class _Dup(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(pairs)


def run(events, escrows, kinds=("PAY", "PICK_UP", "CONFIRM"), balances=None, amounts=None):
    """events: dict rows; escrows: {order_id: (buyer, state)}. Returns ({seq: outcome}, final states).

    With ``balances`` (by lower-case wallet; changed by payments) and ``amounts`` (by order), payments need the money.
    """
    state = {k: s for k, (_, s) in escrows.items()}
    seen, out = set(), {}
    for e in sorted(events, key=lambda r: r["seq"]):
        if e["seq"] in seen or e["kind"] not in kinds:
            continue
        seen.add(e["seq"])
        try:
            body = json.loads(e["body"], object_pairs_hook=_pairs)
        except (ValueError, _Dup):
            body = None
        if not isinstance(body, dict):
            out[e["seq"]] = (None, e["kind"], None, None, "Malformed request.")
            continue
        if "id" not in body:
            out[e["seq"]] = (None, e["kind"], None, None, "Missing order id.")
            continue
        oid = body["id"]
        if not (isinstance(oid, int) and not isinstance(oid, bool) and oid > 0) or oid not in state:
            out[e["seq"]] = (None, e["kind"], None, None, "Invalid order id.")
            continue
        before = state[oid]
        buyer_ok = e["sender"] is not None and e["sender"].lower() == escrows[oid][0].lower()
        err = None
        if e["kind"] == "PAY":
            if balances is not None and balances.get(e["sender"].lower(), 0) < amounts[oid]:
                err = "Insufficient funds."
            elif not buyer_ok:
                err = "Invalid customer account."
            elif before == "PAID":
                err = "Transfer already complete."
            elif before in ("DELIVERED", "CLOSED"):
                err = "Some other error..."
        elif e["kind"] == "PICK_UP":
            addr = body.get("address")
            if before in ("DELIVERED", "CLOSED"):
                err = "Invalid order id."
            elif addr is None or addr == "":
                err = "Missing address."
            elif not isinstance(addr, str) or not ADDRESS.match(addr):
                err = "Invalid address."
            elif before == "CREATED":
                err = "Transfer not complete."
        else:
            if before != "DELIVERED":
                err = "Invalid order id."
            elif not buyer_ok:
                err = "Invalid customer account."
        if balances is not None and e["kind"] == "PAY" and not err:
            balances[e["sender"].lower()] -= amounts[oid]
        after = before if err else NEXT[e["kind"]]
        state[oid] = after
        out[e["seq"]] = (oid, e["kind"], before, after, err)
    return out, state
