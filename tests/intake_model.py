"""A request-at-a-time model of order placement, used to check the Spark job."""

from __future__ import annotations

import decimal
import json
import re

ADDRESS = re.compile(r"^0x[0-9a-fA-F]{40}\Z")


class _Dup(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(pairs)


def _positive_int(v):
    return isinstance(v, int) and not isinstance(v, bool) and v > 0


def check(body: str, prices: dict[int, decimal.Decimal]):
    """(error or None, merged lines {product: quantity}, total)."""
    try:
        v = json.loads(body, object_pairs_hook=_pairs, parse_float=decimal.Decimal)
    except (ValueError, _Dup):
        return "Malformed request.", None, None
    if not isinstance(v, dict):
        return "Malformed request.", None, None
    if "requests" not in v:
        return "Field requests is missing.", None, None
    items = v["requests"]
    if not isinstance(items, list) or not all(isinstance(i, dict) for i in items):
        return "Malformed request.", None, None
    total, merged = decimal.Decimal("0"), {}
    for i, it in enumerate(items):
        if "id" not in it:
            return f"Product id is missing for request number {i}.", None, None
        if "quantity" not in it:
            return f"Product quantity is missing for request number {i}.", None, None
        if not _positive_int(it["id"]):
            return f"Invalid product id for request number {i}.", None, None
        if not _positive_int(it["quantity"]):
            return f"Invalid product quantity for request number {i}.", None, None
        if it["id"] not in prices:
            return f"Invalid product for request number {i}.", None, None
        total += it["quantity"] * prices[it["id"]]
        merged[it["id"]] = merged.get(it["id"], 0) + it["quantity"]
    addr = v.get("address")
    if addr is None or addr == "":
        return "Field address is missing.", None, None
    if not isinstance(addr, str) or not ADDRESS.match(addr):
        return "Invalid address.", None, None
    if total > decimal.Decimal("99999999.99"):
        return "Order total out of range.", None, None
    return None, merged, total
