"""Money rules of the escrow contract and of order pricing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OWNER_PERCENT = 80  # the owner's share of a payout, in percent; the courier takes the rest
MAX_MONEY = "99999999.99"  # the largest value a DECIMAL(10,2) column holds


def to_amount(total: Column) -> Column:
    """Escrow amount: the order total with the cents dropped (floor, not round)."""
    return F.floor(total).cast("bigint")


def owner_share(amount: Column) -> Column:
    """The owner's 80%, rounded down, computed exactly in decimal arithmetic."""
    exact = amount.cast("decimal(20,0)") * F.lit(OWNER_PERCENT) / F.lit(100)
    return F.floor(exact).cast("bigint")


def courier_share(amount: Column) -> Column:
    return (amount - owner_share(amount)).cast("bigint")


def exact_money(c: Column) -> Column:
    """A decimal sum widened to DECIMAL(38,2), the type of every money total."""
    return c.cast("decimal(38,2)")


def fits_money(c: Column) -> Column:
    """Whether a decimal value fits a DECIMAL(10,2) column."""
    return F.coalesce(c <= F.lit(MAX_MONEY).cast("decimal(38,2)"), F.lit(False))
