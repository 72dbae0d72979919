"""Column predicates shared by the validators.

All of them are plain Spark expressions, so Catalyst can push them down and
keep them inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An email: local part of [a-zA-Z0-9._%+-], an at sign, a domain of
# [a-zA-Z0-9.-], a dot and two or more ASCII letters. \z anchors at the very
# end, so a trailing newline does not slip through as it would with $.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\z"

# A wallet address: 0x and exactly 40 hex digits, in any case.
ADDRESS_PATTERN = r"^0x[0-9a-fA-F]{40}\z"


def is_missing(c: Column) -> Column:
    """NULL or empty. A single space counts as present: nothing is trimmed."""
    return c.isNull() | (F.length(c) == 0)


def is_email(c: Column) -> Column:
    return F.coalesce(c.rlike(EMAIL_PATTERN), F.lit(False))


def is_address(c: Column) -> Column:
    return F.coalesce(c.rlike(ADDRESS_PATTERN), F.lit(False))


def wallet_key(c: Column) -> Column:
    """One spelling per wallet: addresses are compared lower-cased."""
    return F.lower(c)


def same_wallet(a: Column, b: Column) -> Column:
    return F.coalesce(wallet_key(a) == wallet_key(b), F.lit(False))
