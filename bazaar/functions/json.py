"""Helpers over loosely typed JSON request bodies, using the VARIANT type.

``try_parse_json`` returns NULL for unparseable, truncated or duplicate-key
bodies, and a variant otherwise. Inside a parsed body an absent key reads as
SQL NULL while a JSON ``null`` reads as a VOID variant, which is how a
missing field is told apart from an invalid one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse_body(c: Column) -> Column:
    """The body's single JSON value, NULL if it is none.

    Spark's parser stops after the first value. Put in an array and in an
    object, a text with more after it fails in at least one of them, or makes a
    second element.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), c, F.lit("]")))
    whole = F.try_parse_json(F.concat(F.lit('{"body":'), c, F.lit("}"))).isNotNull() & F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    return F.when(whole, F.try_variant_get(wrapped, "$[0]", "variant"))


def is_object(v: Column) -> Column:
    """The parsed body is a JSON object (``{}`` included)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("ARRAY"), F.lit(False))


def field(v: Column, name: str) -> Column:
    """The variant under ``name``; SQL NULL when the key is absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def has_field(v: Column, name: str) -> Column:
    return field(v, name).isNotNull()


def is_positive_integer(v: Column) -> Column:
    """A JSON integer above zero.

    ``null``, ``true``, ``"1"``, ``1.0`` and ``1e2`` are not integers. Literals
    that fit a long parse as an integer type; a fraction parses as a small
    DECIMAL(p,0) or a DOUBLE. An integer literal too long for a long parses as
    DECIMAL(p,0) with p of 19 or more and still counts.
    """
    t = F.schema_of_variant(v)
    as_long = F.try_variant_get(v, "$", "bigint")
    as_big = F.try_variant_get(v, "$", "decimal(38,0)")
    small = t.isin(*_INTEGER_TYPES) & (as_long > 0)
    big = (
        t.startswith("DECIMAL(")
        & t.endswith(",0)")
        & (F.try_to_number(F.regexp_extract(t, r"DECIMAL\((\d+),0\)", 1), F.lit("99")) >= 19)
        & (as_big > 0)
    )
    return F.coalesce(small | big, F.lit(False))


def as_long(v: Column) -> Column:
    """The integer value, or NULL when it does not fit a long."""
    return F.try_variant_get(v, "$", "bigint")


def as_string(v: Column) -> Column:
    """A JSON string's text; other scalars as their text; NULL for JSON null."""
    return F.try_variant_get(v, "$", "string")
