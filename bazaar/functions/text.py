"""Text matching as the catalog search does it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_term(c: Column, term: str | None) -> Column:
    """Case-insensitive substring match of ``term`` in ``c``.

    ``%`` and ``_`` in the term stay wildcards, as in a SQL LIKE; a backslash
    is doubled so that it matches itself instead of escaping. ``None`` matches
    everything.
    """
    if term is None:
        return F.lit(True)
    escaped = term.lower().replace("\\", "\\\\")
    return F.lower(c).like(f"%{escaped}%")
