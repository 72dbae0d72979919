"""A sequential, file-by-file model of the catalog upload, used to check the Spark jobs.

It follows the upload rules one line at a time with Python's csv module,
the way a single upload is checked_lines, and carries the names accepted so far
from file to file.
"""

from __future__ import annotations

import csv
import decimal
import re

PRICE = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def fields(value: str) -> list[str]:
    if value.endswith("\r"):
        value = value[:-1]
    if value == "":
        return []
    return next(csv.reader([value]))


def price_ok(text: str) -> bool:
    t = text.strip()
    if not PRICE.match(t):
        return False
    v = float(t)
    return 0 < v <= 99999999.99


def run(lines, products, categories):
    """lines: (file, line_no, value); products: names; categories: (id, name)."""
    by_file: dict[str, dict[int, str]] = {}
    for f, n, v in lines:
        by_file.setdefault(f, {})[n] = v
    taken = {p.lower() for p in products}
    cat_names = {}
    for cid, name in sorted(categories):
        cat_names.setdefault(name.lower(), name)
    next_cat = max([c for c, _ in categories], default=0)
    rejects, imported, created = {}, [], []
    for f in sorted(by_file):
        seen, error, rows = set(), None, []
        for n in sorted(by_file[f]):
            fs = fields(by_file[f][n])
            if len(fs) != 3:
                error = (n, f"Incorrect number of values on line {n}.")
                break
            cats, name, price = fs
            if not price_ok(price):
                error = (n, f"Incorrect price on line {n}.")
                break
            if name.lower() in seen or name.lower() in taken:
                error = (n, f"Product {name} already exists.")
                break
            seen.add(name.lower())
            rows.append((n, cats.split("|"), name, price))
        if error:
            rejects[f] = error
            continue
        for n, cats, name, price in rows:
            taken.add(name.lower())
            stored = set()
            for c in cats:
                if c.lower() not in cat_names:
                    next_cat += 1
                    cat_names[c.lower()] = c
                    created.append((next_cat, c, f, n))
                stored.add(cat_names[c.lower()])
            cents = decimal.Decimal(price.strip()).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
            imported.append((f, n, name, cents, sorted(stored)))
    return rejects, imported, created
