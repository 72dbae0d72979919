"""Finding credentials in texts, whole ones and those that come in parts.

Some spans are reported wherever they stand: a secret assigned by name, an
access key id, a long hex key. Others mean little alone, such as a user name,
an address of a service or a random-looking word. These are joined with the
other parts around them, and reported only if together they would open
something.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.text_arrays import slices
from bazaar.session import cut_lineage

# Spans reported wherever they stand. A shorter match is passed over as a whole, what lies inside it included.
_ASSIGN = r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_STRONG = {"assign": (_ASSIGN, 1, 6), "access": ("AKIA[A-Z0-9]+", 0, 20), "hex": ("[0-9a-f]{24,}", 0, 24)}

# Parts that are reported only together with others.
_WEAK = {
    "identifier": r"""(?ai:user|user_?name|login|account|(?:client|account|access_?key)_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""",
    "endpoint": r"""[a-z][a-z0-9+.-]*://[^\s"'<>]+|(?ai:host|server|endpoint)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.:-]{4,}""",
    "secret": r"(?<![A-Za-z0-9+/_-])(?=[A-Z0-9+/_-]{0,64}[a-z])(?=[a-z0-9+/_-]{0,64}[A-Z])(?=[A-Za-z+/_-]{0,64}[0-9])[A-Za-z0-9+/_-]{20,}",
}
KINDS = [*_STRONG, *_WEAK]
_ROLE = {"assign": "secret", "access": "identifier", "hex": "secret"} | {kind: kind for kind in _WEAK}
_NEEDS = {"identifier": ["secret"], "secret": ["identifier"], "endpoint": ["identifier", "secret"]}
REACH = 200  # characters before and after a part in which the others must lie

_SPANS = "array<struct<start: bigint, kind: int, end: bigint>>"
_SPAN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))


def _strong_spans(text: str, patterns: list[tuple[re.Pattern, int, int]]) -> list[tuple[int, int, int]]:
    """Start, kind and end of the spans that are long enough."""
    return [
        (m.start(), kind, m.end()) for kind, (pattern, group, least) in enumerate(patterns) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least
    ]


def _weak_spans(text: str, weak: re.Pattern, strong: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Weak parts that overlap no strong span; none if the text lacks an identifier or a secret."""
    taken, at = sorted((start, end) for start, _, end in strong), 0
    found = []
    for m in weak.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if at == len(taken) or taken[at][0] >= m.end():
            found.append((m.start(), KINDS.index(m.lastgroup), m.end()))
    roles = {_ROLE[KINDS[kind]] for _, kind, _ in found + strong}
    return found if {"identifier", "secret"} <= roles else []


def _scan(docs: DataFrame) -> DataFrame:
    """doc_id, the strong spans of each text and its weak parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [(re.compile(pattern), group, least) for pattern, group, least in _STRONG.values()]
        weak = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _WEAK.items()))
        # A text without any of these holds nothing to report; looking for them first is much faster.
        hint = r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA|[0-9a-f]{24}|(user|name|login|account|id)[\"']?\x20*[:=]"
        for batch in batches:
            for part in slices(batch, "text", 8_000_000):
                texts = part.column("text")
                strong, parts = [[] for _ in range(len(texts))], [[] for _ in range(len(texts))]
                rows = pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(texts, hint), False))
                for row, text in zip(rows.to_pylist(), texts.take(rows).to_pylist(), strict=True):
                    strong[row] = _strong_spans(text, patterns)
                    parts[row] = _weak_spans(text, weak, strong[row])
                as_spans = lambda lists: pa.array([[dict(zip(("start", "kind", "end"), s, strict=True)) for s in spans] for spans in lists], _SPAN_TYPE)
                yield pa.record_batch([part.column("doc_id"), as_spans(strong), as_spans(parts)], ["doc_id", "strong", "weak"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, f"doc_id {id_type}, strong {_SPANS}, weak {_SPANS}")


def _linked_parts(scanned: DataFrame, reach: int) -> DataFrame:
    """row and its weak parts (``linked``) around which all parts that they need lie within ``reach``.

    Both ends of every part are points on the text, which is cut into strips of
    ``reach`` characters. Of the points of one role in a strip, the first and
    the last tell whether any lies within reach, so no pairs are made.
    """
    texts = lambda names: F.array(*[F.lit(name) for name in names])
    some = scanned.where(F.size("weak") > 0)
    parts = some.select("row", F.explode(F.concat("strong", "weak")).alias("part"))
    role = F.element_at(texts(_ROLE[kind] for kind in KINDS), F.col("part.kind") + 1)
    points = parts.select("row", role.alias("role"), F.explode(F.array("part.start", "part.end")).alias("at"))
    points = points.groupBy("row", F.expr(f"at DIV {reach}").alias("strip"), "role").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    weak = some.select("row", F.explode("weak").alias("part"))
    weak = weak.withColumn("low", F.greatest(F.lit(0), F.col("part.start") - reach)).withColumn("high", F.col("part.end") + reach)
    weak = weak.withColumn("strip", F.explode(F.expr(f"sequence(low DIV {reach}, high DIV {reach})")))
    near = weak.join(points, ["row", "strip"]).where("last >= low AND first <= high").groupBy("row", "part").agg(F.collect_set("role").alias("roles"))
    needs = F.element_at(F.array(*[texts(_NEEDS.get(kind, [""])) for kind in KINDS]), F.col("part.kind") + 1)
    return near.where(F.size(F.array_except(needs, "roles")) == 0).groupBy("row").agg(F.collect_list("part").alias("linked"))


def _listed(spans: Column) -> Column:
    """kind:start:end of each span, by start and then by kind."""
    kinds = F.array(*[F.lit(kind) for kind in KINDS])
    one = lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(F.sort_array(spans), one), ",")


def find_credentials(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """The credentials in each document (doc_id, text), one row for each given row.

    Returns doc_id, n_assign, n_access and n_hex (spans that count wherever
    they stand), base_sha256 (a digest of these spans) and spans: these and the
    linked parts, as kind:start:end in characters, the end not included. An
    identifier needs a secret within ``reach``, a secret an identifier, an
    endpoint both. Null and empty texts hold nothing.
    """
    scanned = cut_lineage(_scan(docs).withColumn("row", F.monotonically_increasing_id()))
    found = scanned.join(_linked_parts(scanned, reach), "row", "left")
    count = lambda kind: F.size(F.filter("strong", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    every = F.when(F.col("linked").isNull(), F.col("strong")).otherwise(F.concat("strong", "linked"))
    return found.select("doc_id", *[count(kind) for kind in _STRONG], F.sha2(_listed(F.col("strong")).cast("binary"), 256).alias("base_sha256"), _listed(every).alias("spans"))
