"""Similarity join of texts on word shingles, by signature trees over families of candidates.

1. Every text becomes the set of its distinct shingles. Equal sets are
   grouped and go on as one.
2. Two sets that reach the threshold differ in few shingles. The hash range
   is cut into more parts than they can differ in, so several parts hold the
   same shingles in both. A set may therefore ignore its most frequent parts,
   such as those of a common passage: one of the rarer ones still agrees. Sets
   that share a part are candidates; candidates that hang together form a
   family. Large families are split again by other parts.
3. Within a family, a signature tree holds for each node the OR of the token
   bitmaps below it and the range of set sizes. Pairs of nodes are visited from
   the top; a pair whose largest possible overlap is too small is dropped with
   all the pairs below it. Pairs of sets that remain are compared exactly,
   unless they are already linked through others.

Families of any size are split into blocks of bounded size. Blocks are first
linked inside, then through one set of each component, and at last whatever
is not yet connected to the bulk of its family is compared with all of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, floor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.components import join_labels
from bazaar.llm.text_arrays import LOWER, mix, slices, span_hashes, utf8, word_spans
from bazaar.operators.components import connected_components
from bazaar.session import cut_lineage, drop_stage, stage

PARTS = 64  # parts of the hash range that are looked at, at most
SPARE = 6  # parts in which two similar sets agree at least, if all are looked at
AGREE = 4  # parts in which they agree otherwise, but for a chance below 1 in 10**7
CLASS_RATIO = 1.5  # largest to smallest size of a size class
BLOCK = 2_000_000  # shingles of a block, counting PER_SET more for each set
PER_SET = 200
_FAN_OUT = 8
_BITS = 2048

_PAIR_SCHEMA = "a long, b long"


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; fewer words than ``size`` make one shingle."""
    data, offsets = utf8(column)
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    shingles = np.full(max(0, len(words) - size + 1), np.uint64(size))
    for k in range(size):
        shingles = mix(shingles + words[k : k + len(shingles)])
    for start, end in zip(first[:-1], first[1:], strict=True):
        if end - start >= size:
            yield np.unique(shingles[start : end - size + 1])
        elif end > start:
            whole = np.uint64(end - start)
            with np.errstate(over="ignore"):
                for word in words[start:end]:
                    whole = mix(whole + word)
            yield np.array([whole])
        else:
            yield np.zeros(0, np.uint64)


class Parts:
    """Fingerprints of parts of a set, of which similar sets share several.

    Sets fall into size classes; a set takes part in its own class and in each
    class that a smaller similar set may be in. If the parts that a class needs
    are more than ``PARTS``, only that many are looked at: each then agrees
    with a chance above 1/3.
    """

    def __init__(self, threshold: float):
        self.threshold = threshold
        self.bounds = [1]
        while self.bounds[-1] < 2**40:
            self.bounds.append(max(self.bounds[-1] + 1, ceil(self.bounds[-1] * CLASS_RATIO)))
        self.edges = {}

    def _edges(self, size_class: int) -> tuple[int, np.ndarray]:
        if size_class not in self.edges:
            largest = self.bounds[size_class + 1] - 1
            differ = floor((1 - self.threshold) / self.threshold * largest + 1e-9)
            parts = differ + SPARE if differ else 0
            edges = [k * 2**64 // parts for k in range(1, min(parts, PARTS + 1))]
            self.edges[size_class] = parts, np.array(edges, np.uint64)
        return self.edges[size_class]

    def of(self, shingles: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
        """Size class, number of keys shared with any similar set of it, and the keys of the set's parts.

        There are none if only an equal set can be similar. Empty parts agree
        in many sets, so they get no key unless similar sets may agree in them alone.
        """
        if not len(shingles):
            return []
        own = int(np.searchsorted(self.bounds, len(shingles), side="right")) - 1
        lowest = int(np.searchsorted(self.bounds, max(1, ceil(self.threshold * len(shingles) - 1e-9)), side="right")) - 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles))])
        found = []
        for size_class in range(lowest, own + 1):
            parts, edges = self._edges(size_class)
            if not parts:
                continue
            inner = np.searchsorted(shingles, edges)
            at = np.concatenate([[0], inner, [len(shingles)]] if parts <= PARTS else [[0], inner])
            keys = mix(sums[at[1:]] - sums[at[:-1]] + mix(np.arange(len(at) - 1, dtype=np.uint64) + np.uint64(size_class << 32)))
            filled = at[1:] > at[:-1]
            shared = SPARE - int(len(filled) - filled.sum()) if parts <= PARTS else AGREE
            found.append((size_class, shared, keys[filled]) if shared > 0 else (size_class, 1, keys))
        return found


def _sketches(docs: DataFrame, size: int, threshold: float, seed: int = 0) -> DataFrame:
    """doc_id, the size of its set, two fingerprints of the whole set and the keys of its parts.

    ``groups`` holds for each key its size class times 8, plus the number of keys to share.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = Parts(threshold)
        for batch in batches:
            for piece in slices(batch, "text"):
                sets = list(shingle_sets(piece.column("text"), size))
                one, two = (np.array([mix(s * np.uint64(odd)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64) for odd in (1, 3))
                keys, groups = [], []
                for shingles in sets:
                    found = parts.of(np.sort(mix(shingles + np.uint64(seed))) if seed else shingles)
                    keys.append(np.concatenate([np.zeros(0, np.uint64), *(k for _, _, k in found)]).view(np.int64))
                    groups.append(np.repeat([8 * size_class + shared for size_class, shared, _ in found], [len(k) for _, _, k in found]).astype(np.int32))
                yield pa.record_batch(
                    [
                        piece.column("doc_id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(one),
                        pa.array(two),
                        pa.array(keys, pa.list_(pa.int64())),
                        pa.array(groups, pa.list_(pa.int32())),
                    ],
                    ["doc_id", "n_shingles", "one", "two", "keys", "groups"],
                )

    schema = "doc_id long, n_shingles long, one long, two long, keys array<long>, groups array<int>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def _part_keys(sketches: DataFrame) -> DataFrame:
    """One row for each key of each sketch."""
    zipped = F.explode(F.arrays_zip("keys", "groups")).alias("part")
    return sketches.where(F.size("keys") > 0).withColumn("part", zipped).withColumn("key", F.col("part.keys")).withColumn("group", F.col("part.groups"))


def _families(keys: DataFrame) -> DataFrame:
    """doc_id and family of the sets that may be similar to others, from the keys of their parts (doc_id, group, key).

    Similar sets share as many keys as their group says, so that each can leave
    out one less than that, the most frequent ones.
    """
    often = keys.groupBy("key").agg(F.count("*").alias("sets")).where("sets > 1")
    order = Window.partitionBy("doc_id", "group").orderBy(F.desc("sets"), "key")
    rare = keys.join(often, "key").withColumn("rank", F.row_number().over(order)).where("rank >= group % 8")
    rare = cut_lineage(rare.select("doc_id", "key"))
    shared = rare.groupBy("key").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most").drop("most")
    # A set meets the first set of each of its keys. They all hang on the smallest of these, which
    # leaves few distinct links where many sets share many keys. A set has a bounded number of keys.
    met = rare.join(shared, "key").groupBy("doc_id").agg(F.collect_set("least").alias("met"))
    hung = met.select(F.explode(F.array_union("met", F.array("doc_id"))).alias("a"), F.array_min("met").alias("b"))
    links = hung.where("a != b").distinct()
    return connected_components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))


def similar_texts(docs: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``threshold`` or more.

    Takes doc_id (integer, unique) and text; A-Z are lower-cased, and words are
    runs of anything but ASCII white space. Returns, per row, doc_id,
    n_shingles (the size of its set) and component_id (the smallest doc_id
    reachable by links, itself included). Null texts and texts without words
    have an empty set and link with nothing.
    """
    sketches, written = stage(_sketches(docs, size, threshold))
    sets = ["n_shingles", "one", "two"]
    first = sketches.where("n_shingles > 0").groupBy(*sets).agg(F.min("doc_id").alias("first"))
    members = cut_lineage(sketches.select("doc_id", *sets).join(first, sets, "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")))
    distinct = members.where("doc_id = first AND n_shingles > 0").select("doc_id")
    keys = _part_keys(sketches).select("doc_id", "group", "key").join(distinct, "doc_id", "left_semi")
    family = cut_lineage(_families(keys).join(members.select("doc_id", "n_shingles"), "doc_id"))
    drop_stage(docs.sparkSession, written)
    links = _link_families(docs, _split_large(docs, family, size, threshold), size, threshold)
    component = connected_components(links).withColumnRenamed("node", "first")
    return members.join(component, "first", "left").select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))


def _split_large(docs: DataFrame, family: DataFrame, size: int, threshold: float) -> DataFrame:
    """Split families of more than a block once more, by parts of another order of the shingles."""
    large = _blocks(family).where("blocks > 1").select("family")
    if large.isEmpty():
        return family
    again = cut_lineage(family.join(large, "family", "left_semi"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(again.select("doc_id"), "doc_id", "left_semi")
    keys = _part_keys(_sketches(texts, size, threshold, seed=1).join(again.select("doc_id", "family"), "doc_id"))
    keys = cut_lineage(keys.select("doc_id", "group", F.xxhash64("family", "key").alias("key")))
    parts = _families(keys).join(again.select("doc_id", "n_shingles"), "doc_id")
    return cut_lineage(family.join(large, "family", "left_anti").unionByName(parts))


def _link_families(docs: DataFrame, family: DataFrame, size: int, threshold: float) -> DataFrame:
    """Links that connect exactly the similar sets of each family (doc_id, family, n_shingles).

    Blocks are planned on ids and sizes alone; the sets themselves are moved
    to the blocks that compare them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                sets = [s.view(np.int64) for s in shingle_sets(piece.column("text"), size)]
                same = ["family", "blocks", "block", "doc_id"]
                yield pa.record_batch([*(piece.column(name) for name in same), pa.array(sets, pa.list_(pa.int64()))], [*same, "shingles"])

    planned = cut_lineage(_dealt(family, _blocks(family), "block"))
    # The list of families grows with the corpus, so it is joined by a shuffle at every size.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(planned.hint("merge"), "doc_id")
    texts = texts.select("family", "blocks", "block", "doc_id", "text")
    sets = cut_lineage(texts.mapInArrow(run, "family long, blocks int, block int, doc_id long, shingles array<long>"))
    links = _compare(sets.withColumn("component", F.col("doc_id")), ["family", "block"], threshold)
    large = planned.where("blocks > 1").select("doc_id", "family", "n_shingles")
    if large.isEmpty():
        return links
    sets = sets.where("blocks > 1").select("doc_id", "shingles")
    while True:
        component = connected_components(links).select(F.col("node").alias("doc_id"), "component")
        known = cut_lineage(large.join(component, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")))
        heads = known.where("doc_id = component")
        more = _compare(sets.join(_dealt(heads, _blocks(heads), "block"), "doc_id"), ["family", "block"], threshold)
        if more.isEmpty():
            break
        links = links.union(more)
    sizes = known.groupBy("family", "component").agg(F.count("*").alias("sets"))
    bulk = sizes.groupBy("family").agg(F.max_by("component", F.struct("sets", "component")).alias("bulk"))
    apart = known.join(bulk, "family").where("component != bulk").drop("bulk")
    rows, columns = _blocks(apart), _blocks(known)
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    others = _dealt(apart, rows, "row").drop("blocks").join(columns, "family").withColumn("column", every("blocks"))
    whole = _dealt(known, columns, "column").drop("blocks").join(rows, "family").withColumn("row", every("blocks"))
    crossed = others.unionByName(whole).dropDuplicates(["family", "row", "column", "doc_id"])
    return links.union(_compare(sets.join(crossed, "doc_id"), ["family", "row", "column"], threshold))


def _blocks(sets: DataFrame) -> DataFrame:
    """How many blocks each family is split into."""
    return sets.groupBy("family").agg(F.ceil(F.sum(F.col("n_shingles") + PER_SET) / BLOCK).cast("int").alias("blocks"))


def _dealt(sets: DataFrame, blocks: DataFrame, name: str) -> DataFrame:
    """Deal each family's sets to its blocks by a hash of their ids."""
    return sets.join(blocks, "family").withColumn(name, F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))


def _compare(sets: DataFrame, block: list[str], threshold: float) -> DataFrame:
    """Links within each block that are not known yet by ``component``."""

    def run(group: pa.Table) -> pa.Table:
        ids = group.column("doc_id").to_numpy()
        column = group.column("shingles").combine_chunks()
        ends = np.cumsum(column.value_lengths().to_numpy())
        shingles = np.split(column.flatten().to_numpy().view(np.uint64), ends[:-1])
        a, b = link_sets(shingles, group.column("component").to_numpy(), threshold)
        return pa.table({"a": ids[a], "b": ids[b]})

    columns = [*block, "doc_id", "component", "shingles"]
    return cut_lineage(sets.select(*columns).groupBy(*block).applyInArrow(run, _PAIR_SCHEMA))


def link_sets(sets: list[np.ndarray], component: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets that connect all similar ones of the list; sets of one component count as connected."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[k]) for k in order])
    known = np.unique(component[order], return_inverse=True)[1]
    labels = np.unique(known, return_index=True)[1][known]
    row, column = _tree_pairs([sets[k] for k in order], sizes, threshold)
    links = []
    while len(row):
        apart = labels[row] != labels[column]
        row, column = row[apart], column[apart]
        at = np.unique(column, return_index=True)[1]  # the first partner of each set; later ones may be connected by then
        need = threshold / (1 + threshold) * (sizes[row[at]] + sizes[column[at]]) - 1e-9
        common = np.array([len(np.intersect1d(sets[order[a]], sets[order[b]], assume_unique=True)) for a, b in zip(row[at], column[at], strict=True)])
        good = at[common >= need]
        links.append(np.stack([row[good], column[good]]))
        labels = join_labels(labels, row[good], column[good])
        rest = np.ones(len(row), bool)
        rest[at] = False
        row, column = row[rest], column[rest]
    a, b = np.concatenate(links, axis=1) if links else np.zeros((2, 0), np.int64)
    return order[a], order[b]


def _tree_pairs(sets: list[np.ndarray], sizes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets, sorted by size, whose signatures allow enough overlap; found from the top of the tree down."""
    if len(sets) < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Of very large sets, only the shingles in a lower part of the hash range are marked, so that bitmaps don't fill up.
    limit = np.uint64(min(2**64 - 1, 2**64 * (_BITS // 4) // max(1, int(sizes[-1]))))
    bits = np.zeros((len(sets), _BITS), bool)
    for k, s in enumerate(sets):
        bits[k, mix(s[: np.searchsorted(s, limit, side="right")]) % np.uint64(_BITS)] = True
    maps = np.packbits(bits, axis=1).view(np.uint64)
    marked = np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
    levels = [(maps, marked, sizes, sizes)]  # OR of the bitmaps, fewest marked tokens, smallest and largest size
    while len(levels[-1][0]) > 1:
        maps, marked, small, large = levels[-1]
        at = np.arange(0, len(maps), _FAN_OUT)
        levels.append((np.bitwise_or.reduceat(maps, at), np.minimum.reduceat(marked, at), np.minimum.reduceat(small, at), np.maximum.reduceat(large, at)))
    row = column = np.zeros(1, np.int32)  # the top node with itself
    steps = np.arange(_FAN_OUT, dtype=np.int32)
    for depth in range(len(levels) - 1, -1, -1):
        maps, marked, small, large = levels[depth]
        kept = []
        for at in range(0, len(row), 4_000):
            a, b = row[at : at + 4_000], column[at : at + 4_000]
            if depth < len(levels) - 1:
                a, b = (np.broadcast_to(x, (len(a), _FAN_OUT, _FAN_OUT)).ravel() for x in ((a * _FAN_OUT)[:, None, None] + steps[:, None], (b * _FAN_OUT)[:, None, None] + steps))
                inside = (a <= b) & (b < len(maps))
                a, b = a[inside], b[inside]
            both = np.bitwise_count(maps[a] & maps[b]).sum(axis=1, dtype=np.int64)
            overlap = np.minimum(large[a] - np.maximum(0, marked[a] - both), large[b] - np.maximum(0, marked[b] - both))
            enough = overlap * (1 + threshold) >= threshold * (small[a] + small[b]) - 1e-9
            kept.append(np.stack([a[enough], b[enough]]))
        row, column = np.concatenate(kept, axis=1) if kept else (row, column)
    once = row < column
    order = np.argsort(row[once].astype(np.int64) * len(sets) + column[once])
    return row[once][order], column[once][order]
