"""Near-duplicate vectors by exact cosine, in tiles that stop early.

Vectors are turned so that their leading dimensions carry the most variance.
A pair's product is summed over the leading dimensions first; the rest can
add at most the product of the two remaining lengths, so most pairs are ruled
out after a few dimensions, and only the others are summed to the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.components import join_labels
from bazaar.operators.components import connected_components
from bazaar.session import cut_lineage

TILE = 8192  # vectors of a tile
BLOCK = 1024  # of those, compared at a time
FITTED = 2048  # vectors that the rotation is fitted on; it decides the speed, never the result
_DOUBT = 1e-9  # cosines this near to the threshold are computed again from the vectors as given


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of length 1, in double precision; shorter ones are filled with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(column), width))
    out[np.repeat(np.arange(len(column)), lengths), np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.sqrt(np.einsum("ij,ij->i", out, out))[:, None]


def _linked(a: np.ndarray, b: np.ndarray, given_a: np.ndarray, given_b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of every pair of a block whose cosine reaches the threshold."""
    width = a.shape[1]
    lead = max(1, min(width, 16))
    product = a[:, :lead] @ b[:, :lead].T
    rest = lambda x, k: np.sqrt(np.maximum(0, 1 - np.einsum("ij,ij->i", x[:, :k], x[:, :k])))
    row, column = np.nonzero(product + np.outer(rest(a, lead), rest(b, lead)) >= threshold - _DOUBT)
    if len(row) > product.size // 8:
        product += a[:, lead:] @ b[:, lead:].T
        cosine = product[row, column]
    else:
        cosine = product[row, column]
        while lead < width:
            more = min(width, 2 * lead)
            cosine = cosine + np.einsum("ij,ij->i", a[row, lead:more], b[column, lead:more])
            open_ = cosine + rest(a, more)[row] * rest(b, more)[column] >= threshold - _DOUBT
            row, column, cosine, lead = row[open_], column[open_], cosine[open_], more
    doubtful = np.flatnonzero(np.abs(cosine - threshold) <= _DOUBT)
    cosine[doubtful] = np.einsum("ij,ij->i", given_a[row[doubtful]], given_b[column[doubtful]])
    sure = cosine >= threshold
    return row[sure], column[sure]


def near_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Link all pairs of vectors with a cosine of ``threshold`` or more (above 0).

    Takes vec_id (unique) and embedding (an array of numbers); returns, per
    row, vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable by links) and kept (vec_id = component_id).
    Vectors that are null, zero or hold a null, NaN or infinity link with
    nothing. Lengths may differ: a shorter vector counts as filled up with
    zeros. Rows that repeat an id share their links.

    Tiles are dealt by a hash of the id, so copies spread evenly. A pair of
    tiles returns link counts and one link to a component's smallest member
    for each vector, never its pairs.
    """
    spark = vectors.sparkSession
    numbers = F.col("embedding").cast("array<double>")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = vectors.select("vec_id", numbers.alias("embedding")).where(
        F.col("embedding").isNotNull() & ~F.exists("embedding", bad) & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    )
    count, width = usable.agg(F.count("*"), F.max(F.size("embedding"))).first()
    tiles = max(1, -(-count // TILE))
    rotation = _rotation(usable, width or 1)
    tile = F.pmod(F.xxhash64("vec_id"), F.lit(tiles))
    others = F.transform(F.sequence(F.lit(0), F.lit(tiles - 1)), lambda x: F.struct(F.least(F.col("tile"), x).alias("low"), F.greatest(F.col("tile"), x).alias("high")))
    dealt = usable.withColumn("tile", tile.cast("int")).withColumn("pair", F.explode(others)).select("pair.low", "pair.high", "tile", "vec_id", "embedding")

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by("tile")
        ids, tile = group.column("vec_id").to_numpy(), group.column("tile").to_numpy()
        given = _matrix(group.column("embedding").combine_chunks(), width)
        turned = given @ rotation
        alone = group.column("low")[0].as_py() == group.column("high")[0].as_py()
        middle = 0 if alone else int(np.searchsorted(tile, group.column("high")[0].as_py()))
        by_rank = np.argsort(ids, kind="stable")
        rank = np.empty(len(ids), np.int64)
        rank[by_rank] = labels = np.arange(len(ids))
        links = np.zeros(len(ids), np.int64)
        for top in range(0, len(ids) if alone else middle, BLOCK):
            rows = slice(top, min(top + BLOCK, len(ids) if alone else middle))
            for left in range(top if alone else middle, len(ids), BLOCK):
                columns = slice(left, min(left + BLOCK, len(ids)))
                row, column = _linked(turned[rows], turned[columns], given[rows], given[columns], threshold)
                row, column = row + top, column + left
                if left == top:
                    once = row < column
                    row, column = row[once], column[once]
                if len(row):
                    links += np.bincount(row, minlength=len(ids)) + np.bincount(column, minlength=len(ids))
                    labels = join_labels(labels, rank[row], rank[column])
        linked = np.flatnonzero(links)
        return pa.table({"vec_id": ids[linked], "links": links[linked], "root": ids[by_rank[labels[rank[linked]]]]})

    found = cut_lineage(dealt.groupBy("low", "high").applyInArrow(compare, "vec_id long, links long, root long"))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    component = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    out = vectors.select("vec_id").join(counts, "vec_id", "left").join(component.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    component_id = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component_id.alias("component_id"), (F.col("vec_id") == component_id).alias("kept"))


def _rotation(usable: DataFrame, width: int) -> np.ndarray:
    """Principal axes of a bounded sample, the widest first."""
    rows = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FITTED).select("embedding").collect()
    if not rows:
        return np.eye(width)
    sample = _matrix(pa.array([r[0] for r in rows], pa.list_(pa.float64())), width)
    return np.linalg.eigh(sample.T @ sample)[1][:, ::-1].copy()
