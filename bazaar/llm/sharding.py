"""Dealing documents to shards through a weighted tree of regions, racks and shards.

A document goes down the tree. At each level every branch draws a number from a
hash of the document and the branch, exponentially distributed with the branch's
total weight, and the smallest draw wins. Moving weight between shards of one
rack thus moves documents only inside that rack.

A region that gained a shard would draw documents to its old shards too.
Shards added later therefore stand in regions of their own: all other draws
stay as they were, and documents move only into the new shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from bazaar.session import cut_lineage

RACKS = 4  # racks of a region
SHARDS = 4  # shards of a rack


def tree(weights: Sequence[float]) -> list[list[list[tuple[int, float]]]]:
    """Shards 0, 1, ... with their weights, as regions of racks of shards, filled in order."""
    shards = list(enumerate(weights))
    racks = [shards[k : k + SHARDS] for k in range(0, len(shards), SHARDS)]
    return [racks[k : k + RACKS] for k in range(0, len(racks), RACKS)]


def shard_of(key: Column, weights: Sequence[float], added: Sequence[float] = ()) -> Column:
    """The shard that the key descends to; weights are positive, and equal keys share a shard.

    Shards ``added`` later are numbered on from the first ones.
    """
    if not weights or min(*weights, *added, 1) <= 0:
        raise ValueError("every shard needs a positive weight")
    regions = tree(weights) + [[[(len(weights) + k, weight)]] for k, weight in enumerate(added)]

    def branch(number: int, weight: float, inside: Column) -> Column:
        return F.struct(F.lit(number).alias("number"), F.lit(float(weight)).alias("weight"), inside.alias("inside"))

    def rack_branch(rack: list[tuple[int, float]]) -> Column:
        return branch(rack[0][0], sum(w for _, w in rack), F.array(*[branch(shard, w, F.lit(shard)) for shard, w in rack]))

    def region_branch(region: list[list[tuple[int, float]]]) -> Column:
        return branch(region[0][0][0], sum(w for rack in region for _, w in rack), F.array(*[rack_branch(rack) for rack in region]))

    def descend(level: str, branches: Column) -> Column:
        def draw(branch: Column) -> Column:
            uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), branch["number"]), 11) + 0.5) / float(2**53)
            return F.struct((-F.log(uniform) / branch["weight"]).alias("draw"), branch["inside"].alias("inside"))

        return F.array_min(F.transform(branches, draw))["inside"]

    racks = descend("region", F.array(*[region_branch(region) for region in regions]))
    return descend("shard", descend("rack", racks))


FIRST = 40  # shards that stand in the tree from the start


def deal_to_shards(docs: DataFrame, shards: int = FIRST, first: int = FIRST) -> DataFrame:
    """Give each document a shard of ``shards`` equal ones, and a place in it.

    Shards from number ``first`` on count as added later. From that number on,
    more shards take documents only into themselves, and the number alone tells
    where a document is. Fewer shards than ``first`` make a smaller tree, and
    another number of them deals all documents anew.

    Returns doc_id, size (UTF-8 bytes of the text and 16 more; a null text has
    none), text_crc32, law ("key": only doc_id and the number of shards
    decide), shard, slot (gapless from 0 in each shard) and grown_shard (the
    shard if one more were added: the same, or the new one). Rows that repeat
    an id share its shard and get slots of their own.
    """
    spark = docs.sparkSession
    key, first = F.col("doc_id"), min(first, shards)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    lots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = cut_lineage(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 16).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.lit("key").alias("law"),
            shard_of(key, [1.0] * first, [1.0] * (shards - first)).alias("shard"),
            shard_of(key, [1.0] * first, [1.0] * (shards + 1 - first)).alias("grown_shard"),
            F.pmod(F.hash("doc_id"), F.lit(lots)).alias("lot"),
        )
    )
    # A shard is numbered lot by lot, so that no task holds a whole shard.
    counts = placed.groupBy("shard", "lot").agg(F.count("*").alias("rows"))
    before = F.coalesce(F.sum("rows").over(W.partitionBy("shard").orderBy("lot").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("shard", "lot", before.alias("start"))
    within = F.row_number().over(W.partitionBy("shard", "lot").orderBy("doc_id", "text_crc32")) - 1
    numbered = placed.withColumn("within", within).join(starts, ["shard", "lot"])
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", (F.col("start") + F.col("within")).alias("slot"), "grown_shard")
