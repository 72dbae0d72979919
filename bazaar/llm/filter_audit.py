"""How document filters act together: what each one removes in every order they may run in.

Each document gets a mask with one bit for each filter that it fails. Documents
with the same mask fare alike in every order, so a small table of counts by
mask holds all there is to know.

Finding texts that repeat an earlier one would need all documents side by side.
A sketch first clears the texts that surely have no equal; only the digests of
the others are shuffled.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bazaar.llm.repeat_sketch import mark_repeats
from bazaar.session import cut_lineage

# The filters by letter: too few words, few different words, many capitals, symbols of markup or code, repeated text.
FILTERS = "ABCDE"
_BIT = {letter: 1 << k for k, letter in enumerate(FILTERS)}
_NO_ID = 2**63 - 1  # stands for a missing id, so that such a row is later than all others


def _own_failures(text: Column) -> Column:
    """Mask of the filters that judge a text by itself."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    many, kinds = F.size(words).cast("long"), F.size(F.array_distinct(words)).cast("long")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long")
    fails = {
        "A": many < 200,
        "B": 100 * kinds < 50 * many,
        "C": 100 * capitals > 3 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
    }
    return sum((F.when(failed, _BIT[letter]).otherwise(0) for letter, failed in fails.items()), F.lit(0))


def failed_filters(docs: DataFrame) -> DataFrame:
    """doc_id, part (the language) and mask of the filters that each document fails.

    A null text is an empty one, a null language the empty string. A text fails
    as repeated if a smaller doc_id has the same one; rows without an id come
    last, and rows that share both id and text don't count as earlier.
    """
    text = F.coalesce("text", F.lit(""))
    own = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"),
        F.coalesce("lang", F.lit("")).alias("part"),
        _own_failures(text).alias("mask"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
    ).withColumn("key", F.xxhash64("digest"))
    own = cut_lineage(own)
    marked = cut_lineage(mark_repeats(own, "key", own.count()).drop("key"))
    possible = marked.where("may_repeat")
    first = possible.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    # The id belongs to the join key, so that the copies of one text are spread over all tasks.
    repeated = possible.join(first, ["digest", "doc_id"], "left").withColumn("mask", F.col("mask") + F.when(F.col("first"), 0).otherwise(_BIT["E"]))
    columns = ["doc_id", "part", "mask"]
    return marked.where("NOT may_repeat").select(columns).union(repeated.select(columns))


def _mask_counts(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones by part and mask."""
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic")
    )
    return failed.join(marks, "doc_id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("docs"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each part, order of the filters and step in it.

    Takes documents (doc_id, text, lang) and labels (doc_id, quality, toxic).
    Counts within the part: kept after the step, removed in it, redundant (its
    filter fails them, but they were gone already), unique_fails (only its
    filter fails them), good_lost and toxic_lost among the removed. ``shapley``
    is what the filter removes, summed over all orders. Repeated labels of a
    document count once. No documents give no rows.
    """
    counts = _mask_counts(failed_filters(docs), labels)
    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    bits = lambda letters: sum((F.when(F.contains(letters, F.lit(letter)), bit).otherwise(0) for letter, bit in _BIT.items()), F.lit(0))
    steps = counts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    steps = steps.withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
    before, own = bits(F.substring("filter_order", F.lit(1), F.col("step") - 1)), bits(F.col("filter"))
    steps = steps.withColumn("gone", F.col("mask").bitwiseAND(before) != 0).withColumn("fails", F.col("mask").bitwiseAND(own) != 0)
    steps = steps.withColumn("removed", F.expr("fails AND NOT gone"))
    total = lambda which, count="docs": F.sum(F.when(which, F.col(count)).otherwise(0))
    audited = steps.groupBy("part", "filter_order", "step", "filter").agg(
        total(F.expr("NOT gone AND NOT fails")).alias("kept"),
        total(F.col("removed")).alias("removed"),
        total(F.expr("gone AND fails")).alias("redundant"),
        total(F.col("mask") == own).alias("unique_fails"),
        total(F.col("removed"), "good").alias("good_lost"),
        total(F.col("removed"), "toxic").alias("toxic_lost"),
    )
    audited = audited.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter")))
    order = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley", "filter"]
    return audited.select(order)
