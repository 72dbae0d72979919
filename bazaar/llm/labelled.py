"""Labelled texts for fitting classifiers, and the fold that is never learned from."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def fold(doc_id: Column) -> Column:
    """One of five folds, from the id alone; fold 0 is held out for measuring."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


def held_out(doc_id: Column) -> Column:
    return fold(doc_id) == 0


@dataclass(frozen=True)
class LabelledTexts:
    """A bounded sample of labelled texts: at most ``most`` of each label, none over ``most_bytes`` long."""

    most: int = 1000
    most_bytes: int = 50_000

    def collect(self, docs: DataFrame, labels: DataFrame, label: str) -> tuple[list[str], list[int]]:
        """Texts and labels (0 or 1) for fitting; ids in a fixed random order, the held-out fold left out."""
        known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        known = known.select("doc_id", F.col(label).cast("int").alias("label"))
        texts = docs.where(F.octet_length("text") <= self.most_bytes).select("doc_id", "text")
        candidates = texts.select("doc_id").join(known, "doc_id")
        picked = None
        for value in (0, 1):
            some = candidates.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(self.most)
            picked = some if picked is None else picked.union(some)
        rows = texts.join(picked, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "label").collect()
        return [r["text"] for r in rows], [r["label"] for r in rows]
