"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder of tables) and works on all documents
that the stage before kept. Its result is written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.llm.decontamination import benchmark_overlaps
from bazaar.llm.jobs import token_vocabulary
from bazaar.llm.packing import pack_pieces, token_pieces
from bazaar.llm.quality import score_quality
from bazaar.llm.shingle_join import similar_texts
from bazaar.llm.toxicity import score_toxicity
from bazaar.session import cut_lineage


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose ids are not among the rejected ones.

    The ids are written first, so that Spark knows their size and can send a
    short list to the documents instead of shuffling all texts.
    """
    return docs.join(cut_lineage(rejected.select("doc_id").distinct()), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return _without(docs, score_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet")).where("predicted = 1"))


def drop_poor(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return _without(docs, score_quality(docs, spark.read.parquet(f"{root}/labels.parquet")).where("predicted = 0"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of texts alike in 8 of 10 five-word shingles, the one with the smallest id stays."""
    return _without(docs, similar_texts(docs, size=5, threshold=0.8).where("doc_id != component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return _without(docs, benchmark_overlaps(docs, spark.read.parquet(f"{root}/benchmark.parquet")))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return pack_pieces(token_pieces(docs, token_vocabulary(), 2048), 2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, root))
    return docs
