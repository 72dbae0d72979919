"""Jobs over the text tables: (spark, folder of tables) -> DataFrame, each running one operator with its usual settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.archive import read_archive, write_archive
from bazaar.llm.credentials import find_credentials
from bazaar.llm.decontamination import benchmark_overlaps
from bazaar.llm.filter_audit import audit_filters
from bazaar.llm.near_vectors import near_vectors
from bazaar.llm.packing import pack_pieces, token_pieces
from bazaar.llm.phrases import collocations
from bazaar.llm.quality import score_quality
from bazaar.llm.sharding import deal_to_shards
from bazaar.llm.shingle_join import similar_texts
from bazaar.llm.toxicity import score_toxicity
from bazaar.llm.token_ids import Vocabulary, read_vocabulary
from bazaar.session import fresh_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def token_vocabulary(folder: str | None = None) -> Vocabulary:
    """The 50,000-token byte-level vocabulary in ``folder``, or in the one that TOKENIZER_DIR names."""
    return read_vocabulary(f"{folder or os.environ['TOKENIZER_DIR']}/byte_bpe_50k")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_toxicity(_table(spark, root, "documents"), _table(spark, root, "labels"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.9 or more."""
    return near_vectors(_table(spark, root, "embeddings"), 0.9)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents whose three-word shingles have a Jaccard similarity of 0.9 or more."""
    return similar_texts(_table(spark, root, "documents"), size=3, threshold=0.9)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_pieces(token_pieces(_table(spark, root, "documents"), token_vocabulary(), 2048), 2048)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(_table(spark, root, "documents"), _table(spark, root, "labels"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt to 40 shards."""
    return deal_to_shards(_table(spark, root, "documents"), 40, first=40)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to a new archive and read back: how each one is stored."""
    folder = fresh_dir(spark, "archive")
    write_archive(_table(spark, root, "pages"), folder)
    records = read_archive(spark, folder)
    return records.select("page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """All documents that hold benchmark passages."""
    return benchmark_overlaps(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_credentials(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document, whole ones and those in parts."""
    return find_credentials(_table(spark, root, "documents"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five document filters remove in every order, by language."""
    return audit_filters(_table(spark, root, "documents"), _table(spark, root, "labels"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(_table(spark, root, "documents"))
