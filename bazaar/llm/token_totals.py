"""Token totals by source, language and tokenizer version, kept current by signed changes.

A batch of changes is summed up and written as a delta, then entered in the
list of commits. Totals are the sums of committed deltas, so a batch costs as
much as its changes, not as the corpus. A batch counts once: committing it
again does nothing, and of attempts that raced each other only the first one
counts. An attempt that broke off has no entry and is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.text_arrays import slices
from bazaar.llm.token_ids import Vocabulary, encoder

KEYS = ["source", "lang", "tokenizer"]


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The size of every whole text: doc_id, source, lang, tokens (its token ids) and bytes; a null text has none."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    types = {name: docs.schema[name].dataType.simpleString() for name in ("doc_id", "source", "lang")}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(shared.value)
        for batch in batches:
            for part in slices(batch, "text", 4_000_000):
                sizes = pc.fill_null(pc.binary_length(part.column("text")), 0).cast(pa.int64())
                offsets = tokens.encode(part.column("text"))[1]
                yield pa.record_batch([*(part.column(name) for name in types), pa.array(offsets[1:] - offsets[:-1]), sizes], [*types, "tokens", "bytes"])

    return docs.select(*types, "text").mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in types.items()) + ", tokens long, bytes long")


class TokenTotals:
    """The totals kept in one folder, which all executors can reach."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def _commits(self) -> DataFrame | None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/commits")
        if not path.getFileSystem(self._spark._jsc.hadoopConfiguration()).exists(path):
            return None
        schema = "batch string, attempt string, at timestamp"
        return self._spark.read.schema(schema).option("recursiveFileLookup", True).parquet(f"{self._folder}/commits")

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of changes, unless a batch of that name is committed; returns whether it was added.

        A change has the columns of ``KEYS``, change ("insert", "delete" or
        "revise"), tokens (the count that comes or goes) and tokens_before (for
        a revision, the count so far). A null count is 0, a null key a group of
        its own; any other kind of change ends the job.
        """
        commits = self._commits()
        if commits is not None and not commits.where(F.col("batch") == batch).isEmpty():
            return False
        tokens, before = (F.coalesce(F.col(name), F.lit(0)) for name in ("tokens", "tokens_before"))
        kind = F.col("change")
        unknown = F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce(kind, F.lit("null")))).cast("long")
        documents = F.when(kind == "insert", 1).when(kind == "delete", -1).when(kind == "revise", 0).otherwise(unknown)
        signed = F.when(kind == "insert", tokens).when(kind == "delete", -tokens).otherwise(tokens - before)
        delta = changes.select(*KEYS, documents.cast("long").alias("documents"), signed.cast("long").alias("tokens"))
        attempt = uuid.uuid4().hex
        sums = delta.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        sums.withColumn("attempt", F.lit(attempt)).write.parquet(f"{self._folder}/deltas/{attempt}")
        entry = self._spark.range(1).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), F.current_timestamp().alias("at"))
        entry.write.parquet(f"{self._folder}/commits/{attempt}")
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens of each group that has any."""
        commits = self._commits()
        schema = "source string, lang string, tokenizer string, documents long, tokens long, attempt string"
        if commits is None:
            return self._spark.createDataFrame([], schema).drop("attempt")
        counted = commits.groupBy("batch").agg(F.min_by("attempt", F.struct("at", "attempt")).alias("attempt")).select("attempt")
        deltas = self._spark.read.schema(schema).option("recursiveFileLookup", True).parquet(f"{self._folder}/deltas")
        sums = deltas.join(counted, "attempt").groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents != 0 OR tokens != 0")
