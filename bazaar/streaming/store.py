"""Versioned outputs for ``foreachBatch`` sinks.

Every micro-batch writes its outputs as the partition ``v=<batch id>`` of a
Parquet folder, replacing only that partition. A batch that is run again
after a restart therefore replaces its own earlier attempt instead of
appending a second copy, which makes each sink exactly-once together with
the stream's checkpoint. State carried between batches (escrow states, names
taken, the next free id) is stored the same way and read back from the
latest version written by an earlier batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSION = "v"


class VersionedStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, batch_id: int) -> None:
        (
            df.withColumn(VERSION, F.lit(int(batch_id)).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(VERSION)
            .parquet(self.path(name))
        )

    def _read(self, name: str) -> DataFrame | None:
        """The folder's rows, or None while no batch has written any."""
        files = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/{VERSION}=*/*.parquet")
        found = files.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(files)
        return self.spark.read.parquet(self.path(name)) if found else None

    def versions_before(self, name: str, batch_id: int) -> DataFrame | None:
        """Rows of every earlier batch, with their version column ``v``."""
        df = self._read(name)
        return None if df is None else df.where(F.col(VERSION) < batch_id)

    def all_before(self, name: str, batch_id: int) -> DataFrame | None:
        """Rows every earlier batch wrote under ``name`` (None before the first write)."""
        df = self._read(name)
        return None if df is None else df.where(F.col(VERSION) < batch_id).drop(VERSION)

    def latest_before(self, name: str, batch_id: int) -> DataFrame | None:
        """The version written by the latest earlier batch (None if there is none)."""
        df = self._read(name)
        if df is None:
            return None
        prev = df.where(F.col(VERSION) < batch_id).agg(F.max(VERSION).alias("m")).first()["m"]
        if prev is None:
            return None
        return df.where(F.col(VERSION) == prev).drop(VERSION)

    def at(self, name: str, batch_id: int, schema: StructType) -> DataFrame:
        """The version written by batch ``batch_id``; without rows if that batch had none."""
        df = self._read(name)
        if df is None:
            return self.spark.createDataFrame([], schema)
        return df.where(F.col(VERSION) == batch_id).drop(VERSION)

    def everything(self, name: str) -> DataFrame | None:
        df = self._read(name)
        return None if df is None else df.drop(VERSION)

    def latest(self, name: str) -> DataFrame | None:
        return self.latest_before(name, 1 << 62)
