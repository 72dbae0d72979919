"""Session-level helpers: where jobs may write, and how they cut lineage.

Jobs never invent machine-local temporary folders. Side outputs (reports,
new tables, streaming checkpoints) go below the shared folder the cluster
names in ``spark.checkpoint.dir``; every run takes a fresh sub-folder so a
job never overwrites a path it is reading.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder configured for checkpoints on this session.

    A cluster must name one in ``spark.checkpoint.dir``. Only a local-mode
    session (one machine, so every task sees its disk) without one gets a
    new temporary folder, recorded on the session for later calls.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="bazaar-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder below the shared root, unique per call."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"


_stages: set[str] = set()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet below the shared folder and read it back.

    Used where one result feeds several later steps or an iteration: the
    result is computed once, and a lost executor re-reads the written files
    instead of recomputing the chain. A written table is computed in a single
    pass, whereas an RDD checkpoint computes its input a second time to save it.
    """
    return stage(df)[0]


def stage(df: DataFrame) -> tuple[DataFrame, str]:
    """As :func:`cut_lineage`, with the folder, so that :func:`drop_stage` can remove it once nothing reads it."""
    spark = df.sparkSession
    path = fresh_dir(spark, "stage")
    df.write.mode("errorifexists").parquet(path)
    _stages.add(path)
    return spark.read.schema(df.schema).parquet(path), path


def drop_stage(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`stage` wrote in this run; any other path is refused."""
    if path not in _stages:
        raise ValueError(f"not a stage of this run: {path}")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    _stages.discard(path)
