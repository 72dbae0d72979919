"""Stored tables that change a little at a time.

The rows of each table lie in parts, by a hash of their key. A change rewrites
only the parts that hold changed rows, into files of their own; a list tells
for each part where its newest files are. Lists are published in editions, so
all tables change together or not at all, and whoever reads an older list still
finds its files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators.table_ops import update_by_key
from bazaar.sources.editions import current_edition, publish
from bazaar.sources.tables import SCHEMAS

PARTS = 64
_LIST = "table STRING, part INT, path STRING, parts INT, batch BIGINT"


class PartedTables:
    """Tables with one key in common, stored at an address in the session's shared storage."""

    def __init__(self, spark: SparkSession, address: str, key: str):
        self._spark, self._address, self._key = spark, address, key
        self._read: tuple[str | None, list] = (None, [])  # the edition last seen, and its list

    @classmethod
    def create(cls, spark: SparkSession, address: str, key: str, tables: dict[str, DataFrame], parts: int = PARTS) -> PartedTables:
        """Store copies of ``tables``, by their names in the shop; more rows need more parts."""
        stored = cls(spark, address, key)
        stored._publish(tables, [], parts, 0)
        return stored

    def _entries(self) -> list:
        """One entry for each part of each table, and one for the whole: a bounded number."""
        edition = current_edition(self._spark, self._address)
        if edition != self._read[0]:
            self._read = edition, self._spark.read.schema(_LIST).json(f"{edition}/list").collect()
        return self._read[1]

    def _part(self, parts: int) -> Column:
        return F.pmod(F.xxhash64(self._key), F.lit(parts)).cast("int")

    def _publish(self, tables: dict[str, DataFrame], entries: list, parts: int, batch: int) -> None:
        def write(folder: str) -> None:
            places = {(e["table"], e["part"]): e["path"] for e in entries if e["table"]}
            for name, rows in tables.items():
                rows.withColumn("part", self._part(parts)).repartition("part").write.partitionBy("part").parquet(f"{folder}/{name}")
                path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
                for found in path.getFileSystem(self._spark._jsc.hadoopConfiguration()).listStatus(path):
                    if found.isDirectory():
                        part = found.getPath().getName()
                        places[name, int(part.removeprefix("part="))] = f"{folder}/{name}/{part}"
            rows = [(name, part, path, parts, batch) for (name, part), path in places.items()] + [(None, None, None, parts, batch)]
            self._spark.createDataFrame(rows, _LIST).coalesce(1).write.json(f"{folder}/list")

        publish(self._spark, self._address, write)

    def batch(self) -> int:
        """The number of the last batch of changes that was saved, 0 before the first."""
        return self._entries()[0]["batch"]

    def parts_of(self, keys: DataFrame) -> set[int]:
        """The parts in which these keys lie."""
        return {row[0] for row in keys.select(self._part(self._entries()[0]["parts"])).distinct().collect()}

    def read(self, name: str, parts: set[int] | None = None) -> DataFrame:
        """A table as it is now, or some parts of it."""
        paths = [e["path"] for e in self._entries() if e["table"] == name and (parts is None or e["part"] in parts)]
        if not paths:
            return self._spark.createDataFrame([], SCHEMAS[name])
        return self._spark.read.schema(SCHEMAS[name]).parquet(*paths)

    def change(self, changes: dict[str, DataFrame], batch: int) -> None:
        """Save changed columns by key, as in :func:`update_by_key`; a batch that was saved before changes nothing."""
        entries = self._entries()
        if batch <= entries[0]["batch"]:
            return
        changed = {}
        for name, rows in changes.items():
            known = self.read(name, self.parts_of(rows)).select(self._key)
            parts = self.parts_of(rows.join(known, self._key, "left_semi"))
            changed[name] = update_by_key(self.read(name, parts), rows, self._key)
        self._publish(changed, entries, entries[0]["parts"], batch)
