"""A bounded sketch of which keys may occur more than once in a table.

It is a Bloom filter whose cells count to two. Each task fills one of its own;
adding them up gives that of the whole table. A key with a cell that was hit
just once has surely no equal. All others may have one, and need a closer look.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bazaar.llm.text_arrays import mix

MOST_CELLS = 2**26  # the sketch sent to the tasks takes an eighth of this in bytes
CELLS_PER_KEY = 16
_HASHES = 3
_SEGMENT = 2**16  # cells that are added up together


def _cells(keys: pa.Array, cells: int) -> np.ndarray:
    """The cells of each key, one row for each hash."""
    keys = keys.to_numpy(zero_copy_only=False).view(np.uint64)
    return np.stack([mix(keys + np.uint64(k)) % np.uint64(cells) for k in range(1, _HASHES + 1)]).astype(np.int64)


def _packed(once: np.ndarray, twice: np.ndarray) -> bytes:
    return zlib.compress(np.packbits([once, twice]).tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(zlib.decompress(data), np.uint8)).reshape(2, -1).astype(bool)


def _repeated_cells(table: DataFrame, key: str, cells: int) -> np.ndarray:
    """Whether each cell was hit more than once by the table's keys."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(cells, np.uint8)
        for batch in batches:
            hit, times = np.unique(_cells(batch.column(0), cells), return_counts=True)
            counts[hit] = np.minimum(2, counts[hit] + np.minimum(2, times))
        for segment, own in enumerate(counts.reshape(-1, _SEGMENT)):
            if own.any():
                yield pa.record_batch([pa.array([segment], pa.int32()), pa.array([_packed(own > 0, own > 1)], pa.binary())], ["segment", "counts"])

    def add(group: pa.Table) -> pa.Table:
        once, twice = np.zeros((2, _SEGMENT), bool)
        for data in group.column("counts"):
            more, again = _unpacked(data.as_py())
            twice |= again | (once & more)
            once |= more
        return pa.table({"segment": group.column("segment")[:1], "counts": pa.array([_packed(once, twice)], pa.binary())})

    schema = "segment int, counts binary"
    merged = table.select(key).mapInArrow(fill, schema).groupBy("segment").applyInArrow(add, schema)
    repeated = np.zeros((cells // _SEGMENT, _SEGMENT), bool)
    for row in merged.toLocalIterator():
        repeated[row["segment"]] = _unpacked(row["counts"])[1]
    return repeated.ravel()


def mark_repeats(table: DataFrame, key: str, rows: int, most_cells: int = MOST_CELLS) -> DataFrame:
    """Add ``may_repeat``: false only where no other row has the same ``key`` (a long without nulls).

    The sketch grows with ``rows`` up to ``most_cells``. Beyond that it marks
    more and more rows, which then need the closer look, but never too few.
    """
    cells = _SEGMENT
    while cells < min(most_cells, CELLS_PER_KEY * rows):
        cells *= 2
    shared = table.sparkSession.sparkContext.broadcast(np.packbits(_repeated_cells(table, key, cells)))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _cells(batch.column(key), cells)
            marks = (shared.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).all(axis=0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(marks)], [*batch.schema.names, "may_repeat"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema)
    return table.mapInArrow(mark, f"{fields}, may_repeat boolean")
