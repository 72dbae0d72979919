"""Packing of tokenised documents into sequences of bounded length.

Pieces are dealt to lots of bounded size, and each lot is packed by best-fit
decreasing. Dual-feasible functions give the fewest sequences that any packing
of a lot needs; a lot that needs no more is certified, and only hands on its
emptiest sequence. A lot with a gap hands on all sequences that are not full.
What is handed on is dealt to fewer, new lots and packed again, as long as that
saves sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.text_arrays import slices
from bazaar.llm.token_ids import Vocabulary, encoder
from bazaar.session import cut_lineage

LOT = 4096  # pieces packed together, about
_PIECE = "piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, vocabulary: Vocabulary, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Cut each document's token ids, closed by ``end_id``, into pieces of at most ``capacity``.

    Returns doc_id, piece (from 0), start (ids of the document before it),
    length and ids_crc32 (of the ids as little-endian 32-bit numbers). Only
    longer documents are cut; all their pieces but the first are full.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(shared.value)
        for batch in batches:
            for part in slices(batch, "text", 4_000_000):
                ids, offsets = tokens.encode(part.column("text"))
                rows, piece, start, length, crc = [], [], [], [], []
                for row, (begin, end) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                    own = np.append(ids[begin:end], end_id).astype("<u4")
                    first = (len(own) - 1) % capacity + 1
                    cuts = [0, *range(first, len(own) + 1, capacity)]
                    for number, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                        rows.append(row), piece.append(number), start.append(a), length.append(b - a)
                        crc.append(zlib.crc32(own[a:b].tobytes()))
                yield pa.record_batch(
                    [part.column("doc_id").take(pa.array(rows)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, {_PIECE}")


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that any packing needs, by two families of dual-feasible functions."""
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1)
    best = -(-int(counts @ size) // capacity)
    many, total = np.cumsum(counts), np.cumsum(counts * size)
    small = np.arange(1, capacity // 2 + 1)  # below this, a length counts as nothing; above capacity less this, as full
    middle = total[capacity - small] - total[small - 1]
    best = max(best, int((-(-middle // capacity) + many[capacity] - many[capacity - small]).max()))
    for k in range(1, 21):  # lengths are rounded down to k-ths, those that hit a (k + 1)-th stay
        scaled = (k + 1) * size
        worth = np.where(scaled % capacity == 0, k * size, scaled // capacity * capacity)
        best = max(best, -(-int(counts @ worth) // (k * capacity)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece: the longest first, each where it leaves the least room."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: dict[int, list[int]] = {}
    rooms, count = 0, 0  # bit k of rooms: some sequence has room for just k more ids
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, own, count = capacity, count, count + 1
        sequence[at], offset[at] = own, capacity - room
        left = room - length
        if left:
            by_room.setdefault(left, []).append(own)
            rooms |= 1 << left
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Pack pieces (doc_id, piece, length from 1 to ``capacity``, any more columns) into as few sequences as it can.

    Adds sequence_id (unique, not gapless) and offset (the piece's place in
    its sequence; a sequence's pieces leave no gap). Equal rows are packed each
    on its own. No pieces give no sequences.
    """
    whole = cut_lineage(pieces.withColumn("number", F.monotonically_increasing_id()))
    full = whole.where(F.col("length") == capacity).withColumn("sequence_id", -F.col("number") - 1).withColumn("offset", F.lit(0).cast("long"))
    packed = full.drop("number")
    rest, step = whole.where(F.col("length") < capacity), 0
    open_, sequences = None, None  # what the last lots handed on, and in how many sequences it lay
    while True:
        count = rest.count()
        if not count:
            return packed
        result = cut_lineage(_pack_lots(rest, -(-count // LOT), step, capacity))
        if open_ is not None and result.select("sequence_id").distinct().count() >= sequences:
            return packed.unionByName(open_.drop("number"))
        packed = packed.unionByName(result.where("NOT handed_on").drop("handed_on", "number"))
        open_ = result.where("handed_on").drop("handed_on")
        sequences = open_.select("sequence_id").distinct().count()
        rest, step = open_.drop("sequence_id", "offset"), step + 1


def _pack_lots(pieces: DataFrame, lots: int, step: int, capacity: int) -> DataFrame:
    """Pack each lot by itself; ``handed_on`` marks the sequences to be packed again."""

    def run(group: pa.Table) -> pa.Table:
        lengths = group.column("length").to_numpy()
        sequence, offset = best_fit(lengths, capacity)
        fill = np.bincount(sequence, lengths)
        if lots == 1:
            open_ = np.zeros(len(fill), bool)
        elif len(fill) > fewest_sequences(lengths, capacity):
            open_ = fill < capacity
        else:
            open_ = np.arange(len(fill)) == fill.argmin()
        first = (step << 56) + (group.column("lot")[0].as_py() << 24)
        columns = {name: group.column(name) for name in group.column_names if name != "lot"}
        return pa.table(columns | {"sequence_id": sequence + first, "offset": offset, "handed_on": open_[sequence]})

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("lot", F.pmod(F.xxhash64("number", F.lit(step)), F.lit(lots)))
    return dealt.groupBy("lot").applyInArrow(run, f"{schema}, sequence_id long, offset long, handed_on boolean")
