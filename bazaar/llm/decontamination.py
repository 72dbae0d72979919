"""Finding benchmark passages in documents, also where some words were replaced.

Fixed masks look at some words of a window and ignore the others. A window of
a document and one of a benchmark item with the same looked-at words have the
same hash, whatever the ignored words are. Around each such hit the two texts
are then compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.text_arrays import mix, slices, span_hashes, utf8, word_spans

# Words of a window that each mask looks at (1) and ignores (0). Any three words
# are ignored together by some mask, so no three replaced words hide a window.
MASKS = (
    *("000011001111", "001100010111", "001111011000", "010000111011", "010101100011"),
    *("010110101100", "011001110100", "100101101010", "100110110001", "101001101001"),
    *("101010100110", "110000011101", "110011010010", "110101000101", "111100001010"),
)
SPAN = 12
RUN = 13  # words in which an overlap shows
EQUAL = 10  # of those, equal at least
SHORTEST = 8  # words of an item that counts anywhere; a shorter one counts on lines of its own
BLOCK_BYTES = 2_000_000  # of benchmark texts, searched for at a time
_MOST_SIEVE_BITS = 25

_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words (letters and digits), where each text's words start, and whether a line starts at each word and at the end."""
    data, offsets = utf8(column)
    starts, ends, first = word_spans(data, offsets, _BETWEEN)
    opens = np.zeros(len(starts) + 1, bool)
    opens[first] = True
    opens[np.searchsorted(starts, np.flatnonzero((data == 10) | (data == 13)))] = True
    return span_hashes(data, starts, ends), first, opens


def _short_masks(length: int) -> list[str]:
    """Masks for items of fewer than ``SPAN`` words; from ``SHORTEST`` words on, each word is ignored by one of them."""
    if length < SHORTEST:
        return ["1" * length]
    return ["".join("0" if k % 3 == gap else "1" for k in range(length)) for gap in range(3)]


def _masked(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash of the looked-at words of the window at each position."""
    count = max(0, len(words) - len(mask) + 1)
    out = np.full(count, np.uint64(int("1" + mask, 2)))
    for k, seen in enumerate(mask):
        if seen == "1":
            out = out * np.uint64(0x9E3779B97F4A7C15) + words[k : k + count]
    return mix(out)


@dataclass(frozen=True)
class _Benchmark:
    """Word hashes of benchmark items, and their window hashes in order with item and place."""

    words: list[np.ndarray]
    masks: list[str]
    hashes: np.ndarray
    item: np.ndarray
    place: np.ndarray
    sieve: np.ndarray  # whether any window hash has these first bits
    shift: np.uint64  # leaves a hash's first bits

    @classmethod
    def of(cls, texts: list[str]) -> "_Benchmark":
        every, first, _ = _words(pa.array(texts, pa.large_string()))
        words = [every[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
        short = sorted({len(w) for w in words if 0 < len(w) < SPAN})  # these must match as a whole
        masks = [*MASKS, *(mask for length in short for mask in _short_masks(length))]
        found = []
        for mask in masks:
            for item, own in enumerate(words):
                if len(own) >= SPAN if mask in MASKS else len(own) == len(mask):
                    hashes = _masked(own, mask)
                    found.append(np.stack([hashes, np.full(len(hashes), item, np.uint64), np.arange(len(hashes), dtype=np.uint64)]))
        hashes, item, place = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.uint64)
        order = np.argsort(hashes)
        bits = min(_MOST_SIEVE_BITS, max(16, (16 * len(hashes)).bit_length()))
        shift = np.uint64(64 - bits)
        sieve = np.zeros(1 << bits, bool)
        sieve[hashes >> shift] = True
        return cls(words, masks, hashes[order], item[order].astype(np.int64), place[order].astype(np.int64), sieve, shift)

    def overlaps(self, column: pa.Array) -> list[tuple[int, int, int, int, int]]:
        """Text, item, first and last word of the overlap in the text, and equal words in it; once for each text and item."""
        words, first, opens = _words(column)
        pairs = []
        for mask in self.masks:
            hashes = _masked(words, mask)
            at = np.flatnonzero(self.sieve[hashes >> self.shift])
            low, high = (np.searchsorted(self.hashes, hashes[at], side=side) for side in ("left", "right"))
            text = np.searchsorted(first, at, side="right") - 1
            real = (high > low) & (at + len(mask) <= first[np.minimum(text + 1, len(first) - 1)])
            if len(mask) < SHORTEST:
                real &= opens[at] & opens[at + len(mask)]
            at, text, low, times = at[real], text[real], low[real], (high - low)[real]
            hit = np.arange(times.sum()) + np.repeat(low - (np.cumsum(times) - times), times)
            pairs.append(np.stack([np.repeat(text, times), self.item[hit], np.repeat(at, times) - self.place[hit]]))
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text, item, start in np.unique(np.concatenate(pairs, axis=1), axis=1).T.tolist():
            found = self._compare(words[first[text] : first[text + 1]], self.words[item], start - int(first[text]))
            if found and found[2] > best.get((text, item), (0, 0, 0))[2]:
                best[text, item] = found
        return [(*pair, *found) for pair, found in best.items()]

    @staticmethod
    def _compare(text: np.ndarray, item: np.ndarray, start: int) -> tuple[int, int, int] | None:
        """Lay the item over the text from word ``start`` on; the overlap is where runs of words mostly agree."""
        begin, end = max(0, start), min(len(text), start + len(item))
        equal = text[begin:end] == item[begin - start : end - start]
        run = min(RUN, len(item))
        need = run - (0 if len(item) < SHORTEST else 1 if len(item) < SPAN else RUN - EQUAL)
        if len(equal) < run:
            return None
        sums = np.concatenate([[0], np.cumsum(equal)])
        good = np.flatnonzero(sums[run:] - sums[:-run] >= need)
        if not len(good):
            return None
        a, b = int(good[0]), int(good[-1]) + run
        return begin + a, begin + b - 1, int(sums[b] - sums[a])


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item.

    Takes documents (doc_id, text) and benchmark (item_id, text). Returns
    doc_id, item_id, first_word and last_word of the overlap in the document
    (words counted from 0) and equal_words in it; the longest overlap for each
    pair. An overlap is a stretch of ``RUN`` words, of which at least ``EQUAL``
    agree. Items of ``SHORTEST`` to ``SPAN`` - 1 words must stand there as a
    whole, with one word replaced at most. Shorter ones could stand anywhere by
    chance: they count only unchanged and on lines of their own, as in a
    document that is just the item. Null and empty texts match nothing, and case
    is ignored. The benchmark is sent to the tasks in blocks of bounded size,
    each searched for in all documents.
    """
    spark = docs.sparkSession
    items = benchmark.where("text IS NOT NULL AND item_id IS NOT NULL").select("item_id", F.lower("text").alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // BLOCK_BYTES))
    doc_type, item_type = docs.schema["doc_id"].dataType, benchmark.schema["item_id"].dataType
    schema = f"doc_id {doc_type.simpleString()}, item_id {item_type.simpleString()}, first_word int, last_word int, equal_words int"

    def search(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        ids = [r["item_id"] for r in rows]
        shared = spark.sparkContext.broadcast((ids, _Benchmark.of([r["text"] for r in rows])))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, items = shared.value
            for batch in batches:
                for part in slices(batch, "text"):
                    found = items.overlaps(part.column("text"))
                    if found:
                        text, item, first, last, equal = zip(*found, strict=True)
                        yield pa.record_batch(
                            [part.column("doc_id").take(pa.array(text)), pa.array([ids[k] for k in item]), *(pa.array(x, pa.int32()) for x in (first, last, equal))],
                            ["doc_id", "item_id", "first_word", "last_word", "equal_words"],
                        )

        return docs.select("doc_id", F.lower("text").alias("text")).mapInArrow(run, schema)

    return reduce(DataFrame.union, [search(block) for block in range(blocks)])
