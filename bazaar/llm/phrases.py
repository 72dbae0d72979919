"""Phrases whose words occur together more often than apart.

Texts are indexed in shards: the places of a shard's words are sorted by the
words that follow, as in the Burrows-Wheeler transform, so that the places of
any phrase lie side by side. From the interval of a phrase, one step gives the
intervals of all phrases that are one word longer, to the left or to the right,
and the length of an interval is the phrase's count. Counts add up over shards.

Most phrases are too rare to matter. Two passes over the texts first add up
bounded sketches of how often phrases occur at most, the longer ones only where
the shorter ones inside them may be common. The index leaves out the others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.text_arrays import LOWER, gather, mix, slices, span_hashes, utf8, word_spans
from bazaar.session import cut_lineage

DEPTH = 4  # words of the longest phrase
SHARD_BYTES = 8_000_000  # of the texts indexed together
CELLS = 2**25  # of a sketch; with more words than about ten times that, rarer phrases are followed too
PASS = 2  # lengths of phrases that share a sketch
_SEGMENT = 2**16  # cells that are added up together

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN = _BREAKS.copy()
_BETWEEN[[0x20, 0x09]] = True


class Shard:
    """Texts as one row of word numbers, with a 0 between pieces that no phrase crosses.

    Words of different languages have different numbers.
    """

    def __init__(self, texts: pa.Array, langs: pa.Array):
        data, offsets = utf8(texts)
        data = LOWER[data]
        starts, ends, first = word_spans(data, offsets, _BETWEEN)
        row = np.repeat(np.arange(len(texts)), np.diff(first))
        letters, lengths = gather(data, starts, ends - starts), np.concatenate([[0], np.cumsum(ends - starts)])
        words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(lengths), pa.py_buffer(letters)]).dictionary_encode()
        langs = langs.cast(pa.large_string()).dictionary_encode()
        self.words, self.langs = words.dictionary, langs.dictionary
        lang = langs.indices.to_numpy()[row]
        self.spoken = np.bincount(lang, minlength=len(self.langs))  # words of each language
        number = words.indices.to_numpy().astype(np.int64) * len(self.langs) + lang + 1
        piece = np.searchsorted(np.flatnonzero(_BREAKS[data]), starts) + row
        at = np.arange(1, len(starts) + 1) + np.cumsum(np.diff(piece, prepend=piece[:1]) > 0)
        self.text = np.zeros((int(at[-1]) if len(at) else 0) + DEPTH + 1, np.int64)
        self.text[at] = number

    def hashes(self) -> Iterator[np.ndarray]:
        """For 1, 2, ... words, a hash of the phrase that starts at each place; 0 where there is none."""
        word, lang = (span_hashes(data, offsets[:-1], offsets[1:]) for data, offsets in map(utf8, (self.words, self.langs)))
        single = np.concatenate([[0], mix(word[:, None] + mix(lang)[None, :]).ravel()]).astype(np.uint64)[self.text]
        phrase = single
        for length in range(1, DEPTH + 1):
            yield phrase
            last = np.append(single[length:], np.zeros(length, np.uint64))
            phrase = np.where((phrase > 0) & (last > 0), mix(phrase * np.uint64(3) + last), np.uint64(0))

    def phrases(self, at: np.ndarray, length: int) -> tuple[pa.Array, pa.Array]:
        """Language and text of the phrases of ``length`` words that start at some places."""
        lang = self.langs.take(pa.array((self.text[at] - 1) % len(self.langs)))
        words = [self.words.take(pa.array((self.text[at + k] - 1) // len(self.langs))) for k in range(length)]
        return lang, pc.binary_join_element_wise(*words, pa.scalar(" ", pa.large_string()))


class WordIndex:
    """The places of a row of word numbers, sorted by the ``DEPTH`` words that start there.

    A phrase is an interval of this order, given by its start and end. As many
    words are sorted by as phrases have, so no text takes longer than others.
    """

    def __init__(self, text: np.ndarray):
        self.text = text
        rank, reach = text, 1
        while reach < DEPTH:
            ahead = np.append(rank[reach:], np.zeros(reach, np.int64))
            key = rank * (int(rank.max(initial=0)) + 1) + ahead
            self.order = np.argsort(key, kind="stable")
            rank = np.empty(len(text), np.int64)
            rank[self.order] = np.cumsum(np.diff(key[self.order], prepend=key[self.order[:1]]) > 0)
            reach *= 2
        self.place = np.empty(len(text), np.int64)
        self.place[self.order] = np.arange(len(text))

    def single(self) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of all words."""
        return self._runs(np.arange(np.count_nonzero(self.text == 0), len(self.text)))

    def left(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of all phrases with one more word on the left."""
        at, owner = self._places(start, end)
        before = self.order[at] - 1
        inside = self.text[before] > 0
        owners = np.full(len(self.text), -1)
        owners[self.place[before[inside]]] = owner[inside]
        at = np.flatnonzero(owners >= 0)
        return self._runs(at, owners[at])

    def right(self, start: np.ndarray, end: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The same on the right of phrases of ``length`` words."""
        at, owner = self._places(start, end)
        after = self.text[self.order[at] + length]
        return self._runs(at[after > 0], owner[after > 0], after[after > 0])

    @staticmethod
    def _places(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = end - start
        owner = np.repeat(np.arange(len(start)), lengths)
        return np.arange(len(owner)) + np.repeat(start - (np.cumsum(lengths) - lengths), lengths), owner

    def _runs(self, at: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of places that share their first word and all of ``same``."""
        if not len(at):
            return at, at
        new = np.diff(self.text[self.order[at]], prepend=-1) != 0
        for values in same:
            new |= np.diff(values, prepend=-1) != 0
        first = np.flatnonzero(new)
        return at[first], at[np.append(first[1:], len(at)) - 1] + 1


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    waiting, size = [], 0
    for batch in batches:
        for part in slices(batch, "text", SHARD_BYTES):
            waiting.append(part)
            size += part.column("text").nbytes
            if size >= SHARD_BYTES:
                yield _shard(waiting)
                waiting, size = [], 0
    if waiting:
        yield _shard(waiting)


def _shard(parts: list[pa.RecordBatch]) -> Shard:
    table = pa.Table.from_batches(parts).combine_chunks()
    return Shard(*(pa.concat_arrays(table.column(name).chunks) for name in ("text", "lang")))


def _may_be_common(shard: Shard, sketches: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1, 2, ... words, the hash of the phrase at each place and whether it may be common.

    It may not if a phrase inside it is rare, or if a cell of its sketch says so.
    Each sketch is for the next ``PASS`` lengths; those without one yet are only
    judged by the phrases inside them.
    """
    common = np.ones(len(shard.text), bool)
    for length, hashes in enumerate(shard.hashes()):
        common = (hashes > 0) & common & (np.append(common[1:], False) if length else True)
        if length < PASS * len(sketches):
            cell = (hashes % np.uint64(CELLS)).astype(np.int64)
            common &= sketches[length // PASS][cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1 > 0
        yield hashes, common


def _sketch(docs: DataFrame, least: int, sketches: list[np.ndarray]) -> np.ndarray:
    """The cells, as bits, that phrases of the next ``PASS`` lengths hit ``least`` times or more."""
    full = min(least, 255)
    known = docs.sparkSession.sparkContext.broadcast(sketches)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, np.uint8)
        lengths = range(PASS * len(known.value), PASS * (len(known.value) + 1))
        for shard in _shards(batches):
            for length, (hashes, common) in enumerate(_may_be_common(shard, known.value)):
                if length in lengths:
                    cell, times = np.unique(hashes[common] % np.uint64(CELLS), return_counts=True)
                    counts[cell] = np.minimum(full, counts[cell] + np.minimum(full, times))
        for segment, own in enumerate(counts.reshape(-1, _SEGMENT)):
            if own.any():
                yield pa.record_batch([pa.array([segment], pa.int32()), pa.array([zlib.compress(own.tobytes(), 1)], pa.binary())], ["segment", "counts"])

    def add(group: pa.Table) -> pa.Table:
        total = np.zeros(_SEGMENT, np.int64)
        for data in group.column("counts"):
            total += np.frombuffer(zlib.decompress(data.as_py()), np.uint8)
        return pa.table({"segment": group.column("segment")[:1], "counts": pa.array([np.packbits(total >= full).tobytes()], pa.binary())})

    schema = "segment int, counts binary"
    common = np.zeros((CELLS // _SEGMENT, _SEGMENT // 8), np.uint8)
    for row in docs.mapInArrow(fill, schema).groupBy("segment").applyInArrow(add, schema).toLocalIterator():
        common[row["segment"]] = np.frombuffer(row["counts"], np.uint8)
    return common.ravel()


def count_phrases(docs: DataFrame, least: int) -> DataFrame:
    """lang, phrase and n of every phrase of up to ``DEPTH`` words that occurs ``least`` times or more in a language.

    The empty phrase stands for all words of the language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text")).where("text != ''")
    sketches: list[np.ndarray] = []
    while len(sketches) * PASS < DEPTH:
        sketches.append(_sketch(texts, least, sketches))
    shared = docs.sparkSession.sparkContext.broadcast(sketches)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "phrase", "n"]
        for shard in _shards(batches):
            spoken = pa.array(shard.spoken, pa.int64())
            yield pa.record_batch([shard.langs.cast(pa.string()), pa.array([""] * len(spoken)), spoken], names)
            index = WordIndex(shard.text)
            start, end = index.single()
            for length, (_, common) in enumerate(_may_be_common(shard, shared.value), 1):
                if length > 1:  # phrases grow on both sides in turn
                    start, end = index.left(start, end) if length % 2 == 0 else index.right(start, end, length - 1)
                known = common[index.order[start]]
                start, end = start[known], end[known]
                lang, phrase = shard.phrases(index.order[start], length)
                yield pa.record_batch([lang.cast(pa.string()), phrase.cast(pa.string()), pa.array(end - start, pa.int64())], names)

    counted = texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counted.where((F.col("n") >= least) | (F.col("phrase") == ""))


def collocations(docs: DataFrame, least: int = 30, most: int = 2000, absorbed: int = 80) -> DataFrame:
    """The ``most`` best phrases of 2 to ``DEPTH`` words in each language (``und`` if null).

    Takes lang and text. A-Z are lower-cased; punctuation and line ends part a
    text into pieces, spaces and tabs a piece into words. Phrases occur
    ``least`` times or more within pieces, overlaps included. A phrase can be
    cut in two parts at several words; its score is 2,000,000 times its count
    by the sum of the parts' counts, rounded down, at the cut where that is
    lowest, or the first of these. Phrases inside a longer one that has at least
    ``absorbed`` per cent of their count are left out.

    Returns lang, rank (from 1), phrase, a (its count), l and r (those of its
    parts), n (words of the language) and score. Ties go to the higher count,
    then to the phrase that sorts first by its bytes. Null and empty texts
    have no words; repeated rows count each.
    """
    counts = cut_lineage(count_phrases(docs, least))
    words = F.split("phrase", " ")
    part = lambda first, length: F.array_join(F.slice("words", first, length), " ")
    phrases = counts.where("phrase != ''").withColumn("words", words).withColumn("length", F.size("words")).where("length > 1").withColumnRenamed("n", "a")
    # A phrase inside one that is two words longer is also inside one that is one word longer and at least as frequent.
    inner = F.explode(F.array(part(F.lit(1), F.col("length") - 1), part(F.lit(2), F.col("length") - 1)))
    longer = phrases.where("length > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    kept = phrases.join(longer, ["lang", "phrase"], "left").where(f"within IS NULL OR CAST(within AS DECIMAL(38, 0)) * 100 < CAST(a AS DECIMAL(38, 0)) * {absorbed}")
    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("length")).alias("rest"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    score = F.expr("CAST(a AS DECIMAL(28, 0)) * 2000000 DIV (CAST(l AS DECIMAL(28, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")
    best = [F.desc("score"), F.desc("a"), "phrase"]
    # Phrases are ranked in lots first, so that no task sorts those of a whole language.
    lots = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*best)
    first = scored.withColumn("rank", F.row_number().over(lots)).where(F.col("rank") <= most)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= most)
    total = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
