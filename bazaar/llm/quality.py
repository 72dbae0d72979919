"""Quality scores from document statistics, by ridge regression on random Fourier features.

Random cosines of the statistics approximate a Gaussian kernel, so a linear
fit on them follows curved borders between good and bad texts. The fit needs
only sums over all labelled texts (the normal equations), which partitions add
up by themselves. Sums are kept by fold: each fold is scored by a model fitted
without it, and those scores calibrate the final one (isotonic regression).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.labelled import FOLDS, fold, held_out
from bazaar.llm.text_arrays import slices, span_hashes, utf8, word_spans
from bazaar.session import cut_lineage

FEATURES = 127
RIDGE = 1e-3  # of the number of fitted texts
BINS = 400  # that scores are sorted into for calibration
_KERNEL_WIDTH = 6.0

_CODES = np.arange(256)
_CLASSES = np.stack(
    [
        (_CODES >= 65) & (_CODES <= 90),  # capitals
        (_CODES >= 97) & (_CODES <= 122),
        (_CODES >= 48) & (_CODES <= 57),
        np.isin(_CODES, list(b".,;:!?'\"-()")),  # usual in prose
        np.isin(_CODES, list(b"#$%&*+/<=>@[\\]^_`{|}~")),
        _CODES >= 128,
        _CODES == 10,
    ]
)


def statistics(column: pa.Array) -> np.ndarray:
    """What each text looks like, whatever it says: lengths, kinds of characters, repetition. A row per text."""
    data, offsets = utf8(column)
    starts, ends, first = word_spans(data, offsets)
    size, words = np.diff(offsets), np.diff(first)
    by_text = lambda values, at: np.diff(np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])[at])
    shares = [by_text(kind[data], offsets) / np.maximum(1, size) for kind in _CLASSES]
    lengths = (ends - starts).astype(np.float64)
    mean = by_text(lengths, first) / np.maximum(1, words)
    spread = np.sqrt(np.maximum(0, by_text(lengths**2, first) / np.maximum(1, words) - mean**2))
    hashes = span_hashes(data, starts, ends)
    again = np.zeros(len(hashes))
    again[1:] = hashes[1:] == hashes[:-1]
    distinct, most = np.zeros(len(words)), np.zeros(len(words))
    for k in np.flatnonzero(words):
        counts = np.unique(hashes[first[k] : first[k + 1]], return_counts=True)[1]
        distinct[k], most[k] = len(counts) / words[k], counts.max() / words[k]
    last, opening = data[ends - 1], data[starts]
    share = lambda values: by_text(values, first) / np.maximum(1, words)
    shown = [
        np.log1p(size), np.log1p(words), np.log1p(mean), np.log1p(spread), distinct * np.log1p(words), most, share(again),
        share(_CLASSES[3][last]), share(_CLASSES[4][last]), share(_CLASSES[0][opening]), share(_CLASSES[0][last] & _CLASSES[0][opening]), share(lengths == 1),
    ]
    return np.stack([*shown, *(np.sqrt(x) for x in shares)], axis=1)


@dataclass(frozen=True)
class _Cosines:
    """Standardises statistics and maps them to random Fourier features and a constant."""

    mean: np.ndarray
    scale: np.ndarray

    def __call__(self, stats: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(11)
        waves = rng.normal(0, 1 / _KERNEL_WIDTH, (len(self.mean), FEATURES)) * np.sqrt(len(self.mean))
        phases = rng.uniform(0, 2 * np.pi, FEATURES)
        near = np.clip((stats - self.mean) / self.scale, -5, 5)
        return np.hstack([np.sqrt(2 / FEATURES) * np.cos(near @ waves / np.sqrt(len(self.mean)) + phases), np.ones((len(stats), 1))])


def _rows(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every whole text for quality: doc_id, held_out, score (0 to 1) and predicted (score >= threshold).

    ``labels`` holds doc_id and ``quality`` (0 or 1); other values, and ids
    without a text, teach nothing, nor do the texts of the held-out fold. All
    other labelled texts are learned from. Without labels of both kinds every
    text scores the share of good ones, or 1 if there are none. Null and empty
    texts are scored like any other, by their statistics. Repeated documents
    come out once per row, with equal scores.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.record_batch([part.column("doc_id"), pa.array(list(statistics(part.column("text"))), pa.list_(pa.float64()))], ["doc_id", "stats"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    stats = cut_lineage(docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {id_type}, stats array<double>"))
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", fold(F.col("doc_id")).cast("int").alias("fold"), F.col("quality").cast("double").alias("good"))
    known = cut_lineage(stats.join(known, "doc_id").select("fold", "good", "stats"))
    score = _calibrated(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch([batch.column("doc_id"), pa.array(score(_rows(batch.column("stats"))))], ["doc_id", "score"])

    scored = stats.mapInArrow(run, f"doc_id {id_type}, score double")
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def _calibrated(known: DataFrame):
    """Fit on all labelled statistics; returns a function from statistics to scores."""
    total, good = known.agg(F.count("*"), F.coalesce(F.sum("good"), F.lit(0.0))).first()
    if not 0 < good < total:
        share = good / total if total else 1.0
        return lambda stats: np.full(len(stats), share)
    spread = known.select(F.posexplode("stats").alias("at", "value")).groupBy("at").agg(F.avg("value"), F.stddev_pop("value")).orderBy("at").collect()
    cosines = _Cosines(np.array([r[1] for r in spread]), np.array([r[2] or 1.0 for r in spread]))
    gram, pull = _normal_equations(known, cosines)
    size = FEATURES + 1
    ridge = np.eye(size) * RIDGE * total
    ridge[-1, -1] = 1e-9 * total
    solve = lambda out: np.linalg.solve(gram.sum(0) - (gram[out] if out else 0) + ridge, pull.sum(0) - (pull[out] if out else 0))
    by_fold = np.stack([solve(k) for k in range(FOLDS)])  # fold 0 is held out and empty, so its model has learned from all

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                raw = np.einsum("ij,ij->i", cosines(_rows(batch.column("stats"))), by_fold[batch.column("fold").to_numpy()])
                yield pa.record_batch([pa.array(np.round(np.clip(raw, -0.5, 1.5) * BINS / 2).astype(np.int32)), batch.column("good")], ["bin", "good"])

    bins = known.mapInArrow(place, "bin int, good double").groupBy("bin").agg(F.count("*").alias("texts"), F.sum("good").alias("good")).orderBy("bin").collect()
    at, value = isotonic(np.array([r["bin"] for r in bins]) * 2 / BINS, np.array([r["good"] for r in bins]), np.array([r["texts"] for r in bins]))
    return lambda stats: np.interp(cosines(stats) @ by_fold[0], at, value)


def _normal_equations(known: DataFrame, cosines: _Cosines) -> tuple[np.ndarray, np.ndarray]:
    """Sums of feature products and of features times label, by fold: added up in each partition, then across."""
    size = FEATURES + 1
    upper = np.triu_indices(size)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOLDS, size, size + 1))
        for batch in batches:
            folds = batch.column("fold").to_numpy()
            both = np.hstack([cosines(_rows(batch.column("stats"))), batch.column("good").to_numpy()[:, None]]) if batch.num_rows else np.zeros((0, size + 1))
            for k in np.unique(folds):
                sums[k] += both[folds == k, :-1].T @ both[folds == k]
        for k in np.flatnonzero(sums.any(axis=(1, 2))):
            values = np.concatenate([sums[k][upper], sums[k][:, -1]])
            yield pa.record_batch([pa.array(np.full(len(values), k, np.int32)), pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values)], ["fold", "cell", "value"])

    cells = known.mapInArrow(add_up, "fold int, cell int, value double").groupBy("fold", "cell").agg(F.sum("value").alias("value")).toArrow()
    sums = np.zeros((FOLDS, len(upper[0]) + size))
    sums[cells.column("fold").to_numpy(), cells.column("cell").to_numpy()] = cells.column("value").to_numpy()
    gram = np.zeros((FOLDS, size, size))
    gram[:, upper[0], upper[1]] = gram[:, upper[1], upper[0]] = sums[:, : len(upper[0])]
    return gram, sums[:, len(upper[0]) :]


def isotonic(at: np.ndarray, good: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising shares of good texts: neighbouring bins whose shares fall are merged, each standing at its mean place."""
    blocks: list[list[float]] = []
    for place, hits, count in zip(at, good, texts, strict=True):
        blocks.append([float(place * count), float(hits), float(count)])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    merged = np.array(blocks)
    return merged[:, 0] / merged[:, 2], merged[:, 1] / merged[:, 2]
