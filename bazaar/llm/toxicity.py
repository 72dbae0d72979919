"""Toxicity scores from subword embeddings averaged into a linear softmax.

A word's vector is the mean of the vectors of its character n-grams, so a
misspelt or inflected word shares most of its vector with the words it comes
from. The vectors of a few neighbouring words are averaged into a linear
softmax, and a text is as toxic as its most toxic stretch: one insult in a
very long text counts as much as in a short one. Vectors and softmax are
trained together on whole texts, whose labels say nothing about the place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.labelled import LabelledTexts, held_out
from bazaar.llm.text_arrays import LOWER, gather, gram_hashes, slices, span_hashes, utf8, word_spans

GRAM_SIZES = (3, 4, 5)
BUCKETS = 1 << 21
LEAST_TEXTS = 3  # n-grams of fewer fitted texts keep a zero vector: they could only memorise
WIDTH = 8  # length of a vector
STRETCH = 2  # neighbouring words averaged at a time
DECAY = 3e-4
_EDGE = np.uint8(0x20)  # stands before and after each word, so that n-grams know its ends


@dataclass(frozen=True)
class ToxicityModel:
    """``weights``: what each n-gram adds to the log-odds of its word (its vector times the softmax weights)."""

    weights: np.ndarray
    bias: float


def _distinct_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the distinct lower-cased words with their offsets, the words of all texts as numbers, texts' starts."""
    data, offsets = utf8(column)
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets)
    _, kept, words = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    lengths = ends[kept] - starts[kept]
    padded = np.full(int(lengths.sum()) + 2 * len(kept), _EDGE)
    begins = np.cumsum(lengths + 2) - lengths - 2
    inner = np.arange(int(lengths.sum())) + np.repeat(2 * np.arange(len(kept)) + 1, lengths)
    padded[inner] = gather(data, starts[kept], lengths)
    return padded, np.append(begins, len(padded)), words, first


def _grams(padded: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every n-gram of every word as a bucket, and the word that it belongs to."""
    word = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    end = begins[1:][word]
    at = np.arange(len(padded))
    buckets, owners = [], []
    for size in GRAM_SIZES:
        inside = np.flatnonzero(at + size <= end)
        buckets.append((gram_hashes(padded, size)[inside] % np.uint64(BUCKETS)).astype(np.int64))
        owners.append(word[inside])
    return np.concatenate(buckets), np.concatenate(owners)


def _stretches(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end (in words) of the stretches of each text, half overlapping, and the first stretch of each text."""
    counts = np.diff(first)
    step = STRETCH // 2
    number = np.maximum(1, -(-(counts - STRETCH) // step) + 1)
    firsts = np.concatenate([[0], np.cumsum(number)])
    within = np.arange(firsts[-1]) - np.repeat(firsts[:-1], number)
    starts = np.repeat(first[:-1], number) + within * step
    return starts, np.minimum(starts + STRETCH, np.repeat(first[1:], number)), firsts


def fit(texts: list[str], toxic: list[int], steps: int = 120, rate: float = 0.1, seed: int = 7) -> ToxicityModel:
    """Train vectors and softmax together by full-batch Adam.

    At first all stretches of a text share its label's pull, then more and
    more the ones that look most toxic. Without texts of both labels there is
    nothing to learn, and every text scores the share of toxic ones (0 if none).
    """
    y = np.asarray(toxic, np.float64)
    if not len(y) or y.min() == y.max():
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 20.0 * (2 * y.mean() - 1) if len(y) else -20.0)
    padded, begins, words, first = _distinct_words(pa.array(texts, pa.large_string()))
    buckets, owners = _grams(padded, begins)
    n_words, per_word = len(begins) - 1, np.maximum(1, np.bincount(owners, minlength=len(begins) - 1))
    in_texts = np.bincount(np.unique(np.repeat(np.arange(len(y)), np.diff(first)) * n_words + words) % n_words, minlength=n_words)
    common = np.bincount(buckets, in_texts[owners], BUCKETS)[buckets] >= LEAST_TEXTS
    (used, buckets), owners = np.unique(buckets[common], return_inverse=True), owners[common]
    starts, ends, firsts = _stretches(first)
    length = np.maximum(1, ends - starts)
    text = np.repeat(np.arange(len(y)), np.diff(firsts))
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (len(used), WIDTH))
    softmax = rng.normal(0, 1, (WIDTH, 2))
    bias = np.zeros(2)
    importance = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (vectors, softmax, bias)]
    for step in range(1, steps + 1):
        sharpness = 3.0 * min(1.0, step / (0.6 * steps))
        margin = vectors @ (softmax[:, 1] - softmax[:, 0])  # class 1 against class 0; the softmax of two classes needs no more
        by_word = np.bincount(owners, margin[buckets], n_words) / per_word
        sums = np.concatenate([[0.0], np.cumsum(by_word[words])])
        odds = (sums[ends] - sums[starts]) / length + bias[1] - bias[0]
        share = np.exp(sharpness * (odds - np.maximum.reduceat(odds, firsts[:-1])[text]))
        share /= np.add.reduceat(share, firsts[:-1])[text]
        pooled = np.add.reduceat(share * odds, firsts[:-1])
        error = importance * (1 / (1 + np.exp(-pooled)) - y)
        pull = error[text] * share / length
        change = np.bincount(starts, pull, len(words) + 1) - np.bincount(ends, pull, len(words) + 1)
        to_word = np.bincount(words, np.cumsum(change)[:-1], n_words) / per_word
        to_gram = np.bincount(buckets, to_word[owners], len(used))
        along = vectors.T @ to_gram
        slopes = (
            np.outer(to_gram, softmax[:, 1] - softmax[:, 0]) + DECAY * vectors,
            np.stack([-along, along], axis=1),
            np.array([-error.sum(), error.sum()]),
        )
        for parameter, slope, (mean, square) in zip((vectors, softmax, bias), slopes, moments, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            parameter -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = vectors @ (softmax[:, 1] - softmax[:, 0])
    return ToxicityModel(weights, float(bias[1] - bias[0]))


def score(model: ToxicityModel, column: pa.Array) -> np.ndarray:
    """The probability that each text is toxic, by its most toxic stretch; a text without words has the bias alone."""
    padded, begins, words, first = _distinct_words(column)
    if not len(column):
        return np.zeros(0)
    buckets, owners = _grams(padded, begins)
    n_words = len(begins) - 1
    by_word = np.bincount(owners, model.weights[buckets], n_words) / np.maximum(1, np.bincount(owners, minlength=n_words))
    sums = np.concatenate([[0.0], np.cumsum(by_word[words])])
    starts, ends, firsts = _stretches(first)
    odds = (sums[ends] - sums[starts]) / np.maximum(1, ends - starts)
    return 1 / (1 + np.exp(-(np.maximum.reduceat(odds, firsts[:-1]) + model.bias)))


def score_toxicity(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.5, sample: LabelledTexts = LabelledTexts()
) -> DataFrame:
    """Score every whole text for toxicity: doc_id, held_out, score (0 to 1) and predicted (score >= threshold).

    ``labels`` holds doc_id and ``toxic`` (0 or 1); other values and ids
    without a text teach nothing. The model is fitted on ``sample``, a bounded
    number of labelled texts outside the held-out fold, and sent to the tasks;
    its size does not depend on the data. Null and empty texts score by the
    bias alone. Repeated documents come out once per row, with equal scores.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(*sample.collect(docs, labels, "toxic")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.record_batch([part.column("doc_id"), pa.array(score(model.value, part.column("text")))], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, score double")
    return scored.select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
