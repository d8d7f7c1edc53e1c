"""Text quality: a linear classifier over n-gram indicators scaled by naive Bayes ratios.

An indicator says that a document holds an n-gram at least once.  Words give
unigrams and bigrams; beside them stand n-grams of word shapes (letters, digits
and the punctuation around them) and of repetition (a word that equals the one
before), which tell prose from tables, symbol noise and stuttering in any
language.  Each indicator is scaled by the log ratio of its rates in the two
classes, and a hinge-loss linear model is fitted to the scaled rows by dual
coordinate descent.  A logistic curve over held-back rows turns margins into
probabilities.

Fitting uses a bounded sample of labelled documents; scoring reads every text
whole, in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.llm.samples import labelled_sample
from pregao.llm.texts import LOWER, documents, id_fold, mix, reply, span_hashes, table, text_chunks, word_spans

BUCKET_BITS = 18
SAMPLE_ROWS = 12_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Letters and high bytes fold to one class per case, digits to another; punctuation keeps its value.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE[ord("a") : ord("z") + 1] = ord("a")
_SHAPE[128:] = ord("a")
_SHAPE[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class QualityModel:
    """Weights per feature bucket, and the slope and offset of the probability curve."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


def _collapsed(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte classes with runs of one class shortened to one byte, and the new row offsets."""
    shape = _SHAPE[data]
    shape[_SPACE[data]] = 32
    keep = np.ones(len(shape), bool)
    keep[1:] = shape[1:] != shape[:-1]
    starts = offsets[:-1]
    keep[starts[starts < len(shape)]] = True
    return shape[keep], np.concatenate(([0], np.cumsum(keep)))[offsets]


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and buckets of the distinct n-grams of each text, sorted by row."""
    if len(data) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found = []

    def add(hashes: np.ndarray, rows: np.ndarray, kind: int) -> None:
        buckets = mix(hashes + np.uint64(kind)) >> np.uint64(64 - BUCKET_BITS)
        found.append((rows << BUCKET_BITS) | buckets.astype(np.int64))

    def pairs(hashes: np.ndarray, rows: np.ndarray, kind: int) -> None:
        same = rows[1:] == rows[:-1]
        both = hashes[:-1] * np.uint64(31) + hashes[1:]
        add(both[same], rows[1:][same], kind)

    starts, ends, upto = word_spans(~_SPACE[data], offsets)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(upto))
    words = span_hashes(LOWER[data], starts, ends)
    add(words, rows, 1)
    pairs(words, rows, 2)
    again = np.zeros(len(words), np.uint64)
    again[1:] = (words[1:] == words[:-1]) & (rows[1:] == rows[:-1])
    pairs(again, rows, 3)
    shape, cuts = _collapsed(data, offsets)
    starts, ends, upto = word_spans(shape != 32, cuts)
    rows = np.repeat(np.arange(len(cuts) - 1), np.diff(upto))
    shapes = span_hashes(shape, starts, ends)
    add(shapes, rows, 4)
    pairs(shapes, rows, 5)
    keys = np.unique(np.concatenate(found))
    return keys >> BUCKET_BITS, keys & ((1 << BUCKET_BITS) - 1)


def descend(cols: np.ndarray, values: np.ndarray, ptr: np.ndarray, sign: np.ndarray, size: int,
            cost: float = 1.0, passes: int = 60, tolerance: float = 1e-3) -> np.ndarray:
    """Dual coordinate descent for the L2-regularised hinge loss; the last weight is the bias."""
    weights, alpha = np.zeros(size + 1), np.zeros(len(sign))
    norms = np.add.reduceat(np.append(values**2, 0), ptr[:-1]) * (np.diff(ptr) > 0) + 1
    order = np.random.default_rng(7)
    for _ in range(passes):
        worst = 0.0
        for i in order.permutation(len(sign)):
            at, by = cols[ptr[i] : ptr[i + 1]], values[ptr[i] : ptr[i + 1]]
            gradient = sign[i] * (weights[at] @ by + weights[size]) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0.0), cost)
            step = (new - alpha[i]) * sign[i]
            if step:
                weights[at] += step * by
                weights[size] += step
                worst = max(worst, abs(step))
                alpha[i] = new
        if worst < tolerance * cost:
            break
    return weights


def _curve(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the margins, by Newton steps."""
    slope, offset = 1.0, 0.0
    x = np.stack([margin, np.ones_like(margin)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * margin + offset, -30, 30)))
        gradient = x @ (p - good) + [1e-2 * (slope - 1), 1e-2 * offset]
        hessian = (x * (p * (1 - p))) @ x.T + 1e-2 * np.eye(2)
        change = np.linalg.solve(hessian, gradient)
        slope, offset = slope - change[0], offset - change[1]
        if np.abs(change).max() < 1e-6:
            break
    return float(slope), float(offset)


def fit(sample: DataFrame) -> QualityModel:
    """Fit to a bounded sample of ``(text, label)`` rows with labels 0 and 1.

    With one class or no rows, every text gets the sample's share of label 1
    (one half without rows).
    """
    size = 1 << BUCKET_BITS

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            for first, last, data, offsets in text_chunks(batch.column("text")):
                of, cols = features(data, offsets)
                cuts = np.searchsorted(of, np.arange(last - first + 1))
                lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(cols, pa.int32()))
                yield pa.RecordBatch.from_arrays([pa.array(labels[first:last], pa.int32()), lists], names=["label", "cols"])

    got = sample.mapInArrow(rows, "label int, cols array<int>").toArrow().combine_chunks()
    good = got.column("label").to_numpy() > 0
    n, positives = len(good), int(good.sum())
    if positives in (0, n):
        rate = (positives + 0.5) / (n + 1)
        return QualityModel(np.zeros(size), 0.0, 1.0, float(np.log(rate / (1 - rate))))
    lists = pa.concat_arrays(got.column("cols").chunks)
    ptr, cols = lists.offsets.to_numpy().astype(np.int64), lists.values.to_numpy()
    each = np.repeat(np.arange(n), np.diff(ptr))
    with_good = np.bincount(cols[good[each]], minlength=size) + 1.0
    with_bad = np.bincount(cols[~good[each]], minlength=size) + 1.0
    ratio = np.log((with_good / (positives + 2)) / (with_bad / (n - positives + 2)))
    ratio[with_good + with_bad < 5] = 0  # seen in fewer than three texts
    length = np.sqrt(np.maximum(np.bincount(each, ratio[cols] ** 2, n), 1e-12))
    values = ratio[cols] / length[each]
    back = np.arange(n) % 5 == 0  # rows kept back for the probability curve

    def margins(weights: np.ndarray) -> np.ndarray:
        return np.bincount(each, weights[cols] * values, n) + weights[size]

    def fitted(use: np.ndarray) -> np.ndarray:
        chosen = use[each]
        cuts = np.concatenate(([0], np.cumsum(np.diff(ptr)[use])))
        return descend(cols[chosen], values[chosen], cuts, np.where(good[use], 1.0, -1.0), size)

    slope, offset = _curve(margins(fitted(~back))[back], good[back].astype(float))
    weights = fitted(np.ones(n, bool))
    return QualityModel(np.stack([weights[:size] * ratio, ratio**2]), float(weights[size]), slope, offset)


def score(docs: DataFrame, model: QualityModel, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of every row and the ``score`` of its ``text``, 0 to 1; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = ", ".join(f"`{k}` {docs.schema[k].dataType.simpleString()}" for k in keep) + ", score double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            margin = np.full(batch.num_rows, model.bias)
            for first, last, data, offsets in text_chunks(batch.column("text")):
                rows, cols = features(data, offsets)
                if model.weights.ndim == 2 and len(rows):
                    total = np.bincount(rows, model.weights[0][cols], last - first)
                    length = np.sqrt(np.maximum(np.bincount(rows, model.weights[1][cols], last - first), 1e-12))
                    margin[first:last] += total / length
            yield reply(batch, keep, score=pa.array(model.probability(margin)))

    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, schema)


def quality_scores(spark: SparkSession, data_dir: str, held_out: Column | None = None,
                   cut: float = 0.7, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Score every document; ``predicted`` is 1 from ``cut`` on.

    Labels of documents under ``held_out`` (by default a quarter of the ids) are
    never used.  Returns ``doc_id, held_out, score, predicted``, a row per input row.
    """
    held_out = id_fold(4) == 2 if held_out is None else held_out
    docs = documents(spark, data_dir)
    model = fit(labelled_sample(docs, table(spark, data_dir, "labels"), "quality", ~held_out, sample_rows))
    return score(docs, model, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= cut).cast("int").alias("predicted")
    )
