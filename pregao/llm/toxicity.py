"""Toxic text: which of two zstandard dictionaries compresses its windows better.

One dictionary is built from toxic text, one from ordinary text.  Each holds
the windows that are typical of its class, and beginnings that only other windows share:
used by clearly more of the class's documents than chance allows, and several times as
often as in the other class.  A text is cut into windows of a few words (one by default) and every
window is compressed with both dictionaries; what counts is how many bytes the
toxic one saves, and whether that is all of the window.  Windows stand between fixed marks that both dictionaries hold,
so that a known beginning or whole window costs one back-reference.

Windows with a saving are few in a toxic text and turn up in ordinary text by
chance, so a stretch of text is rated by how much better its savings fit the rates of
toxic documents than those of ordinary ones.  A document counts by its worst stretch,
wherever that begins and ends, so ordinary text around a toxic passage does not outweigh
it.  The share of toxic documents at each rating, over all sampled documents and never
falling, gives the score.

Fitting uses a bounded sample of labelled documents; scoring reads every text
whole, in one pass without a shuffle, and compresses each distinct window of a
task once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.llm.samples import labelled_sample
from pregao.llm.texts import LOWER_TABLE, documents, id_fold, neutral_names, reply, string_buffers, table

SAMPLE_ROWS = 12_000
DICTIONARY_BYTES = 4096
LEVEL = 3
# The longest match counts: faster strategies look at one place only, where words that begin alike hide each other.
MATCHING = {"strategy": zstandard.STRATEGY_BTOPT, "min_match": 3, "search_log": 10, "target_length": 64}
MOST_SAVED = 12  # larger savings count as this many bytes
SAVINGS = 2 * MOST_SAVED  # those on all of a window are told apart from those on its beginning
LEAST_EVIDENCE = 12.0  # log-likelihood by which a beginning's use in a class must exceed the other class's rate
CACHED_WINDOWS = 1 << 20

_OPEN, _CLOSE = b"\x01\x02\x03\x04", b"\x05\x06\x07\x08"
_WORDS = re.compile(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
_BEGINNINGS = range(4, 17)  # bytes
_LEVELS = np.linspace(0.5, 24, 48)


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries, the words per window, the rates of each saving in ordinary and toxic text, the score per rating."""

    toxic: bytes
    ordinary: bytes
    window: int
    rates: tuple[np.ndarray, np.ndarray]
    scores: np.ndarray


def windows(text: bytes, size: int) -> list[bytes]:
    """The text's lower-case words in runs of ``size``, the last one shorter."""
    words = _WORDS.findall(text.translate(LOWER_TABLE))
    return words if size == 1 else [b" ".join(words[i : i + size]) for i in range(0, len(words), size)]


def _saving(toxic: bytes, ordinary: bytes) -> Callable[[list[bytes]], np.ndarray]:
    """A function that gives the bytes which the toxic dictionary saves on each window of a text, in order.

    ``MOST_SAVED`` is added where next to nothing is left of the window.
    """
    settings = zstandard.ZstdCompressionParameters.from_level(
        LEVEL, write_content_size=0, write_checksum=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS, **MATCHING
    )

    def compressor(content: bytes) -> Callable[[bytes], bytes]:
        held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(dict_data=held, compression_params=settings).compress

    by_toxic, by_ordinary = compressor(toxic), compressor(ordinary)
    known: dict[bytes, int] = {}

    def savings(found: list[bytes]) -> np.ndarray:
        if len(known) > CACHED_WINDOWS:
            known.clear()
        for window in set(found).difference(known):
            framed = _OPEN + window + _CLOSE
            saved = min(MOST_SAVED, max(0, len(by_ordinary(framed)) - len(by_toxic(framed))))
            known[window] = saved + MOST_SAVED if 0 < saved >= len(window) - 1 else saved
        return np.fromiter(map(known.__getitem__, found), np.int64, len(found))

    return savings


def _beginnings(window: bytes) -> list[bytes]:
    """What a dictionary may hold of a window: its first bytes, or all of it with the closing mark."""
    return [*(window[:k] for k in _BEGINNINGS if k <= len(window)), window + _CLOSE]


def _texts(column: pa.Array) -> Iterator[bytes]:
    raw, ends = string_buffers(column)
    whole = memoryview(raw)
    for i in range(len(column)):
        yield bytes(whole[ends[i] : ends[i + 1]])


def _dictionary(own: Counter, other: Counter, n_own: int, n_other: int, times: float) -> bytes:
    """Whole windows typical of a class, then beginnings of others, the most telling ones last, where references are cheapest."""
    telling = {}
    for piece, n in own.items():
        usual = (other[piece] + 0.5) / (n_other + 1)
        chance = usual * n_own
        if n >= times * chance and n * np.log(n / chance) - (n - chance) >= LEAST_EVIDENCE:
            telling[piece] = n / n_own - usual
    content, taken, covered = b"", set(), set()
    for piece in sorted(telling, key=lambda w: (not w.endswith(_CLOSE), -telling[w], -len(w), w)):
        # A beginning of a window that is held, or of a more telling beginning, would add nothing.
        if piece in covered or taken.intersection(_beginnings(piece)):
            continue
        if len(content) + len(_OPEN + piece) > DICTIONARY_BYTES:
            break
        content = _OPEN + piece + content
        taken.add(piece)
        covered.update(_beginnings(piece))
    return content


def _rating(savings: np.ndarray, rates: tuple[np.ndarray, np.ndarray]) -> int:
    """The level of a text's worst stretch: the greatest log-likelihood ratio between toxic and ordinary rates of savings."""
    ordinary, toxic = rates
    ratios = np.append(0.0, np.log(toxic / ordinary)) - (toxic - ordinary).sum()
    total = np.append(0.0, np.cumsum(ratios[savings]))
    return int(np.searchsorted(_LEVELS, (total - np.minimum.accumulate(total)).max(), side="right"))


def fit(sample: DataFrame, window: int = 1, share: float = 0.01, times: float = 4.0) -> ToxicityModel:
    """Fit to a bounded sample of ``(text, label)`` rows with labels 0 and 1.

    A dictionary takes beginnings that at least ``share`` of its class's documents
    use, ``times`` as often as the other class.  Without rows of both classes
    every text gets the sample's share of label 1 (zero without rows).
    """
    sample = sample.persist()
    sizes = {int(r["label"] > 0): r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return ToxicityModel(_OPEN + _CLOSE, _OPEN + _CLOSE, window, (np.ones(SAVINGS),) * 2, np.full(len(_LEVELS) + 1, float(1 in sizes)))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            kinds = pa.array([k for k in (0, 1) for _ in seen[k]], pa.int32())
            counts = pa.array([n for k in (0, 1) for n in seen[k].values()], pa.int64())
            return pa.RecordBatch.from_arrays([pa.array([*seen[0], *seen[1]], pa.binary()), kinds, counts], names=["piece", "label", "n"])

        seen = Counter(), Counter()
        for batch in batches:
            for text, label in zip(_texts(batch.column("text")), batch.column("label").to_pylist(), strict=True):
                seen[label > 0].update({piece for w in set(windows(text, window)) for piece in _beginnings(w)})
                if len(seen[0]) + len(seen[1]) > CACHED_WINDOWS:
                    yield rows()
                    seen = Counter(), Counter()
        yield rows()

    # Only beginnings that enough documents use leave the cluster: at most 1 / share of those of an average text.
    common = (
        sample.mapInArrow(counted, "piece binary, label int, n long")
        .groupBy("piece")
        .agg(*[F.sum(F.when(F.col("label") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in (0, 1)])
        .where((F.col("n0") >= share * sizes[0]) | (F.col("n1") >= share * sizes[1]))
        .toArrow()
    )
    pieces = common.column("piece").to_pylist()
    counts = [Counter(dict(zip(pieces, common.column(f"n{k}").to_pylist(), strict=True))) for k in (0, 1)]
    toxic = _dictionary(+counts[1], counts[0], sizes[1], sizes[0], times)
    ordinary = _dictionary(+counts[0], counts[1], sizes[0], sizes[1], times)
    size = max(len(toxic), len(ordinary)) + len(_OPEN + _CLOSE)
    fill = (_OPEN + _CLOSE) * (size // len(_OPEN + _CLOSE) + 1)
    toxic, ordinary = (fill[: size - len(x)] + x for x in (toxic, ordinary))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        saving, seen = _saving(toxic, ordinary), np.zeros((2, SAVINGS + 1), np.int64)
        for batch in batches:
            for text, label in zip(_texts(batch.column("text")), batch.column("label").to_pylist(), strict=True):
                seen[int(label > 0)] += np.bincount(saving(windows(text, window)), minlength=SAVINGS + 1)
        yield pa.RecordBatch.from_arrays([pa.array([0, 1], pa.int32()), pa.array(list(seen), pa.list_(pa.int64()))], names=["label", "savings"])

    found = sample.mapInArrow(counts, "label int, savings array<long>").select("label", F.posexplode("savings").alias("saving", "n"))
    savings = np.zeros((2, SAVINGS + 1))
    for label, saved, n in found.groupBy("label", "saving").agg(F.sum("n")).collect():  # a number for each saving and class
        savings[label, saved] = n
    ordinary_rates, toxic_rates = ((x[1:] + 0.5) / (x.sum() + 1000) for x in savings)
    rates = np.minimum(ordinary_rates, toxic_rates), toxic_rates

    def levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        saving = _saving(toxic, ordinary)
        for batch in batches:
            found = [_rating(saving(windows(text, window)), rates) for text in _texts(batch.column("text"))]
            yield reply(batch, ["label"], level=pa.array(found, pa.int32()))

    rated = sample.select("text", (F.col("label") > 0).cast("int").alias("label")).mapInArrow(levels, "label int, level int")
    hits, every = np.zeros(len(_LEVELS) + 1), np.zeros(len(_LEVELS) + 1)
    for level, n, bad in rated.groupBy("level").agg(F.count("*"), F.sum("label")).collect():
        hits[level], every[level] = bad, n
    sample.unpersist()
    # One document a level as the ratio itself predicts it, for levels without any.
    usual = 1 / (1 + np.exp(-np.append(_LEVELS, _LEVELS[-1]) - np.log(sizes[1] / sizes[0])))
    return ToxicityModel(toxic, ordinary, window, rates, rising_share(hits + usual, every + 1))


def rising_share(hits: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The share of hits per level, pooled between neighbours until it never falls."""
    pools: list[list[float]] = []
    for h, t in zip(hits, total, strict=True):
        pools.append([h, t, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            h1, t1, n1 = pools.pop()
            pools[-1] = [pools[-1][0] + h1, pools[-1][1] + t1, pools[-1][2] + n1]
    return np.concatenate([np.full(int(n), h / t) for h, t, n in pools])


def score(docs: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of every row and the ``toxicity`` of its ``text``, 0 to 1; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = ", ".join(f"`{k}` {docs.schema[k].dataType.simpleString()}" for k in keep) + ", toxicity double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        saving = _saving(model.toxic, model.ordinary)
        for batch in batches:
            ratings = [_rating(saving(windows(text, model.window)), model.rates) for text in _texts(batch.column("text"))]
            yield reply(batch, keep, toxicity=pa.array(model.scores[ratings]))

    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, schema)


def toxicity_scores(spark: SparkSession, data_dir: str, held_out: Column | None = None,
                    cut: float = 0.5, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Score every document; ``predicted`` is 1 from ``cut`` on.

    Labels of documents under ``held_out`` (by default a fifth of the ids) are
    never used.  Returns ``doc_id, held_out, score, predicted``, a row per input row.
    """
    held_out = id_fold(5) == 0 if held_out is None else held_out
    docs = documents(spark, data_dir)
    model = fit(labelled_sample(docs, table(spark, data_dir, "labels"), "toxic", ~held_out, sample_rows))
    return score(docs, model, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= cut).cast("int").alias("predicted"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, cut: float = 0.5, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The documents that score under ``cut``, with their columns as they were.

    Labels of a fifth of the ids stay unused, so that the filter can be measured on them.
    """
    model = fit(labelled_sample(docs, labels, "toxic", id_fold(5) != 0, sample_rows))
    docs, restore = neutral_names(docs, {"text"})
    return restore(score(docs, model, docs.columns).where(F.col("toxicity") < cut))
