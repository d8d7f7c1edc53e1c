"""Language of a text by prediction by partial matching.

For each language, counts of byte contexts of up to three symbols are frozen
after training.  A symbol costs ``-log2`` of its share in the longest context
seen; where it is new to that context, the context's escape probability is paid
(distinct followers over occurrences plus distinct followers) and the next
shorter context decides, down to a uniform guess.  The language under which the
whole text has the shortest code wins.

Text is read as 64 symbols: ASCII letters regardless of case, one separator for
every other ASCII byte, and the most frequent high bytes of the training text.
With so few symbols the cost of every symbol in every context is a table that
all languages share, so that scoring is a lookup per byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.llm.samples import labelled_sample
from pregao.llm.texts import documents, id_fold, reply, text_chunks

SAMPLE_ROWS = 8_000
LEAST_ROWS = 2_000  # of each language, so that rare ones are learned too
SYMBOLS = 64
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the symbol of each byte, the row of each context and the bits of each symbol there."""

    languages: list[str]
    symbols: np.ndarray
    context: np.ndarray
    bits: np.ndarray


def letter_symbols(high_bytes: np.ndarray) -> np.ndarray:
    """The symbol of each byte: 0 for separators, 1 to 26 for letters, then the given high bytes, then the rest."""
    symbols = np.zeros(256, np.int64)
    symbols[ord("a") : ord("z") + 1] = np.arange(1, 27)
    symbols[ord("A") : ord("Z") + 1] = np.arange(1, 27)
    symbols[128:] = SYMBOLS - 1
    own = high_bytes[: SYMBOLS - 28]
    symbols[own] = np.arange(27, 27 + len(own))
    return symbols


def _codes(data: np.ndarray, offsets: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Each byte's symbol with the three before it, of the same text, as one number."""
    at = symbols[data]
    code, shifted = at.copy(), at
    starts = offsets[:-1][offsets[:-1] < len(data)]
    cut = np.zeros(len(data), bool)
    for back in (1, 2, 3):
        shifted = np.concatenate(([0], shifted[:-1]))
        here = starts + back - 1
        cut[here[here < len(data)]] = True
        shifted = np.where(cut, 0, shifted)
        code += shifted << (6 * back)
    return code


def _costs(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Bits of each symbol per context (rows) from counts, escaping to the next shorter context's bits."""
    total, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
    with np.errstate(divide="ignore", invalid="ignore"):
        seen = -np.log2(counts / (total + kinds))
        new = -np.log2(kinds / (total + kinds)) + shorter
    return np.where(total == 0, shorter, np.where(counts > 0, seen, new))


def fit(sample: DataFrame) -> LanguageModel:
    """Freeze the statistics of a bounded sample of ``(text, label)`` rows, ``label`` being the language."""
    sample = sample.persist()

    def high(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256, np.int64)
        for batch in batches:
            for _, _, data, _ in text_chunks(batch.column("text")):
                total += np.bincount(data, minlength=256)
        yield pa.RecordBatch.from_arrays([pa.array(range(256), pa.int32()), pa.array(total)], names=["byte", "n"])

    usual = sample.mapInArrow(high, "byte int, n long").where("byte >= 128").groupBy("byte").agg(F.sum("n").alias("n"))
    usual = [r["byte"] for r in usual.where("n > 0").orderBy(F.desc("n"), "byte").collect()]
    symbols = letter_symbols(np.array(usual, np.int64))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column("text")):
                names, which = np.unique(batch.column("label").to_numpy(zero_copy_only=False)[first:last].astype(str), return_inverse=True)
                keys = (np.repeat(which, np.diff(offsets)) << 24) | _codes(data, offsets, symbols)
                keys, n = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[keys >> 24].tolist(), pa.string()), pa.array(keys & 0xFFFFFF), pa.array(n)], names=["label", "code", "n"]
                )

    # At most one row per language and seen four-symbol string; the sample bounds them.
    got = sample.mapInArrow(counted, "label string, code long, n long").groupBy("label", "code").agg(F.sum("n").alias("n")).toArrow()
    sample.unpersist()
    if not got.num_rows:
        return LanguageModel([], symbols, np.zeros(0, np.int32), np.zeros((0, 0), np.float32))
    names, which = np.unique(np.array(got.column("label").to_pylist(), str), return_inverse=True)
    code, n = got.column("code").to_numpy(), got.column("n").to_numpy()
    kept = np.unique(code >> 6)
    context = np.full(SYMBOLS**3, len(kept), np.int32)
    context[kept] = np.arange(len(kept))
    # Contexts that no language has seen keep the bits of the shorter context, one row per pair of symbols.
    unseen = np.flatnonzero(context == len(kept))
    context[unseen] = len(kept) + unseen % SYMBOLS**2
    bits = np.empty((len(kept) + SYMBOLS**2, SYMBOLS, len(names)), np.float32)
    for k in range(len(names)):
        own, each = code[which == k], n[which == k]
        shorter = np.full((1, SYMBOLS), np.log2(SYMBOLS))
        for order in (0, 1, 2):
            counts = np.bincount(own % SYMBOLS ** (order + 1), each, SYMBOLS ** (order + 1)).reshape(-1, SYMBOLS)
            shorter = _costs(counts, np.tile(shorter, (len(counts) // len(shorter), 1)))
        counts = np.bincount(context[own >> 6].astype(np.int64) * SYMBOLS + own % SYMBOLS, each, len(kept) * SYMBOLS)
        bits[: len(kept), :, k] = _costs(counts.reshape(-1, SYMBOLS), shorter[kept % SYMBOLS**2])
        bits[len(kept) :, :, k] = shorter
    return LanguageModel(names.tolist(), symbols, context, bits.reshape(-1, len(names)))


def _lettered(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text has a letter of any script."""
    lower = data | 32
    plain = np.concatenate(([0], np.cumsum((lower >= 97) & (lower <= 122))))
    found = plain[offsets[1:]] > plain[offsets[:-1]]
    for i in np.flatnonzero(~found & (np.diff(offsets) > 0)):
        found[i] = any(map(str.isalpha, data[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8", "replace")))
    return found


def predict(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of every row, its text's ``lang_pred`` and the ``score`` of that choice.

    The score is the language's posterior probability under equal priors.  Null
    texts and texts without a letter are ``und`` with score 0, as is every text
    if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = ", ".join(f"`{k}` {docs.schema[k].dataType.simpleString()}" for k in keep) + ", lang_pred string, score double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            choice, score = np.full(batch.num_rows, len(model.languages)), np.zeros(batch.num_rows)
            for first, last, data, offsets in text_chunks(batch.column("text")):
                if not model.languages or not len(data):
                    continue
                code = _codes(data, offsets, model.symbols)
                at = model.context[code >> 6].astype(np.int64) * SYMBOLS + code % SYMBOLS
                total = np.zeros((len(data) + 1, len(model.languages)))
                np.cumsum(model.bits[at], axis=0, out=total[1:])
                bits = total[offsets[1:]] - total[offsets[:-1]]
                best = bits.argmin(1)
                odds = np.exp2(-np.minimum(bits - bits.min(1, keepdims=True), 1000)).sum(1)
                known = _lettered(data, offsets)
                choice[first:last] = np.where(known, best, len(model.languages))
                score[first:last] = np.where(known, 1 / odds, 0)
            yield reply(batch, keep, lang_pred=pa.array(names[choice], pa.string()), score=pa.array(score))

    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, schema)


def language_predictions(spark: SparkSession, data_dir: str, held_out: Column | None = None,
                         sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Predict every document's language from its text.

    ``lang`` values of documents under ``held_out`` (by default a third of the ids)
    are never used.  Returns ``doc_id, held_out, lang_pred, score``, a row per input row.
    """
    held_out = id_fold(3) == 1 if held_out is None else held_out
    docs = documents(spark, data_dir)
    model = fit(labelled_sample(docs, docs.select("doc_id", "lang"), "lang", ~held_out, sample_rows, LEAST_ROWS))
    return predict(docs, model, ["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
