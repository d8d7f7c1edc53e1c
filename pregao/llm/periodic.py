"""Passages that repeat word for word, over and over: find them and keep their first turn.

A run is a stretch of consecutive words with a smallest period ``q`` (words ``q``
apart are the same) that holds the period several times and ends where the
next word, on either side, breaks it.

Words are read in order.  An earlier occurrence of a word, ``q`` words back, adds one
to the match length of lag ``q``; a lag without an occurrence at the next word has
ended, and if its match was long enough it is a run.  In a long text a frequent
word has thousands of earlier occurrences, nearly all by chance.  So what is looked
up is the last occurrence of the passage of 1, 2, 4, ... words that ends there, and
only lags between half that length and all of it count.  That loses nothing: inside a
run of period ``q`` the last occurrence of a passage of ``q`` or more words is exactly
``q`` words back, since anything nearer would make the period smaller.  It leaves
ordinary text with next to no lags to follow.

Each text is read whole in one pass without a shuffle.  Null texts have no words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.llm.texts import text_chunks

LEAST_WORDS = 6
LEAST_TIMES = 4  # turns of the period; at least 3

Run = tuple[int, int, int]  # first word, words, period

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _occurrences(words: np.ndarray, farthest: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For passages of 1, 2, 4, ... words: where they end, how far back they last occurred, and their length."""
    at, names, size = np.arange(len(words)), words, 1
    while len(at) and size // 2 < farthest:
        order = np.argsort(names, kind="stable")
        place, name = at[order], names[order]
        again = name[1:] == name[:-1]
        lag = np.diff(place)
        near = again & (lag > size // 2) & (lag <= size)
        yield place[1:][near], lag[near], size
        # A passage of twice the length can only repeat where both halves do.
        repeats = np.append(again, False) | np.append(False, again)
        known = np.full(len(words), -1)
        known[place[repeats]] = np.append(0, np.cumsum(~again))[repeats]
        at = np.flatnonzero(known >= 0)
        at = at[at >= size]
        at = at[known[at - size] >= 0]
        names = known[at - size] * len(words) + known[at]
        size *= 2


def find_runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> list[Run]:
    """The runs among ``words``, given as small integers, by start and then period."""
    seen = [(int(i), int(q), size) for at, lags, size in _occurrences(words, len(words) // least_times) for i, q in zip(at, lags, strict=True)]
    active: dict[int, tuple[int, int]] = {}  # lag: first and last word of its match
    runs: list[Run] = []

    def end_before(i: int) -> None:
        for q in [q for q, (_, last) in active.items() if last < i]:
            first, last = active.pop(q)
            length = last + 1 - first + q
            if length >= max(least_words, least_times * q):
                runs.append((first - q, length, q))

    for i, q, size in sorted(seen):
        end_before(i - 1)
        active[q] = (active[q][0] if q in active else i + 1 - size, i)
    end_before(len(words))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapse_runs(docs: DataFrame, keep: list[str], least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> DataFrame:
    """The ``keep`` columns of every row, the ``runs`` of its ``text`` and the ``collapsed`` text.

    That text holds the words outside runs and the first period of every run, joined by one space.
    """
    fields = ", ".join(f"`{k}` {docs.schema[k].dataType.simpleString()}" for k in keep)
    schema = f"{fields}, runs array<struct<start: long, length: long, period: long>>, collapsed string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, ends in text_chunks(batch.column("text")):
                found, texts = [], []
                for i in range(last - first):
                    words = data[ends[i] : ends[i + 1]].tobytes().split()
                    numbers = defaultdict(count().__next__)
                    runs = find_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), least_words, least_times)
                    if runs:
                        kept = np.ones(len(words), bool)
                        for start, length, period in runs:
                            kept[start + period : start + length] = False
                        words = [words[k] for k in np.flatnonzero(kept)]
                    found.append([{"start": s, "length": n, "period": q} for s, n, q in runs])
                    texts.append(b" ".join(words))
                columns = [batch.column(k).slice(first, last - first) for k in keep]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(found, RUNS), pa.array(texts, pa.string())], names=[*keep, "runs", "collapsed"])

    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document, how many runs it has, the one with most turns of its period, and digests of all runs and of the collapsed text.

    Of equal turns the smallest start counts, then the smallest period.  The digests
    are SHA-256 of ``start,length,period`` lines and of the text.
    """
    found = collapse_runs(docs, ["doc_id"])
    # Quotients of whole numbers this small differ as doubles wherever they differ at all.
    rated = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("turns"), (-r["start"]).alias("s"), (-r["period"]).alias("p"), r["length"].alias("n")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    best = found.withColumn("best", F.array_max(rated))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.s")).alias("start"), F.col("best.n").alias("length"), (-F.col("best.p")).alias("period"),
        F.expr("(1000 * best.n) div -best.p").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
