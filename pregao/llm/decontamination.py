"""Benchmark decontamination: find passages of test items inside training documents.

Both sides are lower-cased (A-Z) and cut into words of digits, letters and
non-ASCII characters.  Every run of ten words of an item is a window; a shorter
item is one window.  The set of windows is sent to all tasks in blocks of
bounded size, usually one.  A task hashes the word windows of its documents by
rolling sums, looks the hashes up in the set and compares the words themselves
before it reports a hit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.llm.texts import LOWER, documents, neutral_names, span_hashes, stored, table, text_chunks, word_spans

WINDOW_WORDS = 10
BLOCK_WINDOWS = 250_000  # about 40 MB in a Python worker

_WORD = np.zeros(256, bool)
_WORD[ord("0") : ord("9") + 1] = True
_WORD[ord("a") : ord("z") + 1] = True
_WORD[128:] = True
_FLAG_BITS = 20


def _window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive words."""
    first = np.arange(max(0, len(words) - length + 1))
    return span_hashes(words, first, first + length)


@dataclass
class WindowSet:
    """Windows by their words, with the items that hold them, and their hashes by window length."""

    items: dict[bytes, list[str]]
    hashes: dict[int, np.ndarray] = field(default_factory=dict)
    flags: dict[int, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        by_length: dict[int, list[int]] = {}
        for window in self.items:
            data = np.frombuffer(window, np.uint8)
            starts, ends, _ = word_spans(_WORD[data], np.array([0, len(data)]))
            by_length.setdefault(len(starts), []).append(_window_hashes(span_hashes(data, starts, ends), len(starts))[0])
        for length, found in by_length.items():
            self.hashes[length] = np.unique(np.array(found, np.uint64))
            self.flags[length] = np.zeros(1 << _FLAG_BITS, bool)
            self.flags[length][self.hashes[length] >> np.uint64(64 - _FLAG_BITS)] = True

    def candidates(self, words: np.ndarray, length: int) -> np.ndarray:
        """First words of the runs whose hash is in the set."""
        hashes = _window_hashes(words, length)
        at = np.flatnonzero(self.flags[length][hashes >> np.uint64(64 - _FLAG_BITS)])
        known = self.hashes[length]
        place = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
        return at[known[place] == hashes[at]]


def item_windows(items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct ``(window, item_id)`` of the items' texts, words joined by a space; null ids are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, windows, of = batch.column("item_id").to_pylist(), [], []
            for first, last, data, offsets in text_chunks(batch.column("text")):
                data = LOWER[data]
                starts, ends, upto = word_spans(_WORD[data], offsets)
                for i in range(last - first):
                    words = [data[s:e].tobytes() for s, e in zip(starts[upto[i] : upto[i + 1]], ends[upto[i] : upto[i + 1]], strict=True)]
                    found = {b" ".join(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
                    windows += found
                    of += [ids[first + i]] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(windows, pa.binary()), pa.array(of, pa.string())], names=["window", "item_id"])

    rows = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id IS NOT NULL")
    return rows.mapInArrow(run, "window binary, item_id string").distinct()


def _marked(docs: DataFrame, windows: WindowSet, known: bool) -> DataFrame:
    """Add ``n_words``, the hit word ranges ``spans`` and the ``items`` found, or extend those columns."""
    shared = docs.sparkSession.sparkContext.broadcast(windows)
    added = "n_words long, spans array<int>, items array<string>"
    keep = [c for c in docs.columns if not (known and c in ("n_words", "spans", "items"))]
    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep), added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = shared.value
        for batch in batches:
            n_words = np.zeros(batch.num_rows, np.int64)
            spans = batch.column("spans").to_pylist() if known else [[] for _ in range(batch.num_rows)]
            items = batch.column("items").to_pylist() if known else [[] for _ in range(batch.num_rows)]
            for first, last, data, offsets in text_chunks(batch.column("text")):
                data = LOWER[data]
                starts, ends, upto = word_spans(_WORD[data], offsets)
                n_words[first:last] = np.diff(upto)
                words, found = span_hashes(data, starts, ends), {}
                for length in windows.hashes:
                    at = windows.candidates(words, length)
                    rows = np.searchsorted(upto, at, side="right") - 1
                    inside = at + length <= upto[rows + 1]
                    for i, row in zip(at[inside].tolist(), rows[inside].tolist(), strict=True):
                        text = b" ".join(data[starts[k] : ends[k]].tobytes() for k in range(i, i + length))
                        if text in windows.items:
                            ranges, names = found.setdefault(row, ([], set()))
                            ranges.append((i - upto[row], i - upto[row] + length))
                            names.update(windows.items[text])
                for row, (ranges, names) in found.items():
                    old = spans[first + row]
                    spans[first + row] = _joined([*ranges, *zip(old[::2], old[1::2], strict=True)])
                    items[first + row] = sorted(names.union(items[first + row]))
            columns = [batch.column(c) for c in keep]
            added = [pa.array(n_words), pa.array(spans, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([*columns, *added], names=[*keep, "n_words", "spans", "items"])

    return docs.mapInArrow(run, schema)


def _joined(ranges: list[tuple[int, int]]) -> list[int]:
    """Overlapping or touching ranges as one, flattened to start, end, start, end."""
    out: list[int] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], int(end))
        else:
            out += [int(start), int(end)]
    return out


def mark_contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS,
                       block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Every row of ``docs`` with what its ``text`` shares with the ``items`` (``item_id, text``).

    Adds ``n_words``, ``spans`` (word positions as start, end, start, end, ...) and
    ``items`` (sorted ids as strings); columns of these names are replaced.  Null
    texts have no words.  A set of windows larger than one block is scanned for
    block by block, with the same result.
    """
    docs = docs.drop("n_words", "spans", "items")
    windows = stored(item_windows(items, size), "windows")
    blocks = max(1, -(-windows.count() // block_windows))
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        found: dict[bytes, list[str]] = {}
        for row in part.toLocalIterator():
            found.setdefault(bytes(row["window"]), []).append(row["item_id"])
        docs = _marked(docs, WindowSet(found), known=block > 0)
        if block + 1 < blocks:
            docs = stored(docs, "windows")
    return docs


def drop_contaminated(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The documents that share no window with any item, with their columns as they were."""
    docs, restore = neutral_names(docs, {"text"})
    return restore(mark_contamination(docs, items, size).where(F.size("spans") == 0))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document shares with the benchmark.

    Returns ``doc_id, n_words, n_hit`` (words inside an occurrence), ``n_items``,
    ``items_sha256`` (of the sorted ids joined by commas) and ``contaminated``.
    """
    docs = documents(spark, data_dir).select("doc_id", "text")
    marked = mark_contamination(docs, table(spark, data_dir, "benchmark"))
    sign = F.aggregate("spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).alias("by")),
                       lambda a, x: F.struct((a["n"] + a["by"] * x).alias("n"), (-a["by"]).alias("by")))
    return marked.select(
        "doc_id", "n_words", sign["n"].alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
