"""Shared pieces of the document operators: reading tables and working on text as bytes.

Operators that need Python receive Arrow batches.  ``text_chunks`` hands out a
batch's string column as one flat UTF-8 byte array with row offsets, in pieces
of bounded size, so that NumPy works on megabytes at a time and a batch of long
texts never needs many times its own size in memory.  A text is never split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.plans.common import new_work_folder

CHUNK_BYTES = 1 << 20

# Bytes 0x41-0x5A become 0x61-0x7A; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LOWER_TABLE = LOWER.tobytes()

# An odd multiplier has an inverse modulo 2**64, which makes hashes of slices position-free.
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a result that several steps reuse to the shared checkpoint folder and read it back.

    A lost executor then repeats none of the steps before it, and the planner
    knows the table's true size when it chooses a join.  The folder stays for as
    long as results may be read from it; age it out with the checkpoints.
    """
    folder = new_work_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def neutral_names(docs: DataFrame, used: set[str]) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """``docs`` with columns other than the ``used`` ones renamed, and a function that brings the names back.

    A caller's columns then never clash with those an operator adds.  The function
    drops the latter, except for those it is given by name.
    """
    names = [c if c in used else f"_{i}" for i, c in enumerate(docs.columns)]

    def restore(df: DataFrame, *added: str) -> DataFrame:
        return df.select(*[F.col(a).alias(b) for a, b in zip(names, docs.columns, strict=True)], *added)

    return docs.toDF(*names), restore


def id_fold(folds: int, key: str = "doc_id") -> Column:
    """``crc32`` of the id's decimal text modulo ``folds``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and its ``n + 1`` row offsets into them; nulls are empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32) if offsets else np.zeros(1, np.int64)
    ends = ends[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if len(ends) == 0:
        ends = np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw, ends


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, end row, bytes, offsets)`` for runs of whole rows of about ``limit`` bytes."""
    raw, ends = string_buffers(column)
    first, rows = 0, len(column)
    while first < rows:
        last = int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1
        last = min(rows, max(last, first + 1))
        yield first, last, raw[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def _powers(of: int, n: int) -> np.ndarray:
    known = _POWERS.get(of)
    if known is None or len(known) < n:
        size = max(n, CHUNK_BYTES + 1)
        steps = np.full(size, of, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if size <= 8 * CHUNK_BYTES:
            _POWERS[of] = known
    return known[:n]


def word_spans(is_word: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of maximal runs of word bytes that stay inside a row, and words up to each row offset."""
    n = len(is_word)
    if n == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    starts_here = is_word.copy()
    starts_here[1:] &= ~is_word[:-1]
    ends_here = is_word.copy()
    ends_here[:-1] &= ~is_word[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    starts_here[cuts] = is_word[cuts]
    ends_here[cuts - 1] = is_word[cuts - 1]
    starts = np.flatnonzero(starts_here)
    return starts, np.flatnonzero(ends_here) + 1, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each byte span, equal for equal spans wherever they stand."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=total[1:])
    out = (total[ends] - total[starts]) * _powers(_INVERSE, len(data) + 1)[starts]
    return mix(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def reply(batch: pa.RecordBatch, keep: list[str], **columns: pa.Array) -> pa.RecordBatch:
    """The named columns of a batch followed by new ones."""
    arrays = [batch.column(batch.schema.get_field_index(k)) for k in keep]
    return pa.RecordBatch.from_arrays([*arrays, *columns.values()], names=[*keep, *columns])
