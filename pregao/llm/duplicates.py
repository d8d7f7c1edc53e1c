"""Exact duplicates by counting quotient filters.

The first 64 bits of a text's SHA-256 are its fingerprint, split into a quotient
and a remainder.  Every task stores the fingerprints it saw as a filter: run
lengths per quotient, the sorted remainders of each run, and a count for each.
Filters of one range of quotients merge without loss by sorted remainders.
Fingerprints with a count above one send their texts on to a comparison of the
texts themselves, which forms the groups.

Texts are equal when they are identical after lower-casing A-Z; null is empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.llm.texts import LOWER_TABLE, documents, stored, string_buffers

REMAINDER_BITS = 32
RANGE_FINGERPRINTS = 2_000_000  # per range of quotients: some 30 MB in the task that merges it
_SIEVE_BITS = 26

FILTER = "range long, quotients binary, runs binary, remainders binary, counts binary"


def _normalised(column: pa.Array) -> Iterator[bytes]:
    raw, ends = string_buffers(column)
    whole = memoryview(raw)
    for i in range(len(column)):
        yield bytes(whole[ends[i] : ends[i + 1]]).translate(LOWER_TABLE)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [hashlib.sha256(text).digest() for text in _normalised(batch.column("text"))]
        prints = np.frombuffer(b"".join(d[:8] for d in digests), ">i8").astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(prints), pa.array([d.hex() for d in digests], pa.string())],
            names=["doc_id", "print", "text_sha256"],
        )


def pack(prints: np.ndarray, counts: np.ndarray) -> dict[str, bytes]:
    """A filter of distinct sorted fingerprints: occupied quotients, their run lengths, remainders and counts."""
    quotients, runs = np.unique(prints >> np.uint64(REMAINDER_BITS), return_counts=True)
    return {
        "quotients": quotients.astype(np.uint32).tobytes(), "runs": runs.astype(np.uint32).tobytes(),
        "remainders": prints.astype(np.uint32).tobytes(), "counts": counts.astype(np.int64).tobytes(),
    }


def unpack(quotients: bytes, runs: bytes, remainders: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints and counts of a filter, sorted by fingerprint."""
    high = np.repeat(np.frombuffer(quotients, np.uint32).astype(np.uint64), np.frombuffer(runs, np.uint32))
    return (high << np.uint64(REMAINDER_BITS)) | np.frombuffer(remainders, np.uint32), np.frombuffer(counts, np.int64)


def merge(prints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints, sorted, with their counts added up."""
    order = np.argsort(prints, kind="stable")
    prints, first = np.unique(prints[order], return_index=True)
    return prints, np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def repeated_prints(prints: DataFrame) -> DataFrame:
    """Fingerprints that occur more than once in column ``print``, as ``(print, n)``."""
    rows = prints.count()
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = max(tasks, -(-rows // RANGE_FINGERPRINTS))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            new = batch.column("print").to_numpy().view(np.uint64)
            held, n = merge(np.concatenate((held, new)), np.concatenate((n, np.ones(len(new), np.int64))))
        # Equal ranges of quotients; a quotient never falls into two of them.
        of = ((held >> np.uint64(REMAINDER_BITS)) * np.uint64(ranges)) >> np.uint64(64 - REMAINDER_BITS)
        cuts = np.flatnonzero(np.diff(of, prepend=np.uint64(ranges)))
        for start, end in pairwise([*cuts, len(of)]):
            filled = pack(held[start:end], n[start:end])
            yield pa.RecordBatch.from_pylist([{"range": int(of[start]), **filled}], schema=_FILTER)

    def join(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            parts = [unpack(*(r[k] for k in ("quotients", "runs", "remainders", "counts"))) for r in batch.to_pylist()]
            held, n = merge(np.concatenate([held, *(p[0] for p in parts)]), np.concatenate([n, *(p[1] for p in parts)]))
        yield pa.RecordBatch.from_arrays([pa.array(held[n > 1].view(np.int64)), pa.array(n[n > 1])], names=["print", "n"])

    return prints.select("print").mapInArrow(build, FILTER).groupBy("range").applyInArrow(join, "print long, n long")


_FILTER = pa.schema([("range", pa.int64()), *((k, pa.binary()) for k in ("quotients", "runs", "remainders", "counts"))])


def _sieve(repeated: DataFrame) -> np.ndarray:
    """A bit table of the repeated fingerprints, 16 bits for each and 8 MB at most."""
    bits = min(_SIEVE_BITS, max(12, int(16 * repeated.count()).bit_length()))
    slot = F.shiftrightunsigned("print", 64 - bits)
    words = repeated.groupBy(F.shiftright(slot, 5).alias("word")).agg(F.bit_or(F.pow(F.lit(2.0), slot % 32).cast("long")).alias("bits"))
    table = np.zeros(1 << (bits - 5), np.uint32)
    got = words.toArrow()
    table[got.column("word").to_numpy()] = got.column("bits").to_numpy()
    return np.unpackbits(table.view(np.uint8), bitorder="little").view(bool)


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Every row's group of equal texts: ``doc_id, keep_id, group_size, kept, text_sha256``.

    The largest ``doc_id`` of a group stays; null ids stay only if the whole group
    has none.  Rows that agree in id and text are one document given several
    times and carry the same result.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    prints = stored(docs.mapInArrow(_digests, f"doc_id {id_type}, print long, text_sha256 string"), "copies")
    repeated = stored(repeated_prints(prints), "copies")
    sieve = spark.sparkContext.broadcast(_sieve(repeated))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = sieve.value
        shift = np.uint64(64 - int(len(marks)).bit_length() + 1)
        for batch in batches:
            texts = list(_normalised(batch.column("text")))
            prints = np.frombuffer(b"".join(hashlib.sha256(t).digest()[:8] for t in texts), ">u8").astype(np.uint64)
            at = np.flatnonzero(marks[prints >> shift])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(at)), pa.array([texts[i] for i in at], pa.binary())], names=["doc_id", "text"]
            )

    # Equal texts collapse within each task before texts move.
    groups = (
        docs.mapInArrow(candidates, f"doc_id {id_type}, text binary")
        .groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n")).where("n > 1")
        .select(F.sha2("text", 256).alias("sha"), "keep_id", "n")
    )
    return prints.join(groups, F.col("text_sha256") == F.col("sha"), "left").select(
        "doc_id", F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("n").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id")), F.lit(False)).alias("kept"),
        "text_sha256",
    )


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document of a data folder."""
    return duplicate_groups(documents(spark, data_dir))
