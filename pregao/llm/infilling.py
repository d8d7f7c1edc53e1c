"""Documents rearranged for fill-in-the-middle training.

A text is cut twice between two of its lines into prefix, middle and suffix, and
written with a mark before each part, the middle last.  Where to cut, and which
of the two orders to use, follows from a hash of the document's id, so that every
run over the same documents gives the same text.

The places where a text may be cut are held in a compressed set: containers for
65,536 positions each, every one stored as an array, a bitmap or runs, whichever is
smallest, with the number of positions before it.  The ``k``-th place is found by
looking up its container and then selecting within it, however long the text.

Each text is read whole in one pass without a shuffle.  Null texts count as empty;
empty texts, and texts that hold a mark themselves, stay plain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.llm.texts import documents, text_chunks

CONTAINER = 1 << 16
MARKS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle


@dataclass(frozen=True)
class Values:
    """Sorted positions, two bytes each."""

    values: np.ndarray

    def select(self, k: int) -> int:
        return int(self.values[k])


@dataclass(frozen=True)
class Bitmap:
    """One bit for each position of the container, and the set bits before each of its bytes."""

    bits: np.ndarray
    before: np.ndarray

    def select(self, k: int) -> int:
        byte = int(np.searchsorted(self.before, k, side="right")) - 1
        return 8 * byte + int(np.flatnonzero(np.unpackbits(self.bits[byte : byte + 1]))[k - self.before[byte]])


@dataclass(frozen=True)
class Runs:
    """Stretches of neighbouring positions: where each begins, and the positions before it."""

    begins: np.ndarray
    before: np.ndarray

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, side="right")) - 1
        return int(self.begins[run]) + k - int(self.before[run])


def _container(values: np.ndarray) -> Values | Bitmap | Runs:
    first = np.flatnonzero(np.append(True, np.diff(values) != 1))
    sizes = {"values": 2 * len(values), "bitmap": CONTAINER // 8, "runs": 4 * len(first)}
    smallest = min(sizes, key=sizes.__getitem__)
    if smallest == "values":
        return Values(values.astype(np.uint16))
    if smallest == "runs":
        return Runs(values[first].astype(np.uint16), first.astype(np.uint16))
    held = np.zeros(CONTAINER, bool)
    held[values] = True
    bits = np.packbits(held)
    return Bitmap(bits, np.append(0, np.cumsum(np.bitwise_count(bits), dtype=np.int32))[:-1])


class PositionSet:
    """A set of positions that finds its ``k``-th smallest member."""

    def __init__(self, positions: np.ndarray) -> None:
        """``positions`` in ascending order, each once."""
        chunk = positions // CONTAINER
        cuts = np.flatnonzero(np.append(True, np.diff(chunk) != 0)) if len(positions) else np.zeros(0, np.int64)
        self.keys, self.before, self.size = chunk[cuts], cuts, len(positions)
        self.containers = [_container(part % CONTAINER) for part in np.split(positions, cuts[1:])] if len(positions) else []

    def select(self, k: int) -> int:
        at = int(np.searchsorted(self.before, k, side="right")) - 1
        return int(self.keys[at]) * CONTAINER + self.containers[at].select(k - int(self.before[at]))


def line_ends(text: np.ndarray) -> PositionSet:
    """The places of a text's bytes between its lines, both ends included; a line keeps its line feed."""
    ends = np.append(0, np.flatnonzero(text == 10) + 1)
    return PositionSet(ends if ends[-1] == len(text) else np.append(ends, len(text)))


def _draws(seed: int, key: object) -> list[int]:
    digest = sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def fill_in_middle(docs: DataFrame, keep: list[str], key: str = "doc_id", seed: int = 7, rate: int = 100, suffix_first: int = 50,
                   marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """The ``keep`` columns of every row with its rearranged text.

    Adds ``n_lines``, ``form`` (``psm``, ``spm`` or ``plain``), ``prefix_chars`` and
    ``middle_chars`` (code points; null if plain) and ``output``.  ``rate`` percent of the
    texts are rearranged, ``suffix_first`` percent of those with the suffix first.
    Rows without a ``key`` all draw alike.
    """
    schema = ", ".join(f"`{k}` {docs.schema[k].dataType.simpleString()}" for k in keep)
    schema += ", n_lines long, form string, prefix_chars long, middle_chars long, output string"
    before_prefix, before_suffix, before_middle = (m.encode() for m in marks)

    def rearranged(text: np.ndarray, of: object) -> tuple[int, str, int | None, int | None, bytes]:
        ends, whole = line_ends(text), text.tobytes()
        n = ends.size - 1
        one, other, chance, order = _draws(seed, of)
        if not whole or chance % 100 >= rate or any(m in whole for m in (before_prefix, before_suffix, before_middle)):
            return n, "plain", None, None, whole
        first, second = (ends.select(k) for k in sorted((one % (n + 1), other % (n + 1))))
        prefix, middle, suffix = whole[:first], whole[first:second], whole[second:]
        chars = len(prefix.decode()), len(middle.decode())
        if order % 100 < suffix_first:
            return n, "spm", *chars, b"".join((before_suffix, suffix, before_prefix, prefix, before_middle, middle))
        return n, "psm", *chars, b"".join((before_prefix, prefix, before_suffix, suffix, before_middle, middle))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"n_lines": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.string()}
        for batch in batches:
            for first, last, data, ends in text_chunks(batch.column("text")):
                keys = batch.column(key).slice(first, last - first).to_pylist()
                rows = [rearranged(data[ends[i] : ends[i + 1]], of) for i, of in enumerate(keys)]
                added = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds.values(), strict=True)]
                yield pa.RecordBatch.from_arrays([*(batch.column(k).slice(first, last - first) for k in keep), *added], names=[*keep, *kinds])

    return docs.select(*dict.fromkeys([*keep, key, "text"])).mapInArrow(run, schema)


def restored_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The original text of an ``output`` of the given ``form``."""
    prefix, suffix, middle = (rf"\Q{m}\E(.*)" for m in marks)  # no part holds a mark
    return (
        F.when(form == "psm", F.regexp_replace(output, f"(?s)^{prefix}{suffix}{middle}", "$1$3$2"))
        .when(form == "spm", F.regexp_replace(output, f"(?s)^{suffix}{prefix}{middle}", "$2$3$1"))
        .otherwise(output)
    )


def infilling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of a data folder rearranged: its lines, form, cuts, and digests of the output and of the text restored from it."""
    made = fill_in_middle(documents(spark, data_dir), ["doc_id"])
    return made.select(
        "doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
