"""Near-duplicates by SimHash: 64-bit fingerprints linked at a few differing bits.

The join walks a binary trie of fingerprints against itself.  It follows pairs
of nodes at the same depth, adds up the bits in which their paths differ, and
drops a pair as soon as that exceeds the error budget.

To spread the trie over a cluster, the 64 bits are read in ``budget + 1``
rotations, one for each block of bits.  Two fingerprints within the budget agree
in at least one block, so in that rotation their paths agree from the root
through the whole block: each block value is a subtrie that a task can walk on
its own.  Subtries with many fingerprints are divided further, into the pairs of
their own subtries at a depth that grows with their size.

Tasks report only the links that join what was still apart, at most one per
fingerprint, never all pairs of a group.  Components then grow by passing the
smallest reachable fingerprint along the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pregao.llm.texts import LOWER_TABLE, documents, neutral_names, stored, string_buffers

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
SUBTRIE_ROWS = 2048  # larger subtries are divided
_BITS = 64
_CHUNK = 1 << 16
_PAIRS = 1 << 20


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """A bit is set if over half of the word shingles' hashes have it; no words give zero."""
    words = text.translate(LOWER_TABLE).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[min(size, len(words)) - 1 :]
    counts, n = np.zeros(_BITS, np.int64), len(ends)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, _CHUNK):
        hashes = [digest(joined[s:e], SEED) for s, e in zip(starts[at:], ends[at : at + _CHUNK], strict=False)]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, keep: list[str], size: int = SHINGLE_WORDS) -> DataFrame:
    """The ``keep`` columns of every row and the fingerprint of its ``text`` as a signed ``print``; null is empty."""
    schema = ", ".join([*(f"`{k}` {docs.schema[k].dataType.simpleString()}" for k in keep), "print long"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, ends = string_buffers(batch.column("text"))
            whole = memoryview(raw)
            prints = [fingerprint(bytes(whole[s:e]), size) for s, e in zip(ends[:-1], ends[1:], strict=True)]
            columns = [batch.column(k) for k in keep]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.array(prints, np.uint64).view(np.int64))], names=[*keep, "print"])

    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, schema)


def _split(values: np.ndarray, low: np.ndarray, high: np.ndarray, bit: int) -> np.ndarray:
    """Where the given bit turns to one inside each sorted range whose higher bits agree."""
    mask = ~np.uint64((1 << bit) - 1)
    return np.clip(np.searchsorted(values, (values[low] & mask) | np.uint64(1 << bit)), low, high)


def walk(values: np.ndarray, nodes: tuple[np.ndarray, ...], bit: int, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in sorted distinct ``values`` that differ in at most ``budget`` bits.

    ``nodes`` holds node pairs whose paths agree down to ``bit``: the ranges of
    both nodes and the differing bits so far.  Pairs are followed depth first in
    groups, so that memory stays bounded.
    """
    waiting = [(nodes, bit)]
    while waiting:
        (a, a_end, b, b_end, errors), bit = waiting.pop()
        if len(a) > _PAIRS:
            half = len(a) // 2
            waiting += [(tuple(x[:half] for x in (a, a_end, b, b_end, errors)), bit), (tuple(x[half:] for x in (a, a_end, b, b_end, errors)), bit)]
            continue
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any():
            left, right = a[single], b[single]
            near = (left != right) & (np.bitwise_count(values[left] ^ values[right]) <= budget)
            yield left[near], right[near]
        a, a_end, b, b_end, errors = (x[~single] for x in (a, a_end, b, b_end, errors))
        if bit < 0 or not len(a):
            continue
        a_cut, b_cut, same = _split(values, a, a_end, bit), _split(values, b, b_end, bit), a == b
        children = [
            (a, a_cut, b, b_cut, errors, np.ones(len(a), bool)),
            (a_cut, a_end, b_cut, b_end, errors, np.ones(len(a), bool)),
            (a, a_cut, b_cut, b_end, errors + 1, errors < budget),
            (a_cut, a_end, b, b_cut, errors + 1, (errors < budget) & ~same),
        ]
        grown = [np.concatenate(x) for x in zip(*children, strict=True)]
        alive = grown[5] & (grown[1] > grown[0]) & (grown[3] > grown[2])
        waiting.append((tuple(x[alive] for x in grown[:5]), bit - 1))


def _roots(parent: np.ndarray, at: np.ndarray) -> np.ndarray:
    up = parent[at]
    while (up != parent[up]).any():
        up = parent[up]
    return up


def join_apart(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each pair; ``parent`` points to smaller positions."""
    while len(left):
        a, b = _roots(parent, left), _roots(parent, right)
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))


def _links(groups: Iterator[tuple[np.ndarray, int, int]], budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within runs of whole groups: sorted values with the bits under ``bit`` still to walk."""
    for values, bit, starts in groups:
        ends = np.append(starts[1:], len(values))
        parent = np.arange(len(values))
        busy = ends - starts > 1
        a, a_end = starts[busy], ends[busy]
        for left, right in walk(values, (a, a_end, a, a_end, np.zeros(len(a), np.int64)), bit, budget):
            join_apart(parent, left, right)
        root = _roots(parent, np.arange(len(values)))
        moved = np.flatnonzero(root != np.arange(len(values)))
        yield values[moved], values[root[moved]]


def near_links(prints: DataFrame, budget: int = MAX_BITS, subtrie_rows: int = SUBTRIE_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``budget`` bits of each other.

    ``prints`` has one distinct ``print`` a row.
    """
    blocks = budget + 1
    width = _BITS // blocks
    rest = _BITS - width
    turned = F.explode(F.array(*[
        F.struct(
            F.lit(i).alias("turn"),
            (F.shiftleft("print", i * width).bitwiseOR(F.shiftrightunsigned("print", _BITS - i * width)) if i else F.col("print")).alias("value"),
        ) for i in range(blocks)
    ])).alias("t")
    rows = stored(prints.select(turned).select("t.turn", "t.value", F.shiftrightunsigned("t.value", rest).alias("block")), "near")
    # Of every subtrie that is too large, its depth: at most one row per block value, 4 x 65,536 for three bits.
    large = rows.groupBy("turn", "block").count().where(F.col("count") > subtrie_rows)
    depth = F.least(F.lit(12), 4 * F.ceil(F.log2(F.col("count") / subtrie_rows) / 4)).cast("int")
    large = stored(large.select("turn", "block", depth.alias("depth")), "near")
    small = rows.join(large, ["turn", "block"], "left_anti").withColumns({"task": F.lit(0).cast("long"), "side": F.lit(0)})
    parts = [small]
    for d in (4, 8, 12):
        # A row goes to every pair of subtries that can hold partners: its own, and those few bits away.
        masks = [m for m in range(1 << d) if m.bit_count() <= budget]
        own = F.shiftrightunsigned("value", rest - d).bitwiseAND(F.lit((1 << d) - 1))
        pairs = rows.join(large.where(F.col("depth") == d).select("turn", "block"), ["turn", "block"], "left_semi").withColumn("own", own)
        pairs = pairs.withColumn("mask", F.explode(F.array(*[F.lit(m).cast("long") for m in masks])))
        other = F.col("own").bitwiseXOR(F.col("mask"))
        parts.append(pairs.select(
            "turn", "value", "block",
            (F.lit(d << 32) + F.least("own", other) * (1 << d) + F.greatest("own", other)).alias("task"),
            (F.col("own") > other).cast("int").alias("side"),
        ))
    dealt = parts[0].select("turn", "value", "block", "task", "side")
    for part in parts[1:]:
        dealt = dealt.unionByName(part)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _whole_groups(batches):
            turn, value = columns["turn"], columns["value"].view(np.uint64)
            for i in np.unique(turn):
                own = np.sort(value[turn == i])
                # Divided subtries repeat rows; within a run of groups each value is needed once.
                own = own[np.append(True, own[1:] != own[:-1])]
                starts = np.flatnonzero(np.append(True, (own[1:] >> np.uint64(rest)) != (own[:-1] >> np.uint64(rest))))
                for a, b in _links(iter([(own, rest - 1, starts)]), budget):
                    back = [((x >> np.uint64(int(i) * width)) | (x << np.uint64(_BITS - int(i) * width)) if i else x).view(np.int64) for x in (a, b)]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in back], names=["a", "b"])

    by = ["turn", "block", "task"]
    return dealt.repartition(*by).sortWithinPartitions(*by).mapInArrow(run, "a long, b long")


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """Sorted rows regrouped so that a ``(turn, block, task)`` is never cut; undivided groups come many at a time."""
    names = ("turn", "value", "block", "task")
    held = {k: np.zeros(0, np.int64) for k in names}
    for batch in chain(batches, [None]):
        if batch is not None:
            held = {k: np.concatenate((held[k], batch.column(k).to_numpy())) for k in names}
        n = len(held["turn"])
        if not n:
            continue
        new = np.append(True, np.any([held[k][1:] != held[k][:-1] for k in ("turn", "block", "task")], axis=0))
        cuts = np.append(np.flatnonzero(new), n)
        end = n if batch is None else cuts[-2]
        divided = held["task"][cuts[:-1]] > 0
        whole = cuts[:-1][cuts[1:] <= end]
        plain = np.repeat(~divided, np.diff(cuts))[:end]
        if plain.any():
            yield {k: held[k][:end][plain] for k in names}
        for i, start in enumerate(whole):
            if divided[i]:
                yield {k: held[k][start : cuts[i + 1]] for k in names}
        held = {k: held[k][end:] for k in names}


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node, the root being the smallest node it can reach.

    Each round every node points to the smallest neighbour it knows and hands that
    on to the others (large and small stars); the work ends when nothing changes.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "near")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("of"), F.least("a", "m").alias("m"))
        # Larger neighbours take the node's smallest one.
        large = both.where("b > a").join(least, F.col("a") == F.col("of")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "of")
        # Smaller neighbours take it too.
        joined = large.join(least, F.col("a") == F.col("of"))
        small = joined.select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        after = stored(small.where("a <> b").distinct(), "near")
        if after.exceptAll(links).isEmpty() and links.exceptAll(after).isEmpty():
            break
        links = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, budget: int = MAX_BITS) -> DataFrame:
    """``doc_id, print, component_id`` for every row.

    ``component_id`` is the smallest ``doc_id`` reachable over links, its own
    included; it is null if no row of the component has an id.  Rows with one
    fingerprint are linked, so null and empty texts form one component.
    """
    prints = stored(fingerprints(docs, ["doc_id"], size), "near")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "near")
    roots = components(near_links(distinct.select("print"), budget))
    linked = distinct.join(roots, F.col("print") == F.col("node"), "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    linked = stored(linked, "near")
    first = linked.groupBy("root").agg(F.min("first").alias("component_id")).withColumnRenamed("root", "of")
    named = linked.join(first, F.col("root") == F.col("of")).select(F.col("print").alias("of"), "component_id")
    return prints.join(named, F.col("print") == F.col("of")).select("doc_id", "print", "component_id")


def keep_one_each(docs: DataFrame, size: int = SHINGLE_WORDS, budget: int = MAX_BITS) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates, with its columns as they were.

    Of rows that repeat an id, one stays.  Rows without an id stay as they are.
    """
    docs, restore = neutral_names(docs, {"doc_id", "text"})
    groups = near_duplicates(docs, size, budget)
    stay = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("_stay")).distinct()
    once = Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    known = docs.where("doc_id IS NOT NULL").join(stay, F.col("doc_id") == F.col("_stay")).drop("_stay")
    known = known.withColumn("_row", F.row_number().over(once)).where("_row = 1").drop("_row")
    return restore(known.unionByName(docs.where("doc_id IS NULL")))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and component of every document of a data folder."""
    found = near_duplicates(documents(spark, data_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
