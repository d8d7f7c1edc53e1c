"""Token ids in bit-packed files.

A file holds the ids of consecutive documents as one stream of fixed-width
numbers, in the fewest bits that the vocabulary needs.  Its layout, all numbers
little-endian:

* blocks of ``BLOCK_IDS`` packed ids, the last one shorter; each starts on a byte
* ``doc_ids``, one int64 a document (the smallest int64 stands for a missing id)
* ``ends``, one int64 a document: ids up to and with the document's last
* ``offsets``, one int64 a block: the byte at which it starts
* a 32-byte trailer: ``PACKEDID``, then bits, documents and blocks as int64

With the offsets, any run of ids can be read alone and unpacked with NumPy.

Documents lie in ascending order of ``doc_id`` within a file and across files.
Tasks write files to shared storage under a name of their own and then rename
them, so a task that is repeated replaces its file by an equal one.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pregao.llm.texts import documents, stored, string_buffers
from pregao.plans.common import new_work_folder

END_ID = 1
BLOCK_IDS = 1 << 16
CACHED_WORDS = 1 << 20
FILE_TEXT_BYTES = 1 << 26  # of UTF-8 text, for each file on average
_NO_ID = np.iinfo(np.int64).min
_MARK = b"PACKEDID"
_READ_IDS = 1 << 20


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids in ``bits`` bits each, lowest bit first."""
    spread = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(spread[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, bits: int, n: int) -> np.ndarray:
    """The first ``n`` ids of packed data."""
    spread = np.unpackbits(np.frombuffer(data, np.uint8), count=n * bits, bitorder="little").reshape(n, bits)
    wide = np.zeros((n, 32), np.uint8)
    wide[:, :bits] = spread
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


class PackedWriter:
    """Appends documents to one file."""

    def __init__(self, out: pa.NativeFile, bits: int) -> None:
        self.out, self.bits = out, bits
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_ids = 0
        self.doc_ids: list[int] = []
        self.ends: list[int] = []
        self.offsets: list[int] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.n_ids += len(ids)
        self.doc_ids.append(_NO_ID if doc_id is None else doc_id)
        self.ends.append(self.n_ids)
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK_IDS:
            self._write(self.n_waiting // BLOCK_IDS * BLOCK_IDS)

    def _write(self, upto: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, np.uint32)
        for at in range(0, upto, BLOCK_IDS):
            self.offsets.append(self.out.tell())
            self.out.write(pack(ids[at : min(at + BLOCK_IDS, upto)], self.bits))
        self.waiting, self.n_waiting = [ids[upto:]], len(ids) - upto

    def close(self) -> None:
        self._write(self.n_waiting)
        for column in (self.doc_ids, self.ends, self.offsets):
            self.out.write(np.array(column, "<i8").tobytes())
        self.out.write(_MARK + np.array([self.bits, len(self.doc_ids), len(self.offsets)], "<i8").tobytes())
        self.out.close()


class PackedReader:
    """Random access to the ids of one file."""

    def __init__(self, source: pa.NativeFile) -> None:
        self.source = source
        size = source.size()
        trailer = self._bytes(size - 32, 32)
        if trailer[:8] != _MARK:
            raise ValueError("not a packed id file")
        self.bits, docs, blocks = map(int, np.frombuffer(trailer[8:], "<i8"))
        table = np.frombuffer(self._bytes(size - 32 - 8 * (2 * docs + blocks), 8 * (2 * docs + blocks)), "<i8")
        self.doc_ids, self.ends, self.offsets = table[:docs], table[docs : 2 * docs], table[2 * docs :]

    def _bytes(self, at: int, n: int) -> bytes:
        self.source.seek(at)
        return self.source.read(n)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end`` of the file."""
        if end <= start:
            return np.zeros(0, "<u4")
        total = int(self.ends[-1])
        parts = []
        for block in range(start // BLOCK_IDS, (end - 1) // BLOCK_IDS + 1):
            n = min(BLOCK_IDS, total - block * BLOCK_IDS)
            parts.append(unpack(self._bytes(int(self.offsets[block]), -(-n * self.bits // 8)), self.bits, n))
        first = start // BLOCK_IDS * BLOCK_IDS
        return np.concatenate(parts)[start - first : end - first]


@dataclass(frozen=True)
class PackedIds:
    """Written files: ``files`` has ``shard, path, n_docs, n_ids``; ``starts`` has the ids before each shard."""

    files: DataFrame
    starts: dict[int, int]


class Encoder:
    """Encodes texts by a tokenizer's JSON; broadcast, it stays in each Python worker from task to task with all it has learned.

    If the tokenizer drops white space, no rule of it looks across white space.  Then a
    text's ids are its words' ids in a row, and each distinct word is encoded once.
    """

    def __init__(self, source: str, by_word: bool) -> None:
        self.source, self.by_word = source, by_word
        self.tokenizer: Tokenizer | None = None
        self.known: dict[bytes, bytes] = {}

    def __getstate__(self) -> dict:
        return {"source": self.source, "by_word": self.by_word, "tokenizer": None, "known": {}}

    def _ids(self, texts: list[bytes]) -> list[np.ndarray]:
        if self.tokenizer is None:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            self.tokenizer = Tokenizer.from_str(self.source)
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)]

    def __call__(self, texts: list[bytes]) -> list[np.ndarray]:
        if not self.by_word:
            return self._ids(texts)
        split = [text.split() for text in texts]
        new = list({w for words in split for w in words}.difference(self.known))
        self.known.update(zip(new, (ids.tobytes() for ids in self._ids(new)), strict=True))
        out = [np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4") for words in split]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        return out


def drops_white_space(tokenizer: Tokenizer) -> bool:
    """Whether words get the same ids alone and among others, whatever white space is around them."""

    def ids(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    return all(ids(f" {a}\n\t{b} ") == ids(a) + ids(b) for a, b in (("the", "cat's"), ("Über", "12,5"), ("x", "!?"), ("'", "s")))


def write_ids(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = END_ID, shards: int | None = None) -> PackedIds:
    """Encode every ``text`` (null is empty), append ``end_id`` and write packed files to ``folder``.

    ``folder`` is a path or URI that all executors reach.  Documents without an
    id come first.  Only the tokenizer's file is read on the driver.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as source:
        text = source.read()
    tokenizer = Tokenizer.from_str(text)
    largest = max(tokenizer.get_vocab_size() - 1, end_id)
    bits, narrow = largest.bit_length(), "<u2" if largest < 1 << 16 else "<u4"
    folder, shared = full_uri(spark, folder), spark.sparkContext.broadcast(Encoder(text, drops_white_space(tokenizer)))
    shards = shards or 1 + (docs.select(F.sum(F.octet_length("text"))).first()[0] or 0) // FILE_TEXT_BYTES
    cuts = docs.select(F.percentile_approx("doc_id", [i / shards for i in range(1, shards)] or [0.5], 10_000)).first()[0] or []
    edges = np.unique(np.array(cuts, np.int64))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared.value
        for batch in batches:
            raw, ends = string_buffers(batch.column("text"))
            whole = memoryview(raw)
            for first in range(0, batch.num_rows, 256):
                rows = range(first, min(first + 256, batch.num_rows))
                ids = [x.astype(narrow).tobytes() for x in encode([bytes(whole[ends[i] : ends[i + 1]]) for i in rows])]
                doc_ids = batch.column("doc_id").slice(first, len(rows))
                shard = np.searchsorted(edges, doc_ids.fill_null(int(_NO_ID)).to_numpy(), side="left")
                yield pa.RecordBatch.from_arrays([pa.array(shard, pa.int32()), doc_ids, pa.array(ids, pa.binary())], names=["shard", "doc_id", "ids"])

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = _file_system(folder)
        files.create_dir(base, recursive=True)
        shard, writer, done = None, None, []

        def finish() -> None:
            if writer:
                writer.close()
                files.move(f"{base}/{name}", f"{base}/{shard:06d}.ids")
                done.append((shard, f"{shard:06d}.ids", len(writer.ends), writer.n_ids))

        for batch in batches:
            columns = (batch.column(k).to_pylist() for k in ("shard", "doc_id", "ids"))
            for at, doc_id, ids in zip(*columns, strict=True):
                if at != shard:
                    finish()
                    shard, name = at, f"{at:06d}-{uuid.uuid4().hex}.part"
                    writer = PackedWriter(files.open_output_stream(f"{base}/{name}"), bits)
                writer.add(doc_id, np.append(np.frombuffer(ids, narrow), np.array(end_id, narrow)))
        finish()
        kinds = (pa.int32(), pa.string(), pa.int64(), pa.int64())
        rows = [pa.array([r[i] for r in done], kind) for i, kind in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays(rows, names=["shard", "path", "n_docs", "n_ids"])

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encoded, "shard int, doc_id long, ids binary")
    dealt = found.repartition(shards, "shard").sortWithinPartitions("shard", "doc_id")
    files = stored(dealt.mapInArrow(written, "shard int, path string, n_docs long, n_ids long"), "id-files")
    sizes = sorted((r["shard"], r["n_ids"]) for r in files.collect())  # one row per file
    return PackedIds(files, dict(zip([s for s, _ in sizes], accumulate((n for _, n in sizes), initial=0), strict=False)))


def full_uri(spark: SparkSession, folder: str) -> str:
    """``folder`` with its file system, as Spark resolves it; executors then never take it for a folder of their own."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def _file_system(folder: str) -> tuple[pafs.FileSystem, str]:
    if "://" not in folder and not folder.startswith("file:"):
        return pafs.LocalFileSystem(), folder
    return pafs.FileSystem.from_uri(folder if "://" in folder else folder.replace("file:", "file://", 1))


def read_ids(packed: PackedIds, folder: str) -> DataFrame:
    """Read the files back: ``doc_id, start, n_tokens, ids_crc32`` per document.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` covers its
    ids as little-endian unsigned 32-bit integers.
    """
    starts, folder = packed.starts, full_uri(packed.files.sparkSession, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = _file_system(folder)
        for batch in batches:
            for shard, path in zip(batch.column("shard").to_pylist(), batch.column("path").to_pylist(), strict=True):
                with files.open_input_file(f"{base}/{path}") as source:
                    yield from _digested(PackedReader(source), starts[shard])

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return packed.files.repartition(max(1, len(starts)), "shard").mapInArrow(run, schema)


def _digested(reader: PackedReader, before: int) -> Iterator[pa.RecordBatch]:
    first = 0
    begins = np.append(0, reader.ends[:-1])
    while first < len(reader.ends):
        last = max(first + 1, int(np.searchsorted(reader.ends, begins[first] + _READ_IDS, side="right")))
        ids, at = reader.ids(int(begins[first]), int(reader.ends[last - 1])), begins[first]
        sums = [crc32(ids[s - at : e - at]) for s, e in zip(begins[first:last], reader.ends[first:last], strict=True)]
        doc_ids = reader.doc_ids[first:last]
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc_ids, mask=doc_ids == _NO_ID), pa.array(begins[first:last] + before),
             pa.array(reader.ends[first:last] - begins[first:last]), pa.array(sums, pa.int64())],
            names=["doc_id", "start", "n_tokens", "ids_crc32"],
        )
        first = last


def default_tokenizer() -> str:
    """The word-level tokenizer file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenize(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Write the ids of ``docs`` to the shared checkpoint folder and read them back, one row per document."""
    folder = new_work_folder(docs.sparkSession, "ids")
    return read_ids(write_ids(docs, tokenizer_path or default_tokenizer(), folder), folder)


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ranges and checksums of every document of a data folder, as read from the packed files."""
    return tokenize(documents(spark, data_dir))
