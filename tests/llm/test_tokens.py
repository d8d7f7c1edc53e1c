"""Packed token files: exact round trips and the ids of the tokenizer itself."""

import random
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pregao.llm import tokens


@settings(deadline=None, max_examples=60)
@given(st.integers(1, 32).flatmap(lambda bits: st.tuples(st.just(bits), st.lists(st.integers(0, 2**bits - 1)))))
def test_packing_round_trip(case):
    bits, ids = case
    data = tokens.pack(np.array(ids, np.uint32), bits)
    assert len(data) == -(-len(ids) * bits // 8)
    assert tokens.unpack(data, bits, len(ids)).tolist() == ids


def test_any_run_of_ids_can_be_read_alone(tmp_path):
    draw, path = np.random.default_rng(1), str(tmp_path / "x.ids")
    docs = [draw.integers(0, 1 << 17, n, dtype=np.uint32) for n in (0, 5, 70_000, 1, 200_000, 3)]
    writer = tokens.PackedWriter(pa.OSFile(path, "wb"), 17)
    for i, ids in enumerate(docs):
        writer.add(i or None, ids)
    writer.close()
    reader, whole = tokens.PackedReader(pa.OSFile(path)), np.concatenate(docs)
    for start, end in ((0, 0), (0, 5), (65_530, 65_540), (4, 270_000), (len(whole) - 1, len(whole))):
        assert (reader.ids(start, end) == whole[start:end]).all()


def expected(rows):
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer())
    ids = [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for _, text in rows]
    starts = accumulate(map(len, ids), initial=0)
    return [(i, s, len(x), crc32(np.array(x, "<u4").tobytes())) for (i, _), s, x in zip(rows, starts, ids, strict=False)]


def test_ids_are_those_of_whole_texts(spark):
    draw = random.Random(8)
    parts = ["Word", "it's", "'S", "12.5", "--", "é", "é", " ", "　", "日本語", "<|endoftext|>", "́x", "ΟΔΟΣ", "İ", "\x1c", "a​b", "👩‍👧"]
    texts = [None, "", " \n"] + ["".join(draw.choice(parts) + draw.choice(["", " ", "\n\t"]) for _ in range(20)) for _ in range(300)]
    rows = [(i * 7, t) for i, t in enumerate(texts)] + [(10_000, "long text " * 50_000)]
    shuffled = draw.sample(rows, len(rows))
    found = tokens.tokenize(spark.createDataFrame(shuffled, "doc_id long, text string").repartition(6))
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_missing_and_repeated_ids(spark):
    rows = [(None, "no id"), (3, "same"), (3, "same"), (4, None)]
    found = tokens.tokenize(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=lambda r: r[1]) == expected(rows)
    assert tokens.tokenize(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert tokens.tokenize(spark.createDataFrame([(None, "a b")], "doc_id long, text string")).count() == 1
