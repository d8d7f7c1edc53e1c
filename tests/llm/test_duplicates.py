"""Groups of equal texts against plain grouping, and the merging of filters."""

import hashlib
import random
from collections import defaultdict

import numpy as np

from pregao.llm import duplicates


def test_filters_merge_without_loss():
    draw = np.random.default_rng(6)
    seen = draw.integers(0, 1 << 63, 500, dtype=np.uint64).repeat(draw.integers(1, 4, 500)) * np.uint64(2)
    parts = []
    for part in np.array_split(draw.permutation(seen), 7):
        prints, counts = duplicates.merge(part, np.ones(len(part), np.int64))
        packed = duplicates.pack(prints, counts)
        back = duplicates.unpack(*(packed[k] for k in ("quotients", "runs", "remainders", "counts")))
        assert (back[0] == prints).all() and (back[1] == counts).all()
        parts.append(back)
    prints, counts = duplicates.merge(*(np.concatenate(x) for x in zip(*parts, strict=True)))
    distinct, n = np.unique(seen, return_counts=True)
    assert (prints == distinct).all() and (counts == n).all()


def test_groups_match_plain_grouping(spark):
    draw = random.Random(9)
    texts = [None, "", " ", "É", "é", "Same", "sAME", "x" * 300_000, "X" * 300_000] + [f"text {draw.randrange(60)}" for _ in range(200)]
    rows = [(i, t) for i, t in enumerate(draw.sample(texts, len(texts)) + ["hot copy"] * 300)]
    groups = defaultdict(list)
    plain = {i: "".join(c.lower() if c < "\x80" else c for c in t or "") for i, t in rows}
    for i, t in plain.items():
        groups[t].append(i)
    expected = {
        (i, max(groups[t]), len(groups[t]), i == max(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in plain.items()
    }
    found = duplicates.duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(7)).collect()
    assert len(found) == len(rows) and set(map(tuple, found)) == expected


def test_missing_ids_and_no_rows(spark):
    rows = [(None, "a"), (1, "A"), (None, "b"), (None, "b"), (None, "c")]
    found = duplicates.duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).drop("text_sha256").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(None, 1, 2, False), (1, 1, 2, True), (None, None, 2, True), (None, None, 2, True), (None, None, 1, True)], key=str)
    assert duplicates.duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
