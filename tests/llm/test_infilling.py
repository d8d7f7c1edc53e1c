"""Rearranged texts: cuts against a split into lines, exact round trips, and position sets of every kind."""

import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from pregao.llm.infilling import Bitmap, PositionSet, Runs, Values, fill_in_middle, restored_text


@pytest.mark.parametrize(("positions", "kind"), [
    (np.arange(0, 65_536, 97), Values),
    (np.arange(5, 60_000), Runs),
    (np.flatnonzero(np.random.default_rng(1).random(65_536) < 0.4), Bitmap),
])
def test_every_container_finds_each_member(positions, kind):
    wide = np.concatenate([positions, positions + 3 * 65_536, [9 * 65_536]])
    held = PositionSet(wide)
    assert isinstance(held.containers[0], kind) and held.size == len(wide)
    assert [held.select(k) for k in range(len(wide))] == wide.tolist()


def expected(key, text):
    """The same cuts by a regular expression over the whole text."""
    digest = sha256(f"7:{key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_and_round_trips(spark):
    texts = ["", "one line", "\n", "\n\n\nx", "a\nb\n", "é\r\nü z\n👩‍👧\n", "with <S> inside\nx", "<\nP>\n<", "line\n" * 200_000, None]
    rows = [(k * len(texts) + i, t) for k in range(20) for i, t in enumerate(texts[:8])] + [(1000, texts[8]), (1001, None), (3, "a\nb\n")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, words string")
    found = fill_in_middle(docs, ["doc_id", "words"]).withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    assert [tuple(r[2:7]) for r in found] == [expected(i, t or "") for i, t in rows]
    assert [r["restored"] for r in found] == [t or "" for _, t in rows]
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_own_marks_rates_and_missing_keys(spark):
    docs = spark.createDataFrame([(None, "a\nb\nc"), (2, "x\ny")], "doc_id long, text string")
    marks = ("[p]", "[s]", "[m]")
    found = fill_in_middle(docs, ["doc_id"], suffix_first=0, marks=marks)
    assert [r[0] for r in found.select(restored_text(F.col("output"), F.col("form"), marks)).collect()] == ["a\nb\nc", "x\ny"]
    assert {r["form"] for r in found.collect()} == {"psm"}
    assert {r["form"] for r in fill_in_middle(docs, ["doc_id"], rate=0).collect()} == {"plain"}
    assert fill_in_middle(docs.limit(0), ["doc_id"]).count() == 0
