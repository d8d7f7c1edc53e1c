"""Periodic runs against a search over every stretch of words."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pregao.llm.periodic import collapse_runs, find_runs, run_report


def every_run(words, least_words=6, least_times=4):
    """Try each period at each word; a stretch counts for its smallest period only."""
    found, n = {}, len(words)
    for q in range(1, n // least_times + 1):
        i = q
        while i < n:
            first = i
            while i < n and words[i] == words[i - q]:
                i += 1
            stretch = first - q, i - first + q
            if stretch[1] >= max(least_words, least_times * q):
                found.setdefault(stretch, q)
            i += 1
    return sorted((s, n, q) for (s, n), q in found.items())


pieces = st.lists(st.integers(0, 3), min_size=1, max_size=7)
texts = st.lists(st.tuples(pieces, st.integers(1, 8)), max_size=8).map(lambda ps: [w for p, k in ps for w in p * k])


@settings(deadline=None, max_examples=400)
@given(texts, st.sampled_from([(6, 4), (1, 3), (12, 5)]))
def test_same_runs_as_trying_every_period(words, least):
    assert find_runs(np.array(words, np.int64), *least) == every_run(words, *least)


def test_long_periods_and_frequent_words():
    draw = np.random.default_rng(3)
    common = draw.integers(0, 4, 60_000)  # four words, over and over, by chance
    period = draw.integers(0, 50, 3_001)
    words = np.concatenate([common, np.tile(period, 5)[:-17], common[:100]])
    found = find_runs(words)
    assert [r for r in found if r[2] == 3_001] == [(60_000, 5 * 3_001 - 17, 3_001)]
    assert all((words[s + q : s + n] == words[s : s + n - q]).all() for s, n, q in found)


def test_texts_keep_the_first_turn(spark):
    rows = [(1, "x " + "a  b\tc " * 5 + "y"), (2, None), (3, ""), (4, " \n one two"), (5, "na " * 300_000), (None, "ha ha ha ha ha ha"), (5, "é" * 100_000)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, runs string")
    found = collapse_runs(docs.drop("runs"), ["doc_id"]).collect()
    assert [r["collapsed"] for r in found] == ["x a b c y", "", "", "one two", "na", "ha", "é" * 100_000]
    assert found[0]["runs"] == [(1, 15, 3)]
    assert run_report(docs).count() == 7 and run_report(docs.limit(0)).count() == 0


def test_report_names_the_run_with_most_turns(spark):
    text = "a b " * 4 + "x y " + "c " * 6 + "z " + "d " * 6
    row = run_report(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert row[0][1:6] == (3, 10, 6, 1, 6000)
    assert row[1][1:6] == (0, None, None, None, None)
    from hashlib import sha256

    assert row[0]["runs_sha256"] == sha256(b"0,8,2\n10,6,1\n17,6,1\n").hexdigest()
    assert row[0]["collapsed_sha256"] == sha256(b"a b x y c z d").hexdigest()
    assert row[1]["runs_sha256"] == row[1]["collapsed_sha256"] == sha256(b"").hexdigest()
