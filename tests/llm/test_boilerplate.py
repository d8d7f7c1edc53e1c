"""Lines on many sites against plain counting; all texts are made up for the tests."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from pregao.llm.boilerplate import remove_spread_lines


def test_lines_on_many_sites_go(spark):
    draw = random.Random(11)
    sites = [f"s{i}" for i in range(40)] + [None]
    common = {f"line {n}": draw.sample(sites, n) for n in (1, 3, 4, 5, 6, 7, 8, 30)}
    rows = [(0, None, "s0"), (1, "", "s1"), (2, "\n\n", "s2")]
    for _ in range(600):
        site = draw.choice(sites)
        lines = [f"own {draw.randrange(10**6)}", ""] + [draw.choice(["", " ", "\t"]) + x for x, where in common.items() if site in where]
        rows.append((len(rows), "\n".join(draw.sample(lines, len(lines))), site))
    rows += [(len(rows), rows[50][1], rows[50][2])] * 50
    where = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            where[line.strip()].add(site)
    expected = {}
    for i, text, _ in rows:
        kept = None if text is None else [x for x in text.split("\n") if not x.strip() or len(where[x.strip()]) < 5]
        expected[i] = (None, 0) if kept is None else ("\n".join(kept), text.count("\n") + 1 - len(kept))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({"n_removed": F.lit("clash"), "_cut": F.lit(1)})
    found = remove_spread_lines(docs)
    assert found.columns == ["doc_id", "text", "source", "_cut", "n_removed"]
    found = found.collect()
    assert len(found) == len(rows) and {r["doc_id"]: (r["text"], r["n_removed"]) for r in found} == expected
    assert remove_spread_lines(docs.limit(0)).count() == 0


def test_copied_texts_keep_their_own_lines(spark):
    sites = [f"s{i}" for i in range(20)]
    rows = [("a story\nof its own\nshared notice", site) for site in sites]
    rows += [(f"page {i}\nshared notice", site) for i in range(200) for site in (sites[i % 20], "all pages")]
    found = remove_spread_lines(spark.createDataFrame(rows, "text string, source string")).collect()
    assert len(found) == len(rows) and {r["n_removed"] for r in found} == {1}
    assert {r["text"] for r in found} == {"a story\nof its own", *(f"page {i}" for i in range(200))}
