"""Fingerprints and near-duplicate groups against brute force; all texts are made up for the tests."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from pregao.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, budget=3):
    """Smallest index reachable from each position."""
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= budget and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def texts():
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["Ünïcode", "İ", "a b"]
    out = [None, "", " \t\n", "one", "two words", "TWO Words", "three little words", "a b c d"]
    for _ in range(60):
        base = draw.choices(words, k=draw.choice([5, 80, 300]))
        out.append(" ".join(base))
        for _ in range(draw.randrange(3)):
            copy = list(base)
            copy[draw.randrange(len(copy))] = "changed"
            out.append("\n".join(copy))
    return out + out[-3:] + ["long " * 60_000]


def test_groups_match_brute_force(spark):
    rows = list(enumerate(texts(), 10))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("print", F.lit("clash"))
    found = {r["doc_id"]: (r["print"] % (1 << 64), r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for _, t in rows]
    groups = plain_groups(prints)
    assert found == {i: (p, rows[g][0]) for (i, _), p, g in zip(rows, prints, groups, strict=True)}
    assert len(set(groups)) < len(rows) - 10


def test_divided_subtries_lose_no_link(spark):
    draw = random.Random(5)
    top = draw.getrandbits(16) << 48
    prints = {top | draw.getrandbits(48) for _ in range(150)} | {draw.getrandbits(64) for _ in range(50)}
    for p in list(prints):
        prints.add(p ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(1, 5))))
    prints = sorted(prints)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    for largest in (4, 1000):
        links = simhash.near_links(spark.createDataFrame(signed, "print long"), subtrie_rows=largest).collect()
        assert all(((a ^ b) % (1 << 64)).bit_count() <= 3 for a, b in links)
        at = {p: i for i, (p,) in enumerate(signed)}
        group = list(range(len(prints)))
        for a, b in links:
            old, new = sorted((group[at[a]], group[at[b]]), reverse=True)
            group = [new if g == old else g for g in group]
        assert group == plain_groups(prints)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i + 1, i) for i in range(40)]
    star = [(100, i) for i in range(101, 160)]
    found = dict(simhash.components(spark.createDataFrame(chain + star + chain, "a long, b long")).collect())
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


def test_one_row_of_each_group_stays_as_it_was(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(3, text, "x", 1), (2, text.upper(), "y", 2), (7, "other words here now", None, 3), (7, "other words here now", None, 3), (None, text, "z", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string, _stay int")
    kept = simhash.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], rows[2], rows[4]], key=str)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0 and simhash.keep_one_each(docs).count() == 0
