"""Benchmark passages in documents against brute force; all texts are made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from pregao.llm import decontamination as d


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_report(text, items):
    mine, hit, names = words(text), set(), set()
    for name, item in items:
        theirs = words(item)
        size = min(10, len(theirs))
        windows = {tuple(theirs[i : i + size]) for i in range(len(theirs) - size + 1)} if theirs else set()
        for i in range(len(mine) - size + 1):
            if tuple(mine[i : i + size]) in windows:
                hit.update(range(i, i + size))
                names.add(name)
    return len(mine), len(hit), sorted(names)


def tables(spark):
    draw = random.Random(1)
    some = [f"w{i}" for i in range(30)] + ["Été", "日本"]
    items = [(f"i{k}", " ".join(draw.choices(some, k=n))) for k, n in enumerate([10, 11, 25, 40, 3, 1, 9, 12])]
    items += [("none", None), ("blank", " ... "), ("same", items[0][1].upper()), (None, "w1 w2"), ("i0", items[1][1])]
    docs = [None, "", "?!", "w1", items[4][1], items[4][1].replace(" ", "--")]
    for _ in range(60):
        text = draw.choices(["x", "y", "z"], k=draw.randrange(20))
        for _ in range(draw.randrange(3)):
            part = words(draw.choice(items)[1])
            at = draw.randrange(len(text) + 1)
            text[at:at] = part[draw.randrange(2) :]
        docs.append(draw.choice([" ", ", ", "\n"]).join(text))
    docs.append("x " * 700_000 + items[2][1])
    docs = list(enumerate(docs + docs[-4:-1]))
    return docs, items, spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string")


def test_report_matches_brute_force(spark, tmp_path):
    docs, items, docs_df, items_df = tables(spark)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    items_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r["doc_id"]: tuple(r)[1:] for r in d.contamination_report(spark, str(tmp_path)).collect()}
    named = [(name, text) for name, text in items if name is not None]
    for doc_id, text in docs:
        n, hit, names = plain_report(text, named)
        assert found[doc_id] == (n, hit, len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), hit > 0), doc_id


def test_blocks_of_windows_give_the_same(spark):
    _, _, docs, items = tables(spark)
    docs = docs.where("doc_id < 50").withColumn("spans", F.lit("clash"))
    whole, split = ({r["doc_id"]: r for r in d.mark_contamination(docs, items, block_windows=n).collect()} for n in (250_000, 20))
    assert whole == split


def test_clean_documents_stay_with_their_columns(spark):
    _, _, docs, items = tables(spark)
    docs = docs.where("doc_id < 50").withColumns({"items": F.lit("clash"), "n_words": F.col("doc_id") * 2})
    clean = d.drop_contaminated(docs, items)
    assert clean.columns == docs.columns
    dirty = {r["doc_id"] for r in d.mark_contamination(docs, items).where("size(spans) > 0").collect()}
    assert {r["doc_id"] for r in clean.collect()} == set(range(50)) - dirty
    assert clean.where("items <> 'clash' or n_words <> doc_id * 2").count() == 0


def test_empty_tables(spark):
    _, _, docs, items = tables(spark)
    assert d.drop_contaminated(docs.limit(0), items).count() == 0
    assert d.drop_contaminated(docs.where("doc_id < 5"), items.limit(0)).count() == 5
