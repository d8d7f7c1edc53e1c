"""Text classifiers: accuracy on held-out documents, odd texts, and missing or one-sided labels."""

import pytest
from pyspark.sql import functions as F

from pregao.llm import language, quality, toxicity

TEXT = "doc_id long, text string"


def accuracy(found, labels, label):
    """Balanced over both classes, on held-out documents."""
    each = found.where("held_out").join(labels.where(F.col(label).isNotNull()), "doc_id").groupBy(label).agg(
        F.avg((F.col("predicted") == F.col(label)).cast("int")).alias("right")).collect()
    assert len(each) == 2
    return sum(r["right"] for r in each) / 2


@pytest.mark.parametrize(("job", "label", "least"), [(quality.quality_scores, "quality", 0.85), (toxicity.toxicity_scores, "toxic", 0.85)])
def test_held_out_accuracy(spark, data_dir_large, job, label, least):
    found = job(spark, data_dir_large).persist()
    assert found.count() == spark.read.parquet(f"{data_dir_large}/documents.parquet").count()
    assert found.where("score is null or score < 0 or score > 1 or predicted is null").count() == 0
    assert accuracy(found, spark.read.parquet(f"{data_dir_large}/labels.parquet"), label) >= least


@pytest.fixture(scope="module")
def data_dir_large():
    from tests.conftest import data_root

    return str(data_root() / "sf0.1")


def test_held_out_languages(spark, data_dir_large):
    found = language.language_predictions(spark, data_dir_large)
    langs = spark.read.parquet(f"{data_dir_large}/documents.parquet").select("doc_id", "lang", F.length("text").alias("n"))
    right = found.where("held_out").join(langs.where("lang is not null and n > 40"), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.95


def test_code_lengths_match_plain_prediction_by_partial_matching(spark):
    """Follow the escapes symbol by symbol for one made-up language."""
    import math
    from collections import Counter, defaultdict

    train, text = ["abra cadabra", "a cab", "bad  dab"], "dabra"
    model = language.fit(spark.createDataFrame([(t, "x") for t in train], "text string, label string"))
    seen = defaultdict(Counter)
    for t in train:
        s = [0, 0, 0, *(0 if c == " " else ord(c) - 96 for c in t)]
        for i in range(3, len(s)):
            for order in range(4):
                seen[tuple(s[i - order : i])][s[i]] += 1
    s, bits = [0, 0, 0, *(ord(c) - 96 for c in text)], 0.0
    for i in range(3, len(s)):
        for order in (3, 2, 1, 0, -1):
            if order < 0:
                bits += math.log2(language.SYMBOLS)
                break
            counts = seen[tuple(s[i - order : i])]
            total, kinds = sum(counts.values()), len(counts)
            if total and counts[s[i]]:
                bits -= math.log2(counts[s[i]] / (total + kinds))
                break
            if total:
                bits -= math.log2(kinds / (total + kinds))
    import numpy as np

    data = np.frombuffer(text.encode(), np.uint8)
    code = language._codes(data, np.array([0, len(data)]), model.symbols)
    at = model.context[code >> 6].astype(int) * language.SYMBOLS + code % language.SYMBOLS
    assert abs(model.bits[at, 0].sum() - bits) < 1e-3


def labelled(spark, labels):
    texts = {0: "the quiet river runs past green fields number {}", 1: "buy cheap pills now click here deal {}"}
    return spark.createDataFrame([(texts[k].format(i), k) for k in labels for i in range(40)], "text string, label int")


ODD = [(1, None), (2, ""), (None, " \n"), (4, "!!! 123"), (5, "buy cheap pills now"), (6, "é" * 100_000), (7, "word " * 300_000), (7, "river")]


@pytest.mark.parametrize("module", [quality, toxicity])
def test_odd_texts_and_labels(spark, module):
    docs = spark.createDataFrame(ODD, TEXT).withColumn("label", F.lit("clash"))
    for labels in ((0, 1), (1,), (0,), ()):
        rows = module.score(docs, module.fit(labelled(spark, labels)), ["doc_id", "label"]).collect()
        assert len(rows) == len(ODD) and all(0 <= r[2] <= 1 for r in rows)
        if len(labels) == 2:
            assert rows[4][2] > 0.5 >= rows[7][2]
    assert module.score(docs.limit(0), module.fit(labelled(spark, (0, 1))), ["doc_id"]).count() == 0


def test_toxic_documents_go_with_their_rows_only(spark):
    bad = labelled(spark, (0, 1)).withColumn("doc_id", F.monotonically_increasing_id()).withColumn("toxicity", F.lit("clash"))
    docs = bad.drop("label")
    clean = toxicity.drop_toxic(docs, bad.select("doc_id", F.col("label").alias("toxic")))
    assert clean.columns == docs.columns
    assert clean.count() == 40 and clean.where("text like 'buy%'").count() == 0


def test_unknown_languages(spark):
    sample = [("der Hund und die Katze sind im Haus", "de"), ("the dog and the cat are in the house", "en"), ("собака и кошка", "ru")]
    model = language.fit(spark.createDataFrame(sample, "text string, label string"))
    texts = [None, "", "12 !?", "the cat", "die Katze", "кошка", "日本", "the house " * 200_000]
    docs = spark.createDataFrame(list(enumerate(texts)), TEXT)
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.predict(docs, model, ["doc_id"]).collect()}
    assert [found[i] for i in range(3)] == [("und", 0.0)] * 3
    assert [found[i][0] for i in (3, 4, 5, 7)] == ["en", "de", "ru", "en"] and found[6][0] != "und"
    nothing = language.fit(spark.createDataFrame([], "text string, label string"))
    assert {r["lang_pred"] for r in language.predict(docs, nothing, ["doc_id"]).collect()} == {"und"}


def test_rare_languages_are_learned(spark, tmp_path):
    """Ten of 5,000 made-up documents are in a language of their own."""
    texts = {"en": "the dog and the cat are in house number {}", "ru": "собака и кошка дома {}"}
    rows = [(i, texts[k].format(i), k) for i in range(5000) for k in ["ru" if i % 500 == 7 else "en"]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    found = language.language_predictions(spark, str(tmp_path), sample_rows=50)
    assert {r["doc_id"] for r in found.where("lang_pred = 'ru'").collect()} == {i for i, _, k in rows if k == "ru"}


def test_a_toxic_passage_counts_wherever_it_stands(spark, data_dir_large):
    """Held-out texts alone, and among twenty ordinary ones."""
    docs, labels = (spark.read.parquet(f"{data_dir_large}/{name}.parquet") for name in ("documents", "labels"))
    unseen = toxicity.id_fold(5) == 0
    model = toxicity.fit(toxicity.labelled_sample(docs, labels, "toxic", ~unseen, 12_000))
    rows = docs.join(labels, "doc_id").where(unseen & F.col("text").isNotNull()).orderBy("doc_id").select("text", "toxic").collect()
    bad, good = ([r["text"] for r in rows if r["toxic"] == k] for k in (1, 0))
    around = ["\n".join(good[(7 * i + k) % len(good)] for k in range(20)) for i in range(len(bad))]
    made = [("alone", t) for t in bad] + [("among", f"{a}\n{t}\n{a}") for t, a in zip(bad, around, strict=True)] + [("ordinary", a) for a in around]
    found = toxicity.score(spark.createDataFrame(made, "kind string, text string"), model, ["kind"])
    share = {r["kind"]: r["share"] for r in found.groupBy("kind").agg(F.avg((F.col("toxicity") >= 0.5).cast("int")).alias("share")).collect()}
    assert share["alone"] > 0.85 and share["among"] > share["alone"] - 0.02
    assert share["ordinary"] < 0.35  # twenty texts, each with its own chance of a false alarm


def test_toxic_words_that_begin_alike_are_all_known(spark):
    """Made-up languages: insults share a beginning and each document has only a few of them."""
    import random

    draw = random.Random(5)
    parts = ["der", "ung", "ein", "sch", "lich", "heit", "ver", "te", "bel", "om"]
    insults = ["vequ" + part for part in parts]

    def text(toxic):
        words = ["".join(draw.choices(parts, k=draw.randint(1, 3))) for _ in range(80)]
        return " ".join(words + draw.sample(insults, 3) if toxic else words)

    rows = [(text(i % 5 == 0), int(i % 5 == 0)) for i in range(1500)]
    model = toxicity.fit(spark.createDataFrame(rows[:1000], "text string, label int"))
    found = toxicity.score(spark.createDataFrame(rows[1000:], "text string, label int"), model, ["label"])
    right = found.groupBy("label").agg(F.avg(((F.col("toxicity") >= 0.5).cast("int") == F.col("label")).cast("int")).alias("right")).collect()
    assert [r["right"] >= 0.95 for r in right] == [True, True]
