"""Quality rules: counts against plain Python, verdicts on labelled documents, and odd tables."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pregao.llm import relevance
from pregao.llm.samples import labelled_sample
from tests.conftest import data_root

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_match_plain_python(spark):
    draw = random.Random(5)
    texts = [None, "", " \n\t", "a", "a b", "a b c", "x x x x", "a b c a b c", "# é|<>\n\n é\r\n é\n 👩‍👧", "w " * 200_000]
    texts += ["".join(draw.choice("abc#é") + draw.choice([" ", "\n", "\t ", "", "\r\n"]) for _ in range(draw.randrange(60))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, lines string").drop("lines")
    assert [tuple(r) for r in relevance.measured(docs).orderBy("doc_id").select(*COUNTS).collect()] == [expected(t) for t in texts]


def test_score_is_the_mean_log_ratio(spark):
    """A few texts of made-up words, scored by hand."""
    rows = [(f"red {a} {b}", 1) for a in ("blue", "green", "mud") for b in ("grey", "red", "sky")] + [("grey blue mud", 0)]
    sample = spark.createDataFrame(rows, "text string, label int")
    counted = [r["text"] for r in sample.where("label = 1 AND xxhash64(text, 'half') % 2 = 0").collect()]
    assert 0 < len(counted) < 9
    model = relevance.fit(sample, sample)

    def counts(texts):
        words = [t.split() for t in texts]
        return Counter([*(w for ws in words for w in ws), *((a, b) for ws in words for a, b in zip(ws, ws[1:], strict=False))])

    target, raw = counts(counted), counts([t for t, _ in rows])
    size = relevance.BUCKETS

    def ratio(x):
        return math.log((target[x] + 1) / (target.total() + size)) - math.log((raw[x] + 1) / (raw.total() + size))

    for row in relevance.rated(sample, model).collect():
        of = counts([row["text"]])
        assert row["relevance"] == pytest.approx(sum(n * ratio(x) for x, n in of.items()) / of.total(), abs=1e-4)


@pytest.mark.parametrize(("steps", "cut"), [
    ([(0, 5, 0), (10, 0, 5)], 5.5), ([(0, 0, 3), (4, 0, 1)], 0), ([], 0), ([(0, 5, 0), (1, 1, 1), (9, 0, 9)], 5.5),
])
def test_the_bar_parts_both_kinds(steps, cut):
    assert relevance._best_cut(steps) == cut


def test_verdicts_on_documents_without_known_labels(spark):
    folder = data_root() / "sf0.1"  # ratios need some thousand documents
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    model = relevance.fit(labelled_sample(docs, labels, "quality", F.col("doc_id") % 2 == 0, 12_000), docs)
    found = relevance.rated(docs, model).where("doc_id % 2 = 1 AND NOT base_failed").join(labels, "doc_id")
    right = {r["quality"]: r["right"] for r in found.groupBy("quality").agg(F.avg((F.col("kept").cast("int") == F.col("quality")).cast("int")).alias("right")).collect() if r["quality"] is not None}
    assert right[1] > 0.97 and right[0] > 0.9


def test_odd_tables(spark, odd_dir):
    docs, labels = (spark.read.parquet(f"{odd_dir}/{name}.parquet") for name in ("documents", "labels"))
    clash = docs.withColumn("kept", F.lit("clash")).withColumn("hashes", F.lit(1))
    kept = relevance.drop_irrelevant(clash, labels)
    assert kept.columns == clash.columns and kept.count() < docs.count()
    assert relevance.drop_irrelevant(docs, labels.limit(0)).count() > 0
    assert relevance.drop_irrelevant(docs.limit(0), labels).count() == 0
    assert relevance.rule_report(spark, odd_dir).count() == docs.count()
