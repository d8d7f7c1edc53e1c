"""Quality rules: how much a text's n-grams favour a trusted set over the whole corpus.

Words and pairs of neighbouring words are hashed into buckets.  Two multinomials are
counted over the buckets, one from trusted documents and one from the whole corpus, and
a text's score is the mean log-likelihood ratio of its n-grams, so that length neither
helps nor harms it.  Texts under a bar are dropped.  The bar is where it best parts
labelled documents of both kinds; it is read from whole counts, so every run over the
same tables decides alike.

Before that stand plain rules on length and repetition.  A window of three words that
occurs twice or more in a text marks all its words as repeated.

Everything is built from DataFrame functions.  No text is ever shuffled: counts are added
up per bucket, and the table of ratios, one number for each bucket, goes to the scan as a
constant.  Null texts have no words; a text without words scores zero and fails the rules.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.llm.samples import labelled_sample
from pregao.llm.texts import documents, neutral_names, table

BUCKETS = 1 << 15
SAMPLE_ROWS = 12_000  # labelled documents that are read
LEAST_WORDS = 50
MOST_REPEATED = 50  # percent of the words

_STEPS = 1000  # histogram steps in a unit of the score
_BLANK = r"[\x20\x09-\x0D]"


@dataclass(frozen=True)
class RelevanceModel:
    """The log ratio of each bucket, and the least score to keep a text."""

    ratios: tuple[float, ...]
    bar: float


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it at every element and the optimiser moves the expression."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _word_hashes() -> Column:
    words = F.filter(F.split(F.coalesce("text", F.lit("")), f"{_BLANK}+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _windows(word: Column) -> Column:
    """Hashes of all windows of three words."""
    third = F.slice(word, 3, F.greatest(F.size(word) - 2, F.lit(0)))
    return F.transform(third, lambda h, i: F.xxhash64(F.get(word, i), F.get(word, i + 1), h))


def _repeated_starts(windows: Column) -> Column:
    """Where windows begin that occur twice or more, in order."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    again = _with(placed, lambda w: F.filter(w, lambda x, k: (x["h"] == F.get(w, k - 1)["h"]) | (x["h"] == F.get(w, k + 1)["h"])))
    return F.sort_array(F.transform(again, lambda x: x["i"]))


def _covered(start: Column) -> Column:
    """The words under windows with the given starts: each adds those up to the next start, three at most."""
    fresh = F.transform(start, lambda s, k: F.least(F.lit(3), F.coalesce(F.get(start, k + 1) - s, F.lit(3))))
    return F.aggregate(fresh, F.lit(0), lambda total, x: total + x)


def measured(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` with the counts that the rules use, and ``hashes``, one for each word.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of ``#*$%&|<>``),
    ``n_dup_lines`` (lines equal to an earlier one, blank lines aside) and ``n_repeat_words``.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    repeated = _with(_with(F.col("hashes"), _windows), lambda w: F.when(
        F.size(F.array_distinct(w)) < F.size(w), _with(_repeated_starts(w), _covered)).otherwise(0))
    return docs.withColumn("hashes", _word_hashes()).select(
        *docs.columns, "hashes", F.size("hashes").cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, f"{_BLANK}+", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated.cast("long").alias("n_repeat_words"),
    )


def fails_rules() -> Column:
    """Whether a measured text is too short or repeats itself too much."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def _buckets() -> Column:
    """The buckets of all words and pairs of neighbours of a measured text."""

    def both(word: Column) -> Column:
        second = F.slice(word, 2, F.greatest(F.size(word) - 1, F.lit(0)))
        return F.concat(word, F.transform(second, lambda h, i: F.xxhash64(F.get(word, i), h)))

    return F.transform(_with(F.col("hashes"), both), lambda h: h.bitwiseAND(BUCKETS - 1).cast("int"))


def _counts(docs: DataFrame) -> dict[int, int]:
    """How often each bucket occurs: at most ``BUCKETS`` numbers."""
    rows = docs.select(_word_hashes().alias("hashes")).select(F.explode(_buckets()).alias("bucket"))
    return {r["bucket"]: r["count"] for r in rows.groupBy("bucket").count().collect()}


def relevance(ratios: tuple[float, ...]) -> Column:
    """The mean ratio over the n-grams of a measured text."""
    known = F.split(F.lit(" ".join(f"{r:.4f}" for r in ratios)), " ").cast("array<double>")
    total = F.aggregate(_buckets(), F.lit(0.0), lambda total, b: total + F.get(known, b))
    return F.when(F.size("hashes") > 0, total / (2 * F.size("hashes") - 1)).otherwise(0.0)


def fit(sample: DataFrame, corpus: DataFrame) -> RelevanceModel:
    """Compare the trusted rows of ``sample`` (``text, label``; label 1) with the whole corpus (``text``).

    The ratios come from one half of the sample, by a hash of the text, and the bar from
    the other, whose texts look as new to the ratios as those to be judged.  Texts that
    fail the plain rules have no say in it.  Without trusted rows every ratio is zero and
    every text reaches the bar.
    """
    first = F.xxhash64("text", F.lit("half")) % 2 == 0
    sample = sample.persist()
    target = _counts(sample.where("label = 1").where(first))
    if not target:
        return RelevanceModel((0.0,) * BUCKETS, 0.0)
    raw = _counts(corpus)
    n_target, n_raw = sum(target.values()) + BUCKETS, sum(raw.values()) + BUCKETS
    ratios = tuple(math.log((target.get(b, 0) + 1) / n_target) - math.log((raw.get(b, 0) + 1) / n_raw) for b in range(BUCKETS))
    rated = measured(sample.where(~first)).where(~fails_rules()).select("label", F.floor(relevance(ratios) * _STEPS).alias("step"))
    steps = rated.groupBy("step").agg(*[F.count(F.when(F.col("label") == k, 1)).alias(f"n{k}") for k in (0, 1)]).orderBy("step").collect()
    sample.unpersist()
    return RelevanceModel(ratios, _best_cut([tuple(r) for r in steps]) / _STEPS)


def _best_cut(steps: list[tuple[int, int, int]]) -> float:
    """Where to part rows of ``(step, others, trusted)``: fewest misjudged, as shares of each kind, in the middle of the widest gap."""
    others, trusted = (max(1, sum(r[k] for r in steps)) for k in (1, 2))
    if not any(r[1] for r in steps):
        return min((r[0] for r in steps), default=0)
    wrong, cuts = 1.0, []
    for (step, bad, good), following in pairwise([(steps[0][0] - 1, 0, 0), *steps, (steps[-1][0] + 1, 0, 0)]):
        wrong += good / trusted - bad / others
        cuts.append((round(wrong, 9), step - following[0], (step + 1 + following[0]) / 2))
    return min(cuts)[2]


def rated(docs: DataFrame, model: RelevanceModel) -> DataFrame:
    """``docs`` measured, with ``relevance``, ``base_failed`` and the verdict ``kept``."""
    found = measured(docs).withColumn("base_failed", fails_rules()).withColumn("relevance", relevance(model.ratios))
    return found.withColumn("kept", ~F.col("base_failed") & (F.col("relevance") >= model.bar)).drop("hashes")


def drop_irrelevant(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The documents that are kept, with their columns as they were; ``labels`` has ``doc_id, quality``."""
    model = fit(labelled_sample(docs, labels, "quality", F.lit(True), sample_rows), docs)
    docs, restore = neutral_names(docs, {"text"})
    return restore(rated(docs, model).where("kept"))


def rule_report(spark: SparkSession, data_dir: str, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Counts, score and verdict for every document of a data folder; documents labelled as good quality are the trusted ones."""
    docs = documents(spark, data_dir)
    model = fit(labelled_sample(docs, table(spark, data_dir, "labels"), "quality", F.lit(True), sample_rows), docs)
    return rated(docs.select("doc_id", "text"), model).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", F.col("relevance").alias("score"))
