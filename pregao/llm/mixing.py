"""Mixing sources to target weights with nested hash thresholds.

Each document has a fixed pseudo-random hash.  A source whose target is ``r``
times its size takes every document ``floor(r)`` times, and once more those
whose hash lies under a threshold, so a larger target only ever adds documents.
The threshold comes from histograms: words are summed by source and hash
bucket, running sums find the bucket in which the budget ends, and only that
bucket is split further.  No rows are sorted or sampled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pregao.llm.texts import documents, neutral_names, stored

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2.0
_LEVEL_BITS = 12
_LEVELS = 4
_WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Number of words between white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   most: float = MOST_REPEATS) -> DataFrame:
    """``(source, source_size)`` with each source's ``target``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``total_share`` of all words; none gets more than ``most`` times its size, and
    what it leaves goes to the others by weight.  Sources meet their limit in the
    order of limit over weight, so one pass of running sums finds those that do.
    """
    every = Window.partitionBy(F.lit(0))
    place = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * most)
    order = every.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    ahead = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) * total_share - F.coalesce(F.sum("most").over(ahead), F.lit(0.0))
    share = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = ranked.withColumn("level", share).withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
    # The first source that stays under its limit fixes the level for all after it; theirs would be lower.
    rest = F.max(F.when(~F.col("full"), F.col("level"))).over(every)
    return level.select(
        "source", "source_size",
        F.when(F.col("full"), F.col("most")).otherwise(rest * F.col("weight")).alias("target"),
    )


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source the number of whole rounds and the ``threshold`` under which a document is taken once more."""
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rounds = F.floor(ratio + 1e-12)
    state = targets.select(
        "source", "source_size", "target", rounds.alias("rounds"),
        (F.col("target") - rounds * F.col("source_size")).alias("budget"), F.lit(0).cast("long").alias("prefix"),
    )
    for level in range(1, _LEVELS + 1):
        low = _LEVEL_BITS * (_LEVELS - level)
        bucket = F.shiftright("hash", low)
        inside = sized if level == 1 else sized.join(state.select(F.col("source").alias("of"), "prefix"), F.col("source").eqNullSafe(F.col("of")))
        if level > 1:
            inside = inside.where(F.shiftright("hash", low + _LEVEL_BITS) == F.col("prefix"))
        sums = inside.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("n"))
        upto = F.sum("n").over(Window.partitionBy("source").orderBy("bucket"))
        steps = sums.withColumn("upto", upto).select(F.col("source").alias("of"), "bucket", "n", "upto")
        joined = state.join(steps, F.col("source").eqNullSafe(F.col("of")) & (F.col("upto") - F.col("n") <= F.col("budget")), "left")
        # The last bucket that begins within the budget holds the boundary.
        state = stored(
            joined.groupBy("source", "source_size", "target", "rounds", "budget", "prefix")
            .agg(F.max(F.struct("bucket", (F.col("upto") - F.col("n")).alias("before"), "n")).alias("at"))
            .select(
                "source", "source_size", "target", "rounds",
                (F.col("budget") - F.coalesce("at.before", F.lit(0))).alias("budget"),
                F.coalesce("at.bucket", F.shiftleft("prefix", _LEVEL_BITS)).alias("prefix"),
                F.coalesce("at.n", F.lit(0)).alias("n"),
            ), "mix").drop("n") if level < _LEVELS else joined.groupBy("source", "source_size", "target", "rounds", "budget").agg(
            F.max(F.struct("bucket", (F.col("upto") - F.col("n")).alias("before"), "n")).alias("at")
        )
    # The last bucket is one hash value: it is taken if that comes nearer to the budget.
    closer = F.col("at.n") / 2 <= F.col("budget") - F.col("at.before")
    end = F.coalesce(F.col("at.bucket") + closer.cast("long"), F.lit(0).cast("long"))
    return state.select("source", "source_size", "target", "rounds", end.alias("threshold"))


def spread(doc_id: str = "doc_id", size: str = "size") -> Column:
    """The fixed hash that decides a document's turn."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, size, F.lit("mix")), 64 - _LEVEL_BITS * _LEVELS)


def mix(docs: DataFrame) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies`` (how often the mix takes the row).

    ``docs`` has ``doc_id``, ``source`` and ``size``; columns of the new names are
    replaced.  Rows that agree in id and size share a hash and are taken alike.
    Sources without words take nothing.
    """
    docs = docs.drop("source_size", "target", "copies")
    sized = stored(docs.select("doc_id", "source", "size", spread().alias("hash")), "mix")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    limits = stored(_thresholds(sized, stored(targets, "mix")).withColumnsRenamed({"source": "_of", "rounds": "_rounds", "threshold": "_end"}), "mix")
    # The same rows serve as input of the join when nothing but the key columns is asked for.
    only_keys = set(docs.columns) == {"doc_id", "source", "size"}
    rows = sized.withColumnRenamed("hash", "_hash") if only_keys else docs.withColumn("_hash", spread())
    joined = rows.join(limits, F.col("source").eqNullSafe(F.col("_of")))
    copies = F.col("_rounds") + (F.col("_hash") < F.col("_end")).cast("long")
    return joined.withColumn("copies", copies).drop("_of", "_rounds", "_end", "_hash")


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document: ``doc_id, size, source_size, target, taken``."""
    docs = documents(spark, data_dir).select("doc_id", "source", words(F.col("text")).alias("size"))
    return mix(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: rows it leaves out are gone, rows it takes twice appear twice.

    All columns stay as they were, whatever their names.
    """
    docs, restore = neutral_names(docs, {"doc_id", "source", "text"})
    taken = mix(docs.withColumn("size", words(F.col("text")))).where("copies > 0")
    return restore(taken.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))))
