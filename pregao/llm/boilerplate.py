"""Lines that spread over many sites, such as menus, licences and notices.

Every distinct line gets a HyperLogLog sketch of the sites it appears on; the
sketches merge as the line's rows are aggregated, so no site list is ever built.
Lines whose estimate is near the limit get an exact distinct count.  Lines on
at least ``min_sites`` sites are then removed from every document.

A text copied to many sites says nothing about its lines, so each distinct text
counts for one of its sites only: what spreads is shared by different texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.llm.texts import documents, neutral_names, stored

MIN_SITES = 5
SKETCH_BITS = 8  # standard error about 6.5 %
NEAR = 0.3  # estimates within this share of the limit are counted exactly: over four standard errors


def _lines() -> Column:
    return F.split("text", "\n")


def _line_key(line: Column) -> Column:
    """A hash of the line without surrounding white space; null for blank lines."""
    trimmed = F.trim(F.regexp_replace(line, r"[\x09-\x0D]", " "))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def spread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Keys of the lines (``line, site``) seen on at least ``min_sites`` sites; rows without a site count as one site."""
    lines = lines.select("line", F.coalesce(F.concat(F.lit("s"), F.col("site")), F.lit("")).alias("site"))
    sketches = lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sketch"), F.count("*").alias("n"))
    rated = stored(
        sketches.where(F.col("n") >= min_sites)
        .select("line", F.hll_sketch_estimate("sketch").alias("sites"))
        .where(F.col("sites") >= min_sites * (1 - NEAR)), "lines")
    near = rated.where(F.col("sites") <= min_sites * (1 + NEAR)).select("line")
    exact = (
        lines.join(near, "line", "left_semi").distinct().groupBy("line").count()
        .where(F.col("count") >= min_sites).select("line")
    )
    return rated.where(F.col("sites") > min_sites * (1 + NEAR)).select("line").unionByName(exact)


def remove_spread_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with those lines cut from ``text``, and the number cut in ``n_removed``.

    Blank lines and null texts stay as they are.  A former ``n_removed`` column is replaced.
    """
    docs, restore = neutral_names(docs.drop("n_removed"), {"text", site})
    keys = F.array_distinct(F.transform(_lines(), _line_key)).alias("keys")
    copies = docs.select(F.xxhash64("text").alias("page"), F.col(site).cast("string").alias("site"), keys)
    # Chosen by a hash, the sites of different texts stay different even where one site carries all of them.
    texts = copies.groupBy("page").agg(F.min_by("site", F.xxhash64("page", "site")).alias("site"), F.first("keys").alias("keys"))
    lines = stored(texts.select("page", "site", F.explode("keys").alias("line")).where("line IS NOT NULL"), "lines")
    spread = spread_lines(lines.select("line", "site"), min_sites)
    cuts = lines.join(spread, "line", "left_semi").groupBy("page").agg(F.collect_set("line").alias("cut"))
    joined = docs.join(cuts, F.xxhash64("text") == F.col("page"), "left")
    kept = F.filter(_lines(), lambda x: ~F.coalesce(F.array_contains("cut", _line_key(x)), F.lit(False)))
    known = F.col("cut").isNotNull()
    cleaned = joined.select(
        *[F.when(known, F.array_join(kept, "\n")).otherwise(F.col(c)).alias(c) if c == "text" else c for c in docs.columns],
        F.when(known, F.size(_lines()) - F.size(kept)).otherwise(0).alias("n_removed"),
    )
    return restore(cleaned, "n_removed")


def cleaned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that appear on many sources: ``doc_id, text, n_removed``."""
    docs = documents(spark, data_dir).select("doc_id", "text", "source")
    return remove_spread_lines(docs).select("doc_id", "text", "n_removed")
