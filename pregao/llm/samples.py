"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SLOTS = 1 << 30


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, limit: int, least: int = 0) -> DataFrame:
    """About ``limit`` labelled documents as ``(text, label)``, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and the ``label`` column; ``usable`` is a condition
    on ``doc_id``.  Null ids and labels are left out, of contradicting labels of
    one id the largest counts, and equal texts count once, so that a large group
    of copies does not outweigh the rest.  Of every label value about ``least``
    documents are drawn, or all if it has fewer, however rare it is; with few
    label values the sample stays bounded.  The chosen ids are at most a few
    megabytes whatever the corpus, so they are sent to the document scan.
    """
    pool = (
        labels.select("doc_id", F.col(label).alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & usable)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    share = min(1.0, limit / max(1, pool.count()))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(_SLOTS))
    if least:
        sizes = pool.groupBy("label").agg(F.count("*").alias("n"))
        pool = pool.join(F.broadcast(sizes), "label").where(draw < F.greatest(F.lit(share), least / F.col("n")) * _SLOTS).drop("n")
    else:
        pool = pool.where(draw < int(share * _SLOTS))
    return (
        docs.select("doc_id", "text")
        .where(F.col("text").isNotNull())
        .join(F.broadcast(pool), "doc_id")
        .groupBy(F.xxhash64("text").alias("copy"))
        .agg(F.max_by(F.struct("text", "label"), F.struct("label", "doc_id")).alias("row"))
        .select("row.text", "row.label")
    )
