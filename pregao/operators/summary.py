"""Period performance: first and last close per symbol, ranking and display helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pregao.functions.numeric import pct_change
from pregao.functions.text import change_text, currency_text

UNKNOWN_COMPANY = "Empresa B3"


def period_change(prices: DataFrame, keys: Sequence[str] = ("symbol_id",)) -> DataFrame:
    """First and last close by time per key, and the percent change between them.

    ``min_by``/``max_by`` aggregate partially on the map side, so a key with
    many bars still ships one partial row per task.
    """
    keys = list(keys)
    return (
        prices.groupBy(*keys)
        .agg(F.min_by("close", "ts").alias("first_close"), F.max_by("close", "ts").alias("last_close"))
        .withColumn("pct_change", pct_change(F.col("first_close"), F.col("last_close")))
    )


def rank_by_change(summary: DataFrame) -> DataFrame:
    """1-based ``position`` by ``pct_change`` descending (nulls last), then symbol.

    The summary has one row per symbol, so a single ordered window over it is
    bounded by the symbol dimension.
    """
    order = Window.orderBy(F.col("pct_change").desc_nulls_last(), F.col("symbol").asc())
    return summary.withColumn("position", F.row_number().over(order).cast("int"))


def attach_names(summary: DataFrame, names: DataFrame, default: str = UNKNOWN_COMPANY) -> DataFrame:
    """Left lookup of the company name by exact symbol; unknown symbols get ``default``."""
    return summary.join(names.select("symbol", F.col("name").alias("_stored_name")), "symbol", "left").select(
        *summary.columns, F.coalesce("_stored_name", F.lit(default)).alias("name"), "_stored_name"
    )


def search_assets(directory: DataFrame, term: str) -> DataFrame:
    """Case-insensitive literal substring search on symbol or stored company name.

    ``directory`` carries ``_stored_name`` from :func:`attach_names`; a symbol
    without a stored name is searched as empty text, not as the display default.
    """
    needle = F.lower(F.lit(term))
    hit = F.contains(F.lower(F.col("symbol")), needle) | F.contains(
        F.lower(F.coalesce(F.col("_stored_name"), F.lit(""))), needle
    )
    return directory.where(hit)


def format_summary(summary: DataFrame) -> DataFrame:
    """Display text: signed change, up/down flag (zero counts as up) and price in reais."""
    pct = F.col("pct_change")
    return summary.select(
        "symbol",
        change_text(pct).alias("change_text"),
        F.when(pct >= 0, F.lit("up")).when(pct < 0, F.lit("down")).alias("direction"),
        currency_text(F.col("last_close")).alias("close_text"),
    )
