"""Daily, weekly and monthly candles of every symbol, for charts over long periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.operators.prices import attach_symbol
from pregao.plans.common import symbol_names
from pregao.sources.tables import read_bars

SPANS = ("day", "week", "month")


def daily_candles(bars: DataFrame) -> DataFrame:
    """One partial candle per symbol and day, with the times of its first and last bar."""
    return bars.groupBy("symbol_id", F.to_date("ts").alias("day")).agg(
        F.min("ts").alias("first_ts"),
        F.min_by("open", "ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "ts").alias("close"),
        F.max("ts").alias("last_ts"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    )


def roll_up(days: DataFrame, spans: tuple[str, ...] = SPANS) -> DataFrame:
    """Merge daily candles into those of longer spans; weeks begin on Monday.

    A day counts once in each span, so volumes and bar counts add up to the same
    totals for all of them, and a day that arrives later can be merged in alike.
    """
    starts = [F.struct(F.lit(s).alias("span"), F.trunc("day", s).alias("at") if s != "day" else F.col("day").alias("at")) for s in spans]
    each = days.withColumn("of", F.explode(F.array(*starts)))
    return each.groupBy("symbol_id", "of.span", F.col("of.at").alias("period_start")).agg(
        F.min_by("open", "first_ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "last_ts").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("bars").alias("bars"),
    )


def price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candles of every stored symbol and span: ``symbol, span, period_start, open, high, low, close, volume, bars``.

    All stored bars count as they are.  The bars are read once and leave the scan as
    one row per symbol and day; longer spans are merged from those.
    """
    candles = attach_symbol(roll_up(daily_candles(read_bars(spark, data_dir))), symbol_names(spark, data_dir))
    return candles.select("symbol", "span", "period_start", "open", "high", "low", "close", "volume", "bars")


PRICE_CANDLES_SQL = """
WITH b AS (
  SELECT s.symbol, b.*, unnest(['day', 'week', 'month']) AS span
  FROM bars b JOIN symbols s USING (symbol_id))
SELECT symbol, span, CAST(date_trunc(span, ts) AS DATE) AS period_start,
       arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars
FROM b GROUP BY ALL"""
