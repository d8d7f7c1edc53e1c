"""Shares against cash: each month's price change beside what the policy rate paid over the same days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pregao.functions.numeric import round_half_even
from pregao.operators.prices import attach_symbol
from pregao.plans.common import bar_prices, symbol_names
from pregao.plans.macro import _READINGS, macro_readings
from pregao.sources.macro import POLICY_RATE_CODE

MARKET_DAYS_A_YEAR = 252


def cash_index(days: DataFrame, readings: DataFrame) -> DataFrame:
    """Running interest per market day: ``day, growth`` (sum of logarithms) and ``unpaid`` (days without a usable rate).

    ``days`` has one ``day`` per market date.  The rate of a day is the latest real reading
    fetched by its end; fallback values are none.  Both columns are running totals, so the
    interest between any two days is a difference.  The table is as long as the calendar.
    """
    known = (
        readings.where((F.col("code") == POLICY_RATE_CODE) & ~F.col("is_fallback"))
        .groupBy(F.to_date("fetched_at").alias("day"))
        .agg(F.max_by("value", F.struct("fetched_at", "fetch_id")).alias("rate"))
    )
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    timeline = days.withColumn("market", F.lit(True)).join(known, "day", "full").withColumn(
        "rate", F.last("rate", ignorenulls=True).over(so_far))
    pays = F.coalesce(F.col("rate") > -100, F.lit(False))
    daily = F.when(pays, F.log1p(F.col("rate") / 100) / MARKET_DAYS_A_YEAR).otherwise(F.lit(0.0))
    return timeline.where("market").select(
        "day", F.sum(daily).over(so_far).alias("growth"), F.sum((~pays).cast("int")).over(so_far).alias("unpaid"))


def monthly_moves(prices: DataFrame) -> DataFrame:
    """Per symbol and month the last bar and the bar it is measured from: ``symbol_id, month, base, last``.

    The base is the symbol's latest bar before the month, in its first month its earliest bar.
    """
    bar = F.struct("ts", "close")
    months = prices.groupBy("symbol_id", F.trunc("ts", "month").alias("month")).agg(F.min(bar).alias("first"), F.max(bar).alias("last"))
    before = F.lag("last").over(Window.partitionBy("symbol_id").orderBy("month"))
    return months.select("symbol_id", "month", F.coalesce(before, "first").alias("base"), "last")


def returns_above_policy_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and month ``price_change``, ``interest`` and ``excess`` in percent, to 2 places.

    Interest is compounded over the market dates after the base bar's date.  It is null if
    one of them has no rate above -100 %; price changes from a zero price are null.
    """
    prices = bar_prices(spark, data_dir)
    index = cash_index(prices.select(F.to_date("ts").alias("day")).distinct(), macro_readings(spark, data_dir))
    ends = [
        index.select(F.col("day").alias(f"{end}_day"), F.col("growth").alias(f"{end}_growth"), F.col("unpaid").alias(f"{end}_unpaid"))
        for end in ("base", "last")
    ]
    moves = monthly_moves(prices).withColumn("base_day", F.to_date("base.ts")).withColumn("last_day", F.to_date("last.ts"))
    growth = F.try_divide(F.col("last.close").cast("double"), F.col("base.close").cast("double"))
    cash = F.when(F.col("last_unpaid") == F.col("base_unpaid"), F.exp(F.col("last_growth") - F.col("base_growth")))
    paid = moves.join(ends[0], "base_day").join(ends[1], "last_day").select(
        "symbol_id", "month", *[
            round_half_even((ratio - 1) * 100, 2).alias(name)
            for name, ratio in (("price_change", growth), ("interest", cash), ("excess", growth / cash))
        ])
    return attach_symbol(paid, symbol_names(spark, data_dir)).select("symbol", "month", "price_change", "interest", "excess")


RETURNS_ABOVE_POLICY_RATE_SQL = (
    _READINGS
    + """,
dates AS (SELECT DISTINCT CAST(ts AS DATE) AS day FROM bars),
r AS (
  SELECT day, (SELECT arg_max(value, (fetched_at, fetch_id)) FROM readings
               WHERE code = 432 AND NOT is_fallback AND CAST(fetched_at AS DATE) <= day) AS rate
  FROM dates),
m AS (
  SELECT symbol_id, CAST(date_trunc('month', ts) AS DATE) AS month, max(ts) AS last_ts, arg_max(close, ts)::DOUBLE AS last_close
  FROM bars GROUP BY ALL),
b AS (
  SELECT m.*, coalesce((SELECT max(ts) FROM bars WHERE bars.symbol_id = m.symbol_id AND ts < month),
                       (SELECT min(ts) FROM bars WHERE bars.symbol_id = m.symbol_id)) AS base_ts
  FROM m),
g AS (
  SELECT b.symbol_id, month, last_close / nullif(close::DOUBLE, 0) AS growth,
         (SELECT CASE WHEN count(*) = count(*) FILTER (WHERE rate > -100)
                      THEN coalesce(product(pow(1 + greatest(rate, -100) / 100, 1.0 / 252)), 1.0) END
          FROM r WHERE day > CAST(base_ts AS DATE) AND day <= CAST(last_ts AS DATE)) AS cash
  FROM b JOIN bars ON bars.symbol_id = b.symbol_id AND bars.ts = base_ts)
SELECT symbol, month, round_even((growth - 1) * 10000, 0) / 100 + 0.0 AS price_change,
       round_even((cash - 1) * 10000, 0) / 100 + 0.0 AS interest, round_even((growth / cash - 1) * 10000, 0) / 100 + 0.0 AS excess
FROM g JOIN symbols USING (symbol_id)"""
)
