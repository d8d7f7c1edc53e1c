"""Stored prices without the jumps that share splits and consolidations leave in them.

A split changes all earlier prices of its symbol, so every bar needs the product of the
steps that come after it.  Both the search for splits and the products run per symbol and
day; only one row per symbol and day carries the last price forwards and the steps back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pregao.operators.prices import attach_symbol
from pregao.plans.common import symbol_names
from pregao.sources.tables import read_bars


def split_step(previous: F.Column, close: F.Column) -> F.Column:
    """What a split between two neighbouring closes multiplies earlier prices by; 1.0 without a split.

    A jump counts as a split when the greater price is within 5 % of a whole multiple,
    2 or more, of the lesser one.  Prices are compared as whole cents, so the bounds are exact.
    """
    before, after = [F.nullif((price * 100).cast("long"), F.lit(0)) for price in (previous, close)]
    high, low = F.greatest(before, after), F.least(before, after)
    times = F.floor((2 * high + low - 1) / (2 * low)).cast("long")  # nearest whole number, the smaller on a tie
    near = (100 * high).between(95 * times * low, 105 * times * low)
    step = F.when(after < before, F.lit(1.0) / times).otherwise(times.cast("double"))
    return F.when(before.isNotNull() & after.isNotNull() & (times >= 2) & near, step).otherwise(F.lit(1.0))


def _with_steps(bars: DataFrame) -> DataFrame:
    """Bars with their ``day`` and the ``step`` from the last price above zero before them."""
    rows = bars.withColumn("day", F.to_date("ts"))
    priced = F.when(F.col("close") > 0, F.col("close"))
    closing = rows.where(F.col("close") > 0).groupBy("symbol_id", "day").agg(F.max_by("close", "ts").alias("closing"))
    overnight = rows.select("symbol_id", "day").distinct().join(closing, ["symbol_id", "day"], "left").select(
        "symbol_id", "day",
        F.last("closing", ignorenulls=True).over(
            Window.partitionBy("symbol_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)).alias("overnight"))
    earlier = Window.partitionBy("symbol_id", "day").orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(overnight, ["symbol_id", "day"])
        .withColumn("previous", F.coalesce(F.last(priced, ignorenulls=True).over(earlier), "overnight"))
        .withColumn("step", split_step(F.col("previous"), F.col("close")))
        .drop("previous", "overnight")
    )


def split_factors(bars: DataFrame) -> DataFrame:
    """Add ``factor``, the product of the steps of all later splits of the bar's symbol, to ``bars``."""
    later_days = Window.partitionBy("symbol_id").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    later_today = Window.partitionBy("symbol_id", "day").orderBy("ts").rowsBetween(1, Window.unboundedFollowing)
    days = _with_steps(bars.select("symbol_id", "ts", "close")).groupBy("symbol_id", "day").agg(F.product("step").alias("steps"))
    after = days.select("symbol_id", "day", F.coalesce(F.product("steps").over(later_days), F.lit(1.0)).alias("after"))
    today = F.coalesce(F.product("step").over(later_today), F.lit(1.0))
    return _with_steps(bars).withColumn("today", today).join(after, ["symbol_id", "day"]).withColumn(
        "factor", F.col("today") * F.col("after")).drop("day", "step", "today", "after")


def split_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored bar in today's shares: ``symbol, ts, open, high, low, close, volume, factor``.

    Prices are multiplied by ``factor`` and volumes divided by it, both unrounded.  Bars
    with a zero close start no split but are adjusted like all others.
    """
    prices = ["open", "high", "low", "close"]
    bars = read_bars(spark, data_dir).select("symbol_id", "ts", *prices, "volume")
    return attach_symbol(split_factors(bars), symbol_names(spark, data_dir)).select(
        "symbol", "ts", *[(F.col(p).cast("double") * F.col("factor")).alias(p) for p in prices],
        (F.col("volume").cast("double") / F.col("factor")).alias("volume"), "factor")


SPLIT_ADJUSTED_BARS_SQL = """
WITH c AS (
  SELECT symbol_id, ts, CAST(close * 100 AS BIGINT) AS b,
         CAST(lag(close) OVER (PARTITION BY symbol_id ORDER BY ts) * 100 AS BIGINT) AS a
  FROM bars WHERE close > 0),
m AS (SELECT *, greatest(a, b) AS hi, least(a, b) AS lo, (2 * greatest(a, b) + least(a, b) - 1) // (2 * least(a, b)) AS n FROM c),
s AS (
  SELECT symbol_id, ts, CASE WHEN b < a THEN 1.0::DOUBLE / n ELSE n::DOUBLE END AS step
  FROM m WHERE n >= 2 AND 100 * hi BETWEEN 95 * n * lo AND 105 * n * lo),
f AS (
  SELECT bars.*, coalesce(product(coalesce(step, 1.0)) OVER (
           PARTITION BY bars.symbol_id ORDER BY bars.ts ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1.0) AS factor
  FROM bars LEFT JOIN s ON s.symbol_id = bars.symbol_id AND s.ts = bars.ts)
SELECT symbol, ts, open::DOUBLE * factor AS open, high::DOUBLE * factor AS high, low::DOUBLE * factor AS low,
       close::DOUBLE * factor AS close, volume::DOUBLE / factor AS volume, factor
FROM f JOIN symbols USING (symbol_id)"""
