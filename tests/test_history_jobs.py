"""Splits, interest and window choice: SQL over the tables, and small cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pregao.plans import cash, splits, windows
from tests.compare import assert_matches

START = dt.datetime(2026, 1, 5, 10)


def made_up_prices(spark, series):
    """Bars of made-up closes, four a day."""
    rows = [(s, START + dt.timedelta(days=i // 4, minutes=5 * (i % 4)), Decimal(str(c))) for s, closes in series.items() for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol_id long, ts timestamp_ntz, close decimal(12,2)")


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_split_adjusted_bars(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches(splits.split_adjusted_bars(spark, data_dir), splits.SPLIT_ADJUSTED_BARS_SQL, data_dir, ["symbol", "ts"])


def test_split_factors(spark):
    series = {
        1: [100, 50, 50, 0, 0, 150, 150],  # halved, then three shares made one across zero prices and a night
        2: [100, 52.63, 52.64, 100],  # 1.9001 and 1.8997 times: just inside and just outside the bounds
        3: [10, 15, 10, 25, 10],  # one and a half times, two and a half times: no split
        4: [100, 100, 100, 100, 10],
        5: [0, 0],
    }
    found = splits.split_factors(made_up_prices(spark, series)).orderBy("symbol_id", "ts").collect()
    got = {s: [r["factor"] for r in found if r["symbol_id"] == s] for s in series}
    assert got[1] == [1.5, 3.0, 3.0, 3.0, 3.0, 1.0, 1.0]
    assert got[2] == [0.5, 1.0, 1.0, 1.0]
    assert got[3] == [1.0] * 5
    assert got[4] == pytest.approx([0.1] * 4 + [1.0])
    assert got[5] == [1.0, 1.0]


@pytest.mark.parametrize("folder", ["small_dir", "mid_dir", "odd_dir"])
def test_returns_above_policy_rate(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches(cash.returns_above_policy_rate(spark, data_dir), cash.RETURNS_ABOVE_POLICY_RATE_SQL, data_dir, ["symbol", "month"])


def test_interest_by_day(spark):
    """Made-up readings: none on the first day, a fallback, one on a day without trade, one of -100 %."""
    days = spark.createDataFrame([(dt.date(2026, 1, d),) for d in (5, 6, 8, 9, 12)], "day date")
    at = [(1, 6, 9, 10.0, False), (2, 6, 10, 0.0, True), (3, 7, 9, 20.0, False), (4, 9, 9, 15.0, False), (5, 9, 9, 12.0, False), (6, 12, 1, -100.0, False)]
    rows = [(i, 432, dt.datetime(2026, 1, d, h), v, f) for i, d, h, v, f in at]
    readings = spark.createDataFrame(rows, "fetch_id long, code int, fetched_at timestamp_ntz, value double, is_fallback boolean")
    found = cash.cash_index(days, readings).orderBy("day").collect()
    assert [r["unpaid"] for r in found] == [1, 1, 1, 1, 2]
    assert [math.exp(252 * r["growth"]) for r in found] == pytest.approx([1, 1.1, 1.1 * 1.2, 1.1 * 1.2 * 1.12, 1.1 * 1.2 * 1.12])


def held_over(closes, n):
    """The holding rule, bar by bar."""
    average, above, was_held, held, entries, total = None, False, False, 0, 0, 0.0
    for i, close in enumerate(closes):
        if above:
            held += 1
            entries += not was_held
            if close and closes[i - 1]:
                total += math.log(close / closes[i - 1])
        was_held = above
        average = close if average is None else average + (close - average) * 2 / (n + 1)
        above = close > average + 0.000001
    return held, entries, total


def test_replay_over_slices(spark):
    """A history of several slices, one with equal prices, one with zeros and one of a single bar."""
    long = [round(50 + 10 * math.sin(i / 9) + (i * 7919 % 101) / 20, 2) for i in range(1200)]
    series = {1: long, 2: [7.1] * 40, 3: [5, 0, 6, 7, 0, 8, 9], 4: [3]}
    found = windows.replay(made_up_prices(spark, series), range(2, 9), block_rows=400).collect()
    assert len(found) == 7 * len(series)
    for row in found:
        held, entries, total = held_over(series[row["symbol_id"]], row["n"])
        assert (row["held_bars"], row["entries"]) == (held, entries)
        assert row["total"] == pytest.approx(total, abs=1e-12)


def test_choose_ema_window(spark, small_dir):
    found = windows.choose_ema_window(spark, small_dir)
    prices = {}
    for symbol, close in spark.read.parquet(f"{small_dir}/bars.parquet").join(
            spark.read.parquet(f"{small_dir}/symbols.parquet"), "symbol_id").orderBy("symbol", "ts").select("symbol", "close").collect():
        prices.setdefault(symbol, []).append(float(close))
    rows = found.collect()
    assert len(rows) == 49 * len(prices)
    for row in rows:
        held, entries, total = held_over(prices[row["symbol"]], row["n"])
        assert (row["held_bars"], row["entries"]) == (held, entries)
        assert row["cum_return"] == pytest.approx(100 * total, abs=0.0000501)
    best = found.groupBy("symbol").agg(F.max_by("n", F.struct("cum_return", -F.col("n"))).alias("n"), F.max_by("n", "best").alias("marked"), F.sum(F.col("best").cast("int")).alias("one"))
    assert best.where("n != marked OR one != 1").count() == 0
