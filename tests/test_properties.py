"""Properties that must hold whatever the data: sums, symmetry, partitioning."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pregao.operators.indicators import indicator_frame, log_returns
from pregao.operators.prices import filter_period
from pregao.operators.risk import return_correlation, returns_grid
from pregao.operators.summary import period_change
from pregao.plans.common import REPORT_END, REPORT_START, bar_prices


def test_log_returns_telescope(spark, odd_dir):
    prices = filter_period(bar_prices(spark, odd_dir), REPORT_START, REPORT_END)
    sums = {
        r.symbol_id: r.s
        for r in log_returns(prices, ["symbol_id"]).groupBy("symbol_id").agg(F.sum("log_return").alias("s")).collect()
    }
    ends = period_change(prices).collect()
    zero = {r.symbol_id for r in prices.where("close = 0").select("symbol_id").distinct().collect()}
    checked = 0
    for r in ends:
        if r.symbol_id in zero:
            continue
        want = math.log(float(r.last_close) / float(r.first_close))
        assert math.isclose(sums[r.symbol_id] or 0.0, want, abs_tol=1e-9)
        checked += 1
    assert checked > 0


def test_correlation_matches_numpy_on_dense_grid(spark, mid_dir):
    prices = filter_period(bar_prices(spark, mid_dir), REPORT_START, REPORT_END)
    returns = (
        log_returns(prices, ["symbol_id"])
        .where(F.col("log_return").isNotNull())
        .select(F.col("symbol_id").cast("string").alias("symbol"), "ts", F.col("log_return").alias("r"))
    )
    grid = returns_grid(returns).toPandas().pivot(index="ts", columns="symbol", values="r")
    names = list(grid.columns)
    with np.errstate(invalid="ignore", divide="ignore"):
        dense = np.corrcoef(grid.to_numpy().T)
    corr = {(r.symbol_a, r.symbol_b): r.corr for r in return_correlation(returns).collect()}
    assert len(corr) == len(names) ** 2
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            assert corr[(a, b)] == corr[(b, a)]
            if corr[(a, b)] is None:
                assert np.isnan(dense[i, j]) or np.ptp(grid[a]) == 0 or np.ptp(grid[b]) == 0
            else:
                assert abs(corr[(a, b)] - dense[i, j]) <= 0.0005 + 1e-12


@pytest.mark.parametrize("parts", [1, 13])
def test_results_ignore_partitioning(spark, odd_dir, parts):
    prices = bar_prices(spark, odd_dir)
    base = {tuple(r) for r in indicator_frame(prices, ["symbol_id"], 20).collect()}
    shuffled = prices.repartition(parts, F.rand(seed=parts))
    other = {tuple(r) for r in indicator_frame(shuffled, ["symbol_id"], 20).collect()}
    assert base == other
