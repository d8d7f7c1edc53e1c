"""Blocked windows give the same indicators whatever the block length."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from pregao.operators.indicators import indicator_frame, variable_window_indicators
from pregao.plans.common import bar_prices

COLS = ["ma", "ema", "log_return", "volatility"]


def _rows(df, keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("n,block", [(20, 64), (5, 7), (3, 4)])
def test_small_blocks_match_default(spark, odd_dir, n, block):
    prices = bar_prices(spark, odd_dir)
    wide = indicator_frame(prices, ["symbol_id"], n)
    small = indicator_frame(prices, ["symbol_id"], n, block_rows=block)
    a, b = _rows(wide, ["symbol_id", "ts"]), _rows(small, ["symbol_id", "ts"])
    assert a.keys() == b.keys()
    cols = [f"ma_{n}", f"ema_{n}", "log_return", f"volatility_{n}"]
    bad = [(k, c) for k in a for c in cols if not _close(a[k][c], b[k][c])]
    assert not bad, bad[:5]


@pytest.mark.parametrize("block", [None, 50])
def test_variable_windows_match_fixed(spark, odd_dir, block):
    prices = bar_prices(spark, odd_dir)
    # Two copies of every series with different window lengths (keys made up for the test).
    both = prices.select(F.lit(1).alias("g"), "*", F.lit(20).alias("n")).unionByName(
        prices.select(F.lit(2).alias("g"), "*", F.lit(7).alias("n"))
    )
    got = _rows(variable_window_indicators(both, ["g", "symbol_id"], "n", block_rows=block), ["g", "symbol_id", "ts"])
    for g, n in ((1, 20), (2, 7)):
        fixed = indicator_frame(prices, ["symbol_id"], n)
        want = _rows(fixed, ["symbol_id", "ts"])
        for (sid, ts), w in want.items():
            row = got[(g, sid, ts)]
            for ours, theirs in zip(COLS, [f"ma_{n}", f"ema_{n}", "log_return", f"volatility_{n}"]):
                assert _close(row[ours], w[theirs]) or (
                    ours == "volatility" and w[theirs] is not None and math.isclose(row[ours], w[theirs], rel_tol=1e-6)
                ), (g, sid, ts, ours, row[ours], w[theirs])
        assert len([k for k in got if k[0] == g]) == len(want)


def test_variable_windows_move_each_price_once(spark, odd_dir, capsys):
    prices = bar_prices(spark, odd_dir).withColumn("n", F.lit(20))
    variable_window_indicators(prices, ["symbol_id"], "n").explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_variable_windows_do_not_depend_on_blocks(spark, odd_dir):
    prices = bar_prices(spark, odd_dir).withColumn("n", F.lit(20))
    whole, cut = (variable_window_indicators(prices, ["symbol_id"], "n", block_rows=b) for b in (None, 33))
    assert whole.count() == prices.count() and whole.exceptAll(cut).count() == 0
