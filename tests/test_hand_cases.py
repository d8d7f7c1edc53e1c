"""A hand-sized day of closes with known answers for the core operators."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pytest
from pyspark.sql import functions as F

from pregao.operators.indicators import drop_warmup, indicator_frame, log_returns
from pregao.operators.risk import return_correlation, risk_return
from pregao.operators.summary import period_change

# Closes at 10:00, 10:05, ... on 2026-07-06; None means no bar (made-up symbols).
CLOSES = {
    "AAAA3.SA": [10, 11, 12, 11, 13, 14],
    "BBBB4.SA": [20, 19, None, 18, 18.5, 17],
    "FLAT3.SA": [5, 5, 5, 5, 5, 5],
    "ONEB3.SA": [7, None, None, None, None, None],
    "TWOB3.SA": [8, 8.4, None, None, None, None],
}


@pytest.fixture(scope="module")
def prices(spark):
    start = dt.datetime(2026, 7, 6, 10, 0)
    rows = [
        (sym, start + dt.timedelta(minutes=5 * i), decimal.Decimal(str(c)).quantize(decimal.Decimal("0.01")))
        for sym, closes in CLOSES.items()
        for i, c in enumerate(closes)
        if c is not None
    ]
    return spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, close decimal(12,2)")


def test_summary_and_features(prices):
    summary = {r.symbol: r.pct_change for r in period_change(prices, ["symbol"]).collect()}
    assert summary == {"AAAA3.SA": 40.0, "BBBB4.SA": -15.0, "FLAT3.SA": 0.0, "ONEB3.SA": 0.0, "TWOB3.SA": 5.0}
    feats = {r.symbol: (r.cum_return, r.volatility) for r in risk_return(log_returns(prices, ["symbol"]), ["symbol"]).collect()}
    assert feats == {
        "AAAA3.SA": (33.6472, 9.3518),
        "BBBB4.SA": (-16.2519, 4.7791),
        "FLAT3.SA": (0.0, 0.0),
        "TWOB3.SA": (4.879, None),
    }


def test_series_with_window_three(prices):
    frame = drop_warmup(indicator_frame(prices, ["symbol"], 3), ["ma_3", "volatility_3"])
    got = {(r.symbol, r.ts.strftime("%H:%M")): r for r in frame.collect()}
    want = [
        ("AAAA3.SA", "10:15", 11.33, 11.12, -0.087011, 0.102951),
        ("AAAA3.SA", "10:20", 12.00, 12.06, 0.167054, 0.129897),
        ("AAAA3.SA", "10:25", 12.67, 13.03, 0.074108, 0.128548),
        ("BBBB4.SA", "10:20", 18.50, 18.62, 0.027399, 0.046255),
        ("BBBB4.SA", "10:25", 17.83, 17.81, -0.084557, 0.057880),
        ("FLAT3.SA", "10:15", 5.0, 5.0, 0.0, 0.0),
        ("FLAT3.SA", "10:20", 5.0, 5.0, 0.0, 0.0),
        ("FLAT3.SA", "10:25", 5.0, 5.0, 0.0, 0.0),
    ]
    assert set(got) == {(w[0], w[1]) for w in want}
    for sym, hm, ma, ema, ret, vol in want:
        r = got[(sym, hm)]
        assert (r.ma_3, r.ema_3) == (ma, ema)
        assert math.isclose(r.log_return, ret, abs_tol=1e-6) and math.isclose(r.volatility_3, vol, abs_tol=1e-6)


def test_zero_filled_correlation(prices):
    returns = log_returns(prices, ["symbol"]).where(F.col("log_return").isNotNull())
    corr = {
        (r.symbol_a, r.symbol_b): r.corr
        for r in return_correlation(returns.select("symbol", "ts", F.col("log_return").alias("r"))).collect()
    }
    assert len(corr) == 16
    assert corr[("AAAA3.SA", "BBBB4.SA")] == 0.536 == corr[("BBBB4.SA", "AAAA3.SA")]
    assert corr[("AAAA3.SA", "TWOB3.SA")] == 0.167 and corr[("BBBB4.SA", "TWOB3.SA")] == -0.232
    assert all(v is None for k, v in corr.items() if "FLAT3.SA" in k)
    assert corr[("AAAA3.SA", "AAAA3.SA")] == corr[("TWOB3.SA", "TWOB3.SA")] == 1.0
