"""Which moving-average window would have served each symbol best.

The rule held against the past: own the share only while its last bar closed above its
exponential average.  All window lengths are replayed together in one pass over slices of
each symbol's history, so long histories spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pregao.functions.numeric import round_half_even
from pregao.operators.prices import attach_symbol
from pregao.operators.sequence import BLOCK, HALO, POS, add_blocks, add_positions
from pregao.plans.common import bar_prices, symbol_names

OFFERED_WINDOWS = range(2, 51)
MARGIN = 0.000001
_FORGOTTEN = 1e-40  # weight at which a price of twelve digits no longer moves an average


def lead_in(window: int) -> int:
    """Bars after which an average of this window no longer depends on where it began."""
    return math.ceil(math.log(_FORGOTTEN) / math.log((window - 1) / (window + 1)))


def replay(prices: DataFrame, windows: range = OFFERED_WINDOWS, block_rows: int = 1 << 16) -> DataFrame:
    """Holding statistics per ``symbol_id`` and window ``n``: ``held_bars, entries, total`` (sum of log returns).

    ``prices`` has ``symbol_id``, ``ts`` (once per symbol) and ``close``.  Each slice of
    ``block_rows`` bars starts its averages in the slice before it, early enough to equal
    those of the whole history.
    """
    lengths = list(windows)
    ahead = lead_in(max(lengths)) + 2

    def hold(rows):
        import numpy as np
        import pandas as pd

        rows = rows.sort_values(POS)
        close = rows["close"].to_numpy("float64")
        own = ~rows[HALO].to_numpy(bool)
        share = 2.0 / (np.array(lengths) + 1.0)
        above = np.zeros((len(close), len(lengths)), bool)
        average = np.full(len(lengths), close[0])
        for at, price in enumerate(close):
            average = average * (1.0 - share) + price * share
            above[at] = price - average > MARGIN
        held = np.zeros_like(above)
        held[1:] = above[:-1]
        entered = held.copy()
        entered[1:] &= ~held[:-1]
        gain = np.zeros(len(close))
        both = (close[1:] > 0) & (close[:-1] > 0)
        gain[1:][both] = np.log(close[1:][both] / close[:-1][both])
        return pd.DataFrame({
            "symbol_id": rows["symbol_id"].iloc[0], "n": lengths, "held_bars": held[own].sum(axis=0),
            "entries": entered[own].sum(axis=0), "total": gain[own] @ held[own]})

    slices = add_blocks(add_positions(prices.select("symbol_id", "ts", "close"), ["symbol_id"]), max(block_rows, ahead + 1), ahead)
    parts = slices.select("symbol_id", F.col("close").cast("double").alias("close"), POS, BLOCK, HALO).groupBy(
        "symbol_id", BLOCK).applyInPandas(hold, "symbol_id long, n int, held_bars long, entries long, total double")
    # The slice after a symbol's last bar may hold lead-in bars only; it adds zeros.
    return parts.groupBy("symbol_id", "n").agg(*[F.sum(c).alias(c) for c in ("held_bars", "entries", "total")])


def choose_ema_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every offered window per symbol: ``symbol, n, held_bars, entries, cum_return, best``.

    ``cum_return`` is in percent to 4 places; the smallest window with the greatest one is ``best``.
    """
    results = replay(bar_prices(spark, data_dir)).withColumn("cum_return", round_half_even(F.col("total") * 100, 4))
    order = Window.partitionBy("symbol_id").orderBy(F.desc("cum_return"), "n")
    marked = results.withColumn("best", F.row_number().over(order) == 1)
    return attach_symbol(marked, symbol_names(spark, data_dir)).select("symbol", "n", "held_bars", "entries", "cum_return", "best")
