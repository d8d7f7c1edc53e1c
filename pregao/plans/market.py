"""Bar analytics jobs: period summary, indicator series, returns and correlation.

Every job takes a Spark session and a data folder (one Parquet dataset per
table) and returns a lazy DataFrame.  Parameters default to the reporting
month; indicator windows default to 20 bars.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.functions.time import to_second_text
from pregao.operators.indicators import drop_warmup, indicator_frame, log_returns
from pregao.operators.prices import attach_symbol, filter_period, filter_session, price_history
from pregao.operators.risk import return_correlation, returns_grid, returns_lists, risk_return
from pregao.operators.sequence import global_positions
from pregao.operators.summary import (
    attach_names,
    format_summary,
    period_change,
    rank_by_change,
    search_assets,
)
from pregao.plans.common import (
    DEFAULT_WINDOW,
    REPORT_END,
    REPORT_START,
    bar_prices,
    period_prices,
    period_returns,
    symbol_names,
)
from pregao.sources.tables import read_bars, read_symbols, read_table

SUMMARY = ["symbol", "first_close", "last_close", "pct_change"]


def market_summary(spark: SparkSession, data_dir: str, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """First/last close and percent change of every symbol with bars in the period.

    The period filter reaches the Parquet scan; the aggregation runs on
    ``symbol_id`` before the symbol text is attached.
    """
    prices = filter_period(bar_prices(spark, data_dir), start, end)
    return attach_symbol(period_change(prices), symbol_names(spark, data_dir)).select(*SUMMARY)


def trailing_summary(spark: SparkSession, data_dir: str, as_of: str = "2026-12-30", days: int = 30) -> DataFrame:
    """Market summary over ``days`` calendar days ending at ``as_of``, both inclusive."""
    end = dt.date.fromisoformat(as_of)
    return market_summary(spark, data_dir, (end - dt.timedelta(days=days)).isoformat(), end.isoformat())


def rank_summary(spark: SparkSession, data_dir: str, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """Market summary with a 1-based position, best percent change first."""
    return rank_by_change(market_summary(spark, data_dir, start, end))


def asset_directory(spark: SparkSession, data_dir: str, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """Market summary with each symbol's company display name."""
    names = read_table(spark, data_dir, "company_names")
    return attach_names(market_summary(spark, data_dir, start, end), names).drop("_stored_name")


def asset_search(
    spark: SparkSession, data_dir: str, term: str = "ener", start: str = REPORT_START, end: str = REPORT_END
) -> DataFrame:
    """Summary rows whose symbol or stored company name contains ``term`` (any case)."""
    names = read_table(spark, data_dir, "company_names")
    directory = attach_names(market_summary(spark, data_dir, start, end), names)
    return search_assets(directory, term).drop("_stored_name")


def formatted_summary(spark: SparkSession, data_dir: str, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """Display strings of the market summary."""
    return format_summary(market_summary(spark, data_dir, start, end))


def price_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored bar's close with its symbol text."""
    return price_history(read_bars(spark, data_dir), read_symbols(spark, data_dir))


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """All bars with symbol, newest first, with a 1-based ``position`` over the whole table.

    The position is computed in parallel: bars are counted per bar time, a
    running sum over the (calendar-bounded) distinct times gives offsets, and
    bars sharing a time are ranked by symbol.
    """
    bars = read_bars(spark, data_dir).select("symbol_id", "ts", "open", "close", "volume", "updated_at")
    joined = bars.join(symbol_names(spark, data_dir), "symbol_id")
    ranked = global_positions(joined, F.col("ts"), True, [F.col("symbol").asc()])
    return ranked.select("symbol_id", "symbol", "ts", "open", "close", "volume", "updated_at", "position")


def sample_bars(spark: SparkSession, data_dir: str, n: int = 25, seed: int = 0) -> DataFrame:
    """``min(n, bars)`` bars drawn uniformly by a seeded hash; repeatable per seed.

    Ordering by the hash and taking ``n`` is a distributed top-k: each task
    keeps only its ``n`` smallest hashes.
    """
    bars = read_bars(spark, data_dir).select("symbol_id", "ts", "open", "close", "volume")
    picked = bars.orderBy(F.xxhash64(F.lit(seed), "symbol_id", "ts"), "symbol_id", "ts").limit(n)
    return picked.join(symbol_names(spark, data_dir), "symbol_id").select(
        "symbol", "ts", F.date_format("ts", "yyyy-MM-dd").alias("day"), "open", "close", "volume"
    )


def session_bars(spark: SparkSession, data_dir: str, skip_auction: bool = True) -> DataFrame:
    """Bars inside the weekday 10:00-18:00 session, optionally without the auction slot."""
    bars = filter_session(read_bars(spark, data_dir), skip_auction)
    return attach_symbol(bars, symbol_names(spark, data_dir)).select(
        "symbol", "ts", "open", "high", "low", "close", "volume"
    )


def series_features(
    spark: SparkSession,
    data_dir: str,
    start: str = REPORT_START,
    end: str = REPORT_END,
    n: int = DEFAULT_WINDOW,
    symbols: Iterable[str] | None = None,
) -> DataFrame:
    """Indicator series over the period's bars only, after the warm-up rows are dropped; ``symbols`` limits them to some."""
    prices = period_prices(spark, data_dir, start, end, symbols)
    frame = indicator_frame(prices, ["symbol_id"], n)
    kept = drop_warmup(frame, [f"ma_{n}", f"volatility_{n}"])
    return attach_symbol(kept, symbol_names(spark, data_dir)).select(
        "symbol", "ts", "close", f"ma_{n}", f"ema_{n}", "log_return", f"volatility_{n}"
    )


def series_json(
    spark: SparkSession, data_dir: str, start: str = REPORT_START, end: str = REPORT_END, n: int = DEFAULT_WINDOW
) -> DataFrame:
    """Indicator series as JSON records with second-precision time text."""
    series = series_features(spark, data_dir, start, end, n).withColumn("ts", to_second_text(F.col("ts")))
    record = F.to_json(
        F.struct("symbol", "ts", "close", f"ma_{n}", f"ema_{n}", "log_return", f"volatility_{n}"),
        {"ignoreNullFields": "false"},
    )
    return series.select("symbol", "ts", record.alias("record"))


def _history_indicator(spark: SparkSession, data_dir: str, n: int, **which: bool) -> DataFrame:
    frame = indicator_frame(bar_prices(spark, data_dir), ["symbol_id"], n, **which)
    return attach_symbol(frame, symbol_names(spark, data_dir))


def history_log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar-to-bar log return over each symbol's whole history."""
    returns = log_returns(bar_prices(spark, data_dir), ["symbol_id"])
    return attach_symbol(returns, symbol_names(spark, data_dir)).select("symbol", "ts", "close", "log_return")


def history_moving_average(spark: SparkSession, data_dir: str, n: int = DEFAULT_WINDOW) -> DataFrame:
    """Simple moving average of the last ``n`` closes over each symbol's whole history."""
    frame = _history_indicator(
        spark, data_dir, n, moving_average=True, exponential=False, returns=False, volatility=False
    )
    return frame.select("symbol", "ts", "close", f"ma_{n}")


def history_exponential_average(spark: SparkSession, data_dir: str, n: int = DEFAULT_WINDOW) -> DataFrame:
    """EMA of span ``n`` over each symbol's whole history (never restarted)."""
    frame = _history_indicator(
        spark, data_dir, n, moving_average=False, exponential=True, returns=False, volatility=False
    )
    return frame.select("symbol", "ts", "close", f"ema_{n}")


def history_rolling_volatility(spark: SparkSession, data_dir: str, n: int = DEFAULT_WINDOW) -> DataFrame:
    """Sample standard deviation of the last ``n`` log returns over each symbol's history."""
    frame = _history_indicator(
        spark, data_dir, n, moving_average=False, exponential=False, returns=True, volatility=True
    )
    return frame.select("symbol", "ts", "log_return", f"volatility_{n}")


def risk_return_features(
    spark: SparkSession, data_dir: str, start: str = REPORT_START, end: str = REPORT_END
) -> DataFrame:
    """Cumulative log return and volatility (both in percent) per symbol over the period."""
    features = risk_return(period_returns(spark, data_dir, start, end), ["symbol_id"])
    return attach_symbol(features, symbol_names(spark, data_dir)).select("symbol", "cum_return", "volatility")


def _grid_returns(spark: SparkSession, data_dir: str, start: str, end: str) -> DataFrame:
    returns = period_returns(spark, data_dir, start, end).where(F.col("log_return").isNotNull())
    return attach_symbol(returns, symbol_names(spark, data_dir)).select(
        "symbol", "ts", F.col("log_return").alias("r")
    )


def returns_grid_table(spark: SparkSession, data_dir: str, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """Zero-filled time-by-symbol grid of the period's log returns, in long form."""
    return returns_grid(_grid_returns(spark, data_dir, start, end))


def return_correlation_table(
    spark: SparkSession, data_dir: str, start: str = REPORT_START, end: str = REPORT_END
) -> DataFrame:
    """Pearson correlation of every ordered symbol pair on the zero-filled grid."""
    return return_correlation(_grid_returns(spark, data_dir, start, end))


def returns_export(spark: SparkSession, data_dir: str, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """Each symbol's ordered list of the period's log returns."""
    returns = attach_symbol(period_returns(spark, data_dir, start, end), symbol_names(spark, data_dir))
    return returns_lists(returns, ["symbol"])


# Expected-result SQL (DuckDB dialect) stating what the jobs above return for the
# default parameters, over views named after the tables.  Tests compare the
# Spark results with these statements.

_PERIOD_PRICES = """
WITH p AS (
  SELECT s.symbol, b.ts, b.close
  FROM bars b JOIN symbols s USING (symbol_id)
  WHERE b.ts >= TIMESTAMP '{start} 00:00:00' AND b.ts <= TIMESTAMP '{end} 23:59:59'
)"""

_SUMMARY_SELECT = """
SELECT symbol,
       arg_min(close, ts) AS first_close,
       arg_max(close, ts) AS last_close,
       CASE WHEN arg_min(close, ts) = 0 THEN NULL
            ELSE round_even(((arg_max(close, ts)::DOUBLE / arg_min(close, ts)::DOUBLE) - 1.0) * 100.0 * 100.0, 0) / 100.0 + 0.0
       END AS pct_change
FROM p GROUP BY symbol"""

MARKET_SUMMARY_SQL = (_PERIOD_PRICES + _SUMMARY_SELECT).format(start=REPORT_START, end=REPORT_END)

TRAILING_SUMMARY_SQL = (_PERIOD_PRICES + _SUMMARY_SELECT).format(start="2026-11-30", end="2026-12-30")

RANK_BY_CHANGE_SQL = f"""
WITH s AS ({MARKET_SUMMARY_SQL})
SELECT *, CAST(row_number() OVER (ORDER BY pct_change DESC NULLS LAST, symbol) AS INTEGER) AS position FROM s"""

ASSET_DIRECTORY_SQL = f"""
WITH s AS ({MARKET_SUMMARY_SQL})
SELECT s.*, coalesce(c.name, 'Empresa B3') AS name FROM s LEFT JOIN company_names c USING (symbol)"""

SEARCH_ASSETS_SQL = f"""
WITH s AS ({MARKET_SUMMARY_SQL})
SELECT s.*, coalesce(c.name, 'Empresa B3') AS name FROM s LEFT JOIN company_names c USING (symbol)
WHERE contains(lower(s.symbol), 'ener') OR contains(lower(coalesce(c.name, '')), 'ener')"""

FORMATTED_SUMMARY_SQL = f"""
WITH s AS ({MARKET_SUMMARY_SQL})
SELECT symbol,
       CASE WHEN pct_change IS NULL THEN NULL
            ELSE (CASE WHEN pct_change > 0 THEN '+' ELSE '' END)
                 || rtrim(rtrim(CAST(CAST(pct_change AS DECIMAL(38,2)) AS VARCHAR), '0'), '.') || '%' END AS change_text,
       CASE WHEN pct_change >= 0 THEN 'up' WHEN pct_change < 0 THEN 'down' END AS direction,
       'R$ ' || CAST(last_close AS VARCHAR) AS close_text
FROM s"""

PRICE_HISTORY_SQL = """
SELECT s.symbol, b.ts, b.close FROM bars b JOIN symbols s USING (symbol_id)"""

LATEST_BARS_SQL = """
SELECT b.symbol_id, s.symbol, b.ts, b.open, b.close, b.volume, b.updated_at,
       row_number() OVER (ORDER BY b.ts DESC, s.symbol) AS position
FROM bars b JOIN symbols s USING (symbol_id)"""

SESSION_BARS_SQL = """
SELECT s.symbol, b.ts, b.open, b.high, b.low, b.close, b.volume
FROM bars b JOIN symbols s USING (symbol_id)
WHERE isodow(b.ts) BETWEEN 1 AND 5
  AND CAST(b.ts AS TIME) >= TIME '10:00:00' AND CAST(b.ts AS TIME) < TIME '18:00:00'
  AND NOT (CAST(b.ts AS TIME) >= TIME '16:55:00' AND CAST(b.ts AS TIME) < TIME '17:00:00')"""

ASSET_COUNTS_SQL = f"""
WITH s AS ({MARKET_SUMMARY_SQL}),
{_PERIOD_PRICES.replace("WITH p AS", "p AS").format(start=REPORT_START, end=REPORT_END)},
r AS (
  SELECT symbol, CASE WHEN close <> 0 AND lag(close) OVER (PARTITION BY symbol ORDER BY ts) <> 0
                      THEN ln(close::DOUBLE / (lag(close) OVER (PARTITION BY symbol ORDER BY ts))::DOUBLE) END AS r
  FROM p),
f AS (SELECT symbol, stddev_samp(r) AS v FROM r WHERE r IS NOT NULL GROUP BY symbol)
SELECT (SELECT count(*) FROM s) AS assets,
       (SELECT count(*) FROM f WHERE v IS NOT NULL) AS clustered_assets,
       CAST(least(4, (SELECT count(*) FROM f WHERE v IS NOT NULL)) AS INTEGER) AS effective_k"""

_HISTORY_WINDOWS = """
WINDOW w AS (PARTITION BY symbol ORDER BY ts),
       wn AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN {back} PRECEDING AND CURRENT ROW),
       wall AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

_INDICATORS = """
f AS (
  SELECT symbol, ts, close,
    CASE WHEN count(close) OVER wn = {n}
         THEN round_even(CAST(sum(close) OVER wn * 100 AS DOUBLE) / {n}.0, 0) / 100.0 + 0.0 END AS ma_{n},
    round_even(list_reduce(list(close::DOUBLE) OVER wall,
                           lambda e, v: (1.0 - 2.0 / ({n} + 1)) * e + 2.0 / ({n} + 1) * v) * 100.0, 0) / 100.0 + 0.0 AS ema_{n},
    CASE WHEN close <> 0 AND lag(close) OVER w <> 0
         THEN ln(close::DOUBLE / (lag(close) OVER w)::DOUBLE) END AS log_return
  FROM p """ + _HISTORY_WINDOWS + """),
g AS (
  SELECT *, CASE WHEN count(log_return) OVER wn = {n} THEN stddev_samp(log_return) OVER wn END AS volatility_{n}
  FROM f WINDOW wn AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN {back} PRECEDING AND CURRENT ROW))"""

_ALL_PRICES = """
WITH p AS (SELECT s.symbol, b.ts, b.close FROM bars b JOIN symbols s USING (symbol_id))"""

SERIES_FEATURES_SQL = (
    _PERIOD_PRICES.format(start=REPORT_START, end=REPORT_END)
    + ","
    + _INDICATORS.format(n=20, back=19)
    + """
SELECT symbol, ts, close, ma_20, ema_20, log_return, volatility_20 FROM g
WHERE ma_20 IS NOT NULL AND volatility_20 IS NOT NULL"""
)

LOG_RETURNS_SQL = (
    _ALL_PRICES
    + ","
    + _INDICATORS.format(n=20, back=19)
    + """
SELECT symbol, ts, close, log_return FROM g"""
)

MOVING_AVERAGE_SQL = (
    _ALL_PRICES
    + ","
    + _INDICATORS.format(n=20, back=19)
    + """
SELECT symbol, ts, close, ma_20 FROM g"""
)

EXPONENTIAL_AVERAGE_SQL = (
    _ALL_PRICES
    + ","
    + _INDICATORS.format(n=20, back=19)
    + """
SELECT symbol, ts, close, ema_20 FROM g"""
)

ROLLING_VOLATILITY_SQL = (
    _ALL_PRICES
    + ","
    + _INDICATORS.format(n=20, back=19)
    + """
SELECT symbol, ts, log_return, volatility_20 FROM g"""
)

_PERIOD_RETURNS = (
    _PERIOD_PRICES.format(start=REPORT_START, end=REPORT_END)
    + """,
r AS (
  SELECT symbol, ts,
         CASE WHEN close <> 0 AND lag(close) OVER (PARTITION BY symbol ORDER BY ts) <> 0
              THEN ln(close::DOUBLE / (lag(close) OVER (PARTITION BY symbol ORDER BY ts))::DOUBLE) END AS r
  FROM p),
rr AS (SELECT * FROM r WHERE r IS NOT NULL)"""
)

RISK_RETURN_FEATURES_SQL = (
    _PERIOD_RETURNS
    + """
SELECT symbol,
       round_even(100.0 * sum(r) * 10000.0, 0) / 10000.0 + 0.0 AS cum_return,
       round_even(100.0 * stddev_samp(r) * 10000.0, 0) / 10000.0 + 0.0 AS volatility
FROM rr GROUP BY symbol"""
)

RETURNS_GRID_SQL = (
    _PERIOD_RETURNS
    + """,
t AS (SELECT DISTINCT ts FROM rr), s AS (SELECT DISTINCT symbol FROM rr)
SELECT t.ts, s.symbol, coalesce(rr.r, 0.0) AS r
FROM t CROSS JOIN s LEFT JOIN rr ON rr.ts = t.ts AND rr.symbol = s.symbol"""
)

RETURN_CORRELATION_SQL = (
    _PERIOD_RETURNS
    + """,
t AS (SELECT DISTINCT ts FROM rr), s AS (SELECT DISTINCT symbol FROM rr),
grid AS (SELECT t.ts, s.symbol, coalesce(rr.r, 0.0) AS r
         FROM t CROSS JOIN s LEFT JOIN rr ON rr.ts = t.ts AND rr.symbol = s.symbol),
c AS (SELECT symbol FROM grid GROUP BY symbol HAVING min(r) = max(r))
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b,
       CASE WHEN a.symbol IN (SELECT symbol FROM c) OR b.symbol IN (SELECT symbol FROM c) THEN NULL
            ELSE round_even(corr(a.r, b.r) * 1000.0, 0) / 1000.0 + 0.0 END AS corr
FROM grid a JOIN grid b ON a.ts = b.ts
GROUP BY a.symbol, b.symbol"""
)

RETURNS_JSON_EXPORT_SQL = (
    _PERIOD_RETURNS
    + """
SELECT symbol, list(r ORDER BY ts) AS returns FROM rr GROUP BY symbol"""
)


def asset_counts(
    spark: SparkSession, data_dir: str, start: str = REPORT_START, end: str = REPORT_END, k: int = 4
) -> DataFrame:
    """Header counts: summary rows, clusterable symbols and the effective cluster count."""
    assets = market_summary(spark, data_dir, start, end).agg(F.count(F.lit(1)).alias("assets"))
    clustered = risk_return_features(spark, data_dir, start, end).agg(
        F.count("volatility").alias("clustered_assets")
    )
    one = F.lit(0).alias("_one")
    return (
        assets.select("*", one)
        .join(clustered.select("*", one), "_one")
        .select(
            "assets",
            "clustered_assets",
            F.least(F.lit(k), F.col("clustered_assets")).cast("int").alias("effective_k"),
        )
    )
