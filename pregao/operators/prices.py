"""Price history: the bar fact table joined to the symbol dimension, and its filters.

Operators keep the numeric ``symbol_id`` as the key while they shuffle and
attach the symbol text at the end, a join against the small dimension that
Catalyst (or AQE at run time) turns into a broadcast when its measured size
is under the broadcast threshold.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregao.functions.time import day_end, day_start, seconds_of_day

DateLike = str | dt.date


def price_history(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Every bar's close labelled with its symbol: ``(symbol, ts, close)``."""
    return bars.select("symbol_id", "ts", "close").join(
        symbols.select("symbol_id", "symbol"), "symbol_id"
    ).select("symbol", "ts", "close")


def attach_symbol(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Replace ``symbol_id`` by the symbol text (inner join; ids always exist)."""
    return df.join(symbols.select("symbol_id", "symbol"), "symbol_id").drop("symbol_id")


def period_predicate(ts: Column, start: DateLike | Column, end: DateLike | Column) -> Column:
    """``start 00:00:00 <= ts <= end 23:59:59``, both ends inclusive."""
    return (ts >= day_start(start)) & (ts <= day_end(end))


def filter_period(df: DataFrame, start: DateLike, end: DateLike, ts_col: str = "ts") -> DataFrame:
    """Keep rows of a reporting period; the literal bounds reach the Parquet scan."""
    cond = period_predicate(F.col(ts_col), start, end)
    if "trade_date" in df.columns:
        cond = cond & F.col("trade_date").between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))
    return df.where(cond)


def filter_trailing(df: DataFrame, as_of: DateLike, days: int, ts_col: str = "ts") -> DataFrame:
    """Look-back period of ``days`` calendar days ending at ``as_of`` (inclusive)."""
    end = dt.date.fromisoformat(str(as_of))
    return filter_period(df, end - dt.timedelta(days=days), end, ts_col)


def filter_symbols(df: DataFrame, symbols: DataFrame, wanted: Iterable[str] | None) -> DataFrame:
    """Keep bars of the listed symbol texts (exact match); ``None`` keeps all."""
    if wanted is None:
        return df
    ids = symbols.where(F.col("symbol").isin(list(wanted))).select("symbol_id")
    return df.join(ids, "symbol_id", "left_semi")


def filter_session(df: DataFrame, skip_auction: bool = False, ts_col: str = "ts") -> DataFrame:
    """Bars inside the trading calendar: Monday to Friday, ``10:00 <= clock < 18:00``.

    With ``skip_auction`` the closing-auction slot ``16:55 <= clock < 17:00`` is
    dropped as well.
    """
    ts = F.col(ts_col)
    clock = seconds_of_day(ts)
    weekday = F.dayofweek(ts).between(2, 6)
    cond = weekday & (clock >= 10 * 3600) & (clock < 18 * 3600)
    if skip_auction:
        cond = cond & ~((clock >= 16 * 3600 + 55 * 60) & (clock < 17 * 3600))
    return df.where(cond)


def attach_symbol_ids(batch: DataFrame, symbols: DataFrame) -> DataFrame:
    """Replace the symbol text of a staged batch by its surrogate key (exact match)."""
    return batch.join(symbols.select("symbol", "symbol_id"), "symbol").drop("symbol")


def distinct_symbols(batch: DataFrame) -> DataFrame:
    """The distinct symbol texts of a batch."""
    return batch.select("symbol").distinct()


def sort_chronological(df: DataFrame, key: str = "symbol", ts_col: str = "ts") -> DataFrame:
    """Order final output by symbol, then time (only for presentation; it is a global sort)."""
    return df.orderBy(key, ts_col)
