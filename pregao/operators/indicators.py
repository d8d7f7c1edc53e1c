"""Rolling indicators per key in time order: log return, SMA, EMA, volatility.

All windows count rows, not time: a return across a night, a weekend or a
missing bar is an ordinary observation.  Rows are first positioned per key
(see :mod:`pregao.operators.sequence`) and windows run per ``(key, block)``
with a look-back halo, so no key is ever processed whole by one task.

The EMA ``e[0] = x[0]``, ``e[t] = (1 - a) e[t-1] + a x[t]`` with
``a = 2 / (n + 1)`` is a linear recurrence.  Inside a block with local index
``k`` and carry ``C`` (the EMA of the previous block's last row)::

    e[k] = r^k * sum_{j<=k} w_j x_j r^-j  +  r^(k+1) * C,     r = 1 - a

where ``w_j = a`` except ``w = 1`` on the key's very first row (the seed).
The running sum is a plain window sum, so the recursion stays in the JVM.
The carry into block ``b`` is ``A[b-1] + r^B A[b-2] + r^2B A[b-3] + ...``
where ``A`` is a block's end value computed with zero carry.  The default
block length ``B`` is chosen so that ``r^(2B)`` is below the smallest
positive double: older blocks contribute exactly ``0.0``, so a few terms give
the full recursion in double precision while ``r^-k`` stays far from
overflow.  Shorter blocks work too; they just carry more terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pregao.functions.numeric import log_ratio, round_half_even
from pregao.operators.sequence import BLOCK, HALO, POS, ROWS, add_blocks, add_positions

# ln of the smallest positive double is about -744.4; r^(2B) must fall below it.
_UNDERFLOW_LOG = 745.2
_ROW_WINDOW_BLOCK = 1 << 16


def ema_block_rows(n: int) -> int:
    """Block length for an EMA of span ``n``: ``r^(2B)`` underflows to 0.0."""
    r = (n - 1) / (n + 1)
    return max(64, int(math.ceil(_UNDERFLOW_LOG / (2.0 * -math.log(r)))) + 1)


def _check_window(n: int) -> None:
    if n < 2:
        raise ValueError(f"window length must be at least 2, got {n}")


def indicator_frame(
    prices: DataFrame,
    keys: Sequence[str],
    n: int,
    *,
    moving_average: bool = True,
    exponential: bool = True,
    returns: bool = True,
    volatility: bool = True,
    block_rows: int | None = None,
) -> DataFrame:
    """Add ``ma_<n>``, ``ema_<n>``, ``log_return`` and ``volatility_<n>`` per key.

    ``prices`` has the ``keys``, a unique-per-key ``ts`` and a decimal
    ``close``.  Every input row comes back once; indicators are null while
    their frame is not full (SMA and volatility) or undefined (first return,
    zero prices).  ``ma`` sums exact decimals; ``ema`` and ``ma`` are rounded
    half to even to 2 places, the return and volatility are not rounded.
    """
    _check_window(n)
    keys = list(keys)
    returns = returns or volatility
    if block_rows is None:
        block_rows = ema_block_rows(n) if exponential else max(_ROW_WINDOW_BLOCK, 64 * n)
    halo = n if volatility else (n - 1 if moving_average else (1 if returns else 0))
    if halo >= block_rows:
        block_rows = 2 * halo
    alpha = 2.0 / (n + 1)
    r = 1.0 - alpha

    base = prices.select(*keys, "ts", "close")
    staged = add_blocks(add_positions(base, keys), block_rows, halo)
    by_block = Window.partitionBy(*keys, BLOCK).orderBy(POS)
    frame = by_block.rowsBetween(-(n - 1), 0)

    out = staged
    if returns:
        out = out.withColumn("log_return", log_ratio(F.col("close"), F.lag("close").over(by_block)))
    if moving_average:
        total = F.sum("close").over(frame)
        full = F.count("close").over(frame) == n
        cents = (total * 100).cast("double") / F.lit(float(n))
        out = out.withColumn(f"ma_{n}", F.when(full, F.rint(cents) / F.lit(100.0) + F.lit(0.0)))
    if volatility:
        full = F.count("log_return").over(frame) == n
        out = out.withColumn(f"volatility_{n}", F.when(full, F.stddev_samp("log_return").over(frame)))
    if exponential:
        out = _with_ema(out, staged, keys, n, r, alpha, block_rows, by_block)

    cols = [*keys, "ts", "close"]
    if returns:
        cols.append("log_return")
    if moving_average:
        cols.append(f"ma_{n}")
    if exponential:
        cols.append(f"ema_{n}")
    if volatility:
        cols.append(f"volatility_{n}")
    return out.where(~F.col(HALO)).select(*cols)


def _with_ema(
    df: DataFrame,
    staged: DataFrame,
    keys: list[str],
    n: int,
    r: float,
    alpha: float,
    block_rows: int,
    by_block: Window,
) -> DataFrame:
    """Blocked EMA; see the module docstring for the derivation."""
    rr = F.lit(r)
    k = F.col(POS) - F.col(BLOCK) * F.lit(block_rows)
    weight = F.when(F.col(POS) == 0, F.lit(1.0)).otherwise(F.lit(alpha))
    x = F.col("close").cast("double")
    own = ~F.col(HALO)

    running = F.sum(F.when(own, weight * x * F.pow(rr, -k)).otherwise(F.lit(0.0))).over(
        by_block.rowsBetween(Window.unboundedPreceding, 0)
    )

    # End value of each block with zero carry: sum_j w_j x_j r^(len - 1 - j).
    length = F.least(F.lit(block_rows), F.col(ROWS) - F.col(BLOCK) * F.lit(block_rows))
    ends = (
        staged.where(own)
        .groupBy(*keys, BLOCK)
        .agg(F.sum(weight * x * F.pow(rr, length - 1 - k)).alias("_end"))
    )
    decay = r**block_rows
    carries = (
        ends.select(*keys, F.explode(_carry_parts(block_rows, r, F.lit(decay))).alias("_c"))
        .groupBy(*keys, F.col("_c._to").alias(BLOCK))
        .agg(F.sum("_c._part").alias("_carry"))
    )
    ema = F.pow(rr, k) * F.col("_running") + F.pow(rr, k + 1) * F.coalesce(F.col("_carry"), F.lit(0.0))
    return (
        df.withColumn("_running", running)
        .join(carries, [*keys, BLOCK], "left")
        .withColumn(f"ema_{n}", F.when(own, round_half_even(ema, 2)))
        .drop("_running", "_carry")
    )


def carry_terms(block_rows: int, r: float) -> int:
    """How many earlier blocks reach a block before their weight ``r^(jB)`` underflows."""
    return int(math.ceil(_UNDERFLOW_LOG / (block_rows * -math.log(r)))) + 1


def _carry_parts(block_rows: int, r: float, decay: F.Column) -> F.Column:
    """Contributions of a block's end value ``_end`` to the carries of the blocks after it.

    Block ``b`` adds ``_end * decay^(j-1)`` to block ``b + j``; all blocks but
    the last are full, so ``decay = r^B`` is the same for every step.
    """
    parts = [
        F.struct((F.col(BLOCK) + j).alias("_to"), (F.col("_end") * F.pow(decay, F.lit(j - 1))).alias("_part"))
        for j in range(1, carry_terms(block_rows, r) + 1)
    ]
    return F.array(*parts)


def drop_warmup(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows whose indicators in ``cols`` are undefined."""
    return df.dropna(subset=list(cols))


def log_returns(prices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bar-to-bar ``ln(close / previous close)`` per key, with ``prev_ts``.

    Uses a one-row halo, so blocks can be large.
    """
    keys = list(keys)
    base = prices.select(*keys, "ts", "close")
    staged = add_blocks(add_positions(base, keys), _ROW_WINDOW_BLOCK, 1)
    by_block = Window.partitionBy(*keys, BLOCK).orderBy(POS)
    return (
        staged.withColumn("log_return", log_ratio(F.col("close"), F.lag("close").over(by_block)))
        .withColumn("prev_ts", F.lag("ts").over(by_block))
        .where(~F.col(HALO))
        .select(*keys, "ts", "close", "prev_ts", "log_return")
    )


def _window_deviation(values: np.ndarray, n: int) -> np.ndarray:
    """Sample standard deviation of the last ``n`` values; NaN where one is missing.

    Each window is added up by itself, so a result is the same wherever a block begins.
    """
    out = np.full(len(values), np.nan)
    full = len(values) - n + 1
    if full > 0:
        mean, squares = np.zeros(full), np.zeros(full)
        for i in range(n):
            mean += values[i : i + full]
        mean /= n
        for i in range(n):
            squares += (values[i : i + full] - mean) ** 2
        out[n - 1 :] = np.sqrt(squares / (n - 1))
    return out


def _next_indicators(units: np.ndarray, n: int, before: np.ndarray, average: float | None, scale: float) -> tuple[np.ndarray, ...]:
    """Log return, SMA, EMA and volatility of a series' next closes, given the last ``n`` closes and the EMA before them.

    Closes are whole numbers of ``1 / scale``; undefined values are NaN.
    """
    both = np.concatenate([before, units])
    new = slice(len(before), None)
    closes = both / scale
    traded = (both[1:] != 0) & (both[:-1] != 0)
    ratios = np.divide(closes[1:], closes[:-1], out=np.ones(len(both) - 1), where=traded)
    returns = np.append(np.nan, np.where(traded, np.log(ratios), np.nan))
    mean = np.full(len(both), np.nan)
    if len(both) >= n:
        total = np.append(0, np.cumsum(both))
        mean[n - 1 :] = np.rint((total[n:] - total[:-n]) * (100.0 / scale) / n) / 100.0 + 0.0
    seeded = closes[new] if average is None else np.append(average, closes[new])
    ema = pd.Series(seeded).ewm(span=n, adjust=False).mean().to_numpy()[-len(units) :]
    return returns[new], mean[new], ema, _window_deviation(returns, n)[new]


def _starts(columns: Sequence[pa.Array]) -> np.ndarray:
    """The rows at which a value of the ``columns`` differs from the row before, the first row included."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = False
    for column in columns:
        one, next_one = column[:-1], column[1:]
        differs = pc.or_(pc.fill_null(pc.not_equal(one, next_one), False), pc.xor(pc.is_null(one), pc.is_null(next_one)))
        changed[1:] |= differs.to_numpy(zero_copy_only=False)
    return np.flatnonzero(changed)


def variable_window_indicators(
    prices: DataFrame, keys: Sequence[str], n_col: str, block_rows: int | None = None
) -> DataFrame:
    """The four indicators when each key has its own window length ``n_col``.

    Prices are dealt to tasks by key and sorted by time once.  A task then goes
    through its rows a block at a time and takes along a series' last ``n`` closes and
    its EMA, so neither the length of a series nor the number of window lengths
    matters.  Closes are summed exactly.  ``block_rows`` limits a block; results do
    not depend on it.
    Output columns: ``keys``, ``ts``, ``close``, ``log_return``, ``ma``,
    ``ema``, ``volatility``.
    """
    keys = list(keys)
    scale = 10 ** prices.schema["close"].dataType.scale
    found = ["log_return", "ma", "ema", "volatility"]
    passed = [*keys, "ts", "close"]
    rows = prices.select(*passed, F.col(n_col).cast("long").alias("_n"), (F.col("close") * scale).cast("long").alias("_units"))
    limit = block_rows or _ROW_WINDOW_BLOCK

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        series, before, average = None, np.zeros(0, np.int64), None
        for batch in batches:
            for first in range(0, batch.num_rows, limit):
                part = batch.slice(first, limit)
                units, n = part.column("_units").to_numpy(), part.column("_n").to_numpy()
                parts = []
                for start, end in pairwise([*_starts([part.column(k) for k in keys]), part.num_rows]):
                    key = [part.column(k)[start].as_py() for k in keys]
                    if key != series:
                        series, before, average = key, np.zeros(0, np.int64), None
                    parts.append(_next_indicators(units[start:end], int(n[start]), before, average, scale))
                    before, average = np.concatenate([before, units[start:end]])[-n[start] :], parts[-1][2][-1]
                columns = dict(zip(found, map(np.concatenate, zip(*parts, strict=True)), strict=True))
                columns["ema"] = np.rint(columns["ema"] * 100.0) / 100.0 + 0.0
                added = [pa.array(columns[c], from_pandas=True) for c in found]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in passed), *added], names=[*passed, *found])

    schema = T.StructType([*(prices.schema[c] for c in passed), *(T.StructField(c, T.DoubleType()) for c in found)])
    return rows.repartition(*keys).sortWithinPartitions(*keys, "ts").mapInArrow(run, schema)
