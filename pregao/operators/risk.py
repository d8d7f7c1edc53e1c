"""Risk/return features, the zero-filled returns grid and return correlation.

Returns are log returns between consecutive bars of a symbol inside a period.
The correlation is Pearson's on the time-by-symbol grid in which a symbol
without a return at a time counts as 0.0 (not pairwise-complete).  Zeros add
nothing to sums, so with ``T`` grid times::

    corr = (Sxy - Sx Sy / T) / sqrt((Sxx - Sx^2 / T) (Syy - Sy^2 / T))

Only the cross sums ``Sxy`` need pairs of symbols.  They are computed per
``(group, month)``, or per day if there is only one group: one call receives
that span's returns, builds the dense time-by-symbol block and multiplies it
with itself (a Gramian), emitting only non-zero cells; these are then summed
per pair.  No per-time pair rows are produced, and a block is bounded by the
calendar.  Many periods over the same returns share a month's block, so that no
return is repeated for every period that asks for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pregao.functions.numeric import round_half_even
from pregao.functions.time import day_end, day_start


def risk_return(returns: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: ``100 * sum(r)`` and ``100 * stddev_samp(r)``, both to 4 places.

    Null returns are dropped first; a key with a single return has a null
    volatility, and a key without returns does not appear.
    """
    keys = list(keys)
    r = F.col("log_return")
    return (
        returns.where(r.isNotNull())
        .groupBy(*keys)
        .agg(
            round_half_even(F.lit(100.0) * F.sum(r), 4).alias("cum_return"),
            round_half_even(F.lit(100.0) * F.stddev_samp(r), 4).alias("volatility"),
        )
    )


def _grouped(returns: DataFrame, groups: Sequence[str]) -> tuple[DataFrame, list[str], list[str]]:
    """Use a constant group when none is given, so every join has an equality key."""
    groups = list(groups)
    if groups:
        return returns, groups, groups
    return returns.withColumn("_all", F.lit(0)), ["_all"], []


def _symbol_index(returns: DataFrame, groups: list[str]) -> DataFrame:
    """Dense 0-based index of the symbols present in each group, with the group size."""
    present = returns.select(*groups, "symbol").distinct()
    order = Window.partitionBy(*groups).orderBy("symbol")
    size = Window.partitionBy(*groups)
    return present.select(
        *groups,
        "symbol",
        (F.row_number().over(order) - 1).alias("_idx"),
        F.count(F.lit(1)).over(size).alias("_n"),
    )


def returns_grid(returns: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Long-form grid: every (time with any return) x (symbol with any return).

    ``returns`` has ``symbol``, ``ts`` and non-null ``r``.  The result has
    ``|T| x |S|`` rows by definition; each grid time expands to the group's
    symbol indices and missing cells are 0.0.
    """
    returns, groups, visible = _grouped(returns, groups)
    index = _symbol_index(returns, groups)
    sizes = index.select(*groups, "_n").distinct()
    times = returns.select(*groups, "ts").distinct()
    cells = (
        times.join(sizes, groups)
        .select(*groups, "ts", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("_idx"))
        .join(index.drop("_n"), [*groups, "_idx"])
    )
    return cells.join(returns.select(*groups, "symbol", "ts", "r"), [*groups, "symbol", "ts"], "left").select(
        *visible, "ts", "symbol", F.coalesce(F.col("r"), F.lit(0.0)).alias("r")
    )


def _cross_sums(returns: DataFrame, groups: list[str], span: str, others: Sequence[str] | None = None) -> DataFrame:
    """``Sxy`` for every co-occurring unordered pair (symbol_a <= symbol_b), added up over each ``span`` first.

    With ``others``, for every symbol (symbol_a) with each of those (symbol_b) instead.
    """
    key_fields = [f for f in returns.schema.fields if f.name in groups]
    schema = T.StructType(
        [
            *key_fields,
            T.StructField("symbol_a", T.StringType()),
            T.StructField("symbol_b", T.StringType()),
            T.StructField("sxy", T.DoubleType()),
        ]
    )
    group_names = list(groups)

    def gramian(pdf):
        import numpy as np
        import pandas as pd

        grid = pdf.pivot(index="ts", columns="symbol", values="r").fillna(0.0)
        names = np.asarray(grid.columns, dtype=object)
        order = np.argsort(names)
        names = names[order]
        mat = grid.to_numpy(dtype="float64")[:, order]
        if others is None:
            ia, ib = np.triu_indices(len(names))
            vals = (mat.T @ mat)[ia, ib]
        else:
            wanted = np.flatnonzero(np.isin(names, others))
            ia, ib = np.repeat(np.arange(len(names)), len(wanted)), np.tile(wanted, len(names))
            vals = (mat.T @ mat[:, wanted]).ravel()
        keep = vals != 0.0
        out = pd.DataFrame({"symbol_a": names[ia[keep]], "symbol_b": names[ib[keep]], "sxy": vals[keep]})
        for g in group_names:
            out.insert(0, g, pdf[g].iloc[0])
        return out[[*group_names, "symbol_a", "symbol_b", "sxy"]]

    chunked = returns.select(*groups, "symbol", "ts", "r").withColumn("_chunk", F.date_trunc(span, "ts"))
    partial = chunked.groupBy(*groups, "_chunk").applyInPandas(
        lambda pdf: gramian(pdf.drop(columns=["_chunk"])), schema
    )
    return partial.groupBy(*groups, "symbol_a", "symbol_b").agg(F.sum("sxy").alias("sxy"))


def return_correlation(
    returns: DataFrame, groups: Sequence[str] = (), digits: int | None = 3, others: Sequence[str] | None = None
) -> DataFrame:
    """Pearson correlation on the zero-filled grid for every ordered symbol pair.

    ``returns``: ``groups``, ``symbol``, ``ts`` and non-null ``r``.  ``T`` is the
    number of distinct times with a return in the group.  A constant column
    (all values equal, zeros included) gives null, on the diagonal too.
    Rounded half to even to ``digits`` places, with None not at all.  With a few
    symbols as ``others``, only pairs whose ``symbol_b`` is one of them are made.
    """
    returns, groups, visible = _grouped(returns, groups)
    r = F.col("r")
    moments = returns.groupBy(*groups, "symbol").agg(
        F.sum(r).alias("sx"),
        F.sum(r * r).alias("sxx"),
        F.count(r).alias("cnt"),
        F.min(r).alias("rmin"),
        F.max(r).alias("rmax"),
    )
    times = returns.select(*groups, "ts").distinct().groupBy(*groups).agg(F.count(F.lit(1)).alias("t"))
    moments = moments.join(times, groups)
    moments = moments.select(
        *groups,
        "symbol",
        "sx",
        "t",
        (F.col("sxx") - F.col("sx") * F.col("sx") / F.col("t")).alias("var"),
        (
            (F.col("rmin") == F.col("rmax")) & ((F.col("cnt") == F.col("t")) | (F.col("rmin") == 0))
        ).alias("constant"),
    )

    index = _symbol_index(returns, groups)
    pairs = index.select(
        *groups, F.col("symbol").alias("symbol_a"), F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("_idx")
    ).join(index.select(*groups, "_idx", F.col("symbol").alias("symbol_b")), [*groups, "_idx"])
    lo, hi = F.least("symbol_a", "symbol_b"), F.greatest("symbol_a", "symbol_b")
    if others is not None:
        named = index.where(F.col("symbol").isin(list(others))).select(*groups, F.col("symbol").alias("symbol_b"))
        pairs = index.select(*groups, F.col("symbol").alias("symbol_a")).join(F.broadcast(named), groups)
        lo, hi = F.col("symbol_a"), F.col("symbol_b")

    sums = _cross_sums(returns, groups, "month" if visible else "day", others)
    pairs = pairs.withColumn("_lo", lo).withColumn("_hi", hi)
    joined = pairs.join(
        sums.select(*groups, F.col("symbol_a").alias("_lo"), F.col("symbol_b").alias("_hi"), "sxy"),
        [*groups, "_lo", "_hi"],
        "left",
    )
    ma = moments.select(
        *groups,
        F.col("symbol").alias("symbol_a"),
        F.col("sx").alias("sx_a"),
        F.col("var").alias("var_a"),
        F.col("constant").alias("const_a"),
        "t",
    )
    mb = moments.select(
        *groups,
        F.col("symbol").alias("symbol_b"),
        F.col("sx").alias("sx_b"),
        F.col("var").alias("var_b"),
        F.col("constant").alias("const_b"),
    )
    full = joined.join(ma, [*groups, "symbol_a"]).join(mb, [*groups, "symbol_b"])
    cov = F.coalesce(F.col("sxy"), F.lit(0.0)) - F.col("sx_a") * F.col("sx_b") / F.col("t")
    denom = F.sqrt(F.col("var_a") * F.col("var_b"))
    defined = ~F.col("const_a") & ~F.col("const_b") & (F.col("var_a") > 0) & (F.col("var_b") > 0)
    exact = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / denom))
    corr = F.when(defined, exact if digits is None else round_half_even(exact, digits))
    return full.select(*visible, "symbol_a", "symbol_b", corr.alias("corr"))


def period_correlation(returns: DataFrame, periods: DataFrame, market: Column, key: str = "request_id", digits: int = 3) -> DataFrame:
    """``return_correlation`` among each period's own symbols, for many periods over the same returns.

    ``returns``: ``symbol``, ``ts``, the time ``prev_ts`` of the bar before and ``r``; a return counts
    if both bars lie in the period.  ``periods``: ``key``, the dates ``start`` and ``end``, and
    ``symbols``, where null or none stands for all.  ``market`` is the struct of ``market_days``.

    A month's returns are laid out once for a share of the periods, and each period adds up its
    months at the end.
    """
    shares = max(1, returns.sparkSession.sparkContext.defaultParallelism // 4)
    month = F.trunc("ts", "month").alias("_month")
    blocks = returns.where("r IS NOT NULL").select("symbol", "ts", "prev_ts", "r", month, F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("_share"))
    first, last = F.greatest("start", "_market.first"), F.least("end", F.date_add("_market.last", 1))
    asked = periods.withColumn("_market", market).where(first <= last).select(
        key, "symbols", day_start(first).alias("since"), day_end(last).alias("until"),
        F.explode(F.sequence(F.trunc(first, "month"), last, F.expr("INTERVAL 1 MONTH"))).alias("_month"),
        F.pmod(F.xxhash64(key), F.lit(shares)).cast("int").alias("_share"))
    moments = ["n", "sx", "lowest", "highest"]
    fields = [periods.schema[key], T.StructField("times", T.LongType()), T.StructField("symbols", T.ArrayType(T.StringType()))]
    fields += [T.StructField(name, T.ArrayType(T.DoubleType())) for name in [*moments, "cross"]]

    def month_sums(asked, rows):
        import numpy as np
        import pandas as pd

        names, column = np.unique(rows["symbol"].to_numpy(dtype=object), return_inverse=True)
        times, line = np.unique(rows["ts"].to_numpy("datetime64[us]"), return_inverse=True)
        grid = np.zeros((len(times), len(names)))
        grid[line, column] = rows["r"]
        before = np.full(grid.shape, np.iinfo("int64").min)  # the previous bar's time; never inside a period without a return
        before[line, column] = rows["prev_ts"].to_numpy("datetime64[us]").astype("int64")
        place, everything, found = {name: i for i, name in enumerate(names)}, np.arange(len(names)), []
        since, until = (asked[c].to_numpy("datetime64[us]") for c in ("since", "until"))
        for own, symbols, start, end in zip(asked[key], asked["symbols"], since, until, strict=True):
            inside = slice(np.searchsorted(times, start), np.searchsorted(times, end, "right"))
            chosen = everything if symbols is None or not len(symbols) else np.array(sorted({place[s] for s in symbols if s in place}), int)
            there = before[inside, chosen] >= start.astype("int64")
            chosen, there = chosen[there.any(0)], there[:, there.any(0)]
            if len(chosen):
                r = np.where(there, grid[inside, chosen], 0.0)
                ends = [np.where(there, r, np.inf).min(0), np.where(there, r, -np.inf).max(0)]
                found.append((own, there.any(1).sum(), names[chosen], there.sum(0).astype("float64"), r.sum(0), *ends, (r.T @ r)[np.triu_indices(len(chosen))]))
        return pd.DataFrame(found, columns=[f.name for f in fields])

    def correlate(months):
        import numpy as np
        import pyarrow as pa

        lists = {c: [x.values for x in months.column(c)] for c in ("symbols", *moments, "cross")}
        names, place = np.unique(np.concatenate([x.to_numpy(zero_copy_only=False) for x in lists["symbols"]]), return_inverse=True)
        size = len(names)
        n, sx, low, high, cross = np.zeros(size), np.zeros(size), np.full(size, np.inf), np.full(size, -np.inf), np.zeros((size, size))
        places = np.split(place, np.cumsum([len(x) for x in lists["symbols"]])[:-1])
        for i, at in enumerate(places):
            more = [lists[c][i].to_numpy() for c in (*moments, "cross")]
            n[at] += more[0]
            sx[at] += more[1]
            low[at], high[at] = np.minimum(low[at], more[2]), np.maximum(high[at], more[3])
            a, b = np.triu_indices(len(at))  # names are in order, so this stays the upper half
            cross[at[a], at[b]] += more[4]
        cross = np.triu(cross) + np.triu(cross, 1).T
        times = sum(months.column("times").to_pylist())
        var = np.diag(cross) - sx * sx / times
        moving = ~((low == high) & ((n == times) | (low == 0))) & (var > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            corr = np.clip((cross - np.outer(sx, sx) / times) / np.sqrt(np.outer(var, var)), -1.0, 1.0)
        texts, index = pa.array(names, pa.string()), np.arange(size)
        rounded = np.rint(corr * 10.0**digits) / 10.0**digits + 0.0
        return pa.table({
            key: pa.repeat(months.column(key)[0], size * size), "symbol_a": texts.take(pa.array(np.repeat(index, size))),
            "symbol_b": texts.take(pa.array(np.tile(index, size))), "corr": pa.array(rounded.ravel(), mask=~np.outer(moving, moving).ravel())})

    sums = asked.groupBy("_month", "_share").cogroup(blocks.groupBy("_month", "_share")).applyInPandas(month_sums, T.StructType(fields))
    pair = [T.StructField("symbol_a", T.StringType()), T.StructField("symbol_b", T.StringType()), T.StructField("corr", T.DoubleType())]
    return sums.groupBy(key).applyInArrow(correlate, T.StructType([periods.schema[key], *pair]))


def returns_lists(returns: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Each key's non-null log returns as one array in time order.

    The result row holds the key's whole list for the period, so its size is
    bounded by the period's bars of one symbol; lists are built partially per
    task and merged.
    """
    keys = list(keys)
    ordered = F.sort_array(F.collect_list(F.struct("ts", "log_return")))
    return (
        returns.where(F.col("log_return").isNotNull())
        .groupBy(*keys)
        .agg(ordered.alias("_pairs"))
        .select(*keys, F.transform("_pairs", lambda p: p["log_return"]).alias("returns"))
    )


def returns_matrix(grid: DataFrame, symbols: list[str]) -> DataFrame:
    """Wide time-by-symbol matrix from the long grid, one column per listed symbol.

    The column list must be given (it is the width of the result), so Spark
    does not have to collect the distinct symbols first.  Missing cells are 0.0.
    """
    return grid.groupBy("ts").pivot("symbol", symbols).agg(F.first("r")).fillna(0.0)


def to_json_records(df: DataFrame, name: str = "record") -> DataFrame:
    """Each row as one JSON object text (nulls written as ``null``)."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias(name))
