"""Row numbering that never puts a whole key into one task.

A symbol's series can be arbitrarily long, and one symbol may carry a large
share of all rows.  ``Window.partitionBy(symbol)`` would send all of it to a
single task.  Instead rows are numbered in two steps:

1. rows are counted per ``(key, hour)``, and a running sum over those small
   counts gives each hour's offset (a key has at most one count per clock
   hour, so this table is bounded by the calendar, not by the data);
2. ``row_number`` inside ``(key, hour)`` plus the hour offset gives the
   position of the row in its key's whole order.

Windows that look back a fixed number of rows then run per
``(key, block)``, where a block is a fixed-size slice of positions and each
block also receives the last ``halo`` rows of the block before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POS = "_pos"
ROWS = "_rows"
BLOCK = "_block"
HALO = "_halo"


def add_positions(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str = "ts",
    chunk: Column | None = None,
) -> DataFrame:
    """Add ``_pos`` (0-based position by ``order_col`` within ``keys``) and ``_rows``.

    ``order_col`` must be unique within a key.  ``chunk`` must be monotone in
    ``order_col``; by default it is the clock hour of the order column.
    """
    keys = list(keys)
    chunk_expr = chunk if chunk is not None else F.date_trunc("hour", F.col(order_col))
    rows = df.withColumn("_chunk", chunk_expr)
    counts = rows.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_chunk_rows"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *keys,
        "_chunk",
        F.coalesce(F.sum("_chunk_rows").over(before), F.lit(0)).alias("_offset"),
        F.sum("_chunk_rows").over(Window.partitionBy(*keys)).alias(ROWS),
    )
    local = Window.partitionBy(*keys, "_chunk").orderBy(order_col)
    numbered = rows.withColumn("_local", F.row_number().over(local) - 1)
    return (
        numbered.join(offsets, [*keys, "_chunk"])
        .withColumn(POS, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_chunk", "_offset", "_local")
    )


def add_blocks(df: DataFrame, block_rows: int, halo_rows: int) -> DataFrame:
    """Assign each positioned row to block ``_pos div block_rows``.

    The last ``halo_rows`` rows of every block are also copied into the next
    block with ``_halo = true``, so a window over ``(key, _block)`` can look
    back ``halo_rows`` rows across the block boundary.  Only ``halo_rows /
    block_rows`` of the data is duplicated.
    """
    if halo_rows >= block_rows:
        raise ValueError("halo must be shorter than a block")
    own = F.expr(f"{POS} div {int(block_rows)}")
    if halo_rows > 0:
        in_tail = F.pmod(F.col(POS), F.lit(int(block_rows))) >= F.lit(int(block_rows - halo_rows))
        targets = F.when(in_tail, F.array(own, own + 1)).otherwise(F.array(own))
    else:
        targets = F.array(own)
    return (
        df.withColumn("_own_block", own)
        .withColumn(BLOCK, F.explode(targets))
        .withColumn(HALO, F.col(BLOCK) != F.col("_own_block"))
        .drop("_own_block")
    )


def global_positions(
    df: DataFrame,
    chunk: Column,
    chunk_descending: bool,
    order_within: Sequence[Column],
    name: str = "position",
) -> DataFrame:
    """1-based position of every row in one total order, computed in parallel.

    The order is ``chunk`` (ascending or descending) and then
    ``order_within``.  ``chunk`` should have bounded cardinality (for example
    a bar time): the running offset is computed over one row per chunk value.
    """
    rows = df.withColumn("_chunk", chunk)
    counts = rows.groupBy("_chunk").agg(F.count(F.lit(1)).alias("_chunk_rows"))
    chunk_order = F.col("_chunk").desc() if chunk_descending else F.col("_chunk").asc()
    before = Window.orderBy(chunk_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_chunk", F.coalesce(F.sum("_chunk_rows").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_chunk").orderBy(*order_within)
    return (
        rows.withColumn("_local", F.row_number().over(local))
        .join(offsets, "_chunk")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_chunk", "_offset", "_local")
    )
