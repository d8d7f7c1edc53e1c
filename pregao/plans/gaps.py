"""Repair fetches: for which stretches of market time no landed response holds a symbol's finished bars.

The market's slots are the bar times that any response lists; each symbol is held
against this one order.  Slots a symbol has are first reduced to the gaps inside each
day and the day's first and last slot; only those few rows per symbol meet again to
find the gaps that reach over nights, weekends and the ends of the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pregao.functions.time import epoch_to_local
from pregao.operators.sequence import global_positions
from pregao.plans.common import materialize
from pregao.plans.ingest import _DIAGNOSED
from pregao.sources.chart import listed_times
from pregao.sources.tables import read_symbols, read_table

SLOT_SECONDS = 300


def missing_stretches(held: DataFrame, slots: DataFrame, symbols: DataFrame) -> DataFrame:
    """Longest runs of neighbouring ``slots`` that a symbol does not hold: ``symbol, gap_start, gap_end, slots``.

    ``held`` has ``(symbol, ts)``, ``slots`` every ``ts`` of the market with its
    ``position`` from 1, ``symbols`` every ``symbol`` to be judged, held or not.
    """
    day = F.to_date("ts").alias("day")
    own = held.join(slots, "ts").select("symbol", day, "position").distinct()
    within = Window.partitionBy("symbol", "day").orderBy("position")
    inside = own.select("symbol", (F.lag("position").over(within) + 1).alias("first"), (F.col("position") - 1).alias("last"))
    days = own.groupBy("symbol", "day").agg(F.min("position").alias("begin"), F.max("position").alias("end"))
    # Before the first slot and after the last one stands a mark, so a symbol without any slot has one gap over all.
    edges = F.array(*[F.lit(at).cast("long") for at in (0, slots.count() + 1)])
    marks = symbols.select("symbol", F.explode(edges).alias("begin")).withColumn("end", F.col("begin"))
    across = Window.partitionBy("symbol").orderBy("begin")
    between = days.select("symbol", "begin", "end").unionByName(marks).select(
        "symbol", (F.lag("end").over(across) + 1).alias("first"), (F.col("begin") - 1).alias("last"))
    gaps = inside.unionByName(between).where(F.col("first") <= F.col("last"))
    return (
        gaps.join(slots.select(F.col("position").alias("first"), F.col("ts").alias("gap_start")), "first")
        .join(slots.select(F.col("position").alias("last"), F.col("ts").alias("gap_end")), "last")
        .select("symbol", "gap_start", "gap_end", (F.col("last") - F.col("first") + 1).alias("slots"))
    )


def fetch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gaps of every symbol that is stored or was ever fetched.

    A response holds a slot if it was fetched when the slot's bar had ended; a null
    price there means that nothing was traded.
    """
    payloads = read_table(spark, data_dir, "chart_payloads")
    times = listed_times(payloads).where(F.col("epoch") % SLOT_SECONDS == 0)
    local = epoch_to_local(F.col("epoch"))
    finished = F.max(F.col("fetched_at") >= local + F.expr(f"INTERVAL {SLOT_SECONDS} SECONDS"))
    listed = materialize(times.groupBy("symbol", local.alias("ts")).agg(finished.alias("finished")))
    slots = global_positions(listed.select("ts").distinct(), F.to_date("ts"), False, [F.col("ts")])
    symbols = read_symbols(spark, data_dir).select("symbol").union(payloads.select("symbol")).distinct()
    return missing_stretches(listed.where("finished").select("symbol", "ts"), materialize(slots), symbols)


FETCH_GAPS_SQL = (
    _DIAGNOSED
    + """,
t AS (
  SELECT symbol, fetched_at, unnest(CAST(json_extract(j, '$.chart.result[0].timestamp') AS BIGINT[])) AS epoch
  FROM x WHERE reason IS NULL OR reason = 'no_close'),
l AS (SELECT symbol, fetched_at, make_timestamp(epoch * 1000000) - INTERVAL 3 HOUR AS ts FROM t WHERE epoch % 300 = 0),
slot AS (SELECT ts, row_number() OVER (ORDER BY ts) AS p FROM (SELECT DISTINCT ts FROM l)),
s AS (SELECT symbol FROM symbols UNION SELECT symbol FROM chart_payloads),
missing AS (
  SELECT s.symbol, slot.ts, slot.p FROM s CROSS JOIN slot
  WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.symbol = s.symbol AND l.ts = slot.ts AND l.fetched_at >= l.ts + INTERVAL 5 MINUTE)),
island AS (SELECT *, p - row_number() OVER (PARTITION BY symbol ORDER BY p) AS g FROM missing)
SELECT symbol, min(ts) AS gap_start, max(ts) AS gap_end, count(*) AS slots FROM island GROUP BY symbol, g"""
)
