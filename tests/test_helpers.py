"""Small helpers: parameterised SQL, unions, wide matrix, JSON records, time conversion."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from pregao.functions.time import epoch_to_local
from pregao.operators.prices import attach_symbol_ids, sort_chronological
from pregao.operators.risk import returns_matrix, to_json_records
from pregao.sources.tables import register_views, sql_scan, union_batches


def test_sql_scan_with_parameters_keeps_columns(spark, small_dir):
    register_views(spark, small_dir, ["symbols", "bars"])
    empty = sql_scan(spark, "SELECT symbol_id, ts FROM bars WHERE symbol_id = :sid", {"sid": -1})
    assert empty.columns == ["symbol_id", "ts"] and empty.count() == 0
    some = sql_scan(spark, "SELECT count(*) AS n FROM bars WHERE symbol_id = :sid", {"sid": 1}).collect()[0].n
    assert some > 0


def test_union_and_lookup(spark):
    # Made-up batches and dimension rows.
    a = spark.createDataFrame([("AAAA3.SA", 1)], "symbol string, v int")
    b = spark.createDataFrame([("BBBB4.SA", 2)], "symbol string, v int")
    dim = spark.createDataFrame([(7, "AAAA3.SA"), (8, "BBBB4.SA")], "symbol_id long, symbol string")
    rows = sorted(tuple(r) for r in attach_symbol_ids(union_batches(a, None, b), dim).collect())
    assert rows == [(1, 7), (2, 8)]


def test_wide_matrix_and_json(spark):
    # Made-up grid of two returns.
    t0, t1 = dt.datetime(2026, 7, 6, 10, 0), dt.datetime(2026, 7, 6, 10, 5)
    grid = spark.createDataFrame([(t0, "A", 0.1), (t1, "B", -0.2)], "ts timestamp_ntz, symbol string, r double")
    wide = {r.ts: (r.A, r.B) for r in returns_matrix(grid, ["A", "B"]).collect()}
    assert wide == {t0: (0.1, 0.0), t1: (0.0, -0.2)}
    rec = [json.loads(r.record) for r in to_json_records(sort_chronological(grid)).collect()]
    assert rec[0]["symbol"] == "A" and rec[1]["r"] == -0.2


def test_epoch_to_local_is_sao_paulo_time(spark):
    df = spark.createDataFrame([(1783342800,)], "s long")
    assert df.select(epoch_to_local(F.col("s")).alias("t")).collect()[0].t == dt.datetime(2026, 7, 6, 10, 0)


def test_session_filter_edges(spark):
    from pregao.operators.prices import filter_session

    # Made-up bar times around the session edges (2026-07-06 is a Monday, 07-11 a Saturday).
    times = [
        dt.datetime(2026, 7, 6, 9, 59, 59, 900000),
        dt.datetime(2026, 7, 6, 10, 0),
        dt.datetime(2026, 7, 6, 16, 55),
        dt.datetime(2026, 7, 6, 16, 59, 59, 500000),
        dt.datetime(2026, 7, 6, 17, 0),
        dt.datetime(2026, 7, 6, 17, 59, 59, 500000),
        dt.datetime(2026, 7, 6, 18, 0),
        dt.datetime(2026, 7, 11, 12, 0),
    ]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    kept = sorted(r.ts for r in filter_session(df).collect())
    assert kept == times[1:6]
    no_auction = sorted(r.ts for r in filter_session(df, skip_auction=True).collect())
    assert no_auction == [times[1], times[4], times[5]]


def test_change_text_edges(spark):
    from pregao.functions.text import change_text, currency_text

    df = spark.createDataFrame([(40.0, "12.5"), (-15.5, "0"), (0.0, "7.05"), (None, "1")], "p double, c string")
    rows = df.select(change_text(F.col("p")).alias("t"), currency_text(F.col("c").cast("decimal(12,2)")).alias("m")).collect()
    assert [r.t for r in rows] == ["+40%", "-15.5%", "0%", None]
    assert [r.m for r in rows] == ["R$ 12.50", "R$ 0.00", "R$ 7.05", "R$ 1.00"]
