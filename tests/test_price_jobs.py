"""Candles, fetch gaps and price moves after news: SQL over the tables, and small cases worked out by hand."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from pregao.operators.sequence import global_positions
from pregao.plans import candles, gaps, reactions
from tests.compare import assert_matches


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_candles(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = candles.price_candles(spark, data_dir)
    assert_matches(found, candles.PRICE_CANDLES_SQL, data_dir, ["symbol", "span", "period_start"])
    totals = found.groupBy("span").agg(F.sum("volume").alias("v"), F.sum("bars").alias("n")).select("v", "n").distinct()
    assert totals.count() == 1


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_fetch_gaps(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert assert_matches(gaps.fetch_gaps(spark, data_dir), gaps.FETCH_GAPS_SQL, data_dir, ["symbol", "gap_start"])


def test_gaps_reach_over_nights(spark):
    """Two made-up days of three slots each."""
    times = [dt.datetime(2026, 1, day, 10, minute) for day in (5, 6) for minute in (0, 5, 10)]
    slots = global_positions(spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz"), F.to_date("ts"), False, [F.col("ts")])
    held = {"all": range(6), "ends": (0, 5), "middle": (2, 3), "holes": (1, 3, 5), "none": ()}
    rows = [(s, times[i]) for s, at in held.items() for i in at] * 2
    found = gaps.missing_stretches(spark.createDataFrame(rows, "symbol string, ts timestamp_ntz"), slots, spark.createDataFrame([(s,) for s in held], "symbol string"))
    got = sorted((r[0], times.index(r[1]), times.index(r[2]), r[3]) for r in found.collect())
    assert got == [("ends", 1, 4, 4), ("holes", 0, 0, 1), ("holes", 2, 2, 1), ("holes", 4, 4, 1), ("middle", 0, 1, 2), ("middle", 4, 5, 2), ("none", 0, 5, 6)]


def item(title, when):
    return f"<item><title>{title}</title><pubDate>{when}</pubDate></item>"


def test_moves_after_news(spark, tmp_path):
    """Made-up headlines around made-up bars: ties, edges of codes, impossible dates and repeated items."""
    start = dt.datetime(2026, 1, 5, 10)
    codes = {1: "ABCD3.SA", 2: "AB-C.SA", 3: ".SA", 4: "ABCD", 5: "NONE3.SA"}
    bars = [(s * 1000 + i, s, start + dt.timedelta(days=i // 10, minutes=5 * (i % 10)), 10 + i + s) for s in (1, 2, 4) for i in range(30)]
    titles = ["ABCD3 sobe", "(ABCD3)", "ABCD31 e xABCD3", "ações AB-C.", "AB-CD", "éABCD", "ABCD/ABCD3", "NONE3 cai", "abcd3", ".SA"]
    dates = ["Mon, 05 Jan 2026 13:20:00 GMT", "Xxx, 05 Jan 2026 13:21:30 GMT", "Tue, 06 Jan 2026 13:00:00 GMT", "Mon, 05 Jan 2026 12:00:00 GMT",
             "Wed, 07 Jan 2026 20:00:00 GMT", "Mon, 30 Feb 2026 13:00:00 GMT", "Mon, 05 Jan 2026 24:00:00 GMT", "05 Jan 2026 13:00:00 GMT", ""]
    body = "<rss><channel>" + "".join(item(t, d) for t in titles for d in dates) + "</channel></rss>"
    at = dt.datetime(2026, 1, 8)
    spark.createDataFrame([(1, 1, at, 200, body), (2, 1, at, 200, body), (3, 2, at, 503, None)], "feed_id long, request_id long, fetched_at timestamp_ntz, status int, body string").write.parquet(f"{tmp_path}/news_feeds.parquet")
    spark.createDataFrame([(k, v, at) for k, v in codes.items()], "symbol_id long, symbol string, registered_at timestamp_ntz").write.parquet(f"{tmp_path}/symbols.parquet")
    full = spark.createDataFrame(bars, "bar_id long, symbol_id long, ts timestamp_ntz, price int")
    price = F.col("price").cast("decimal(12,2)")
    full.select("bar_id", "symbol_id", "ts", *[price.alias(c) for c in ("open", "high", "low", "close")], F.lit(1).cast("long").alias("volume"), F.col("ts").alias("updated_at")).write.parquet(f"{tmp_path}/bars.parquet")
    found = {tuple(r) for r in reactions.news_price_reactions(spark, str(tmp_path)).collect()}
    con = duckdb.connect()
    for name in ("symbols", "bars"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tmp_path}/{name}.parquet/*.parquet')")
    con.execute("CREATE TABLE news_items (title VARCHAR, pub_date VARCHAR)")
    con.executemany("INSERT INTO news_items VALUES (?, ?)", [(t, d) for t in titles for d in dates])
    want = con.execute(reactions.NEWS_PRICE_REACTIONS_SQL).fetchall()
    assert found == set(want) and len(found) == len(want) == 6 * 5
    assert {r[0] for r in found if r[1] == "ABCD/ABCD3"} == {"ABCD", "ABCD3.SA"}
    first = next(r for r in found if r[:2] == ("ABCD3.SA", "ABCD3 sobe") and r[2] == dt.datetime(2026, 1, 5, 10, 20))
    assert (first[3], first[4]) == (14, 26)  # the bar of 10:15, and the twelfth from 10:20 on


def test_news_of_the_tables(spark, mid_dir):
    found = reactions.news_price_reactions(spark, mid_dir)
    assert found.count() == found.select("symbol", "title", "published").distinct().count()
