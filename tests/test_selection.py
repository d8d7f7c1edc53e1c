"""Jobs limited to some symbols, the JSON form of a series and the sample of bars."""

from __future__ import annotations

import json

from pregao.plans import clusters, market


def test_series_of_some_symbols(spark, small_dir):
    every = market.series_features(spark, small_dir, n=5)
    names = sorted(r[0] for r in every.select("symbol").distinct().collect())[:2]
    some = market.series_features(spark, small_dir, n=5, symbols=[*names, "absent"])
    assert sorted(map(tuple, some.collect())) == sorted(tuple(r) for r in every.collect() if r["symbol"] in names)
    assert market.series_features(spark, small_dir, symbols=[]).count() == 0


def test_cluster_report_of_some_symbols(spark, small_dir):
    names = [r["symbol"] for r in market.risk_return_features(spark, small_dir).where("volatility > 0").orderBy("symbol").limit(3).collect()]
    report = clusters.cluster_report(spark, small_dir, k=2, symbols=names)
    assert sorted(r["id"] for r in report.points.select("id").collect()) == names
    assert report.correlation.count() == 9


def test_series_as_json(spark, small_dir):
    records = {(r["symbol"], r["ts"]): json.loads(r["record"]) for r in market.series_json(spark, small_dir).collect()}
    rows = market.series_features(spark, small_dir).collect()
    assert len(records) == len(rows) > 0
    for row in rows:
        ts = row["ts"].strftime("%Y-%m-%d %H:%M:%S")
        record = records[row["symbol"], ts]
        assert list(record) == [name for name in row.asDict() if name in record] and (record["symbol"], record["ts"]) == (row["symbol"], ts)
        assert all(float(record[name]) == float(row[name]) for name in record if name not in ("symbol", "ts") and row[name] is not None)


def test_sample_of_bars(spark, small_dir):
    first, again, other = [
        {tuple(r) for r in market.sample_bars(spark, small_dir, 25, seed).collect()} for seed in (3, 3, 4)]
    assert len(first) == 25 and first == again and first != other
    columns = market.sample_bars(spark, small_dir).columns
    stored = market.latest_bars(spark, small_dir)
    shared = [c for c in columns if c in stored.columns]
    at = [columns.index(c) for c in shared]
    assert {tuple(r[i] for i in at) for r in first} <= {tuple(r) for r in stored.select(*shared).collect()}
