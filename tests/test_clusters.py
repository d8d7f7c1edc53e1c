"""Clustering jobs: exact checks for fixed groupings, fixed-point laws for k-means."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pregao.plans import clusters
from tests.compare import assert_matches

CASES = [
    (clusters.fixed_silhouette, clusters.SILHOUETTE_SCORES_SQL, ["symbol"]),
    (clusters.fixed_metrics, clusters.CLUSTER_METRICS_SQL, []),
    (clusters.fixed_members, clusters.CLUSTER_MEMBERS_SQL, ["cluster"]),
    (clusters.fixed_ellipses, clusters.CLUSTER_ELLIPSES_SQL, ["cluster"]),
    (clusters.fixed_quantiles, clusters.CLUSTER_QUANTILES_SQL, ["cluster", "metric"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_fixed_grouping_matches_sql(spark, request, folder, job, sql, keys):
    data_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, data_dir), sql, data_dir, keys, rel=1e-9)


def _hand_points(spark):
    # Made-up points: (symbol, x = volatility, y = cum_return, cluster)
    rows = [("A", 1.0, 1.0, 0), ("B", 1.0, 2.0, 0), ("C", 1.0, 4.0, 0), ("D", 5.0, 10.0, 1), ("E", 6.0, 11.0, 1), ("F", 2.0, 30.0, 2)]
    return spark.createDataFrame(rows, "symbol string, x double, y double, cluster int")


def _assert_fixed_point(rows, k_expected):
    pts = np.array([[r["y"], r["x"]] for r in rows])
    labels = np.array([r["cluster"] for r in rows])
    uniq = sorted(set(labels))
    assert uniq == list(range(len(uniq)))
    if len(set(map(tuple, pts))) >= k_expected:
        assert len(uniq) == k_expected
    centres = np.array([pts[labels == c].mean(axis=0) for c in uniq])
    d = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    own = d[np.arange(len(pts)), labels]
    assert np.all(own <= d.min(axis=1) + 1e-9)
    means = [(pts[labels == c][:, 1].mean(), pts[labels == c][:, 0].mean()) for c in uniq]
    assert means == sorted(means)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_cluster_assets_is_fixed_point(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = [r.asDict() for r in clusters.cluster_assets(spark, data_dir).collect()]
    assert rows
    _assert_fixed_point(rows, min(4, len(rows)))
    std = [r.asDict() for r in clusters.cluster_assets_standardized(spark, data_dir).collect()]
    assert {r["symbol"] for r in std} == {r["symbol"] for r in rows}


def test_cluster_report_outputs(spark, mid_dir):
    report = clusters.cluster_report(spark, mid_dir)
    pts = report.points.collect()
    m = report.metrics.collect()
    assert len(m) == 1 and m[0].n_assets == len(pts) and m[0].n_clusters == min(4, len(pts))
    assert all(p.cluster.startswith("Grupo ") for p in pts)
    corr = report.correlation.collect()
    symbols = {r.symbol_a for r in corr}
    assert len(corr) == len(symbols) ** 2


def test_report_metrics_row(spark, mid_dir):
    row = clusters.cluster_report_metrics(spark, mid_dir).collect()
    points = clusters.cluster_report_points(spark, mid_dir).count()
    assert len(row) == 1 and row[0].n_assets == points and row[0].n_clusters == min(4, points)
    assert -1.0 <= row[0].silhouette <= 1.0


def plain_silhouettes(xy, labels):
    """Point by point, as defined."""
    out = []
    for i, own in enumerate(labels):
        means = {c: np.mean([math.dist(xy[i], xy[j]) for j in range(len(xy)) if labels[j] == c and j != i] or [math.nan]) for c in set(labels)}
        a, b = means.pop(own), min(means.values(), default=math.nan)
        out.append(0.0 if math.isnan(a) or math.isnan(b) or max(a, b) == 0 else (b - a) / max(a, b))
    return out


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_every_cluster_count_is_fitted_and_the_best_marked(spark, request, folder):
    rows = clusters.choose_cluster_count(spark, request.getfixturevalue(folder)).collect()
    symbols = {r["symbol"] for r in rows}
    assert {r["k"] for r in rows} == set(range(2, min(10, len(symbols)) + 1))
    scores = {}
    for k in {r["k"] for r in rows}:
        own = sorted((r for r in rows if r["k"] == k), key=lambda r: r["symbol"])
        assert len(own) == len(symbols) and len({(r["silhouette"], r["best"]) for r in own}) == 1
        xy, labels = np.array([(r["x"], r["y"]) for r in own]), [r["cluster"] for r in own]
        means = np.array([xy[np.array(labels) == c].mean(0) for c in range(max(labels) + 1)])
        assert len(means) == min(k, len(set(map(tuple, xy.tolist()))))
        away = np.linalg.norm(xy[:, None] - means[None], axis=-1)
        assert (away[range(len(xy)), labels] <= away.min(1) + 1e-9).all()
        assert means.tolist() == sorted(means.tolist())
        scores[k] = own[0]["silhouette"]
        assert scores[k] == pytest.approx(round(np.mean(plain_silhouettes(xy.tolist(), labels)), 3), abs=1e-9)
    best = min(k for k in scores if scores[k] == max(scores.values())) if scores else None
    assert {r["k"] for r in rows if r["best"]} == ({best} if rows else set())
