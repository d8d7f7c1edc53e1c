"""Risk/return clustering jobs and the summaries of a grouping.

Features are each symbol's cumulative log return and volatility (percent)
over the period; only symbols with a volatility can be clustered.  The
``fixed_*`` jobs use a deterministic grouping (volatility quartiles, as SQL
``ntile(4)``) so that the silhouette and the cluster summaries can be checked
exactly; ``cluster_assets`` and ``cluster_report`` use k-means.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.functions.numeric import round_half_even
from pregao.operators.clustering import (
    cluster_ellipses,
    cluster_members,
    cluster_points,
    cluster_quantiles,
    group_label,
    kmeans_clusters,
    kmeans_for_each_count,
    mean_silhouette,
    ntile_labels,
    sampled_silhouette,
    silhouette_scores,
)
from pregao.operators.prices import attach_symbol
from pregao.operators.risk import return_correlation, risk_return
from pregao.plans.common import DEFAULT_CLUSTERS, REPORT_END, REPORT_START, materialize, period_returns, symbol_names


MOST_CLUSTERS = 10  # groups that the dashboard offers


def _points(spark: SparkSession, data_dir: str, start: str, end: str) -> DataFrame:
    features = attach_symbol(
        risk_return(period_returns(spark, data_dir, start, end), ["symbol_id"]), symbol_names(spark, data_dir)
    )
    return materialize(cluster_points(features))


def cluster_assets(
    spark: SparkSession,
    data_dir: str,
    start: str = REPORT_START,
    end: str = REPORT_END,
    k: int = DEFAULT_CLUSTERS,
    seed: int = 42,
    standardize: bool = False,
) -> DataFrame:
    """K-means groups of symbols by unscaled (cum_return, volatility): ``symbol, x, y, cluster``."""
    labelled = kmeans_clusters(_points(spark, data_dir, start, end), k, seed, standardize)
    return labelled.select("symbol", "x", "y", "cluster")


def cluster_assets_standardized(
    spark: SparkSession, data_dir: str, start: str = REPORT_START, end: str = REPORT_END, k: int = DEFAULT_CLUSTERS
) -> DataFrame:
    """K-means on standardised features; coordinates are reported unscaled."""
    return cluster_assets(spark, data_dir, start, end, k, standardize=True)


def choose_cluster_count(
    spark: SparkSession, data_dir: str, start: str = REPORT_START, end: str = REPORT_END, most: int = MOST_CLUSTERS
) -> DataFrame:
    """Group the symbols with every count from 2 to ``most`` and mark the one with the best mean silhouette.

    One row per count ``k`` and symbol: ``k, symbol, x, y, cluster, silhouette, best``.  Of
    equal silhouettes (to 3 places) the smallest count is the best.
    """
    grouped = materialize(kmeans_for_each_count(_points(spark, data_dir, start, end), most))
    n_points = grouped.where("k = 2").count()
    means = silhouette_scores(grouped, n_points, ["k"]).groupBy("k").agg(round_half_even(F.avg("silhouette"), 3).alias("silhouette"))
    means = materialize(means)  # one row for each count
    best = means.agg(F.max_by("k", F.struct("silhouette", -F.col("k")))).first()[0]
    return grouped.join(means, "k").select("k", "symbol", "x", "y", "cluster", "silhouette", (F.col("k") == F.lit(best)).alias("best"))


def fixed_groups(spark: SparkSession, data_dir: str, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """Deterministic grouping: volatility quartiles (``ntile(4)`` by volatility, symbol)."""
    return materialize(ntile_labels(_points(spark, data_dir, start, end)))


def fixed_silhouette(spark: SparkSession, data_dir: str, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """Per-symbol silhouette of the fixed grouping."""
    return silhouette_scores(fixed_groups(spark, data_dir, start, end))


def fixed_metrics(spark: SparkSession, data_dir: str, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """Clusters, assets and mean silhouette of the fixed grouping (no row without assets)."""
    return mean_silhouette(fixed_silhouette(spark, data_dir, start, end))


def fixed_members(spark: SparkSession, data_dir: str, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """Each fixed group's points nested in one row."""
    return cluster_members(fixed_groups(spark, data_dir, start, end))


def fixed_ellipses(spark: SparkSession, data_dir: str, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """Dispersion ellipse of each fixed group with at least three members."""
    return cluster_ellipses(fixed_groups(spark, data_dir, start, end))


def fixed_quantiles(spark: SparkSession, data_dir: str, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """Box-plot quantiles of return and risk per fixed group."""
    return cluster_quantiles(fixed_groups(spark, data_dir, start, end))


def fixed_sampled_silhouette(
    spark: SparkSession,
    data_dir: str,
    start: str = REPORT_START,
    end: str = REPORT_END,
    sample_size: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Mean silhouette estimated from a seeded sample of points (exact when it covers all)."""
    return sampled_silhouette(fixed_groups(spark, data_dir, start, end), sample_size, seed)


@dataclass
class ClusterReport:
    """The clustering endpoint's three outputs."""

    points: DataFrame
    metrics: DataFrame
    correlation: DataFrame


def cluster_report(
    spark: SparkSession,
    data_dir: str,
    start: str = REPORT_START,
    end: str = REPORT_END,
    k: int = DEFAULT_CLUSTERS,
    symbols: Iterable[str] | None = None,
) -> ClusterReport:
    """K-means points, a metrics row and the return correlation for one period, of all symbols or of those listed.

    The period's returns are materialised once and feed both the features
    (then clustering) and the correlation.
    """
    returns = materialize(
        attach_symbol(period_returns(spark, data_dir, start, end, symbols), symbol_names(spark, data_dir)).where(
            F.col("log_return").isNotNull()
        )
    )
    points = materialize(cluster_points(risk_return(returns, ["symbol"])))
    labelled = materialize(kmeans_clusters(points, k))
    n_assets = labelled.count()
    scores = silhouette_scores(labelled, n_assets)
    metrics = mean_silhouette(scores).select(
        F.least(F.lit(k), F.col("n_assets")).cast("int").alias("n_clusters"), "n_assets", "silhouette"
    )
    correlation = return_correlation(returns.select("symbol", "ts", F.col("log_return").alias("r")))
    scatter = labelled.select(F.col("symbol").alias("id"), "x", "y", group_label().alias("cluster"))
    return ClusterReport(scatter, metrics, correlation)


def cluster_report_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scatter points of :func:`cluster_report` for the reporting month."""
    return cluster_report(spark, data_dir).points


# Expected-result SQL (DuckDB) for the fixed grouping of the reporting month.

_FIXED_GROUPS = f"""
WITH p AS (
  SELECT s.symbol, b.ts, b.close FROM bars b JOIN symbols s USING (symbol_id)
  WHERE b.ts >= TIMESTAMP '{REPORT_START} 00:00:00' AND b.ts <= TIMESTAMP '{REPORT_END} 23:59:59'),
r AS (
  SELECT symbol, CASE WHEN close <> 0 AND lag(close) OVER (PARTITION BY symbol ORDER BY ts) <> 0
                      THEN ln(close::DOUBLE / (lag(close) OVER (PARTITION BY symbol ORDER BY ts))::DOUBLE) END AS r
  FROM p),
feat AS (
  SELECT symbol,
         round_even(100.0 * sum(r) * 10000.0, 0) / 10000.0 + 0.0 AS cum_return,
         round_even(100.0 * stddev_samp(r) * 10000.0, 0) / 10000.0 + 0.0 AS volatility
  FROM r WHERE r IS NOT NULL GROUP BY symbol),
pts AS (SELECT symbol, volatility AS x, cum_return AS y FROM feat WHERE volatility IS NOT NULL),
lab AS (SELECT *, CAST(ntile(4) OVER (ORDER BY x, symbol) - 1 AS INTEGER) AS cluster FROM pts)"""

_FIXED_SILHOUETTE = (
    _FIXED_GROUPS
    + """,
d AS (SELECT a.symbol, b.cluster AS cb, sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS dist
      FROM lab a JOIN lab b ON a.symbol <> b.symbol),
m AS (SELECT symbol, cb, avg(dist) AS md FROM d GROUP BY symbol, cb),
sizes AS (SELECT cluster, count(*) AS n FROM lab GROUP BY cluster),
ab AS (
  SELECT l.symbol, l.cluster, sz.n,
         (SELECT md FROM m WHERE m.symbol = l.symbol AND m.cb = l.cluster) AS a,
         (SELECT min(md) FROM m WHERE m.symbol = l.symbol AND m.cb <> l.cluster) AS b
  FROM lab l JOIN sizes sz USING (cluster)),
sil AS (
  SELECT symbol, cluster,
         CASE WHEN n <= 1 OR b IS NULL OR greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END AS silhouette
  FROM ab)"""
)

SILHOUETTE_SCORES_SQL = _FIXED_SILHOUETTE + "\nSELECT symbol, cluster, silhouette FROM sil"

CLUSTER_METRICS_SQL = (
    _FIXED_SILHOUETTE
    + """
SELECT CAST(count(DISTINCT cluster) AS INTEGER) AS n_clusters,
       count(*) AS n_assets,
       CASE WHEN count(DISTINCT cluster) <= 1 OR (SELECT max(n) FROM sizes) <= 1 THEN 0.0
            ELSE round_even(avg(silhouette) * 1000.0, 0) / 1000.0 + 0.0 END AS silhouette
FROM sil HAVING count(*) > 0"""
)

CLUSTER_MEMBERS_SQL = (
    _FIXED_GROUPS
    + """
SELECT 'Grupo ' || cluster AS cluster, list({'x': x, 'y': y, 'id': symbol} ORDER BY x, y, symbol) AS points
FROM lab GROUP BY cluster"""
)

CLUSTER_ELLIPSES_SQL = (
    _FIXED_GROUPS
    + """
SELECT 'Grupo ' || cluster AS cluster, avg(x) AS cx, avg(y) AS cy,
       1.8 * stddev_pop(x) AS rx, 1.8 * stddev_pop(y) AS ry, count(*) AS n
FROM lab GROUP BY cluster HAVING count(*) >= 3"""
)

CLUSTER_QUANTILES_SQL = (
    _FIXED_GROUPS
    + """,
m AS (SELECT cluster, 'return' AS metric, y AS v FROM lab UNION ALL SELECT cluster, 'risk', x FROM lab),
q AS (SELECT cluster, metric, quantile_cont(v, [0.1, 0.25, 0.5, 0.75, 0.9]) AS q FROM m GROUP BY cluster, metric)
SELECT 'Grupo ' || cluster AS cluster, metric, q[1] AS q10, q[2] AS q25, q[3] AS q50, q[4] AS q75, q[5] AS q90 FROM q"""
)


def cluster_report_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metrics row of :func:`cluster_report` (k-means partition) for the reporting month."""
    return cluster_report(spark, data_dir).metrics
