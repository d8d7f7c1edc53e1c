"""Physical plans: filters reach the scan and the indicator jobs stay in the JVM."""

from __future__ import annotations

import pytest

from pregao.plans import market

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_period_filter_and_pruning_reach_the_scan(spark, mid_dir, capsys):
    plan = _plan(market.market_summary(spark, mid_dir), capsys)
    assert "GreaterThanOrEqual(ts,2026-12-01T00:00)" in plan
    assert "LessThanOrEqual(ts,2026-12-31T23:59:59)" in plan
    assert "ReadSchema: struct<symbol_id:bigint,ts:timestamp_ntz,close:decimal(12,2)>" in plan


@pytest.mark.parametrize(
    "job",
    [
        market.series_features,
        market.history_exponential_average,
        market.history_rolling_volatility,
        market.history_log_returns,
        market.risk_return_features,
    ],
    ids=lambda j: j.__name__,
)
def test_indicator_jobs_use_no_python(spark, mid_dir, capsys, job):
    plan = _plan(job(spark, mid_dir), capsys)
    assert not any(node in plan for node in PYTHON_NODES)


def test_summary_aggregates_before_joining_symbols(spark, mid_dir, capsys):
    plan = _plan(market.market_summary(spark, mid_dir), capsys)
    assert "HashAggregate" in plan and "partial_min_by" in plan
