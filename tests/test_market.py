"""Bar analytics jobs against their expected-result SQL."""

from __future__ import annotations

import pytest

from pregao.plans import market
from tests.compare import assert_matches

CASES = [
    (market.market_summary, market.MARKET_SUMMARY_SQL, ["symbol"]),
    (market.trailing_summary, market.TRAILING_SUMMARY_SQL, ["symbol"]),
    (market.rank_summary, market.RANK_BY_CHANGE_SQL, ["symbol"]),
    (market.asset_directory, market.ASSET_DIRECTORY_SQL, ["symbol"]),
    (market.asset_search, market.SEARCH_ASSETS_SQL, ["symbol"]),
    (market.formatted_summary, market.FORMATTED_SUMMARY_SQL, ["symbol"]),
    (market.price_history_table, market.PRICE_HISTORY_SQL, ["symbol", "ts"]),
    (market.latest_bars, market.LATEST_BARS_SQL, ["symbol", "ts"]),
    (market.session_bars, market.SESSION_BARS_SQL, ["symbol", "ts"]),
    (market.series_features, market.SERIES_FEATURES_SQL, ["symbol", "ts"]),
    (market.history_log_returns, market.LOG_RETURNS_SQL, ["symbol", "ts"]),
    (market.history_moving_average, market.MOVING_AVERAGE_SQL, ["symbol", "ts"]),
    (market.history_exponential_average, market.EXPONENTIAL_AVERAGE_SQL, ["symbol", "ts"]),
    (market.history_rolling_volatility, market.ROLLING_VOLATILITY_SQL, ["symbol", "ts"]),
    (market.risk_return_features, market.RISK_RETURN_FEATURES_SQL, ["symbol"]),
    (market.returns_grid_table, market.RETURNS_GRID_SQL, ["ts", "symbol"]),
    (market.return_correlation_table, market.RETURN_CORRELATION_SQL, ["symbol_a", "symbol_b"]),
    (market.returns_export, market.RETURNS_JSON_EXPORT_SQL, ["symbol"]),
    (market.asset_counts, market.ASSET_COUNTS_SQL, []),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_job_matches_sql(spark, request, folder, job, sql, keys):
    data_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, data_dir), sql, data_dir, keys, rel=1e-9)
