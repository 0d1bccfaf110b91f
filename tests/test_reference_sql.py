"""Every deterministic job equals its reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from tailrisk.plans import market, metrics
from tests.compare import assert_same_rows

CASES = [
    (metrics.latest_metrics_job, metrics.LATEST_METRICS_SQL),
    (metrics.current_risk_ranking_job, metrics.CURRENT_RISK_RANKING_SQL),
    (metrics.portfolio_summary_job, metrics.PORTFOLIO_SUMMARY_SQL),
    (metrics.asset_risk_ratio_job, metrics.ASSET_RISK_RATIO_SQL),
    (metrics.risk_band_job, metrics.RISK_BAND_SQL),
    (metrics.var_attribution_job, metrics.VAR_ATTRIBUTION_SQL),
    (metrics.recent_metrics_job, metrics.RECENT_METRICS_SQL),
    (metrics.var_history_job, metrics.VAR_HISTORY_SQL),
    (metrics.var_change_job, metrics.VAR_CHANGE_SQL),
    (metrics.metrics_window_compaction_job, metrics.METRICS_WINDOW_COMPACTION_SQL),
    (metrics.realized_loss_job, metrics.REALIZED_LOSS_SQL),
    (metrics.var_backtest_run_job, metrics.VAR_BACKTEST_RUN_SQL),
    (metrics.var_backtest_prior_job, metrics.VAR_BACKTEST_PRIOR_SQL),
    (metrics.method_backtest_comparison_job, metrics.METHOD_BACKTEST_COMPARISON_SQL),
    (metrics.rolling_breach_log_job, metrics.ROLLING_BREACH_LOG_SQL),
    (metrics.latest_backtest_job, metrics.LATEST_BACKTEST_SQL),
    (metrics.backtest_scorecard_job, metrics.BACKTEST_SCORECARD_SQL),
    (metrics.var_pnl_daily_join_job, metrics.VAR_PNL_DAILY_JOIN_SQL),
    (market.windowed_last_price_job, market.WINDOWED_LAST_PRICE_SQL),
    (market.log_returns_job, market.LOG_RETURNS_SQL),
    (market.historical_var_job, market.HISTORICAL_VAR_SQL),
    (market.historical_expected_shortfall_job, market.HISTORICAL_EXPECTED_SHORTFALL_SQL),
    (market.realized_loss_histogram_job, market.REALIZED_LOSS_HISTOGRAM_SQL),
    (market.realized_volatility_job, market.REALIZED_VOLATILITY_SQL),
    (market.rolling_realized_volatility_job, market.ROLLING_REALIZED_VOLATILITY_SQL),
    (market.daily_pnl_build_job, market.DAILY_PNL_BUILD_SQL),
    (market.var_pnl_from_ticks_job, market.VAR_PNL_FROM_TICKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, job, sql):
    from tests.conftest import data_dir

    odd = data_dir("odd")
    assert_same_rows(job(spark, odd), sql, odd)
