"""Jobs over stored risk metrics, backtest results and booked P&L."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailrisk.operators import backtest as bt
from tailrisk.operators import pnl
from tailrisk.operators import reports as rep
from tailrisk.operators.ranking import rank_by
from tailrisk.plans.common import BACKTEST_LOOKBACK_DAYS, PERIOD_CLOSE, UTC, output_path
from tailrisk.sources import read_table
from tailrisk.sources.sinks import append_rows, replace_table
from tailrisk.workspace import path_exists


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "risk_metrics")


def latest_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest stored risk row per symbol, however old."""
    return rep.latest_metrics(_metrics(spark, data_dir))


def current_risk_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols ranked by their newest stored VaR, largest first."""
    return rep.current_risk_ranking(_metrics(spark, data_dir))


def portfolio_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio totals over each symbol's newest stored row."""
    return rep.portfolio_summary(_metrics(spark, data_dir))


def asset_risk_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol newest price, VaR, ES and VaR as a percent of price."""
    return rep.asset_risk_ratio(_metrics(spark, data_dir))


def risk_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's newest VaR labelled high, medium or low."""
    return rep.risk_band(_metrics(spark, data_dir))


def var_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's standalone VaR and its share of the summed portfolio VaR."""
    return rep.var_attribution(_metrics(spark, data_dir))


def recent_metrics_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The newest stored risk rows overall."""
    return rep.recent_metrics(_metrics(spark, data_dir), k)


# The history view's defaults: the busiest symbol over the last six hours of
# the final full trading session in the stored period.
HISTORY_SYMBOL = "QZTR"
HISTORY_AS_OF = dt.datetime(2024, 4, 26, 21, 0, tzinfo=UTC)


def var_history_job(
    spark: SparkSession,
    data_dir: str,
    symbol: str = HISTORY_SYMBOL,
    as_of: dt.datetime = HISTORY_AS_OF,
    hours: int = 6,
) -> DataFrame:
    """One symbol's stored VaR, ES and price over the last hours, oldest first."""
    return rep.var_history(_metrics(spark, data_dir), symbol, as_of, hours)


def var_trend_job(spark: SparkSession, data_dir: str, as_of: dt.datetime = PERIOD_CLOSE, hours: int = 24) -> DataFrame:
    """Each symbol's last 24 hours of VaR, ES and volatility as aligned lists."""
    return rep.var_trend(_metrics(spark, data_dir), as_of, hours)


def var_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored risk row with the symbol's previous VaR and the change."""
    return rep.var_change(_metrics(spark, data_dir))


def metrics_window_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored risk metrics with only each window's final revision."""
    return bt.compact_metrics(_metrics(spark, data_dir))


def realized_loss_job(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime = PERIOD_CLOSE,
    lookback_days: int = BACKTEST_LOOKBACK_DAYS,
) -> DataFrame:
    """Realized one-unit loss between consecutive final metric rows of a symbol
    within the backtest lookback."""
    rows = bt.final_within_lookback(_metrics(spark, data_dir), as_of, lookback_days)
    return bt.realized_losses(rows).select(
        "metric_id", "symbol", "ts", "previous_price", "current_price", "actual_loss", "var_95"
    )


def var_backtest_run_job(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime = PERIOD_CLOSE,
    lookback_days: int = BACKTEST_LOOKBACK_DAYS,
    confidence: float = 0.95,
) -> DataFrame:
    """Backtest of stored VaR for every symbol, appended to the backtest results
    table with its creation time and new result ids; returns this run's rows."""
    results = bt.var_backtest(_metrics(spark, data_dir), as_of, lookback_days, confidence)
    path = output_path(spark, "backtest_results", data_dir)
    earlier = read_table(spark, data_dir, "backtest_results").select("result_id")
    if path_exists(spark, f"{path}/_SUCCESS"):
        earlier = earlier.unionByName(spark.read.parquet(path).select("result_id"))
    last_id = earlier.agg(F.max("result_id")).first()[0] or 0
    numbered = rank_by(results, [F.col("symbol")], "_number")
    new = numbered.withColumn("result_id", F.col("_number") + F.lit(last_id).cast("long")).drop("_number")
    append_rows(new.withColumn("created_at", F.current_timestamp()), path, ["test_date"])
    return numbered.drop("_number")


def var_backtest_prior_job(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime = PERIOD_CLOSE,
    lookback_days: int = BACKTEST_LOOKBACK_DAYS,
    confidence: float = 0.95,
) -> DataFrame:
    """Backtest against the VaR forecast made before each move."""
    return bt.var_backtest(_metrics(spark, data_dir), as_of, lookback_days, confidence, alignment="prior")


def method_backtest_comparison_job(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime = PERIOD_CLOSE,
    lookback_days: int = BACKTEST_LOOKBACK_DAYS,
    confidence: float = 0.95,
) -> DataFrame:
    """Backtest quality of each volatility method's stored VaR, per symbol."""
    out = bt.var_backtest(
        _metrics(spark, data_dir), as_of, lookback_days, confidence, group=["symbol", "volatility_method"]
    )
    return out.select(
        "symbol", "volatility_method", "breach_count", "total_observations", "breach_rate", "kupiec_lr_stat", "test_passed"
    )


def rolling_breach_log_job(spark: SparkSession, data_dir: str, days: int = 100) -> DataFrame:
    """Breach log with counts and rates over the last 100 days, written as the
    breach log table."""
    log = bt.rolling_breach_log(_metrics(spark, data_dir), days)
    path = output_path(spark, "var_backtesting", data_dir)
    replace_table(log, path)
    return spark.read.parquet(path)


def latest_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest stored backtest verdict per symbol."""
    r = bt.latest_backtest(read_table(spark, data_dir, "backtest_results"))
    return r.select("symbol", "result_id", "breach_rate", "expected_breach_rate", "test_passed", "test_date")


def backtest_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable scorecard of each symbol's newest backtest."""
    return bt.backtest_scorecard(read_table(spark, data_dir, "backtest_results"))


def var_pnl_daily_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored VaR and ES against booked P&L of the same symbol and day."""
    return pnl.var_pnl_daily_join(_metrics(spark, data_dir), read_table(spark, data_dir, "booked_pnl"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what the jobs above return; the test suite compares each job with it.
# ---------------------------------------------------------------------------

_LATEST_CTE = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, metric_id DESC) AS _rn
    FROM risk_metrics
  ) WHERE _rn = 1
)"""

LATEST_METRICS_SQL = f"""
WITH {_LATEST_CTE}
SELECT symbol, metric_id, ts, current_price, var_95, es_95, volatility_forecast, volatility_method FROM latest
"""

CURRENT_RISK_RANKING_SQL = f"""
WITH {_LATEST_CTE}
SELECT CAST(row_number() OVER (ORDER BY var_95 DESC NULLS FIRST, symbol ASC) AS INTEGER) AS risk_rank,
       symbol, current_price, var_95, es_95, volatility_forecast, ts
FROM latest
"""

PORTFOLIO_SUMMARY_SQL = f"""
WITH {_LATEST_CTE}
SELECT round(coalesce(sum(var_95), 0.0), 2) AS portfolio_var,
       round(coalesce(sum(es_95), 0.0), 2) AS portfolio_es,
       CAST(count(symbol) AS BIGINT) AS num_assets,
       arg_min(ts, symbol) AS ts,
       max(ts) AS latest_ts
FROM latest
"""

ASSET_RISK_RATIO_SQL = f"""
WITH {_LATEST_CTE}
SELECT symbol, round(current_price, 2) AS price, round(var_95, 2) AS var, round(es_95, 2) AS es,
       round(CASE WHEN current_price IS NULL OR current_price = 0 OR var_95 IS NULL THEN NULL
                  ELSE var_95 / current_price * 100.0 END, 2) AS var_pct
FROM latest
"""

RISK_BAND_SQL = f"""
WITH {_LATEST_CTE}
SELECT symbol, var_95,
       CASE WHEN var_95 > 15 THEN 'high' WHEN var_95 > 8 THEN 'medium' ELSE 'low' END AS band,
       volatility_forecast * 100.0 AS vol_pct
FROM latest
"""

VAR_ATTRIBUTION_SQL = f"""
WITH {_LATEST_CTE}, v AS (SELECT * FROM latest WHERE var_95 IS NOT NULL),
t AS (SELECT sum(var_95) AS total FROM v)
SELECT CAST(row_number() OVER (ORDER BY var_95 DESC, symbol ASC) AS INTEGER) AS contribution_rank,
       symbol, var_95 AS var_contribution,
       CASE WHEN t.total = 0 THEN NULL ELSE var_95 / t.total END AS share
FROM v, t
"""

RECENT_METRICS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ts DESC, metric_id DESC) AS INTEGER) AS row_rank,
       metric_id, ts, symbol, current_price, var_95, es_95
FROM risk_metrics ORDER BY ts DESC, metric_id DESC LIMIT 5
"""

VAR_HISTORY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ts, metric_id) AS INTEGER) AS position, metric_id, ts,
       round(var_95, 2) AS var, round(es_95, 2) AS es, round(current_price, 2) AS price
FROM risk_metrics
WHERE symbol = 'QZTR' AND ts > TIMESTAMPTZ '2024-04-26 15:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-26 21:00:00+00'
"""

VAR_CHANGE_SQL = """
SELECT metric_id, ts, symbol, current_price, var_95, es_95, volatility_forecast,
       lag(var_95) OVER w AS prev_var, var_95 - lag(var_95) OVER w AS var_change
FROM risk_metrics WINDOW w AS (PARTITION BY symbol ORDER BY ts, metric_id)
"""

_COMPACT_CTE = """
compact AS (
  SELECT * FROM risk_metrics WHERE window_start IS NULL
  UNION ALL
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, window_start
                                 ORDER BY ts DESC, batch_id DESC NULLS LAST, metric_id ASC) AS _rn
    FROM risk_metrics WHERE window_start IS NOT NULL
  ) WHERE _rn = 1
)"""

METRICS_WINDOW_COMPACTION_SQL = f"""
WITH {_COMPACT_CTE}
SELECT metric_id, ts, symbol, current_price, var_95, es_95, num_simulations, volatility_forecast,
       volatility_method, garch_params, window_start, window_end, batch_id
FROM compact
"""

_OBS_CTE = f"""{_COMPACT_CTE},
lookback AS (
  SELECT * FROM compact
  WHERE ts > TIMESTAMPTZ '2024-03-30 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-29 00:00:00+00'
),
obs AS (
  SELECT metric_id, symbol, volatility_method, ts, current_price, var_95,
         lag(current_price) OVER w AS previous_price,
         lag(current_price) OVER w - current_price AS actual_loss,
         lag(var_95) OVER w AS prev_var,
         row_number() OVER w AS _rn
  FROM lookback WINDOW w AS (PARTITION BY symbol ORDER BY ts, metric_id)
)"""

REALIZED_LOSS_SQL = f"""
WITH {_OBS_CTE}
SELECT metric_id, symbol, ts, previous_price, current_price, actual_loss, var_95 FROM obs WHERE _rn > 1
"""


def _backtest_sql(var_col: str, group: str, extra: str) -> str:
    return f"""
WITH {_OBS_CTE},
stats AS (
  SELECT {group}, CAST(count_if(coalesce(actual_loss > {var_col}, false)) AS DOUBLE) AS x,
         CAST(count(*) AS DOUBLE) AS n
  FROM obs WHERE _rn > 1 GROUP BY {group}
),
lr AS (
  SELECT *, CASE WHEN x = 0 OR x = n THEN NULL
                 ELSE 2 * (x * ln((x / n) / 0.05) + (n - x) * ln((1 - x / n) / 0.95)) END AS raw
  FROM stats
)
SELECT {group}, {extra}
       CAST(x AS INTEGER) AS breach_count, CAST(n AS INTEGER) AS total_observations, x / n AS breach_rate,
       {"0.05 AS expected_breach_rate," if extra else ""}
       CASE WHEN raw <= 0 THEN 0.0 ELSE raw END AS kupiec_lr_stat,
       coalesce(CASE WHEN raw <= 0 THEN 0.0 ELSE raw END < 3.84, false) AS test_passed
FROM lr
"""


VAR_BACKTEST_RUN_SQL = _backtest_sql("var_95", "symbol", "DATE '2024-04-29' AS test_date, 30 AS lookback_days,")
VAR_BACKTEST_PRIOR_SQL = _backtest_sql("prev_var", "symbol", "DATE '2024-04-29' AS test_date, 30 AS lookback_days,")
METHOD_BACKTEST_COMPARISON_SQL = f"""
WITH {_OBS_CTE.replace("PARTITION BY symbol ORDER BY", "PARTITION BY symbol, volatility_method ORDER BY")},
stats AS (
  SELECT symbol, volatility_method, CAST(count_if(coalesce(actual_loss > var_95, false)) AS DOUBLE) AS x,
         CAST(count(*) AS DOUBLE) AS n
  FROM obs WHERE _rn > 1 GROUP BY symbol, volatility_method
),
lr AS (
  SELECT *, CASE WHEN x = 0 OR x = n THEN NULL
                 ELSE 2 * (x * ln((x / n) / 0.05) + (n - x) * ln((1 - x / n) / 0.95)) END AS raw
  FROM stats
)
SELECT symbol, volatility_method, CAST(x AS INTEGER) AS breach_count, CAST(n AS INTEGER) AS total_observations,
       x / n AS breach_rate, CASE WHEN raw <= 0 THEN 0.0 ELSE raw END AS kupiec_lr_stat,
       coalesce(CASE WHEN raw <= 0 THEN 0.0 ELSE raw END < 3.84, false) AS test_passed
FROM lr
"""

ROLLING_BREACH_LOG_SQL = f"""
WITH {_COMPACT_CTE},
pairs AS (
  SELECT metric_id, ts, symbol, var_95 AS predicted_var,
         lag(current_price) OVER w - current_price AS actual_loss, row_number() OVER w AS _rn
  FROM compact WINDOW w AS (PARTITION BY symbol ORDER BY ts, metric_id)
),
obs AS (
  SELECT *, coalesce(actual_loss > predicted_var, false) AS breach FROM pairs WHERE _rn > 1
),
rolled AS (
  SELECT *,
    sum(CAST(breach AS INTEGER)) OVER r AS x,
    count(*) OVER r AS n
  FROM obs WINDOW r AS (PARTITION BY symbol ORDER BY ts RANGE BETWEEN INTERVAL 100 DAYS PRECEDING AND CURRENT ROW)
)
SELECT metric_id, ts, symbol, predicted_var, actual_loss, breach,
       x / n AS breach_rate_100d,
       CAST((n * 5 + 50) // 100 AS INTEGER) AS expected_breaches_100d,
       CAST(x AS INTEGER) AS actual_breaches_100d
FROM rolled
"""

LATEST_BACKTEST_SQL = """
SELECT symbol, result_id, breach_rate, expected_breach_rate, test_passed, test_date FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol
                               ORDER BY test_date DESC, created_at DESC NULLS LAST, result_id DESC) AS _rn
  FROM backtest_results
) WHERE _rn = 1
"""

BACKTEST_SCORECARD_SQL = """
SELECT symbol, test_date, total_observations, breach_count, breach_rate * 100.0 AS breach_rate_pct,
       expected_breach_rate * 100.0 AS expected_rate_pct, kupiec_lr_stat,
       CASE WHEN test_passed THEN 'PASS' ELSE 'FAIL' END AS verdict
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol
                               ORDER BY test_date DESC, created_at DESC NULLS LAST, result_id DESC) AS _rn
  FROM backtest_results
) WHERE _rn = 1
"""

VAR_PNL_DAILY_JOIN_SQL = """
SELECT m.metric_id, p.pnl_id, m.ts, m.symbol, m.current_price, m.var_95, m.es_95, p.actual_pnl,
       coalesce(abs(p.actual_pnl) > m.var_95, false) AS var_breach,
       coalesce(abs(p.actual_pnl) > m.es_95, false) AS es_breach
FROM risk_metrics m
LEFT JOIN booked_pnl p
  ON m.symbol = p.symbol
 AND CAST(timezone('UTC', m.ts) AS DATE) = CAST(timezone('UTC', p.ts) AS DATE)
"""
