"""Jobs over stored trade ticks and positions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailrisk.config import DEFAULT_PARAMS, WINDOW_DURATION, RiskParams
from tailrisk.functions.columns import utc_day
from tailrisk.operators import backtest as bt
from tailrisk.operators import historical as hist
from tailrisk.operators import montecarlo as mc
from tailrisk.operators import pnl
from tailrisk.operators import volatility as vol
from tailrisk.operators.accuracy import forecast_accuracy
from tailrisk.operators.garch import garch_refined
from tailrisk.operators.ranking import rank_by
from tailrisk.operators.restatement import late_windows, unrecorded
from tailrisk.operators.screening import sound_ticks
from tailrisk.operators.sequence import split_busy
from tailrisk.operators.ticks import distinct_ticks, latest_price, windowed_last_price
from tailrisk.plans.common import BACKTEST_LOOKBACK_DAYS, PERIOD_CLOSE, output_path
from tailrisk.sources import read_table
from tailrisk.sources.sinks import append_rows, overwrite_partitions, replace_table
from tailrisk.workspace import materialize, path_exists


def _ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_ticks")


def windowed_last_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last traded price per symbol in each 30-second event-time window."""
    return windowed_last_price(_ticks(spark, data_dir))


def log_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent log returns between consecutive usable ticks of each symbol."""
    return vol.log_returns(_ticks(spark, data_dir))


def historical_var_job(spark: SparkSession, data_dir: str, confidence: float = 0.95) -> DataFrame:
    """Historical-simulation VaR per symbol from realized tick-to-tick losses."""
    return hist.historical_var(_ticks(spark, data_dir), confidence)


def historical_expected_shortfall_job(spark: SparkSession, data_dir: str, confidence: float = 0.95) -> DataFrame:
    """Historical Expected Shortfall per symbol beyond the VaR threshold."""
    return hist.historical_expected_shortfall(_ticks(spark, data_dir), confidence)


def approx_historical_var_job(spark: SparkSession, data_dir: str, confidence: float = 0.95) -> DataFrame:
    """Sketch-based historical VaR for very long histories."""
    return hist.approx_historical_var(_ticks(spark, data_dir), confidence)


def realized_loss_histogram_job(spark: SparkSession, data_dir: str, bins: int = 5) -> DataFrame:
    """Realized tick losses per symbol in equal-width bins."""
    return hist.realized_loss_histogram(_ticks(spark, data_dir), bins)


def realized_volatility_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualized realized volatility per symbol from its last 20 returns."""
    return vol.realized_volatility(vol.log_returns(_ticks(spark, data_dir)))


def rolling_realized_volatility_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualized realized volatility at every return over the last 20 returns.

    Only the histories of busy symbols are cut into hours; all others are shuffled
    once, by symbol, for the returns and the volatility alike."""
    busy, others = split_busy(_ticks(spark, data_dir), "symbol")
    return vol.rolling_realized_volatility(vol.log_returns(busy)).unionByName(
        vol.rolling_realized_volatility(vol.log_returns(others, bucket_micros=None), bucket_micros=None)
    )


def garch_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """GARCH(1,1) maximum-likelihood fit per symbol with enough history."""
    return vol.garch_fit(vol.log_returns(_ticks(spark, data_dir)))


def garch_refine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous GARCH(1,1) fit per symbol, never below the grid's best."""
    return garch_refined(vol.log_returns(_ticks(spark, data_dir)))


def garch_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step-ahead GARCH volatility per symbol."""
    return vol.garch_forecast(vol.log_returns(_ticks(spark, data_dir)))


def _tick_state(ticks: DataFrame) -> str:
    """Changes whenever the tick table gains rows."""
    return str(list(ticks.agg(F.count("*"), F.max("seq"), F.max(F.unix_micros("ts"))).first()))


def volatility_select_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's volatility (GARCH or realized), written as the volatility
    table that the risk jobs read, with the state of the ticks it was made from."""
    state = _tick_state(_ticks(spark, data_dir))
    table = vol.volatility_select(vol.log_returns(_ticks(spark, data_dir)))
    path = output_path(spark, "symbol_volatility", data_dir)
    replace_table(table.withColumn("tick_state", F.lit(state)), path)
    return spark.read.parquet(path).drop("tick_state")


def stored_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """The volatility table; it is built first if it has never been written or
    if the tick table has changed since."""
    path = output_path(spark, "symbol_volatility", data_dir)
    if path_exists(spark, f"{path}/_SUCCESS"):
        table = spark.read.parquet(path)
        if "tick_state" in table.columns:
            if not table.where(F.col("tick_state") == _tick_state(_ticks(spark, data_dir))).isEmpty():
                return table.drop("tick_state")
    return volatility_select_job(spark, data_dir)


def dynamic_risk_job(spark: SparkSession, data_dir: str, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """VaR and ES at each symbol's own stored volatility for its latest price."""
    latest = latest_price(_ticks(spark, data_dir)).select("symbol", "current_price")
    priced = stored_volatility(spark, data_dir).join(latest, "symbol")
    risk = mc.with_monte_carlo_risk(priced, "current_price", F.col("volatility_forecast"), params)
    return risk.select("symbol", "current_price", "volatility_forecast", "volatility_method", "var_95", "es_95")


def monte_carlo_risk_job(spark: SparkSession, data_dir: str, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Monte Carlo VaR and ES per unit for every usable tick at the fixed volatility."""
    ticks = distinct_ticks(_ticks(spark, data_dir)).select("seq", "symbol", "price")
    risk = mc.with_monte_carlo_risk(ticks, "price", params=params)
    return risk.withColumn("num_simulations", F.lit(params.num_simulations))


def scenario_revaluation_job(spark: SparkSession, data_dir: str, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Each symbol's latest price revalued under every scenario."""
    latest = latest_price(_ticks(spark, data_dir)).select("symbol", "current_price")
    return mc.scenario_revaluation(latest, "current_price", params).select(
        "symbol", "scenario_id", "current_price", "terminal_price", "loss"
    )


def _position_values(spark: SparkSession, data_dir: str) -> DataFrame:
    positions = read_table(spark, data_dir, "positions").where(
        F.col("symbol").isNotNull() & F.col("quantity").isNotNull()
    )
    latest = latest_price(_ticks(spark, data_dir)).select("symbol", F.col("current_price").alias("price"))
    return positions.join(latest, "symbol").withColumn("value", F.col("quantity") * F.col("price"))


def position_risk_job(spark: SparkSession, data_dir: str, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Value, VaR and ES of every held position at the latest price."""
    risk = mc.with_monte_carlo_risk(_position_values(spark, data_dir), "value", params=params)
    return risk.select("position_id", "book", "symbol", "quantity", "price", "value", "var_95", "es_95")


def book_risk_summary_job(spark: SparkSession, data_dir: str, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Per book totals of position value, VaR and ES, summed without diversification."""
    pos = position_risk_job(spark, data_dir, params)
    return pos.groupBy("book").agg(
        F.count("*").alias("positions"),
        F.sum(F.abs("value")).alias("gross_value"),
        F.sum("value").alias("net_value"),
        F.sum("var_95").alias("book_var"),
        F.sum("es_95").alias("book_es"),
    )


def scenario_loss_histogram_job(
    spark: SparkSession, data_dir: str, bins: int = 5, params: RiskParams = DEFAULT_PARAMS
) -> DataFrame:
    """Simulated loss distribution of every position in equal-width bins.

    A position's scenario losses are its |value| times the unit losses of its
    side (long, short or flat), so the bin counts of a side are shared and only
    the bin edges scale: three unit histograms of N scenarios each, joined to
    the positions, give every position's histogram exactly without building
    positions x N rows."""
    shocks = mc.scenario_shocks(spark, params)
    a = (params.drift - params.sigma**2 / 2.0) * params.horizon
    b = params.sigma * params.horizon**0.5
    growth = F.exp(F.lit(a) + F.lit(b) * F.col("z"))
    unit = shocks.select(
        F.explode(
            F.array(
                F.struct(F.lit("long").alias("side"), (F.lit(1.0) - growth).alias("loss")),
                F.struct(F.lit("short").alias("side"), (growth - F.lit(1.0)).alias("loss")),
                F.struct(F.lit("flat").alias("side"), F.lit(0.0).alias("loss")),
            )
        ).alias("u")
    ).select("u.*")
    unit_hist = F.broadcast(hist.loss_histogram(unit, "side", bins))
    pos = _position_values(spark, data_dir).withColumn(
        "side",
        F.when(F.col("value") > 0, "long").when(F.col("value") < 0, "short").otherwise("flat"),
    )
    scale = F.when(F.col("side") == "flat", F.lit(1.0)).otherwise(F.abs("value"))
    return pos.join(unit_hist, "side").select(
        "position_id",
        "book",
        "symbol",
        "value",
        "bin",
        (F.col("lower") * scale).alias("lower"),
        (F.col("upper") * scale).alias("upper"),
        "count",
        "pct",
    )


def _replay_rows(
    spark: SparkSession, data_dir: str, params: RiskParams, since: dt.datetime | None = None
) -> DataFrame:
    """Windows with their VaR and ES; with ``since``, those that start after it."""
    ticks = _ticks(spark, data_dir)
    windows = windowed_last_price(ticks if since is None else ticks.where(F.col("ts") > F.lit(since)))
    if since is not None:  # the window around it is not whole
        windows = windows.where(F.col("window_start") > F.lit(since))
    risk = mc.with_monte_carlo_risk(windows, "current_price", params=params)
    return risk.withColumn("num_simulations", F.lit(params.num_simulations).cast("int"))


def historical_risk_replay_job(spark: SparkSession, data_dir: str, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Risk metrics rebuilt in batch from stored ticks: 30-second last prices
    with Monte Carlo VaR and ES, written in the risk-metrics layout partitioned
    by UTC day; rerunning a period replaces that period's partitions.  The winning
    tick's time and number are kept beside the layout's columns."""
    rows = _replay_rows(spark, data_dir, params).withColumns({
        "metric_id": F.xxhash64("symbol", "window_start"),
        "ts": F.current_timestamp(),
        "volatility_forecast": F.lit(params.sigma),
        "volatility_method": F.lit("fixed"),
        "garch_params": F.lit(None).cast("string"),
        "batch_id": F.lit(None).cast("long"),
        "day": utc_day("window_start"),
    })
    path = output_path(spark, "replayed_risk_metrics", data_dir)
    overwrite_partitions(rows, path, ["day"])
    return spark.read.parquet(path).select(
        "symbol", "window_start", "window_end", "current_price", "tick_ts", "tick_seq", "var_95", "es_95", "num_simulations"
    )


def late_window_restatement_job(spark: SparkSession, data_dir: str, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Windows whose live price missed late ticks, with their true price, VaR and ES.

    They are appended, in the risk-metrics layout, to a table of restated metrics.
    Put together with the stored metrics, they are the newest revisions of their
    windows.  A window is appended again only when its last tick has changed, so a
    rerun adds nothing."""
    windows = mc.with_monte_carlo_risk(late_windows(_ticks(spark, data_dir)), "current_price", params=params)
    restated = materialize(windows)
    rows = restated.select(
        F.xxhash64("symbol", "window_start", "tick_seq").alias("metric_id"), F.current_timestamp().alias("ts"),
        "symbol", "current_price", "var_95", "es_95", F.lit(params.num_simulations).alias("num_simulations"),
        F.lit(params.sigma).alias("volatility_forecast"), F.lit("fixed").alias("volatility_method"),
        F.lit(None).cast("string").alias("garch_params"), "window_start", "window_end",
        F.lit(None).cast("long").alias("batch_id"), "tick_seq", utc_day("window_start").alias("day"),
    )
    path = output_path(spark, "restated_risk_metrics", data_dir)
    if path_exists(spark, f"{path}/_SUCCESS"):
        rows = unrecorded(rows, spark.read.parquet(path))
    append_rows(rows, path, ["day"])
    return restated


def restated_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored risk metrics together with the restated ones."""
    stored = read_table(spark, data_dir, "risk_metrics")
    restated = spark.read.parquet(output_path(spark, "restated_risk_metrics", data_dir))
    return stored.unionByName(restated.select(stored.columns))


def volatility_forecast_accuracy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which volatility method forecasts best: stored forecasts against the next
    trading day's realized volatility, mistyped prices left out."""
    returns = vol.log_returns(sound_ticks(_ticks(spark, data_dir).select("seq", "symbol", "ts", "price")))
    return forecast_accuracy(read_table(spark, data_dir, "risk_metrics"), returns)


def risk_snapshot_job(spark: SparkSession, data_dir: str, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Which symbols carry the most risk now: each symbol's latest windowed price
    with VaR and ES, ranked by VaR."""
    prices = latest_price(_ticks(spark, data_dir)).withColumn("window_start", F.window("tick_ts", WINDOW_DURATION)["start"])
    latest = mc.with_monte_carlo_risk(prices, "current_price", params=params)
    ranked = rank_by(latest, [F.col("var_95").desc_nulls_first(), F.col("symbol").asc()], "risk_rank")
    return ranked.select("risk_rank", "symbol", "window_start", "current_price", "var_95", "es_95")


def tick_history_backtest_job(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime = PERIOD_CLOSE,
    lookback_days: int = BACKTEST_LOOKBACK_DAYS,
    params: RiskParams = DEFAULT_PARAMS,
) -> DataFrame:
    """End-to-end backtest from ticks: windowed VaR rebuilt from stored ticks,
    tested against the next windows' realized moves for every symbol."""
    since = as_of - dt.timedelta(days=lookback_days)
    rows = _replay_rows(spark, data_dir, params, since).withColumn("_tie", F.lit(0).cast("long"))
    rows = bt.within_lookback(rows, as_of, lookback_days, ts="window_start")
    obs = bt.realized_losses(rows, order=("window_start", "_tie"))
    return bt.backtest_stats(obs, ["symbol"], params.confidence)


def daily_pnl_build_job(spark: SparkSession, data_dir: str, position_size: int = 100) -> DataFrame:
    """Daily open, close, return and P&L per symbol from stored ticks, written
    as the actual P&L table."""
    table = pnl.daily_pnl(_ticks(spark, data_dir), position_size)
    path = output_path(spark, "actual_pnl", data_dir)
    replace_table(table, path)
    return spark.read.parquet(path)


def var_pnl_from_ticks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored VaR and ES against daily one-unit P&L derived from ticks."""
    return pnl.var_pnl_from_ticks(read_table(spark, data_dir, "risk_metrics"), _ticks(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what the deterministic jobs above return; the test suite compares
# each job with it.
# ---------------------------------------------------------------------------

VALID_TICKS_CTE = r"""
valid AS (
  SELECT DISTINCT seq, symbol, ts, price FROM trade_ticks
  WHERE symbol IS NOT NULL AND NOT regexp_matches(symbol, '^\s*$') AND ts IS NOT NULL
    AND price > 0 AND NOT isnan(price) AND NOT isinf(price)
)"""

_MOVES_CTE = f"""{VALID_TICKS_CTE},
moves AS (
  SELECT seq, symbol, ts, price, lag(price) OVER (PARTITION BY symbol ORDER BY ts, seq) AS prev_price
  FROM valid
),
returns AS (
  SELECT seq, symbol, ts, 100.0 * ln(price / prev_price) AS return_pct FROM moves WHERE prev_price IS NOT NULL
),
losses AS (
  SELECT seq, symbol, ts, prev_price - price AS loss FROM moves WHERE prev_price IS NOT NULL
)"""

WINDOWED_LAST_PRICE_SQL = f"""
WITH {VALID_TICKS_CTE},
w AS (SELECT *, time_bucket(INTERVAL 30 SECONDS, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start FROM valid)
SELECT symbol, window_start, window_start + INTERVAL 30 SECONDS AS window_end,
       arg_max(price, (ts, seq)) AS current_price, max(ts) AS tick_ts, arg_max(seq, (ts, seq)) AS tick_seq
FROM w GROUP BY symbol, window_start
"""

LATE_WINDOWS_SQL = f"""
WITH arrivals AS (SELECT DISTINCT seq, received_at FROM trade_ticks),
{VALID_TICKS_CTE},
w AS (
  SELECT valid.*, time_bucket(INTERVAL 30 SECONDS, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
         received_at <= window_start + INTERVAL 90 SECONDS AS on_time
  FROM valid JOIN arrivals USING (seq)
)
SELECT symbol, window_start, window_start + INTERVAL 30 SECONDS AS window_end,
       arg_max(price, (ts, seq)) FILTER (WHERE on_time) AS live_price, arg_max(price, (ts, seq)) AS current_price,
       max(ts) AS tick_ts, arg_max(seq, (ts, seq)) AS tick_seq, count(*) FILTER (WHERE NOT on_time) AS late_ticks
FROM w GROUP BY symbol, window_start HAVING NOT arg_max(on_time, (ts, seq))
"""

LOG_RETURNS_SQL = f"""
WITH {_MOVES_CTE}
SELECT seq, symbol, ts, return_pct FROM returns
"""

HISTORICAL_VAR_SQL = f"""
WITH {_MOVES_CTE}
SELECT symbol, CAST(count(*) AS BIGINT) AS n_losses, quantile_cont(loss, 0.95) AS threshold,
       CASE WHEN quantile_cont(loss, 0.95) < 0 THEN 0.0 ELSE quantile_cont(loss, 0.95) END AS var_95
FROM losses GROUP BY symbol
"""

HISTORICAL_EXPECTED_SHORTFALL_SQL = f"""
WITH {_MOVES_CTE},
t AS (SELECT symbol, quantile_cont(loss, 0.95) AS threshold FROM losses GROUP BY symbol),
a AS (
  SELECT t.symbol, t.threshold,
         avg(loss) FILTER (WHERE loss > t.threshold) AS m_gt, count(*) FILTER (WHERE loss > t.threshold) AS n_gt,
         avg(loss) FILTER (WHERE loss >= t.threshold) AS m_ge, count(*) FILTER (WHERE loss >= t.threshold) AS n_ge
  FROM losses JOIN t USING (symbol) GROUP BY t.symbol, t.threshold
),
e AS (
  SELECT symbol, threshold,
         CASE WHEN n_gt > 0 THEN m_gt WHEN n_ge > 0 THEN m_ge ELSE threshold END AS es,
         CASE WHEN n_gt > 0 THEN n_gt WHEN n_ge > 0 THEN n_ge ELSE 0 END AS tail_count
  FROM a
)
SELECT symbol, threshold, CASE WHEN es < 0 THEN 0.0 ELSE es END AS es_95, CAST(tail_count AS BIGINT) AS tail_count
FROM e
"""

REALIZED_LOSS_HISTOGRAM_SQL = f"""
WITH {_MOVES_CTE},
r AS (
  SELECT symbol, count(*) AS n,
         CASE WHEN min(loss) = max(loss) THEN min(loss) - 0.5 ELSE min(loss) END AS lo,
         CASE WHEN min(loss) = max(loss) THEN max(loss) + 0.5 ELSE max(loss) END AS hi
  FROM losses GROUP BY symbol
),
b AS (
  SELECT l.symbol, least(CAST(floor((l.loss - r.lo) / ((r.hi - r.lo) / 5.0)) AS INTEGER) + 1, 5) AS bin
  FROM losses l JOIN r USING (symbol)
),
c AS (SELECT symbol, bin, count(*) AS cnt FROM b GROUP BY symbol, bin),
g AS (SELECT r.*, CAST(bins.bin AS INTEGER) AS bin FROM r, range(1, 6) AS bins(bin))
SELECT g.symbol, g.bin, g.lo + (g.bin - 1) * ((g.hi - g.lo) / 5.0) AS lower, g.lo + g.bin * ((g.hi - g.lo) / 5.0) AS upper,
       CAST(coalesce(c.cnt, 0) AS BIGINT) AS count, 100.0 * coalesce(c.cnt, 0) / g.n AS pct
FROM g LEFT JOIN c ON g.symbol = c.symbol AND g.bin = c.bin
"""

REALIZED_VOLATILITY_SQL = f"""
WITH {_MOVES_CTE},
last20 AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, seq DESC) AS _rk FROM returns
  ) WHERE _rk <= 20
)
SELECT symbol, stddev_pop(return_pct) / 100.0 * sqrt(252.0) AS realized_vol, CAST(count(*) AS INTEGER) AS n_returns
FROM last20 GROUP BY symbol
"""

ROLLING_REALIZED_VOLATILITY_SQL = f"""
WITH {_MOVES_CTE}
SELECT seq, symbol, ts, stddev_pop(return_pct) OVER w / 100.0 * sqrt(252.0) AS realized_vol,
       CAST(count(*) OVER w AS INTEGER) AS window_size
FROM returns WINDOW w AS (PARTITION BY symbol ORDER BY ts, seq ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

_DAILY_CTE = f"""{VALID_TICKS_CTE},
daily AS (
  SELECT symbol, CAST(timezone('UTC', ts) AS DATE) AS day,
         arg_min(price, (ts, seq)) AS opening_price, arg_max(price, (ts, seq)) AS closing_price
  FROM valid GROUP BY symbol, CAST(timezone('UTC', ts) AS DATE)
)"""

DAILY_PNL_BUILD_SQL = f"""
WITH {_DAILY_CTE}
SELECT symbol, day, opening_price, closing_price, (closing_price - opening_price) / opening_price AS actual_return,
       (closing_price - opening_price) * 100.0 AS actual_pnl, 100 AS position_size
FROM daily
"""

VAR_PNL_FROM_TICKS_SQL = f"""
WITH {_DAILY_CTE}
SELECT m.metric_id, m.ts, m.symbol, m.var_95, m.es_95, d.closing_price - d.opening_price AS actual_pnl,
       coalesce(abs(d.closing_price - d.opening_price) > m.var_95, false) AS var_breach,
       coalesce(abs(d.closing_price - d.opening_price) > m.es_95, false) AS es_breach
FROM risk_metrics m LEFT JOIN daily d ON m.symbol = d.symbol AND CAST(timezone('UTC', m.ts) AS DATE) = d.day
"""
