"""Jobs over trading books, and the screening of ticks that they rest on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailrisk.operators import books
from tailrisk.operators.screening import screened_ticks
from tailrisk.plans.common import output_path
from tailrisk.plans.market import VALID_TICKS_CTE
from tailrisk.sources import read_table
from tailrisk.sources.sinks import replace_table


def tick_spike_screen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mistyped prices before risk figures use them.  One write fills both the
    clean tick table (``spike=false``) and the quarantine (``spike=true``), each with
    all columns of the ticks."""
    path = output_path(spark, "screened_ticks", data_dir)
    replace_table(screened_ticks(read_table(spark, data_dir, "trade_ticks")), path, ["spike"])
    columns = "seq BIGINT, symbol STRING, ts TIMESTAMP, price DOUBLE, previous_price DOUBLE, next_price DOUBLE, spike BOOLEAN"
    return spark.read.schema(columns).parquet(path)


def _histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return books.usd_histories(*(read_table(spark, data_dir, t) for t in ("trade_ticks", "instruments", "fx_rates")))


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "positions")


def book_daily_pnl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every book's value and profit or loss in US dollars on each market day,
    written as the book P&L table."""
    path = output_path(spark, "book_pnl", data_dir)
    replace_table(books.book_daily_pnl(_positions(spark, data_dir), _histories(spark, data_dir)), path)
    return spark.read.parquet(path)


def book_var_diversified_job(spark: SparkSession, data_dir: str, confidence: float = 0.95) -> DataFrame:
    """VaR and ES of every book from joint scenarios, so that hedges and
    diversification count, beside the plain sum of its positions' VaR."""
    return books.book_var(_positions(spark, data_dir), _histories(spark, data_dir), confidence)


def book_tail_attribution_job(spark: SparkSession, data_dir: str, confidence: float = 0.95) -> DataFrame:
    """Which positions drive each book's tail loss, and which ones hedge it."""
    return books.tail_attribution(_positions(spark, data_dir), _histories(spark, data_dir), confidence)


def book_var_backtest_job(spark: SparkSession, data_dir: str, confidence: float = 0.95) -> DataFrame:
    """Each book's VaR tested day by day against the P&L that followed.  The daily
    forecasts, losses and breaches are written as the book backtest log."""
    path = output_path(spark, "book_backtest_log", data_dir)
    replace_table(books.book_backtest_log(_positions(spark, data_dir), _histories(spark, data_dir), confidence), path)
    return books.book_backtest(spark.read.parquet(path), confidence)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what the jobs above return; the test suite compares each job with it.
# ---------------------------------------------------------------------------

SCREENED_CTE = f"""{VALID_TICKS_CTE},
near AS (
  SELECT *, lag(price) OVER w AS previous_price, lead(price) OVER w AS next_price
  FROM valid WINDOW w AS (PARTITION BY symbol ORDER BY ts, seq)
),
screened AS (
  SELECT *, coalesce((price > 10 * previous_price AND price > 10 * next_price)
                  OR (10 * price < previous_price AND 10 * price < next_price), false) AS spike
  FROM near
)"""

TICK_SPIKE_SCREEN_SQL = f"""
WITH {SCREENED_CTE}
SELECT seq, symbol, ts, price, previous_price, next_price, spike FROM screened
"""

_USD_CTE = f"""{SCREENED_CTE},
sound AS (SELECT *, CAST(timezone('UTC', ts) AS DATE) AS day FROM screened WHERE NOT spike),
days AS (SELECT day, row_number() OVER (ORDER BY day) AS nth FROM (SELECT DISTINCT day FROM sound)),
closes AS (
  SELECT s.symbol, d.day, d.nth, arg_max(s.price, (s.ts, s.seq)) AS price
  FROM days d JOIN (SELECT symbol, day, max(ts) AS ts, arg_max(seq, (ts, seq)) AS seq, arg_max(price, (ts, seq)) AS price
                    FROM sound GROUP BY symbol, day) s ON s.day <= d.day
  GROUP BY s.symbol, d.day, d.nth
),
rates AS (
  SELECT r.currency, d.day, arg_max(r.usd_rate, (r.ts, r.rate_id)) AS rate
  FROM days d JOIN fx_rates r ON CAST(timezone('UTC', r.ts) AS DATE) <= d.day
  WHERE r.usd_rate > 0 AND NOT isnan(r.usd_rate) AND NOT isinf(r.usd_rate)
  GROUP BY r.currency, d.day
),
money AS (
  SELECT symbol, currency FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY updated_at DESC, instrument_id DESC) AS n FROM instruments
  ) WHERE n = 1
),
usd AS (
  SELECT c.symbol, c.day, c.nth, c.price * CASE WHEN m.currency = 'USD' THEN 1.0 ELSE r.rate END AS usd_close
  FROM closes c JOIN money m USING (symbol) LEFT JOIN rates r ON r.currency = m.currency AND r.day = c.day
)"""

BOOK_DAILY_PNL_SQL = f"""
WITH {_USD_CTE},
worth AS (
  SELECT p.book, u.day, p.quantity * u.usd_close AS value, p.quantity * b.usd_close AS before
  FROM positions p JOIN usd u USING (symbol) LEFT JOIN usd b ON b.symbol = u.symbol AND b.nth = u.nth - 1
)
SELECT book, day, CAST(count(*) AS BIGINT) AS positions, sum(value) AS value_usd, sum(coalesce(value - before, 0)) AS pnl_usd
FROM worth WHERE value IS NOT NULL GROUP BY book, day
"""

_LOSSES_CTE = f"""{_USD_CTE},
latest AS (SELECT symbol, usd_close FROM usd WHERE nth = (SELECT max(nth) FROM days) AND usd_close IS NOT NULL),
held AS (
  SELECT p.position_id, p.book, p.symbol, p.quantity * l.usd_close AS value
  FROM positions p JOIN latest l USING (symbol) WHERE p.quantity IS NOT NULL
),
losses AS (
  SELECT h.*, d.nth, -h.value * coalesce(u.usd_close / b.usd_close - 1, 0) AS loss
  FROM held h CROSS JOIN (SELECT nth FROM days WHERE nth > 1) d
  LEFT JOIN usd u ON u.symbol = h.symbol AND u.nth = d.nth LEFT JOIN usd b ON b.symbol = h.symbol AND b.nth = d.nth - 1
),
together AS (SELECT book, nth, sum(loss) AS loss FROM losses GROUP BY book, nth),
limits AS (SELECT book, quantile_cont(loss, 0.95) AS threshold FROM together GROUP BY book),
tail AS (
  SELECT book, nth, loss FROM together JOIN limits USING (book)
  WHERE loss > threshold OR (loss = threshold AND threshold = (SELECT max(loss) FROM together t WHERE t.book = limits.book))
)"""

BOOK_VAR_DIVERSIFIED_SQL = f"""
WITH {_LOSSES_CTE},
alone AS (
  SELECT book, sum(v) AS undiversified_var
  FROM (SELECT book, position_id, greatest(quantile_cont(loss, 0.95), 0) AS v FROM losses GROUP BY book, position_id)
  GROUP BY book
)
SELECT h.book, CAST(count(*) AS BIGINT) AS positions, sum(h.value) AS value_usd,
       CAST((SELECT count(*) - 1 FROM days) AS INTEGER) AS scenarios,
       greatest(any_value(l.threshold), 0) AS var_95,
       greatest(any_value((SELECT avg(loss) FROM tail WHERE tail.book = h.book)), 0) AS es_95,
       any_value(a.undiversified_var) AS undiversified_var
FROM held h LEFT JOIN limits l USING (book) LEFT JOIN alone a USING (book) GROUP BY h.book
"""

BOOK_TAIL_ATTRIBUTION_SQL = f"""
WITH {_LOSSES_CTE},
parts AS (
  SELECT l.position_id, l.book, l.symbol, l.value AS value_usd, avg(l.loss) AS es_contribution
  FROM losses l JOIN tail t ON t.book = l.book AND t.nth = l.nth GROUP BY ALL
)
SELECT *, CASE WHEN sum(es_contribution) OVER (PARTITION BY book) > 0
               THEN es_contribution / sum(es_contribution) OVER (PARTITION BY book) END AS share
FROM parts
"""

VOLATILITY_FORECAST_ACCURACY_SQL = f"""
WITH {SCREENED_CTE},
returns AS (
  SELECT symbol, CAST(timezone('UTC', ts) AS DATE) AS day, ln(price / lag(price) OVER (PARTITION BY symbol ORDER BY ts, seq)) AS r
  FROM screened WHERE NOT spike
),
realized AS (SELECT symbol, day, sqrt(252 * sum(r * r)) AS realized FROM returns WHERE r IS NOT NULL GROUP BY symbol, day),
final AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, window_start ORDER BY ts DESC, batch_id DESC NULLS LAST, metric_id) AS n
    FROM risk_metrics
  ) WHERE n = 1 OR window_start IS NULL
),
forecasts AS (
  SELECT symbol, volatility_method, CAST(timezone('UTC', ts) AS DATE) AS day,
         arg_max(volatility_forecast, (ts, metric_id)) AS forecast
  FROM final
  WHERE volatility_method IS NOT NULL AND volatility_forecast > 0 AND NOT isnan(volatility_forecast) AND NOT isinf(volatility_forecast)
  GROUP BY ALL
),
tested AS (
  SELECT f.*, (SELECT arg_min(realized, r.day) FROM realized r WHERE r.symbol = f.symbol AND r.day > f.day) AS realized
  FROM forecasts f
),
methods AS (
  SELECT symbol, volatility_method, CAST(count(*) AS BIGINT) AS n_forecasts, avg(forecast) AS mean_forecast,
         avg(realized) AS mean_realized, sqrt(avg((forecast - realized) ** 2)) AS rmse
  FROM tested WHERE realized IS NOT NULL GROUP BY ALL
)
SELECT *, rmse <= min(rmse) OVER (PARTITION BY symbol) * (1 + 1e-12) AS best FROM methods
"""
