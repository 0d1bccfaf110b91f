"""Restated windows, forecast accuracy, trends, and tables written before newer columns existed."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tailrisk.operators.backtest import compact_metrics
from tailrisk.operators.reports import latest_metrics
from tailrisk.plans import books, market, metrics
from tailrisk.plans.common import PERIOD_CLOSE, output_path
from tailrisk.sources import read_table
from tests.compare import assert_close_rows, duckdb_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_accuracy_matches_reference_sql(spark, scale):
    key = ["symbol", "volatility_method"]
    result = market.volatility_forecast_accuracy_job(spark, data_dir(scale))
    assert_close_rows(result, books.VOLATILITY_FORECAST_ACCURACY_SQL, data_dir(scale), key)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_restated_windows(spark, scale):
    folder = data_dir(scale)
    restated = market.late_window_restatement_job(spark, folder)
    assert_close_rows(restated.drop("var_95", "es_95"), market.LATE_WINDOWS_SQL, folder, ["symbol", "window_start"])
    assert restated.where("var_95 > es_95 OR var_95 < 0.027 * current_price").count() == 0

    rows = market.restated_metrics(spark, folder).count()
    assert rows == read_table(spark, folder, "risk_metrics").count() + restated.count()
    market.late_window_restatement_job(spark, folder)
    assert market.restated_metrics(spark, folder).count() == rows

    final = compact_metrics(market.restated_metrics(spark, folder)).select("symbol", "window_start", F.col("current_price").alias("now"))
    kept = final.join(restated, ["symbol", "window_start"])
    assert kept.count() == restated.count() == kept.where("now = current_price").count()


def test_trend_lists_stay_aligned(spark):
    folder = data_dir("sf0.01")
    since = PERIOD_CLOSE - dt.timedelta(hours=24)
    rows = duckdb_rows("SELECT * FROM risk_metrics ORDER BY symbol, ts, metric_id", folder)
    rows = rows[(rows.ts > since) & (rows.ts <= PERIOD_CLOSE)]
    found = {r.symbol: r for r in metrics.var_trend_job(spark, folder).collect()}
    assert set(found) == set(rows.symbol) and found
    none = lambda values: [None if v != v else v for v in values]
    for symbol, group in rows.groupby("symbol"):
        row = found[symbol]
        assert row.n_points == len(group)
        assert row.labels == [t.strftime("%H:%M") for t in group.ts.dt.tz_convert("UTC")]
        assert (row.var_values, row.es_values) == (none(group.var_95), none(group.es_95))
        assert row.vol_values == none(group.volatility_forecast)


def test_metrics_written_before_newer_columns(spark, tmp_path):
    old = spark.createDataFrame(
        [(1, dt.datetime(2024, 3, 4), "A", 10.0, 0.3, 0.4), (2, dt.datetime(2024, 3, 5), "A", 11.0, 0.5, 0.6)],
        "metric_id long, ts timestamp, symbol string, current_price double, var_95 double, es_95 double",
    )
    old.write.parquet(f"{tmp_path}/risk_metrics.parquet")
    table = read_table(spark, str(tmp_path), "risk_metrics")
    assert table.where("window_start IS NULL AND volatility_method IS NULL").count() == 2
    newest = latest_metrics(table).first()
    assert (newest.metric_id, newest.volatility_forecast) == (2, None)
    assert compact_metrics(table).count() == 2


def test_backtest_results_get_new_ids(spark):
    folder = data_dir("odd")
    path = output_path(spark, "backtest_results", folder)
    for _ in range(2):
        metrics.var_backtest_run_job(spark, folder)
    ids = [r.result_id for r in spark.read.parquet(path).collect()]
    stored = [r.result_id for r in read_table(spark, folder, "backtest_results").collect()]
    assert None not in ids and len(set(ids)) == len(ids) and not set(ids) & set(stored)


def test_tick_history_backtest_counts_moves_of_windows(spark):
    folder = data_dir("sf0.01")
    windows = duckdb_rows(market.WINDOWED_LAST_PRICE_SQL, folder)
    since = PERIOD_CLOSE - dt.timedelta(days=30)
    recent = windows[(windows.window_start > since) & (windows.window_start <= PERIOD_CLOSE)].sort_values(["symbol", "window_start"])
    loss = recent.groupby("symbol").current_price.shift() - recent.current_price
    breach = loss > recent.current_price * 0.0307797368
    near = (loss - recent.current_price * 0.0307797368).abs() < 0.003 * recent.current_price
    for row in market.tick_history_backtest_job(spark, folder).collect():
        own = recent.symbol == row.symbol
        assert row.total_observations == own.sum() - 1
        assert abs(row.breach_count - breach[own].sum()) <= near[own].sum()
