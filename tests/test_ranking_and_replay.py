"""Global ranks at size, replays of many-file tables, late ticks, and stored risk tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tailrisk.operators.historical import tick_losses
from tailrisk.operators.ranking import rank_by
from tailrisk.plans import market, metrics
from tailrisk.sources import SCHEMAS, read_table
from tailrisk.streaming import jobs as streams
from tailrisk.workspace import workspace_path
from tests.conftest import data_dir

UTC = dt.timezone.utc


def test_ranks_are_consecutive_at_size(spark):
    rows = spark.range(200_000).select(F.xxhash64("id").alias("value"), "id", F.repeat(F.lit("x"), 20).alias("extra"))
    ranked = rank_by(rows, [F.col("value").desc(), F.col("id")]).select("rank", "value").toPandas().sort_values("rank")
    assert (ranked["rank"].to_numpy() == np.arange(1, 200_001)).all()
    assert (np.diff(ranked["value"].to_numpy().astype(float)) <= 0).all()


@pytest.mark.parametrize(
    "job, rank, value",
    [
        (metrics.current_risk_ranking_job, "risk_rank", "var_95"),
        (metrics.var_attribution_job, None, None),
        (market.risk_snapshot_job, "risk_rank", "var_95"),
    ],
)
def test_ranking_jobs(spark, job, rank, value):
    found = job(spark, data_dir("sf0.1")).toPandas()
    rank = rank or next(c for c in found.columns if "rank" in c)
    assert sorted(found[rank]) == list(range(1, len(found) + 1))
    if value:
        ordered = found.sort_values(rank)[value].dropna().to_numpy()
        assert (np.diff(ordered) <= 0).all()


def ticks(spark, rows):
    """Ticks made up for the test: (seq, seconds, price, arrival in days)."""
    base = dt.datetime(2024, 3, 4, 12, 0, tzinfo=UTC)
    data = [(n, "S", p, base + dt.timedelta(seconds=s), 1, base + dt.timedelta(days=d)) for n, s, p, d in rows]
    return spark.createDataFrame(data, SCHEMAS["trade_ticks"])


def test_late_ticks_are_counted_one_by_one(spark):
    """Six ticks arrive weeks after their window has closed."""
    folder = workspace_path(spark, "late_tick_test")
    rows = [(1, 0, 10.0, 0), (2, 5, 11.0, 0), (3, 7 * 86_400, 12.0, 7)]
    rows += [(10 + i, 10 + i, 99.0, 21) for i in range(6)] + [(20, 21 * 86_400, 13.0, 21)]
    ticks(spark, rows).write.parquet(f"{folder}/trade_ticks.parquet")
    report = streams.late_tick_handling_job(spark, folder).collect()
    assert sum(r.dropped_late_ticks for r in report) == 6
    assert sum(r.input_ticks for r in report) == len(rows)


def test_late_ticks_are_counted_within_a_slice(spark):
    """A tick is late by what arrived before it, also when both come in the same slice."""
    folder = workspace_path(spark, "late_in_slice_test")
    minute = 1 / 1440
    rows = [(1, 0, 10.0, 0), (2, 89, 11.0, minute), (3, 1, 12.0, 1.5 * minute), (4, 90, 13.0, 2 * minute)]
    rows += [(5, 2, 14.0, 2.5 * minute), (6, 31, 15.0, 9 * minute), (7, 29, 16.0, 9 * minute)]
    ticks(spark, rows).write.parquet(f"{folder}/trade_ticks.parquet")
    (report,) = streams.late_tick_handling_job(spark, folder).collect()
    assert (report.input_ticks, report.accepted_ticks, report.dropped_late_ticks) == (7, 5, 2)
    windows = streams.final_revisions(spark.read.parquet(streams.output_path(spark, "lateness_windows", folder)))
    assert windows.agg(F.sum("ticks")).first()[0] == 5 and windows.count() == report.windows_updated


def test_replay_takes_up_new_ticks(spark):
    """Ticks that the table gains are replayed by the next run, in an old slice or a new one, and none twice."""
    folder = workspace_path(spark, "growing_replay_test")
    days = [0, 1 / 24, 1 / 12, 30]
    rows = [(n, 86_400 * d, 10.0 + n, d) for n, d in enumerate(days)] + [(9, 30, 99.0, 30)]
    for part, windows, late in ((rows[:2], 2, 0), (rows[1:], 4, 1), ([], 4, 1)):
        ticks(spark, part).write.mode("append").parquet(f"{folder}/trade_ticks.parquet")
        assert streams.tick_replay_stream_job(spark, folder).where("current_price < 99").count() == windows
        report = streams.late_tick_handling_job(spark, folder).collect()
        assert (sum(r.accepted_ticks for r in report), sum(r.dropped_late_ticks for r in report)) == (windows, late)


def test_replay_of_many_files_is_complete(spark, sf0001):
    """Windows without late ticks equal the batch result, however many files hold the ticks."""
    folder = workspace_path(spark, "replay_test")
    table = read_table(spark, sf0001, "trade_ticks")
    table.repartition(16).write.parquet(f"{folder}/trade_ticks.parquet")
    replay, batch = streams.tick_replay_stream_job(spark, folder), market.historical_risk_replay_job(spark, folder)
    in_time = F.col("received_at") <= F.col("ts") + F.expr("INTERVAL 1 MINUTE")
    window = F.window("ts", "30 seconds")["start"].alias("window_start")
    late = table.where(~in_time).select("symbol", window).distinct()
    columns = ["symbol", "window_start", "current_price", "tick_ts", "tick_seq"]
    expected = batch.join(late, ["symbol", "window_start"], "left_anti").select(*columns)
    assert expected.count() > 0 and expected.exceptAll(replay.select(*columns)).count() == 0


def test_stored_volatility_is_used(spark, sf0001):
    table = market.volatility_select_job(spark, sf0001)
    risk = market.dynamic_risk_job(spark, sf0001)
    columns = ["symbol", "volatility_forecast", "volatility_method"]
    assert risk.select(*columns).exceptAll(table.select(*columns)).count() == 0 and risk.count() > 0
    live = streams.streaming_dynamic_risk_job(spark, sf0001)
    known = live.join(table.select("symbol", F.col("volatility_forecast").alias("_v")), "symbol", "left")
    assert known.where("volatility_forecast != coalesce(_v, 0.30D)").count() == 0


def test_volatility_follows_new_ticks(spark):
    """A symbol that the tick table gains has its risk in the next run."""
    folder = workspace_path(spark, "growing_volatility_test")
    first = ticks(spark, [(n, 60 * n, 10.0 + n % 2, n / 1440) for n in range(5)])
    for part, symbols in ((first, {"S"}), (first.withColumns({"symbol": F.lit("T"), "seq": F.col("seq") + 5}), {"S", "T"})):
        part.write.mode("append").parquet(f"{folder}/trade_ticks.parquet")
        assert {r.symbol for r in market.dynamic_risk_job(spark, folder).collect()} == symbols


def test_replayed_metrics_have_the_stored_layout(spark, sf0001):
    n = market.historical_risk_replay_job(spark, sf0001).count()
    path = market.output_path(spark, "replayed_risk_metrics", sf0001)
    rows = spark.read.schema(SCHEMAS["risk_metrics"]).parquet(path)
    assert rows.where("metric_id IS NOT NULL AND ts IS NOT NULL AND volatility_method = 'fixed'").count() == n


def test_backtest_scan_takes_the_lower_time_bound(spark, sf0001):
    plan = metrics.realized_loss_job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(ts" in plan


def test_approximate_var_lies_near_the_exact_quantile(spark):
    """Where a loss lies between the 0.949 and 0.951 quantiles, so does the threshold."""
    losses = tick_losses(read_table(spark, data_dir("sf0.01"), "trade_ticks")).toPandas().groupby("symbol")["loss"]
    found = {r.symbol: r.threshold_approx for r in market.approx_historical_var_job(spark, data_dir("sf0.01")).collect()}
    assert set(found) == set(losses.groups)
    for symbol, values in losses:
        values = np.sort(values.to_numpy())
        low, high = np.quantile(values, [0.949, 0.951])
        inside = values[(values >= low) & (values <= high)]
        allowed = inside if len(inside) else [*values[values < low][-1:], *values[values > high][:1]]
        assert found[symbol] in allowed
