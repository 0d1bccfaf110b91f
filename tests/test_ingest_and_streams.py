"""Message and frame decoding, publishing round trips, and the streaming jobs."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tailrisk.config import DEFAULT_PARAMS
from tailrisk.operators import montecarlo
from tailrisk.operators.montecarlo import with_monte_carlo_risk
from tailrisk.operators.ticks import windowed_last_price
from tailrisk.plans import market
from tailrisk.sources import read_table
from tailrisk.sources.frames import empty_frame_counts, frame_ticks
from tailrisk.streaming import jobs as streams
from tailrisk.streaming.live import message_stream, risk_batch_writer, tick_file_stream, windowed_prices

UTC = dt.timezone.utc


TRAILING = [b",5]", b",0] junk", b" x", b",0]]", b',"z":0}', b',"z":0} x', b"}", b"]"]


def _parses(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("parseJson")


def test_live_risk_values_each_symbol_once(spark, tmp_path, monkeypatch):
    # Prices and volatilities made up for the test; B has no stored forecast.
    ts = dt.datetime(2024, 6, 1, tzinfo=UTC)
    windows = spark.createDataFrame(
        [(s, p, ts, ts, ts, 1) for s, p in (("A", 10.0), ("A", 30.0), ("B", 20.0))],
        "symbol string, current_price double, window_start timestamp, window_end timestamp, tick_ts timestamp, tick_tie long",
    )
    vols = spark.createDataFrame(
        [("A", 0.6, "garch", None)], "symbol string, volatility_forecast double, volatility_method string, garch_params string"
    )
    sigma = F.when(F.col("symbol") == "A", 0.6).otherwise(DEFAULT_PARAMS.sigma)
    expected = with_monte_carlo_risk(windows, "current_price", sigma).orderBy("current_price").collect()
    write = risk_batch_writer(str(tmp_path), volatility=vols)
    monkeypatch.setattr(montecarlo, "unit_risk", _only_constant(montecarlo.unit_risk))
    write(windows, 0)
    rows = spark.read.parquet(str(tmp_path)).orderBy("current_price").collect()
    assert [r.volatility_method for r in rows] == ["garch", "fixed", "garch"]
    for row, right in zip(rows, expected, strict=True):
        assert (row.var_95, row.es_95) == pytest.approx((right.var_95, right.es_95), rel=1e-12)


def _only_constant(unit_risk):
    def checked(sigma, short, params):
        assert "volatility" not in str(sigma), "scenarios are valued again for each window"
        return unit_risk(sigma, short, params)

    return checked


def test_frames(spark):
    # Frames made up for the test, including control and broken frames.
    payloads = [
        '{"type":"trade","data":[{"s":"A","p":10.5,"t":1717243200000,"v":7},{"s":"X:B","p":20,"t":1717243200250,"v":0.9}]}',
        '{"type":"trade","data":[{"s":"A"},{"s":"C","p":1,"t":1717243200000,"v":1}]}',
        '{"type":"ping"}',
        '{"type":"error"}',
        '{"type":"trade","data":[]}',
        "{bad",
        '{"type":"Trade","data":[{"s":"A","p":1,"t":1717243200000}]}',
        '{"type":"trade","data":[{"s":"A","p":1,"t":1717243200000}]},5]',
        '{"type":"trade","data":[{"s":"A","p":1,"t":1717243200000}]},0] junk',
    ]
    frames = spark.createDataFrame(
        [(i, "c", dt.datetime(2024, 6, 1, tzinfo=UTC), p) for i, p in enumerate(payloads)],
        "frame_id long, connection_id string, received_at timestamp, payload string",
    )
    ticks = sorted(frame_ticks(frames).collect(), key=lambda r: (r.frame_id, r.trade_index))
    assert [(r.frame_id, r.trade_index, r.symbol, r.volume) for r in ticks] == [
        (0, 0, "A", 7),
        (0, 1, "X:B", 0),
        (1, 1, "C", 1),
    ]
    assert ticks[0].ts == dt.datetime(2024, 6, 1, 12, 0)
    kinds = {r.kind: r.frames for r in empty_frame_counts(frames).collect()}
    assert kinds == {"ping": 1, "error": 1, "trade": 1, "unparsable": 3, "Trade": 1}


def test_stream_replay_lateness(spark):
    """One symbol replayed one file per micro-batch: event time decides the last
    price, revisions update open windows, a tick for a closed window is dropped."""
    base = dt.datetime(2024, 6, 1, 12, 0, tzinfo=UTC)
    batches = [
        [(20, 101.0), (5, 100.0)],
        [(25, 102.0), (30, 103.0)],
        [(300, 110.0)],
        [(310, 111.0)],
        [(29, 999.0), (280, 109.0)],
    ]
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out_name = "replay_lateness_test"
    seq = 0
    schema = "seq long, symbol string, price double, ts timestamp, volume long, received_at timestamp"
    stream = windowed_prices(tick_file_stream(spark, f"{landing}/*", files_per_batch=1))
    q = stream.writeStream.outputMode("update").format("memory").queryName(out_name).start()
    try:
        for i, rows in enumerate(batches):
            data = []
            for secs, price in rows:
                seq += 1
                data.append((seq, "S", price, base + dt.timedelta(seconds=secs), 1, base))
            spark.createDataFrame(data, schema).coalesce(1).write.parquet(os.path.join(landing, f"b{i}"))
            q.processAllAvailable()
    finally:
        q.stop()
    emitted = spark.table(out_name).collect()
    final = {}
    for r in emitted:
        final[r.window_start] = r.current_price

    def naive(s: int) -> dt.datetime:
        return (base + dt.timedelta(seconds=s)).replace(tzinfo=None)

    assert final[naive(0)] == 102.0
    assert final[naive(30)] == 103.0
    assert final[naive(300)] == 111.0
    assert final[naive(270)] == 109.0
    assert 999.0 not in [r.current_price for r in emitted]


def test_messages_of_one_file_are_decoded_by_many_tasks(spark, tmp_path):
    # Messages made up for the test, landed as a single file.
    rows = spark.range(200).selectExpr(
        "0 AS msg_partition", "id AS msg_offset", "CAST(NULL AS BINARY) AS msg_key", "CAST('{}' AS BINARY) AS msg_value",
        "TIMESTAMP '2024-06-01 12:00:00' AS msg_time",
    )
    rows.coalesce(1).write.parquet(str(tmp_path / "landed"))
    seen = []

    def look(batch, batch_id):
        seen.extend(r[0] for r in batch.select(F.spark_partition_id()).collect())

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so few rows would go to one task
    try:
        stream = message_stream(spark, str(tmp_path / "landed")).writeStream.foreachBatch(look)
        stream.option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start().awaitTermination()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(seen) == 200 and len(set(seen)) > 1


def test_tap_passes_every_message(spark, sf0001):
    tap = streams.tick_stream_tap_job(spark, sf0001)
    assert tap.count() == read_table(spark, sf0001, "tick_messages").count()


def test_replay_stream_matches_batch_windows(spark, sf0001):
    replay = streams.tick_replay_stream_job(spark, sf0001)
    batch = market.historical_risk_replay_job(spark, sf0001)
    cols = ["symbol", "window_start", "current_price", "tick_ts", "tick_seq"]
    missing = batch.select(*cols).exceptAll(replay.select(*cols))
    extra = replay.select(*cols).exceptAll(batch.select(*cols))
    assert extra.count() == 0
    assert missing.count() <= batch.count() * 0.05


def test_live_risk_stream_windows(spark, sf0001):
    live = streams.live_risk_stream_job(spark, sf0001)
    n = live.count()
    assert n > 0
    assert live.groupBy("symbol", "window_start").count().where("count > 1").count() == 0
    assert live.where(F.col("es_95") < F.col("var_95")).count() == 0
    assert streams.live_risk_stream_job(spark, sf0001).count() == n


def test_windowed_last_price_ignores_copies(spark, sf0001):
    ticks = read_table(spark, sf0001, "trade_ticks")
    a = windowed_last_price(ticks)
    b = windowed_last_price(ticks.unionByName(ticks))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
