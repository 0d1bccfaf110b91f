"""Small cases with known answers, built in the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tailrisk.functions.stats import kupiec_lr, kupiec_passed
from tailrisk.operators import backtest as bt
from tailrisk.operators import historical as hist

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 6, 1, 12, 0, tzinfo=UTC)


def _losses(spark, values):
    return spark.createDataFrame([("S", float(v)) for v in values], "symbol string, loss double")


@pytest.mark.parametrize(
    "values,threshold,var,es",
    [
        (list(range(1, 101)), 95.05, 95.05, 98.0),
        ([5, 5, 5, 5], 5.0, 5.0, 5.0),
        ([-4, -3, -2, -1], -1.15, 0.0, 0.0),
        ([-2] * 96 + [-1, -1, 4, 6], -2.0, 0.0, 2.0),
    ],
)
def test_quantile_and_shortfall(spark, values, threshold, var, es):
    losses = _losses(spark, values)
    q = hist.exact_quantile(losses, "symbol", "loss", 0.95).first()
    assert q.threshold == pytest.approx(threshold)
    assert max(q.threshold, 0.0) == pytest.approx(var)
    e = hist.expected_shortfall(losses, hist.exact_quantile(losses, "symbol", "loss", 0.95)).first()
    assert e.es_95 == pytest.approx(es)


def test_exact_quantile_with_many_ties_and_keys(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    rows = [("K%d" % (i % 7), float(round(rng.normal(), 1))) for i in range(20000)]
    df = spark.createDataFrame(rows, "symbol string, loss double")
    got = {r.symbol: r.threshold for r in hist.exact_quantile(df, "symbol", "loss", 0.95, accuracy=100).collect()}
    for k in set(r[0] for r in rows):
        vals = np.sort([v for s, v in rows if s == k])
        assert got[k] == pytest.approx(np.quantile(vals, 0.95), abs=1e-12)


def test_histogram_bins(spark):
    h = hist.loss_histogram(_losses(spark, range(11)), "symbol").orderBy("bin").collect()
    assert [r["count"] for r in h] == [2, 2, 2, 2, 3]
    h = hist.loss_histogram(_losses(spark, [5, 5, 5, 5]), "symbol").orderBy("bin").collect()
    assert [r["count"] for r in h] == [0, 0, 4, 0, 0]
    assert h[0].lower == pytest.approx(4.5) and h[-1].upper == pytest.approx(5.5)


@pytest.mark.parametrize(
    "n,x,stat,passed",
    [
        (100, 0, None, False),
        (100, 1, 4.947230, False),
        (100, 2, 2.428592, True),
        (100, 5, 0.0, True),
        (100, 9, 2.750996, True),
        (100, 10, 4.130844, False),
        (250, 20, 4.039520, False),
        (10, 10, None, False),
    ],
)
def test_kupiec(spark, n, x, stat, passed):
    df = spark.createDataFrame([(x, n)], "x long, n long")
    lr = kupiec_lr("x", "n", 0.95)
    r = df.select(lr.alias("lr"), kupiec_passed(lr).alias("ok")).first()
    if stat is None:
        assert r.lr is None
    else:
        assert r.lr == pytest.approx(stat, abs=1e-6)
        assert str(r.lr) != "-0.0"
    assert r.ok is passed


def test_backtest_alignment(spark):
    rows = [
        (i + 1, T0 + dt.timedelta(minutes=i), "S", p, v, None)
        for i, (p, v) in enumerate([(100.0, 5.0), (96.0, 3.0), (97.0, 3.0), (94.0, 3.0)])
    ]
    metrics = spark.createDataFrame(
        rows, "metric_id long, ts timestamp, symbol string, current_price double, var_95 double, window_start timestamp"
    ).withColumns({"batch_id": F.lit(None).cast("long"), "volatility_method": F.lit(None).cast("string")})
    as_of = T0 + dt.timedelta(days=1)
    same = bt.var_backtest(metrics, as_of, 30).first()
    prior = bt.var_backtest(metrics, as_of, 30, alignment="prior").first()
    assert (same.breach_count, same.total_observations) == (1, 3)
    assert (prior.breach_count, prior.total_observations) == (0, 3)
