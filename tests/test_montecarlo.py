"""Monte Carlo VaR and ES: closed forms, brute force over the scenarios, properties."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tailrisk.config import DEFAULT_PARAMS
from tailrisk.operators import montecarlo as mc
from tailrisk.plans import market

# One-unit closed forms at the live defaults (sigma 0.30, T 1/252, 95%).
VAR_UNIT = 0.0307797368
ES_UNIT = 0.0383797025


def test_first_shocks_are_reproducible(spark):
    z = [r.z for r in mc.scenario_shocks(spark).orderBy("scenario_id").limit(3).collect()]
    assert z == pytest.approx([0.6717836558, -1.1011428305, -0.0958510989], abs=1e-9)


def test_unit_risk_matches_seeded_values_and_closed_form(spark):
    df = spark.createDataFrame([(1.0,)], "value double")
    row = mc.with_monte_carlo_risk(df, "value").first()
    assert row.var_95 == pytest.approx(0.030738016650187428, rel=1e-12)
    assert row.es_95 == pytest.approx(0.03842160438105514, rel=1e-12)
    assert abs(row.var_95 - VAR_UNIT) < 4 * 0.000387


def test_profile_equals_brute_force_over_scenarios(spark):
    """Per-row VaR/ES from the shock profile equal sorting each row's own simulated losses."""
    prices = spark.createDataFrame([("A", 10.0), ("B", 123.45), ("C", 0.5)], "symbol string, current_price double")
    brute = (
        mc.scenario_revaluation(prices, "current_price")
        .groupBy("symbol")
        .agg(F.percentile("loss", 0.95).alias("t"))
    )
    losses = mc.scenario_revaluation(prices, "current_price").join(brute, "symbol")
    es = losses.groupBy("symbol", "t").agg(F.avg(F.when(F.col("loss") > F.col("t"), F.col("loss"))).alias("es"))
    expected = {r.symbol: (max(r.t, 0.0), max(r.es, 0.0)) for r in es.collect()}
    got = {r.symbol: (r.var_95, r.es_95) for r in mc.with_monte_carlo_risk(prices, "current_price").collect()}
    for s, (v, e) in expected.items():
        assert got[s][0] == pytest.approx(v, rel=1e-9)
        assert got[s][1] == pytest.approx(e, rel=1e-9)


def test_short_positions_lose_when_price_rises(spark):
    df = spark.createDataFrame([(1.0,), (-1.0,), (0.0,)], "value double")
    rows = {r.value: r for r in mc.with_monte_carlo_risk(df, "value").collect()}
    assert rows[-1.0].var_95 == pytest.approx(0.0313888, rel=0.03)
    assert rows[-1.0].es_95 == pytest.approx(0.0395914, rel=0.03)
    assert rows[0.0].var_95 == 0.0 and rows[0.0].es_95 == 0.0


def test_per_row_volatility_scales_risk(spark):
    df = spark.createDataFrame([(100.0, 0.1), (100.0, 0.3), (100.0, 0.6)], "value double, sigma double")
    rows = sorted(mc.with_monte_carlo_risk(df, "value", F.col("sigma")).collect(), key=lambda r: r.sigma)
    for r in rows:
        v = r.sigma * math.sqrt(DEFAULT_PARAMS.horizon)
        closed = 100.0 * (1 - math.exp(-r.sigma**2 * DEFAULT_PARAMS.horizon / 2 - 1.6448536 * v))
        assert r.var_95 == pytest.approx(closed, rel=0.1)
        assert r.es_95 >= r.var_95 >= 0
    assert rows[0].var_95 < rows[1].var_95 < rows[2].var_95


def test_monte_carlo_risk_job_within_tolerance(spark, sf0001):
    out = market.monte_carlo_risk_job(spark, sf0001).toPandas()
    assert len(out) > 0 and out.seq.is_unique
    assert np.all(np.abs(out.var_95 - VAR_UNIT * out.price) <= 0.1 * VAR_UNIT * out.price)
    assert np.all(np.abs(out.es_95 - ES_UNIT * out.price) <= 0.1 * ES_UNIT * out.price)
    assert np.all(out.es_95 >= out.var_95) and (out.num_simulations == 10000).all()


def test_scenario_revaluation_shape_and_moments(spark, sf0001):
    out = market.scenario_revaluation_job(spark, sf0001)
    stats = (
        out.withColumn("z_impl", (F.log(F.col("terminal_price") / F.col("current_price")) + F.lit(0.09 / 2 / 252))
                       / F.lit(0.3 / math.sqrt(252)))
        .groupBy("symbol")
        .agg(F.count("*").alias("n"), F.avg("z_impl").alias("m"), F.stddev("z_impl").alias("s"), F.min("terminal_price").alias("mn"))
        .collect()
    )
    assert stats
    for r in stats:
        assert r.n == 10000 and abs(r.m) < 0.04 and abs(r.s - 1) < 0.03 and r.mn > 0


def test_position_and_book_totals(spark, sf0001):
    pos = market.position_risk_job(spark, sf0001).toPandas()
    books = market.book_risk_summary_job(spark, sf0001).toPandas().set_index("book")
    for book, g in pos.groupby("book"):
        assert books.loc[book, "positions"] == len(g)
        assert books.loc[book, "book_var"] == pytest.approx(g.var_95.sum())
        assert books.loc[book, "gross_value"] == pytest.approx(g.value.abs().sum())
    assert (pos.es_95 >= pos.var_95 - 1e-12).all() and (pos.var_95 >= 0).all()


def test_scenario_loss_histogram_counts_sum_to_scenarios(spark, sf0001):
    h = market.scenario_loss_histogram_job(spark, sf0001).toPandas()
    sums = h.groupby("position_id")["count"].sum()
    assert (sums == 10000).all()
    assert (h.groupby("position_id").size() == 5).all()


def test_replay_risk_within_tolerance(spark, sf0001):
    out = market.historical_risk_replay_job(spark, sf0001).toPandas()
    assert len(out) > 0
    assert np.all(np.abs(out.var_95 - VAR_UNIT * out.current_price) <= 0.1 * VAR_UNIT * out.current_price)
    again = market.historical_risk_replay_job(spark, sf0001).toPandas()
    assert len(again) == len(out)
