"""Monte Carlo Value-at-Risk and Expected Shortfall as table work.

One geometric Brownian step revalues a price S under a standard normal shock z:
``S_T = S exp((mu - sigma^2/2) T + sigma sqrt(T) z)`` and ``loss = S - S_T``.
VaR is the linearly interpolated ``confidence`` percentile of the N scenario
losses, floored at zero; ES is the mean of the losses strictly above the
unfloored percentile (falling back as ``expected_shortfall`` describes).

All rows share one seeded scenario set.  The loss is monotone in z, so the
sorted losses of any row are the sorted shocks mapped through that row's own
(price, sigma): the percentile needs the two order statistics of z at fixed
positions, and ES needs only the tail shocks (N x (1 - confidence) of them).
``shock_profile`` computes those once (a one-row table whose size is set by N,
not by the data) and every row evaluates its own VaR and ES from it, which is
exactly what sorting that row's N simulated losses would give, without ever
materializing rows x N losses.  ``scenario_revaluation`` does materialize the
scenarios when they are wanted as output.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailrisk.config import DEFAULT_PARAMS, RiskParams
from tailrisk.functions.columns import floor_at_zero
from tailrisk.functions.shocks import normal_shock


def scenario_shocks(spark: SparkSession, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """(scenario_id, z) for scenario ids 0..N-1."""
    return spark.range(params.num_simulations).select(
        F.col("id").cast("int").alias("scenario_id"),
        normal_shock(params.seed, "id").alias("z"),
    )


def _positions(params: RiskParams) -> tuple[int, int, float]:
    h = (params.num_simulations - 1) * params.confidence
    lo = math.floor(h)
    hi = math.ceil(h)
    return lo, hi, h - lo


def shock_profile(spark: SparkSession, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """One row with the order statistics of the shocks that VaR and ES need.

    With zs the shocks sorted ascending, h = (N - 1) c, lo = floor(h), hi = ceil(h):
    a long position's sorted losses are L[k] = S (1 - exp(a + b zs[N-1-k])), so
    its percentile reads zs[N-1-lo] and zs[N-1-hi] and its tail (k > lo) is
    zs[0 .. N-2-lo]; a short's losses rise with z, so it reads zs[lo], zs[hi]
    and the tail zs[lo+1 ..].
    """
    n = params.num_simulations
    lo, hi, frac = _positions(params)
    zs = F.array_sort(F.collect_list("z"))

    def at(i: int) -> Column:
        return F.element_at(F.col("zs"), i + 1)

    return (
        scenario_shocks(spark, params)
        .agg(zs.alias("zs"))
        .select(
            at(n - 1 - lo).alias("z_long_lo"),
            at(n - 1 - hi).alias("z_long_hi"),
            F.slice("zs", 1, n - 1 - lo).alias("tail_long"),
            at(lo).alias("z_short_lo"),
            at(hi).alias("z_short_hi"),
            F.slice("zs", lo + 2, n - 1 - lo).alias("tail_short"),
            F.lit(frac).alias("frac"),
        )
    )


def _drift_and_scale(sigma: Column, params: RiskParams) -> tuple[Column, Column]:
    a = (F.lit(params.drift) - sigma * sigma / F.lit(2.0)) * F.lit(params.horizon)
    b = sigma * F.lit(math.sqrt(params.horizon))
    return a, b


def unit_risk(sigma: Column, short: Column, params: RiskParams = DEFAULT_PARAMS) -> tuple[Column, Column, Column]:
    """Per-unit (threshold, VaR, ES) of a position of value 1, given the profile
    columns in scope.  ``short`` is a boolean column: short positions lose when
    the price rises.  The threshold is the unfloored percentile."""
    a, b = _drift_and_scale(sigma, params)

    def long_loss(z: Column) -> Column:
        return F.lit(1.0) - F.exp(a + b * z)

    def short_loss(z: Column) -> Column:
        return F.exp(a + b * z) - F.lit(1.0)

    def interp(lo_loss, hi_loss):
        return lo_loss + F.col("frac") * (hi_loss - lo_loss)

    t_long = interp(long_loss(F.col("z_long_lo")), long_loss(F.col("z_long_hi")))
    t_short = interp(short_loss(F.col("z_short_lo")), short_loss(F.col("z_short_hi")))
    threshold = F.when(short, t_short).otherwise(t_long)

    def tail_mean(arr: str, fn):
        total = F.aggregate(F.col(arr), F.lit(0.0), lambda acc, z: acc + fn(z))
        return total / F.size(F.col(arr)).cast("double")

    es_long = tail_mean("tail_long", long_loss)
    es_short = tail_mean("tail_short", short_loss)
    es = F.when(short, es_short).otherwise(es_long)
    # An empty tail falls back to the threshold itself.
    es = F.when(F.size(F.when(short, F.col("tail_short")).otherwise(F.col("tail_long"))) == 0, threshold).otherwise(es)
    return threshold, floor_at_zero(threshold), floor_at_zero(es)


def with_monte_carlo_risk(
    df: DataFrame,
    value: str,
    sigma: Column | None = None,
    params: RiskParams = DEFAULT_PARAMS,
    var_col: str = "var_95",
    es_col: str = "es_95",
) -> DataFrame:
    """Add VaR and ES of holding ``value`` (price times quantity; negative for a
    short) under one GBM step, from the shared scenario set.

    ``sigma`` defaults to the fixed ``params.sigma``; pass a column for per-row
    volatility.  The profile is a single row, joined by broadcast: its size is
    fixed by ``num_simulations``, not by the data.
    """
    spark = df.sparkSession
    profile = shock_profile(spark, params)
    v = F.col(value)
    scale = F.abs(v)
    if sigma is None:
        # One volatility for every row: the unit factors are constants, so they
        # are evaluated once on the one-row profile and each row only scales them.
        sig = F.lit(params.sigma)
        _, var_l, es_l = unit_risk(sig, F.lit(False), params)
        _, var_s, es_s = unit_risk(sig, F.lit(True), params)
        factors = F.broadcast(
            profile.select(
                var_l.alias("_var_long"), es_l.alias("_es_long"), var_s.alias("_var_short"), es_s.alias("_es_short")
            )
        )
        short = v < 0
        out = df.crossJoin(factors).withColumns(
            {
                var_col: scale * F.when(short, F.col("_var_short")).otherwise(F.col("_var_long")),
                es_col: scale * F.when(short, F.col("_es_short")).otherwise(F.col("_es_long")),
            }
        )
        return out.drop("_var_long", "_es_long", "_var_short", "_es_short")
    _, var_u, es_u = unit_risk(sigma, v < 0, params)
    out = df.crossJoin(F.broadcast(profile)).withColumns({var_col: scale * var_u, es_col: scale * es_u})
    return out.drop("z_long_lo", "z_long_hi", "tail_long", "z_short_lo", "z_short_hi", "tail_short", "frac")


def scenario_revaluation(
    prices: DataFrame, price: str = "current_price", params: RiskParams = DEFAULT_PARAMS
) -> DataFrame:
    """Every row of ``prices`` revalued under every scenario:
    (..., scenario_id, terminal_price, loss), rows x N output rows.

    The shock table has N rows (a parameter), so it is broadcast; each input
    row fans out to N rows inside its own task, and the input is first spread
    by its keys so a small input does not run as a single task.
    """
    spark = prices.sparkSession
    shocks = F.broadcast(scenario_shocks(spark, params))
    a, b = _drift_and_scale(F.lit(params.sigma), params)
    n_parts = max(spark.sparkContext.defaultParallelism, 1)
    s = F.col(price)
    return (
        prices.repartition(n_parts)
        .crossJoin(shocks)
        .withColumn("terminal_price", s * F.exp(a + b * F.col("z")))
        .withColumn("loss", s - F.col("terminal_price"))
        .drop("z")
    )
