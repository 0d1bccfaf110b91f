"""Historical-simulation risk from realized tick-to-tick losses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailrisk.functions.columns import floor_at_zero
from tailrisk.operators.ticks import tick_moves
from tailrisk.workspace import materialize

# Rank accuracy of the quantile sketches: rank error at most n / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def tick_losses(ticks: DataFrame) -> DataFrame:
    """One-unit realized losses between consecutive usable ticks of a symbol:
    (seq, symbol, ts, loss) with loss = previous price - price (positive = money lost)."""
    return tick_moves(ticks).select(
        "seq", "symbol", "ts", (F.col("prev_price") - F.col("price")).alias("loss")
    )


def exact_quantile(
    values: DataFrame, key: str, value: str, q: float, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Exact linearly interpolated ``q`` quantile of ``value`` per ``key``:
    (key, n, threshold) with h = (n - 1) q and
    threshold = L[floor h] + (h - floor h) (L[ceil h] - L[floor h]).

    No key's values are ever gathered in one place.  A mergeable quantile
    sketch (map-side partial aggregation) brackets the two order statistics
    needed; only values inside the bracket (about 6 n / accuracy per key) are
    ranked exactly, offset by the count of values below it.  Should a bracket
    miss (it cannot within the sketch's guarantee), that key is computed with
    Spark's exact ``percentile`` instead, so the result is always exact.
    """
    margin = 3.0 / accuracy
    q_lo, q_hi = max(0.0, q - margin), min(1.0, q + margin)
    stats = values.groupBy(key).agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, [q_lo, q_hi], accuracy).alias("_br"),
    ).select(
        key,
        "n",
        F.col("_br")[0].alias("_lo"),
        F.col("_br")[1].alias("_hi"),
        F.floor((F.col("n") - 1) * F.lit(q)).cast("long").alias("_p_lo"),
        F.ceil((F.col("n") - 1) * F.lit(q)).cast("long").alias("_p_hi"),
        ((F.col("n") - 1) * F.lit(q) - F.floor((F.col("n") - 1) * F.lit(q))).alias("_frac"),
    )
    stats = materialize(stats)
    joined = values.select(key, value).join(stats, key)
    # One pass: values below the bracket collapse into one counted row per key
    # (a NULL value), values inside it are counted per distinct value (ties
    # collapse), values above it are dropped.
    v = F.col(value)
    inside = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    counted = (
        joined.where((v < F.col("_lo")) | inside)
        .groupBy(key, F.when(inside, v).alias(value))
        .agg(F.count("*").alias("_c"))
    )
    below = counted.where(F.col(value).isNull()).select(key, F.col("_c").alias("_below"))
    cand = counted.where(F.col(value).isNotNull())
    below = stats.select(key).join(below, key, "left").select(key, F.coalesce("_below", F.lit(0)).alias("_below"))
    w = Window.partitionBy(key).orderBy(F.col(value)).rowsBetween(Window.unboundedPreceding, 0)
    spans = (
        cand.join(below, key)
        .join(stats.select(key, "n", "_p_lo", "_p_hi", "_frac"), key)
        .withColumn("_end", F.col("_below") + F.sum("_c").over(w))
        .withColumn("_start", F.col("_end") - F.col("_c"))
    )

    def covers(p: str):
        return (F.col("_start") <= F.col(p)) & (F.col(p) < F.col("_end"))

    exact = (
        spans.where(covers("_p_lo") | covers("_p_hi"))
        .groupBy(key, "n", "_frac")
        .agg(
            F.max(F.when(covers("_p_lo"), F.col(value))).alias("_v_lo"),
            F.max(F.when(covers("_p_hi"), F.col(value))).alias("_v_hi"),
        )
        .where(F.col("_v_lo").isNotNull() & F.col("_v_hi").isNotNull())
        .select(
            key,
            "n",
            (F.col("_v_lo") + F.col("_frac") * (F.col("_v_hi") - F.col("_v_lo"))).alias("threshold"),
        )
    )
    # Keys whose bracket did not contain both positions (guard, normally empty).
    missed = stats.join(exact.select(key), key, "left_anti").select(key)
    fallback = (
        values.join(missed, key, "left_semi")
        .groupBy(key)
        .agg(F.count(value).alias("n"), F.percentile(value, q).alias("threshold"))
    )
    return exact.unionByName(fallback)


def historical_var(ticks: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Historical VaR per symbol: (symbol, n_losses, threshold, var_95)."""
    q = exact_quantile(materialize(tick_losses(ticks)), "symbol", "loss", confidence)
    return q.select(
        "symbol",
        F.col("n").alias("n_losses"),
        "threshold",
        floor_at_zero("threshold").alias("var_95"),
    )


def expected_shortfall(losses: DataFrame, thresholds: DataFrame, key: str = "symbol") -> DataFrame:
    """Mean loss strictly above each key's threshold; if none, of those at or
    above it; if none, the threshold.  Floored at zero.  (key, threshold, es_95,
    tail_count); everything is a partial aggregation after a keyed lookup."""
    t = materialize(thresholds.select(key, "threshold"))
    agg = (
        losses.join(t, key)
        .groupBy(key, "threshold")
        .agg(
            F.sum(F.when(F.col("loss") > F.col("threshold"), F.col("loss"))).alias("_s_gt"),
            F.count_if(F.col("loss") > F.col("threshold")).alias("_n_gt"),
            F.sum(F.when(F.col("loss") >= F.col("threshold"), F.col("loss"))).alias("_s_ge"),
            F.count_if(F.col("loss") >= F.col("threshold")).alias("_n_ge"),
        )
    )
    es = (
        F.when(F.col("_n_gt") > 0, F.col("_s_gt") / F.col("_n_gt"))
        .when(F.col("_n_ge") > 0, F.col("_s_ge") / F.col("_n_ge"))
        .otherwise(F.col("threshold"))
    )
    tail = F.when(F.col("_n_gt") > 0, F.col("_n_gt")).when(F.col("_n_ge") > 0, F.col("_n_ge")).otherwise(F.lit(0))
    return agg.select(key, "threshold", floor_at_zero(es).alias("es_95"), tail.cast("long").alias("tail_count"))


def historical_expected_shortfall(ticks: DataFrame, confidence: float = 0.95) -> DataFrame:
    losses = materialize(tick_losses(ticks))
    thresholds = exact_quantile(losses, "symbol", "loss", confidence)
    return expected_shortfall(losses, thresholds)


def approx_historical_var(ticks: DataFrame, confidence: float = 0.95, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Sketch-based historical VaR for very long histories: (symbol, n_losses,
    threshold_approx, var_95).  The threshold is one of the symbol's losses whose
    rank is within n / accuracy of the exact one; memory per symbol is bounded
    by the sketch, whatever the history length.

    A sketch gives the loss of rank ceil(q n), while the interpolated quantile
    lies nearest to rank round((n - 1) c) + 1.  So it is asked for several q around
    the confidence, and the first that has the wanted rank is taken."""
    around = [confidence, *(confidence + sign * step * 0.0005 for step in range(1, 11) for sign in (1, -1))]
    wanted = F.round((F.col("n_losses") - 1) * confidence) + 1
    has_rank = F.transform(F.array(*map(F.lit, around)), lambda q: F.ceil(q * F.col("n_losses")) == wanted)
    place = F.greatest(F.array_position(has_rank, True), F.lit(1)).cast("int")
    return (
        tick_losses(ticks)
        .groupBy("symbol")
        .agg(F.count("*").alias("n_losses"), F.percentile_approx("loss", around, accuracy).alias("_around"))
        .withColumn("threshold_approx", F.element_at("_around", place))
        .select("symbol", "n_losses", "threshold_approx", floor_at_zero(F.col("threshold_approx")).alias("var_95"))
    )


def loss_histogram(losses: DataFrame, key: str | list[str], bins: int = 5, value: str = "loss") -> DataFrame:
    """Equal-width histogram per key from least to greatest value, empty bins
    included: (key..., bin, lower, upper, count, pct).  The last bin is closed;
    a constant series uses [v - 0.5, v + 0.5], as NumPy does."""
    keys = [key] if isinstance(key, str) else list(key)
    rng = losses.groupBy(*keys).agg(
        F.min(value).alias("_mn"), F.max(value).alias("_mx"), F.count(value).alias("_n")
    )
    rng = rng.select(
        *keys,
        "_n",
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    rng = materialize(rng)
    counts = (
        losses.join(rng, keys)
        .withColumn(
            "bin",
            F.least(F.floor((F.col(value) - F.col("_lo")) / F.col("_w")).cast("int") + 1, F.lit(bins)),
        )
        .groupBy(*keys, "bin")
        .agg(F.count("*").alias("count"))
    )
    grid = rng.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    return (
        grid.join(counts, [*keys, "bin"], "left")
        .select(
            *keys,
            "bin",
            (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
            (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
            (F.lit(100.0) * F.coalesce(F.col("count"), F.lit(0)) / F.col("_n")).alias("pct"),
        )
    )


def realized_loss_histogram(ticks: DataFrame, bins: int = 5) -> DataFrame:
    return loss_histogram(tick_losses(ticks), "symbol", bins)


__all__ = [
    "tick_losses",
    "exact_quantile",
    "historical_var",
    "expected_shortfall",
    "historical_expected_shortfall",
    "approx_historical_var",
    "loss_histogram",
    "realized_loss_histogram",
]
