"""VaR backtests over stored risk metrics: realized losses, breaches, Kupiec test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailrisk.functions.stats import kupiec_lr, kupiec_passed
from tailrisk.operators.sequence import DAY_MICROS, rolling_time_sums, with_previous


def compact_metrics(metrics: DataFrame) -> DataFrame:
    """Stored risk rows with each window's final revision only.

    Rows without a window (written before windows were stored) are all kept.
    Of the others, one per (symbol, window_start): greatest calculation time,
    then greatest batch_id, then least metric_id.  batch_id alone cannot order
    revisions because it restarts with the stream.
    """
    cols = metrics.columns
    unwindowed = metrics.where(F.col("window_start").isNull())
    final = (
        metrics.where(F.col("window_start").isNotNull())
        .groupBy("symbol", "window_start")
        .agg(
            F.max_by(
                F.struct(*cols),
                F.struct(F.col("ts"), F.col("batch_id"), -F.col("metric_id")),
            ).alias("_row")
        )
        .select("_row.*")
    )
    return unwindowed.unionByName(final.select(*cols))


def _as_of_ts(as_of: dt.datetime) -> Column:
    return F.lit(as_of).cast("timestamp")


def within_lookback(metrics: DataFrame, as_of: dt.datetime, lookback_days: int, ts: str = "ts") -> DataFrame:
    """Rows with as_of - lookback < ts <= as_of."""
    start = as_of - dt.timedelta(days=lookback_days)
    return metrics.where((F.col(ts) > F.lit(start)) & (F.col(ts) <= F.lit(as_of)))


def final_within_lookback(metrics: DataFrame, as_of: dt.datetime, lookback_days: int) -> DataFrame:
    """Final revisions with as_of - lookback < ts <= as_of.

    A window's final revision has its greatest ts, so rows before the lookback
    can go first, in the scan.  Rows after ``as_of`` must stay until revisions
    are settled."""
    recent = metrics.where(F.col("ts") > F.lit(as_of - dt.timedelta(days=lookback_days)))
    return within_lookback(compact_metrics(recent), as_of, lookback_days)


def realized_losses(
    metrics: DataFrame,
    group: list[str] | None = None,
    position_size: float = 1.0,
    order: tuple[str, str] = ("ts", "metric_id"),
    price: str = "current_price",
) -> DataFrame:
    """Pairs each metric row with the previous row of its group (symbol by
    default) in ``order``: previous_price, actual_loss = (previous - current)
    x position_size, the row's own var_95 and the previous row's (prev_var).
    A group's first row gives no observation."""
    group = group or ["symbol"]
    ts, tie = order
    paired = with_previous(metrics, group, ts, tie, [price, "var_95"], bucket_micros=DAY_MICROS)
    return paired.where(F.col("has_prev")).select(
        *metrics.columns,
        F.col(f"prev_{price}").alias("previous_price"),
        ((F.col(f"prev_{price}") - F.col(price)) * F.lit(position_size)).alias("actual_loss"),
        F.col("prev_var_95").alias("prev_var"),
    )


def breach_flag(loss: str = "actual_loss", var: str = "var_95") -> Column:
    """Strict breach: loss > VaR; an observation with a NULL side is no breach."""
    return F.coalesce(F.col(loss) > F.col(var), F.lit(False))


def backtest_stats(observations: DataFrame, group: list[str], confidence: float = 0.95, var: str = "var_95") -> DataFrame:
    """Breach count, observations, rates, Kupiec statistic and verdict per group."""
    stats = observations.groupBy(*group).agg(
        F.count_if(breach_flag("actual_loss", var)).alias("_x"), F.count("*").alias("_n")
    )
    lr = kupiec_lr("_x", "_n", confidence)
    return stats.select(
        *group,
        F.col("_x").cast("int").alias("breach_count"),
        F.col("_n").cast("int").alias("total_observations"),
        (F.col("_x") / F.col("_n")).alias("breach_rate"),
        F.lit(1.0 - confidence).alias("expected_breach_rate"),
        lr.alias("kupiec_lr_stat"),
        kupiec_passed(lr).alias("test_passed"),
    )


def var_backtest(
    metrics: DataFrame,
    as_of: dt.datetime,
    lookback_days: int = 30,
    confidence: float = 0.95,
    alignment: str = "same_row",
    group: list[str] | None = None,
) -> DataFrame:
    """Backtest of stored VaR for every symbol in one job.

    Final revisions within (as_of - lookback, as_of], losses between consecutive
    rows (the time filter runs before pairing), breaches against the row's own
    VaR (``same_row``) or the previous row's forecast (``prior``).
    """
    group = group or ["symbol"]
    obs = realized_losses(final_within_lookback(metrics, as_of, lookback_days), group)
    var_col = "var_95" if alignment == "same_row" else "prev_var"
    out = backtest_stats(obs, group, confidence, var=var_col)
    return out.select(
        *group,
        F.lit(as_of.date()).alias("test_date"),
        F.lit(lookback_days).alias("lookback_days"),
        *[c for c in out.columns if c not in group],
    )


def rolling_breach_log(metrics: DataFrame, days: int = 100, confidence: float = 0.95) -> DataFrame:
    """Every observation with its breach flag and the breach counts over the
    symbol's observations in (ts - days, ts].  expected_breaches is n (1 - c)
    rounded half up."""
    obs = realized_losses(compact_metrics(metrics)).select(
        "metric_id", "ts", "symbol", F.col("var_95").alias("predicted_var"), "actual_loss"
    )
    obs = obs.withColumn("breach", breach_flag("actual_loss", "predicted_var"))
    rolled = rolling_time_sums(
        obs,
        "symbol",
        "ts",
        days * DAY_MICROS,
        {"_x": F.col("breach").cast("long"), "_n": F.lit(1)},
    )
    expected_pct = round((1.0 - confidence) * 100)
    return rolled.select(
        "metric_id",
        "ts",
        "symbol",
        "predicted_var",
        "actual_loss",
        "breach",
        (F.col("_x") / F.col("_n")).alias("breach_rate_100d"),
        F.floor((F.col("_n") * F.lit(expected_pct) + F.lit(50)) / F.lit(100)).cast("int").alias("expected_breaches_100d"),
        F.col("_x").cast("int").alias("actual_breaches_100d"),
    )


def latest_backtest(results: DataFrame) -> DataFrame:
    """Newest stored verdict per symbol: latest test_date, then latest created_at
    (NULL earliest), then greatest result_id.  Map-side partial aggregation."""
    return (
        results.groupBy("symbol")
        .agg(
            F.max_by(
                F.struct(*results.columns),
                F.struct(F.col("test_date"), F.col("created_at"), F.col("result_id")),
            ).alias("_r")
        )
        .select("_r.*")
    )


def backtest_scorecard(results: DataFrame) -> DataFrame:
    """Readable scorecard of each symbol's newest backtest."""
    r = latest_backtest(results)
    return r.select(
        "symbol",
        "test_date",
        "total_observations",
        "breach_count",
        (F.col("breach_rate") * 100.0).alias("breach_rate_pct"),
        (F.col("expected_breach_rate") * 100.0).alias("expected_rate_pct"),
        "kupiec_lr_stat",
        F.when(F.col("test_passed"), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("verdict"),
    )


__all__ = [
    "compact_metrics",
    "within_lookback",
    "final_within_lookback",
    "realized_losses",
    "breach_flag",
    "backtest_stats",
    "var_backtest",
    "rolling_breach_log",
    "latest_backtest",
    "backtest_scorecard",
]
