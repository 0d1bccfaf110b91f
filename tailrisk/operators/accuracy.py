"""Stored volatility forecasts against the volatility that followed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailrisk.config import PERIODS_PER_YEAR
from tailrisk.functions.columns import is_usable_price, order_key, utc_day
from tailrisk.operators.backtest import compact_metrics


def daily_forecasts(metrics: DataFrame) -> DataFrame:
    """(symbol, day, volatility_method, forecast): the last usable forecast of each
    symbol, method and UTC day, among the final revisions of all windows."""
    usable = F.col("volatility_method").isNotNull() & is_usable_price("volatility_forecast")
    return (
        compact_metrics(metrics)
        .where(usable)
        .groupBy("symbol", utc_day("ts").alias("day"), "volatility_method")
        .agg(F.max_by("volatility_forecast", order_key("ts", "metric_id")).alias("forecast"))
    )


def daily_realized_volatility(returns: DataFrame) -> DataFrame:
    """(symbol, day, realized): annualized root of each day's summed squared returns."""
    squares = F.sum(F.pow(F.col("return_pct") / 100, 2))
    return returns.groupBy("symbol", utc_day("ts").alias("day")).agg(F.sqrt(PERIODS_PER_YEAR * squares).alias("realized"))


def with_next_day(rows: DataFrame, later: DataFrame, key: str, value: str) -> DataFrame:
    """Forward as-of join by day: each row with ``value`` of the first later day that
    ``later`` (key, day, value) has for its key; rows without such a day are dropped.

    Both sides are put into one table, which a single pass from the last day to the
    first one fills.  Each has a few rows per key and day."""
    both = rows.withColumn("_asks", F.lit(True)).unionByName(later.withColumn("_asks", F.lit(False)), allowMissingColumns=True)
    # On its own day, a row comes before that day's value.
    backwards = Window.partitionBy(key).orderBy(F.desc("day"), F.desc("_asks")).rowsBetween(Window.unboundedPreceding, 0)
    return both.withColumn(value, F.last(value, ignorenulls=True).over(backwards)).where(F.col("_asks") & F.col(value).isNotNull()).drop("_asks")


def forecast_accuracy(metrics: DataFrame, returns: DataFrame) -> DataFrame:
    """(symbol, volatility_method, n_forecasts, mean_forecast, mean_realized, rmse, best):
    each method's forecasts against the symbol's next day with a return.  ``best``
    marks the least error of a symbol, ties included."""
    tested = with_next_day(daily_forecasts(metrics), daily_realized_volatility(returns), "symbol", "realized")
    error = F.sqrt(F.avg(F.pow(F.col("forecast") - F.col("realized"), 2)))
    methods = tested.groupBy("symbol", "volatility_method").agg(
        F.count("*").alias("n_forecasts"), F.avg("forecast").alias("mean_forecast"), F.avg("realized").alias("mean_realized"),
        error.alias("rmse"),
    )
    least = F.min("rmse").over(Window.partitionBy("symbol"))
    return methods.withColumn("best", F.col("rmse") <= least * (1 + 1e-12))
