"""Daily profit and loss, and its comparison with stored VaR and ES."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailrisk.functions.columns import order_key, utc_day
from tailrisk.operators.ticks import valid_ticks


def daily_pnl(ticks: DataFrame, position_size: int = 100) -> DataFrame:
    """Per symbol and UTC day: the first and last usable prices by (ts, seq),
    simple return and signed P&L of ``position_size`` units.  Copies of a tick
    cannot change a first or last price, so no deduplication pass is needed."""
    key = order_key("ts", "seq")
    days = (
        valid_ticks(ticks)
        .groupBy("symbol", utc_day("ts").alias("day"))
        .agg(F.min_by("price", key).alias("opening_price"), F.max_by("price", key).alias("closing_price"))
    )
    return days.select(
        "symbol",
        "day",
        "opening_price",
        "closing_price",
        ((F.col("closing_price") - F.col("opening_price")) / F.col("opening_price")).alias("actual_return"),
        ((F.col("closing_price") - F.col("opening_price")) * F.lit(float(position_size))).alias("actual_pnl"),
        F.lit(position_size).cast("int").alias("position_size"),
    )


def _flag(pnl: str, limit: str):
    return F.coalesce(F.abs(F.col(pnl)) > F.col(limit), F.lit(False))


def var_pnl_join(metrics: DataFrame, pnl: DataFrame, pnl_cols: list[str]) -> DataFrame:
    """Metric rows left-joined to P&L rows of the same symbol and UTC day, with
    |P&L| > VaR and |P&L| > ES flags (gains count; a NULL side gives FALSE).
    The join key (symbol, day) spreads a busy symbol over its days."""
    m = metrics.withColumn("_day", utc_day("ts"))
    p = pnl.select(F.col("symbol").alias("_p_symbol"), F.col("_day").alias("_p_day"), *pnl_cols)
    joined = m.join(p, (m["symbol"] == p["_p_symbol"]) & (m["_day"] == p["_p_day"]), "left")
    return joined.withColumns(
        {"var_breach": _flag("actual_pnl", "var_95"), "es_breach": _flag("actual_pnl", "es_95")}
    ).drop("_day", "_p_symbol", "_p_day")


def var_pnl_daily_join(metrics: DataFrame, booked: DataFrame) -> DataFrame:
    pnl = booked.withColumn("_day", utc_day("ts")).select("symbol", "_day", "pnl_id", "actual_pnl")
    out = var_pnl_join(metrics, pnl, ["pnl_id", "actual_pnl"])
    return out.select(
        "metric_id", "pnl_id", "ts", "symbol", "current_price", "var_95", "es_95", "actual_pnl", "var_breach", "es_breach"
    )


def var_pnl_from_ticks(metrics: DataFrame, ticks: DataFrame) -> DataFrame:
    pnl = daily_pnl(ticks, position_size=1).select("symbol", F.col("day").alias("_day"), "actual_pnl")
    out = var_pnl_join(metrics, pnl, ["actual_pnl"])
    return out.select("metric_id", "ts", "symbol", "var_95", "es_95", "actual_pnl", "var_breach", "es_breach")
