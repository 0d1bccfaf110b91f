"""Reports over stored risk metrics: latest rows, rankings, totals, trends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailrisk.config import BAND_HIGH_LIMIT, BAND_MEDIUM_LIMIT
from tailrisk.functions.columns import order_key, utc_hour_minute
from tailrisk.operators.ranking import rank_by
from tailrisk.operators.sequence import DAY_MICROS, with_previous

LATEST_COLUMNS = [
    "symbol",
    "metric_id",
    "ts",
    "current_price",
    "var_95",
    "es_95",
    "volatility_forecast",
    "volatility_method",
]


def latest_metrics(metrics: DataFrame) -> DataFrame:
    """Newest stored row per symbol (greatest ts, then metric_id), however old.

    A grouped ``max_by``: each input task reduces its rows to one per symbol
    before the shuffle, so a symbol's history never meets in one task."""
    cols = [c for c in LATEST_COLUMNS if c != "symbol"]
    return (
        metrics.groupBy("symbol")
        .agg(F.max_by(F.struct(*cols), order_key("ts", "metric_id")).alias("_r"))
        .select("symbol", "_r.*")
    )


def current_risk_ranking(metrics: DataFrame) -> DataFrame:
    """Symbols by newest VaR, largest first (NULL VaR first), ties by symbol."""
    latest = latest_metrics(metrics)
    ranked = rank_by(latest, [F.col("var_95").desc_nulls_first(), F.col("symbol").asc()], "risk_rank")
    return ranked.select(
        "risk_rank", "symbol", "current_price", "var_95", "es_95", "volatility_forecast", "ts"
    )


def portfolio_summary(metrics: DataFrame) -> DataFrame:
    """One row: plain sums of the newest VaR and ES (rounded after summing),
    asset count, the ts of the first symbol in code-point order and the newest ts.
    An empty table gives 0, 0, 0, NULL, NULL."""
    latest = latest_metrics(metrics)
    return latest.agg(
        F.round(F.coalesce(F.sum("var_95"), F.lit(0.0)), 2).alias("portfolio_var"),
        F.round(F.coalesce(F.sum("es_95"), F.lit(0.0)), 2).alias("portfolio_es"),
        F.count("symbol").alias("num_assets"),
        F.min_by("ts", "symbol").alias("ts"),
        F.max("ts").alias("latest_ts"),
    )


def asset_risk_ratio(metrics: DataFrame) -> DataFrame:
    """Newest price, VaR and ES per symbol with VaR as a percent of price."""
    latest = latest_metrics(metrics)
    pct = F.when(
        F.col("current_price").isNotNull() & (F.col("current_price") != 0) & F.col("var_95").isNotNull(),
        F.col("var_95") / F.col("current_price") * F.lit(100.0),
    )
    return latest.select(
        "symbol",
        F.round("current_price", 2).alias("price"),
        F.round("var_95", 2).alias("var"),
        F.round("es_95", 2).alias("es"),
        F.round(pct, 2).alias("var_pct"),
    )


def risk_band(metrics: DataFrame, high: float = BAND_HIGH_LIMIT, medium: float = BAND_MEDIUM_LIMIT) -> DataFrame:
    """high when VaR > high, medium when VaR > medium, else low (NULL VaR too)."""
    latest = latest_metrics(metrics)
    band = (
        F.when(F.col("var_95") > F.lit(high), F.lit("high"))
        .when(F.col("var_95") > F.lit(medium), F.lit("medium"))
        .otherwise(F.lit("low"))
    )
    return latest.select(
        "symbol", "var_95", band.alias("band"), (F.col("volatility_forecast") * 100.0).alias("vol_pct")
    )


def var_attribution(metrics: DataFrame) -> DataFrame:
    """Each symbol's standalone VaR and its share of the summed portfolio VaR."""
    latest = latest_metrics(metrics).where(F.col("var_95").isNotNull())
    total = latest.agg(F.sum("var_95").alias("_total"))
    shared = latest.crossJoin(F.broadcast(total)).select(
        "symbol",
        F.col("var_95").alias("var_contribution"),
        F.when(F.col("_total") != 0, F.col("var_95") / F.col("_total")).alias("share"),
    )
    ranked = rank_by(shared, [F.col("var_contribution").desc(), F.col("symbol").asc()], "contribution_rank")
    return ranked.select("contribution_rank", "symbol", "var_contribution", "share")


def recent_metrics(metrics: DataFrame, k: int = 5) -> DataFrame:
    """The k newest stored rows overall (a distributed top-k)."""
    top = metrics.orderBy(F.col("ts").desc(), F.col("metric_id").desc()).limit(k)
    ranked = rank_by(top, [F.col("ts").desc(), F.col("metric_id").desc()], "row_rank")
    return ranked.select("row_rank", "metric_id", "ts", "symbol", "current_price", "var_95", "es_95")


def var_history(metrics: DataFrame, symbol: str, as_of: dt.datetime, hours: int = 6) -> DataFrame:
    """One symbol's rows in (as_of - hours, as_of], oldest first, rounded for display."""
    start = as_of - dt.timedelta(hours=hours)
    rows = metrics.where(
        (F.col("symbol") == F.lit(symbol)) & (F.col("ts") > F.lit(start)) & (F.col("ts") <= F.lit(as_of))
    )
    ranked = rank_by(rows, [F.col("ts").asc(), F.col("metric_id").asc()], "position")
    return ranked.select(
        "position",
        "metric_id",
        "ts",
        F.round("var_95", 2).alias("var"),
        F.round("es_95", 2).alias("es"),
        F.round("current_price", 2).alias("price"),
    )


def var_trend(metrics: DataFrame, as_of: dt.datetime, hours: int = 24) -> DataFrame:
    """Each symbol's last ``hours`` of VaR, ES and volatility as aligned,
    time-ordered lists with UTC 'HH:mm' labels.  A list element is a struct
    until the end, so NULL values keep their place."""
    start = as_of - dt.timedelta(hours=hours)
    rows = metrics.where((F.col("ts") > F.lit(start)) & (F.col("ts") <= F.lit(as_of)))
    pts = rows.groupBy("symbol").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("ts"),
                    F.col("metric_id"),
                    utc_hour_minute("ts").alias("label"),
                    F.col("var_95"),
                    F.col("es_95"),
                    F.col("volatility_forecast"),
                )
            )
        ).alias("_p")
    )
    return pts.select(
        "symbol",
        F.size("_p").cast("int").alias("n_points"),
        F.col("_p.label").alias("labels"),
        F.col("_p.var_95").alias("var_values"),
        F.col("_p.es_95").alias("es_values"),
        F.col("_p.volatility_forecast").alias("vol_values"),
    )


def var_change(metrics: DataFrame) -> DataFrame:
    """Every stored row with its symbol's previous VaR and the change from it."""
    cols = ["metric_id", "ts", "symbol", "current_price", "var_95", "es_95", "volatility_forecast"]
    paired = with_previous(metrics.select(*cols), "symbol", "ts", "metric_id", ["var_95"], bucket_micros=DAY_MICROS)
    prev = F.when(F.col("has_prev"), F.col("prev_var_95"))
    return paired.select(*cols, prev.alias("prev_var"), (F.col("var_95") - prev).alias("var_change"))
