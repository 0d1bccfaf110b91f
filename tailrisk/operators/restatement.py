"""Windows whose live price missed ticks that arrived late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailrisk.config import WATERMARK_DELAY, WINDOW_DURATION
from tailrisk.functions.columns import order_key
from tailrisk.operators.ticks import valid_ticks


def late_windows(ticks: DataFrame, duration: str = WINDOW_DURATION, grace: str = WATERMARK_DELAY) -> DataFrame:
    """Windows whose last tick, by (ts, seq), arrived more than ``grace`` after their end.

    (symbol, window_start, window_end, live_price, current_price, tick_ts, tick_seq,
    late_ticks): live_price is the last price among the ticks on time, null without
    any; late_ticks counts the others, copies once.  Every column is an aggregate
    with a partial step, so a busy window is reduced before the shuffle."""
    key = order_key("ts", "seq")
    on_time = F.col("received_at") <= F.col("w.end") + F.expr(f"INTERVAL {grace}")
    return (
        valid_ticks(ticks)
        .withColumn("w", F.window("ts", duration))
        .withColumn("_on_time", on_time)
        .groupBy("symbol", "w")
        .agg(
            F.max_by(F.struct("price", "ts", "seq", "_on_time"), key).alias("last"),
            F.max_by("price", F.when(F.col("_on_time"), key)).alias("live_price"),
            F.count_distinct(F.when(~F.col("_on_time"), F.col("seq"))).alias("late_ticks"),
        )
        .where("NOT last._on_time")
        .select(
            "symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "live_price",
            F.col("last.price").alias("current_price"), F.col("last.ts").alias("tick_ts"), F.col("last.seq").alias("tick_seq"),
            "late_ticks",
        )
    )


def unrecorded(restated: DataFrame, recorded: DataFrame) -> DataFrame:
    """The restated windows of which ``recorded`` does not hold the same last tick."""
    return restated.join(recorded, ["symbol", "window_start", "tick_seq"], "left_anti")
