"""Tick validation, deduplication and per-symbol price series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailrisk.config import WINDOW_DURATION
from tailrisk.functions.columns import is_blank, is_usable_price, order_key
from tailrisk.operators.sequence import HOUR_MICROS, with_previous


def usable_tick(symbol: str = "symbol", ts: str = "ts", price: str = "price"):
    """A tick is usable when it names a symbol (not empty or blank), has an event
    time, and a finite positive price.  Symbols are compared exactly as sent."""
    return ~is_blank(symbol) & F.col(ts).isNotNull() & is_usable_price(price)


def valid_ticks(ticks: DataFrame) -> DataFrame:
    """Usable ticks.  Replayed copies (rows repeating a ``seq``) are still present;
    operators that count ticks remove them (copies are identical rows)."""
    return ticks.where(usable_tick())


def distinct_ticks(ticks: DataFrame) -> DataFrame:
    """Usable ticks with each ``seq`` once (a shuffle on seq, which has no hot key)."""
    return valid_ticks(ticks).dropDuplicates(["seq"])


def windowed_last_price(ticks: DataFrame, duration: str = WINDOW_DURATION) -> DataFrame:
    """Last price per symbol and tumbling event-time window ``[start, start + d)``.

    The last tick is the one with greatest (ts, seq), so arrival order plays no
    part and replayed copies change nothing.  Works on batch and streaming input;
    the (symbol, window) key spreads even a hot symbol over many groups.
    """
    key = order_key("ts", "seq")
    return (
        valid_ticks(ticks)
        .groupBy("symbol", F.window("ts", duration).alias("w"))
        .agg(F.max_by(F.struct("price", "ts", "seq"), key).alias("last"))
        .select(
            "symbol",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            F.col("last.price").alias("current_price"),
            F.col("last.ts").alias("tick_ts"),
            F.col("last.seq").alias("tick_seq"),
        )
    )


def latest_price(ticks: DataFrame) -> DataFrame:
    """Each symbol's newest usable tick: (symbol, current_price, tick_ts, tick_seq).

    A grouped ``max_by`` with map-side partial aggregation, so a hot symbol is
    reduced to one row per input task before the shuffle."""
    key = order_key("ts", "seq")
    return (
        valid_ticks(ticks)
        .groupBy("symbol")
        .agg(F.max_by(F.struct("price", "ts", "seq"), key).alias("last"))
        .select(
            "symbol",
            F.col("last.price").alias("current_price"),
            F.col("last.ts").alias("tick_ts"),
            F.col("last.seq").alias("tick_seq"),
        )
    )


def tick_moves(ticks: DataFrame, bucket_micros: int | None = HOUR_MICROS) -> DataFrame:
    """Consecutive usable ticks of each symbol in (ts, seq) order, copies counted once.

    Returns one row per tick that has a predecessor: (seq, symbol, ts, price,
    prev_price).  Copies of a tick share (ts, seq), so they sit next to each other
    in that order and are dropped by comparing each row's seq with its
    predecessor's, inside the same per-(symbol, hour) pass: no separate shuffle.
    """
    moves = with_previous(
        valid_ticks(ticks).select("seq", "symbol", "ts", "price"),
        "symbol",
        "ts",
        "seq",
        ["seq", "price"],
        bucket_micros=bucket_micros,
    )
    return moves.where(F.col("has_prev") & (F.col("prev_seq") != F.col("seq"))).select(
        "seq", "symbol", "ts", "price", "prev_price"
    )


def tick_counts(ticks: DataFrame) -> DataFrame:
    """Distinct usable ticks per symbol."""
    return distinct_ticks(ticks).groupBy("symbol").agg(F.count("*").alias("n_ticks"))
