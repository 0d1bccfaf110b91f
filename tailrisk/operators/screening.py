"""Mistyped prices in the tick history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailrisk.operators.sequence import with_neighbours
from tailrisk.operators.ticks import valid_ticks

# A price this many times above, or below, both of its neighbours is a spike.
SPIKE_FACTOR = 10.0


def screened_ticks(ticks: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Usable ticks, copies counted once, with previous_price, next_price and ``spike``.

    A spike is more than ``factor`` times both neighbouring prices of its symbol in
    (ts, seq) order, or less than that part of both.  A lasting jump is none, nor is
    a symbol's first or last tick."""
    price, before, after = F.col("price"), F.col("previous_price"), F.col("next_price")
    above = price > F.greatest(before, after) * factor
    below = price * factor < F.least(before, after)
    known = before.isNotNull() & after.isNotNull()
    return with_neighbours(valid_ticks(ticks), "symbol", "ts", "seq", "price").withColumn("spike", known & (above | below))


def sound_ticks(ticks: DataFrame) -> DataFrame:
    """Usable ticks without copies and spikes, in the columns they came with."""
    return screened_ticks(ticks).where(~F.col("spike")).select(ticks.columns)
