"""Quantile and tail mean of a sorted array of losses, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tailrisk.functions.columns import floor_at_zero


def array_quantile(ordered: Column, q: float) -> Column:
    """Linearly interpolated quantile of an ascending array; null if it is empty."""
    at = (F.size(ordered) - 1) * F.lit(q)
    low, high = F.get(ordered, F.floor(at).cast("int")), F.get(ordered, F.ceil(at).cast("int"))
    return low + (at - F.floor(at)) * (high - low)


def array_mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x) / F.size(values)


def tail_above(values: Column, threshold: Column, loss=lambda x: x) -> Column:
    """The elements whose loss is above the threshold or, if none is, at it."""
    above = F.filter(values, lambda x: loss(x) > threshold)
    return F.when(F.size(above) > 0, above).otherwise(F.filter(values, lambda x: loss(x) >= threshold))


def array_var(ordered: Column, confidence: float) -> Column:
    """Value-at-Risk of an ascending array of losses."""
    return floor_at_zero(array_quantile(ordered, confidence))


def array_shortfall(ordered: Column, confidence: float) -> Column:
    """Expected Shortfall of an ascending array of losses."""
    return floor_at_zero(array_mean(tail_above(ordered, array_quantile(ordered, confidence))))
