"""Backtest statistics as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tailrisk.config import KUPIEC_CRITICAL_VALUE


def kupiec_lr(breaches, observations, confidence: float) -> Column:
    """Kupiec (1995) proportion-of-failures likelihood ratio.

    LR = 2 [x ln(r/p) + (n - x) ln((1 - r)/(1 - p))] with p = 1 - confidence and
    r = x / n.  NULL when there are no breaches or only breaches (the log of zero),
    and never -0.0: rounding noise below zero is reported as 0.
    """
    x = F.col(breaches).cast("double") if isinstance(breaches, str) else breaches.cast("double")
    n = F.col(observations).cast("double") if isinstance(observations, str) else observations.cast("double")
    p = 1.0 - confidence
    r = x / n
    lr = F.lit(2.0) * (x * F.log(r / F.lit(p)) + (n - x) * F.log((F.lit(1.0) - r) / F.lit(1.0 - p)))
    return F.when((x <= 0) | (x >= n) | n.isNull(), F.lit(None).cast("double")).otherwise(
        F.when(lr <= 0, F.lit(0.0)).otherwise(lr)
    )


def kupiec_passed(lr: Column) -> Column:
    """The model passes when the statistic is below the cut-off; a NULL statistic fails."""
    return F.coalesce(lr < F.lit(KUPIEC_CRITICAL_VALUE), F.lit(False))
