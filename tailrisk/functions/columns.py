"""Scalar column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIE_OFFSET = 2**63
_KEY_TYPE = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(_col(ts))


def order_key(ts, tie) -> Column:
    """One orderable value for the pair (ts, tie), tie a 64-bit integer.

    ``max_by(x, order_key(ts, seq))`` picks the row with greatest (ts, seq) with a
    fixed-width key, so Spark plans it as a hash aggregate with a map-side partial
    step instead of a sort aggregate over a struct key.
    """
    shifted = _col(tie).cast(_KEY_TYPE) + F.expr(f"CAST({_TIE_OFFSET} AS {_KEY_TYPE})")
    scale = F.expr(f"CAST(1e20 AS {_KEY_TYPE})")
    return micros(ts).cast(_KEY_TYPE) * scale + shifted


def is_blank(s) -> Column:
    """True when a string is null, empty or only white space."""
    c = _col(s)
    return c.isNull() | F.regexp_like(c, F.lit(r"^\s*$"))


def is_usable_price(p) -> Column:
    """A finite price greater than zero (NaN compares above every number in Spark)."""
    c = _col(p)
    return c.isNotNull() & ~F.isnan(c) & (c > F.lit(0.0)) & (c < F.lit(float("inf")))


def floor_at_zero(x) -> Column:
    """max(0, x) that keeps NULL as NULL (greatest(0, NULL) would give 0)."""
    c = _col(x)
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def utc_day(ts) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_minute(ts) -> Column:
    """'HH:mm' label of a timestamp on the UTC 24-hour clock."""
    secs = F.floor(micros(ts) / F.lit(1_000_000))
    hh = F.pmod(F.floor(secs / 3600), F.lit(24))
    mm = F.pmod(F.floor(secs / 60), F.lit(60))
    return F.format_string("%02d:%02d", hh.cast("int"), mm.cast("int"))
