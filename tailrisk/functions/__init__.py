"""Column expressions shared by the operators (all JVM-side built-ins)."""

from tailrisk.functions.columns import (
    is_blank,
    is_usable_price,
    order_key,
    floor_at_zero,
    utc_day,
    utc_hour_minute,
    micros,
)
from tailrisk.functions.stats import kupiec_lr, kupiec_passed

__all__ = [
    "is_blank",
    "is_usable_price",
    "order_key",
    "floor_at_zero",
    "utc_day",
    "utc_hour_minute",
    "micros",
    "kupiec_lr",
    "kupiec_passed",
]
