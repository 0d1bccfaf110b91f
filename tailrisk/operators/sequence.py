"""Per-key ordered computations that stay parallel when one key is hot.

A plain ``Window.partitionBy(symbol)`` sends a symbol's whole history to one
task; with one symbol holding a large share of all ticks that task becomes the
job.  These helpers split each key's history into time buckets (one hour of
event time by default), compute within ``(key, bucket)`` partitions, and stitch
the buckets together through small per-bucket summary tables whose size is the
number of non-empty buckets, not the number of rows.

Where most keys have few rows per bucket, the summaries outweigh the rows.  Such a
table can be split with ``split_busy``: only busy keys then need buckets, and the
rest take one plain window per key (``bucket_micros=None``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailrisk.functions.columns import micros, order_key

HOUR_MICROS = 3_600 * 1_000_000
DAY_MICROS = 24 * HOUR_MICROS

# A key is busy from this many rows on.  Only so many keys, those with the most rows,
# count as busy: at any data size their list is small, and the largest key left out
# holds less than one part in BUSY_KEYS of all rows.
BUSY_ROWS = 100_000
BUSY_KEYS = 10_000

_B = "_bucket"


def _bucket(ts: str, width_micros: int) -> Column:
    return F.floor(micros(ts) / F.lit(width_micros)).cast("long")


def split_busy(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows of busy keys, and all other rows (those without a key among them)."""
    busy = (
        df.groupBy(key)
        .agg(F.count("*").alias("_rows"))
        .where(F.col("_rows") >= BUSY_ROWS)
        .orderBy(F.desc("_rows"), key)
        .limit(BUSY_KEYS)
        .select(key)
    )
    return df.join(F.broadcast(busy), key, "left_semi"), df.join(F.broadcast(busy), key, "left_anti")


def with_previous(
    df: DataFrame,
    key: str | Sequence[str],
    ts: str,
    tie: str,
    carry: Sequence[str],
    prefix: str = "prev_",
    bucket_micros: int | None = HOUR_MICROS,
) -> DataFrame:
    """Add ``prefix + c`` for each carried column: its value on the previous row of
    the same key in (ts, tie) order, plus ``has_prev``.

    Rows must have non-null key and ts.  The big input is shuffled once, on
    (key, bucket); the carry-in of each bucket (the last row of the previous
    non-empty bucket) comes from a per-bucket aggregate with map-side combine.
    Without buckets (``None``), one task reads all rows of a key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    carry = list(carry)
    if bucket_micros is None:
        w = Window.partitionBy(*keys).orderBy(F.col(ts), F.col(tie))
        return df.withColumns({prefix + c: F.lag(c).over(w) for c in carry} | {"has_prev": F.row_number().over(w) > 1})
    df = df.withColumn(_B, _bucket(ts, bucket_micros))

    last = df.groupBy(*keys, _B).agg(
        F.max_by(F.struct(*[F.col(c) for c in carry]), order_key(ts, tie)).alias("_last")
    )
    carry_in = last.withColumn(
        "_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy(_B))
    ).select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col(_B).alias("_k_b"), "_carry")

    # Null-safe on the keys, so a NULL group (e.g. rows without a method) is a group of its own.
    cond = [df[k].eqNullSafe(carry_in[f"_k_{k}"]) for k in keys] + [df[_B] == carry_in["_k_b"]]
    joined = df.join(carry_in, cond, "left").drop(*[f"_k_{k}" for k in keys], "_k_b")
    w = Window.partitionBy(*keys, _B).orderBy(F.col(ts), F.col(tie))
    first = F.row_number().over(w) == 1
    out = joined.withColumn("_first", first)
    cols = {}
    for c in carry:
        cols[prefix + c] = F.when(F.col("_first"), F.col(f"_carry.{c}")).otherwise(F.lag(c).over(w))
    cols["has_prev"] = ~F.col("_first") | F.col("_carry").isNotNull()
    return out.withColumns(cols).drop("_first", "_carry", _B)


def with_neighbours(
    df: DataFrame, key: str, ts: str, tie: str, value: str, bucket_micros: int = HOUR_MICROS
) -> DataFrame:
    """Distinct rows with ``previous_<value>`` and ``next_<value>``: those of the rows
    just before and after in (ts, tie) order of the same key, null where there is none.

    Copies of a row share (ts, tie), so they lie next to each other and are dropped
    on the way.  Each (key, bucket) partition receives the last row before it and
    the first one after it, so the input is shuffled once and no key is gathered.
    """
    base = df.withColumn(_B, _bucket(ts, bucket_micros))
    row = F.struct(F.col(ts), F.col(tie), F.col(value))
    ends = base.groupBy(key, _B).agg(
        F.min_by(row, order_key(ts, tie)).alias("_first"), F.max_by(row, order_key(ts, tie)).alias("_last")
    )
    buckets = Window.partitionBy(key).orderBy(_B)
    halo = (
        ends.select(key, _B, F.array(F.lag("_last").over(buckets), F.lead("_first").over(buckets)).alias("_near"))
        .select(key, _B, F.explode(F.array_compact("_near")).alias("_row"))
        .select(key, _B, "_row.*", F.lit(True).alias("_halo"))
    )
    both = base.withColumn("_halo", F.lit(False)).unionByName(halo, allowMissingColumns=True)
    w = Window.partitionBy(key, _B).orderBy(ts, tie)
    once = both.withColumn("_copy", F.lag(tie).over(w).eqNullSafe(F.col(tie))).where(~F.col("_copy"))
    return (
        once.withColumns({f"previous_{value}": F.lag(value).over(w), f"next_{value}": F.lead(value).over(w)})
        .where(~F.col("_halo"))
        .drop("_copy", "_halo", _B)
    )


def rolling_rows(
    df: DataFrame,
    key: str,
    ts: str,
    tie: str,
    value: str,
    preceding: int,
    aggs: dict[str, callable],
    bucket_micros: int | None = HOUR_MICROS,
) -> DataFrame:
    """Aggregates over each row and up to ``preceding`` rows before it of the same key.

    ``aggs`` maps output names to functions of the value column (e.g.
    ``F.stddev_pop``).  Each (key, bucket) partition receives a halo: the last
    ``preceding`` rows before the bucket, gathered from per-bucket tails (at most
    ``preceding`` rows per bucket, which is little where buckets hold many more).
    Without buckets (``None``), one task reads all rows of a key.
    """
    if bucket_micros is None:
        w = Window.partitionBy(key).orderBy(F.col(ts), F.col(tie)).rowsBetween(-preceding, 0)
        return df.withColumns({name: fn(F.col(value)).over(w) for name, fn in aggs.items()})
    base = df.withColumn(_B, _bucket(ts, bucket_micros))
    row = F.struct(F.col(ts).alias("ts"), F.col(tie).alias("tie"), F.col(value).alias("v"))

    tail_w = Window.partitionBy(key, _B).orderBy(F.col(ts).desc(), F.col(tie).desc())
    tails = (
        base.withColumn("_rk", F.row_number().over(tail_w))
        .where(F.col("_rk") <= preceding)
        .groupBy(key, _B)
        .agg(F.collect_list(row).alias("_tail"))
    )
    prior = Window.partitionBy(key).orderBy(_B).rowsBetween(-preceding, -1)
    halo = (
        tails.withColumn("_prior", F.flatten(F.collect_list("_tail").over(prior)))
        .select(key, _B, F.explode(F.slice(F.reverse(F.array_sort("_prior")), 1, preceding)).alias("_h"))
        .select(
            key,
            _B,
            F.col("_h.ts").alias(ts),
            F.col("_h.tie").alias(tie),
            F.col("_h.v").alias(value),
            F.lit(True).alias("_halo"),
        )
    )
    main = base.withColumn("_halo", F.lit(False))
    both = main.unionByName(halo, allowMissingColumns=True)
    w = Window.partitionBy(key, _B).orderBy(F.col(ts), F.col(tie)).rowsBetween(-preceding, 0)
    return (
        both.withColumns({name: fn(F.col(value)).over(w) for name, fn in aggs.items()})
        .where(~F.col("_halo"))
        .drop("_halo", _B)
    )


def rolling_time_sums(
    df: DataFrame,
    key: str,
    ts: str,
    span_micros: int,
    sums: dict[str, Column],
    bucket_micros: int = DAY_MICROS,
) -> DataFrame:
    """For each row, sums of the given columns over the rows of the same key with
    ts in (this ts - span, this ts], itself and equal-ts rows included.

    Computed as a running sum of entries (+v at ts) and exits (-v at ts + span),
    so no row ever needs the other rows of its frame: each (key, bucket) takes a
    running sum within the bucket plus the net total of all earlier buckets.
    """
    names = list(sums)
    entries = df.withColumns({f"_w_{n}": c.cast("long") for n, c in sums.items()}).withColumn(
        "_exit", F.lit(False)
    )
    exits = entries.select(
        F.col(key),
        F.timestamp_micros(micros(ts) + F.lit(span_micros)).alias(ts),
        *[(-F.col(f"_w_{n}")).alias(f"_w_{n}") for n in names],
        F.lit(True).alias("_exit"),
    )
    events = entries.unionByName(exits, allowMissingColumns=True).withColumn(_B, _bucket(ts, bucket_micros))

    totals = events.groupBy(key, _B).agg(*[F.sum(f"_w_{n}").alias(f"_t_{n}") for n in names])
    before = Window.partitionBy(key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        key, _B, *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_c_{n}") for n in names]
    )
    w = Window.partitionBy(key, _B).orderBy(micros(ts)).rangeBetween(Window.unboundedPreceding, 0)
    return (
        events.join(carry, [key, _B], "left")
        .withColumns({n: F.col(f"_c_{n}") + F.sum(f"_w_{n}").over(w) for n in names})
        .where(~F.col("_exit"))
        .drop("_exit", _B, *[f"_w_{n}" for n in names], *[f"_c_{n}" for n in names])
    )
