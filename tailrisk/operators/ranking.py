"""Dense 1..n numbering of a whole table in a given order, without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailrisk.workspace import materialize

# monotonically_increasing_id() holds the partition above this many bits of position.
_ID_BITS = 33


def rank_by(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number rows 1..n in ``order`` (which must be a total order).

    A global ``row_number()`` with no partition runs in one task.  Instead the
    table is range-partitioned on the order (Spark samples the bounds, so a
    large table spreads evenly), sorted within partitions, and each row's rank
    is its position in its partition plus the row count of all earlier
    partitions, taken from a table with one row per partition.

    Every run of a range partitioning samples bounds of its own, so the
    partitioned rows are stored once, with their positions, and both the row
    counts and the ranks come from that copy.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, 1)
    ordered = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    placed = materialize(ordered.withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", _ID_BITS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy(part.alias("_part"))
        .agg(F.count("*").alias("_rows"))
        .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    )
    position = F.col("_place") - F.shiftleft("_part", _ID_BITS)
    return (
        placed.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_before") + position + 1).cast("int"))
        .drop("_part", "_place", "_before")
    )
