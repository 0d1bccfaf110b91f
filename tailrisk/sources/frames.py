"""Feed frames: JSON text frames from the market-data feed, turned into ticks.

A trade frame is ``{"type": "trade", "data": [{"s", "p", "t", "v", ...}, ...]}``.
Only frames whose type is exactly "trade" carry ticks.  Each trade element is
judged alone: one missing or mistyped field drops that trade, never the rest
of its frame.  Works on batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailrisk.sources.messages import json_integer, json_number, json_string, json_type, parse_document


def frame_kind(payload: str = "payload"):
    """'trade', another type name, 'untyped', 'no_data' or 'unparsable'."""
    doc = parse_document(F.col(payload))
    typ = json_string(doc, "type")
    data_type = json_type(F.try_variant_get(doc, "$.data", "variant"))
    return (
        F.when(doc.isNull(), F.lit("unparsable"))
        .when(typ.isNull(), F.lit("untyped"))
        .when(typ != F.lit("trade"), typ)
        .when(~F.coalesce(data_type.startswith("ARRAY"), F.lit(False)), F.lit("no_data"))
        .otherwise(F.lit("trade"))
    )


def frame_ticks(frames: DataFrame) -> DataFrame:
    """(frame_id, trade_index, symbol, price, ts, volume): one row per well-formed
    trade of a trade frame; trade_index is the position in ``data`` counting
    dropped elements."""
    trades = (
        frames.select("frame_id", parse_document(F.col("payload")).alias("_doc"))
        .where(json_string(F.col("_doc"), "type") == F.lit("trade"))
        .select(
            "frame_id",
            F.posexplode(F.try_variant_get(F.col("_doc"), "$.data", "array<variant>")).alias("trade_index", "_t"),
        )
    )
    t = F.col("_t")
    ticks = trades.select(
        "frame_id",
        F.col("trade_index").cast("int").alias("trade_index"),
        json_string(t, "s").alias("symbol"),
        json_number(t, "p").alias("price"),
        json_integer(t, "t").alias("_millis"),
        json_number(t, "v").alias("_v"),
    )
    return ticks.where(
        F.col("symbol").isNotNull() & F.col("price").isNotNull() & F.col("_millis").isNotNull()
    ).select(
        "frame_id",
        "trade_index",
        "symbol",
        "price",
        F.timestamp_millis("_millis").alias("ts"),
        F.col("_v").try_cast("bigint").alias("volume"),
    )


def empty_frame_counts(frames: DataFrame) -> DataFrame:
    """Frames that gave no ticks, counted by kind (type name, 'unparsable', ...)."""
    with_ticks = frame_ticks(frames).select("frame_id").distinct()
    return (
        frames.join(with_ticks, "frame_id", "left_anti")
        .groupBy(frame_kind().alias("kind"))
        .agg(F.count("*").alias("frames"))
    )
