"""Streaming building blocks shared by the live jobs.

Sources: the tick topic is read through Kafka when a broker is configured, or
from a folder of landed message files with the same columns (partition,
offset, key, value, append time) for replay.  Sinks write each micro-batch into
its own ``batch_id=N`` partition with overwrite, so a replayed micro-batch
replaces its rows instead of adding them, and a restart from the checkpoint
continues with the next batch id.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailrisk.config import DEFAULT_PARAMS, WATERMARK_DELAY, WINDOW_DURATION, RiskParams
from tailrisk.functions.columns import order_key
from tailrisk.operators import montecarlo as mc
from tailrisk.sources.tables import SCHEMAS
from tailrisk.workspace import materialize

# Topic partition and offset packed into one ordering value: offsets below 2^48.
_OFFSET_BITS = 48


def message_stream(spark: SparkSession, path: str | None = None, kafka: dict[str, str] | None = None) -> DataFrame:
    """The tick topic as a stream of (msg_partition, msg_offset, msg_key,
    msg_value, msg_time): from Kafka (``kafka`` holds the reader options, e.g.
    ``kafka.bootstrap.servers`` and ``subscribe``) or from landed files.

    Landed files may be few and large, and one task reads each of their row groups.
    Their messages are dealt out by topic position, so that all tasks decode them."""
    if kafka:
        raw = spark.readStream.format("kafka").options(**kafka).load()
        return raw.select(
            F.col("partition").alias("msg_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("key").alias("msg_key"),
            F.col("value").alias("msg_value"),
            F.col("timestamp").alias("msg_time"),
        )
    return file_stream(spark, path, SCHEMAS["tick_messages"]).repartition("msg_partition", "msg_offset")


def file_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A stream of Parquet files under ``path``; a path naming a single file
    streams that file from its folder."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def tick_file_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    return file_stream(spark, path, SCHEMAS["trade_ticks"], files_per_batch)


def message_tie():
    """Arrival order within the topic: partition, then offset."""
    return F.col("msg_partition").cast("long") * F.lit(1 << _OFFSET_BITS) + F.col("msg_offset")


def windowed_prices(
    ticks: DataFrame,
    tie: str = "seq",
    duration: str = WINDOW_DURATION,
    watermark: str | None = WATERMARK_DELAY,
) -> DataFrame:
    """Last price per symbol and event-time window, state bounded by a watermark.
    The last tick is the one with greatest (ts, tie)."""
    if watermark:
        ticks = ticks.withWatermark("ts", watermark)
    key = order_key("ts", tie)
    return (
        ticks.groupBy("symbol", F.window("ts", duration).alias("w"))
        .agg(F.max_by(F.struct("price", "ts", F.col(tie).alias("tie")), key).alias("last"), F.count("*").alias("ticks"))
        .select(
            "symbol",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            F.col("last.price").alias("current_price"),
            F.col("last.ts").alias("tick_ts"),
            F.col("last.tie").alias("tick_tie"),
            "ticks",
        )
    )


def with_lateness(
    ticks: DataFrame,
    newest_before: int | None = None,
    duration: str = WINDOW_DURATION,
    watermark: str = WATERMARK_DELAY,
) -> DataFrame:
    """Stored ticks with ``late``: whether their window had closed when they
    arrived, by a watermark that follows every single tick.

    A window is closed once a tick has arrived whose ts is past the window's end
    by the watermark's delay.  The greatest ts is carried from one arrival minute
    to the next, so that a task sorts only the ticks of one minute.
    ``newest_before`` is the greatest ts, in microseconds, of ticks taken up before
    all of these."""
    ticks = ticks.withColumn("_minute", F.floor(F.unix_seconds("received_at") / 60))
    before = Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = ticks.groupBy("_minute").agg(F.max("ts").alias("_newest"))
    minutes = minutes.select("_minute", F.max("_newest").over(before).alias("_before"))
    within = Window.partitionBy("_minute").orderBy("received_at", "seq").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.timestamp_micros(F.lit(newest_before).cast("long"))
    closes = F.col("_window.end") + F.expr(f"INTERVAL {watermark}")
    return (
        ticks.withColumn("_window", F.window("ts", duration))
        .withColumn("_within", F.max("ts").over(within))
        .join(minutes, "_minute")
        .withColumn("late", F.coalesce(closes <= F.greatest("_before", "_within", earlier), F.lit(False)))
        .select(*ticks.drop("_minute").columns, "late")
    )


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Idempotent per-batch write: overwrite the ``batch_id`` partition."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def risk_batch_writer(
    metrics_path: str,
    params: RiskParams = DEFAULT_PARAMS,
    volatility: DataFrame | None = None,
    fallback_sigma: float | None = None,
) -> Callable[[DataFrame, int], None]:
    """foreachBatch function: price each updated window with VaR and ES and
    append the revision to the metrics table with its window, batch id and
    calculation time.  With ``volatility`` (symbol, volatility_forecast,
    volatility_method, garch_params), each symbol uses its own forecast and
    symbols without one use ``fallback_sigma`` (default ``params.sigma``)."""
    fallback = params.sigma if fallback_sigma is None else fallback_sigma
    if volatility is not None:
        vols = volatility.select("symbol", "volatility_forecast", "volatility_method", "garch_params")
        # Risk is in proportion to the price, so each symbol's scenarios are valued once, not for each window.
        known = vols.where("volatility_forecast IS NOT NULL").withColumn("_unit", F.lit(1.0))
        valued = mc.with_monte_carlo_risk(known, "_unit", F.col("volatility_forecast"), params, "_var", "_es").drop("_unit")
        own = materialize(valued.unionByName(vols.where("volatility_forecast IS NULL"), allowMissingColumns=True))

    def write(batch: DataFrame, batch_id: int) -> None:
        if volatility is not None:
            rows = batch.join(own, "symbol", "left").withColumns(
                {
                    "volatility_method": F.coalesce(F.col("volatility_method"), F.lit("fixed")),
                    "volatility_forecast": F.coalesce(F.col("volatility_forecast"), F.lit(fallback)),
                }
            )
            priced = mc.with_monte_carlo_risk(rows, "current_price", params=replace(params, sigma=fallback)).withColumns(
                {
                    "var_95": F.coalesce(F.col("current_price") * F.col("_var"), F.col("var_95")),
                    "es_95": F.coalesce(F.col("current_price") * F.col("_es"), F.col("es_95")),
                }
            )
        else:
            rows = batch.withColumns(
                {
                    "volatility_forecast": F.lit(params.sigma),
                    "volatility_method": F.lit("fixed"),
                    "garch_params": F.lit(None).cast("string"),
                }
            )
            priced = mc.with_monte_carlo_risk(rows, "current_price", params=params)
        out = priced.select(
            F.current_timestamp().alias("ts"),
            "symbol",
            "current_price",
            "var_95",
            "es_95",
            F.lit(params.num_simulations).cast("int").alias("num_simulations"),
            F.col("volatility_forecast").cast("double"),
            F.col("volatility_method").cast("string"),
            F.col("garch_params").cast("string"),
            "window_start",
            "window_end",
            "tick_ts",
            "tick_tie",
        )
        write_batch_partition(out, metrics_path, batch_id)

    return write


def final_revisions(metrics: DataFrame) -> DataFrame:
    """Each window's last revision (greatest batch id) from an appended metrics table."""
    return (
        metrics.groupBy("symbol", "window_start")
        .agg(F.max_by(F.struct(*[c for c in metrics.columns if c not in ("symbol", "window_start")]), "batch_id").alias("_r"))
        .select("symbol", "window_start", "_r.*")
    )
