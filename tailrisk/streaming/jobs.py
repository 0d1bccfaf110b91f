"""Named streaming jobs.  Each runs its stream until the available input is
drained (``availableNow``), then returns the result table it maintains; run
again with the same checkpoint it resumes and adds nothing twice.  The
``start_*`` functions start the same pipelines as long-running queries."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tailrisk.config import DEFAULT_PARAMS, TRIGGER_INTERVAL, WINDOW_DURATION, RiskParams
from tailrisk.operators.ticks import distinct_ticks
from tailrisk.plans.common import output_path
from tailrisk.plans.market import stored_volatility
from tailrisk.sources import read_table
from tailrisk.sources.messages import decode_messages, decode_ticks, split_decoded
from tailrisk.sources.tables import SCHEMAS, table_path
from tailrisk.streaming.live import (
    file_stream,
    final_revisions,
    message_stream,
    message_tie,
    risk_batch_writer,
    windowed_prices,
    with_lateness,
    write_batch_partition,
)
from tailrisk.workspace import ensure_checkpoint_dir, path_exists


def _drain(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _decoded_messages(stream: DataFrame) -> DataFrame:
    """Decoded ticks keeping the topic position as the tie-breaker."""
    decoded = decode_ticks(stream)
    return decoded.withColumn("_tie", message_tie())


# -- inspection tap ----------------------------------------------------------


def tick_stream_tap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of the tick topic decoded and passed through in append
    mode, bad ones with null fields, text never cut short."""
    out = output_path(spark, "tick_tap", data_dir)
    ckpt = output_path(spark, "tick_tap_checkpoint", data_dir)
    tap = decode_ticks(message_stream(spark, table_path(data_dir, "tick_messages"))).drop("valid")
    q = (
        tap.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", ckpt)
        .trigger(availableNow=True)
        .start(out)
    )
    _drain(q)
    return spark.read.parquet(out).select("msg_partition", "msg_offset", "symbol", "price", "ts", "volume")


def start_tick_stream_tap(spark: SparkSession, source: DataFrame, interval: str = "10 seconds") -> StreamingQuery:
    """Console tap for live inspection, untruncated."""
    return (
        decode_ticks(source)
        .writeStream.outputMode("append")
        .format("console")
        .option("truncate", "false")
        .trigger(processingTime=interval)
        .start()
    )


# -- ingest ------------------------------------------------------------------


def _ingest_writer(quarantine_path: str, ticks_path: str | None = None):
    """foreachBatch function: unusable messages go to quarantine with their raw
    bytes, usable ones to the tick table if there is one.  Messages are decoded
    for each of the two writes, which needs no copy of the batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        good, bad = split_decoded(decode_messages(batch))
        if ticks_path:
            write_batch_partition(good, ticks_path, batch_id)
        write_batch_partition(bad, quarantine_path, batch_id)

    return write


def tick_ingest_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land valid ticks from the tick topic into the tick table and quarantine
    the rest with raw bytes; each micro-batch overwrites its own partition, so
    restarts and replays neither lose nor repeat a message."""
    ticks_path = output_path(spark, "ingested_ticks", data_dir)
    quarantine = output_path(spark, "ingest_quarantine", data_dir)
    ckpt = output_path(spark, "ingest_checkpoint", data_dir)
    q = (
        message_stream(spark, table_path(data_dir, "tick_messages"))
        .writeStream.foreachBatch(_ingest_writer(quarantine, ticks_path))
        .option("checkpointLocation", ckpt)
        .trigger(availableNow=True)
        .start()
    )
    _drain(q)
    return spark.read.parquet(ticks_path).select("msg_partition", "msg_offset", "symbol", "price", "ts", "volume")


# -- live risk ---------------------------------------------------------------


def _quarantine_query(source: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keeps the messages that the live job cannot use.  A stream of its own, as
    the windowed aggregation passes on only windows."""
    return (
        source.writeStream.foreachBatch(_ingest_writer(path))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": TRIGGER_INTERVAL}))
        .start()
    )


def _live_risk_query(
    spark: SparkSession,
    source: DataFrame,
    metrics_path: str,
    checkpoint: str,
    params: RiskParams,
    volatility: DataFrame | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    ticks = _decoded_messages(source).where("valid")
    prices = windowed_prices(ticks, tie="_tie")
    writer = prices.writeStream.outputMode("update").foreachBatch(
        risk_batch_writer(metrics_path, params, volatility)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": TRIGGER_INTERVAL}))
    return writer.start()


def start_live_risk_stream(
    spark: SparkSession,
    metrics_path: str,
    quarantine_path: str,
    checkpoint: str,
    kafka: dict[str, str] | None = None,
    landing_path: str | None = None,
    params: RiskParams = DEFAULT_PARAMS,
) -> tuple[StreamingQuery, StreamingQuery]:
    """The live job: tick topic to 30-second last prices per symbol, VaR and
    ES, appended to the metrics table every 30 seconds in update mode, and
    unusable messages to the quarantine."""
    source = message_stream(spark, landing_path, kafka)
    return (
        _live_risk_query(spark, source, metrics_path, f"{checkpoint}/risk", params),
        _quarantine_query(source, quarantine_path, f"{checkpoint}/quarantine"),
    )


def _metrics_result(spark: SparkSession, metrics_path: str) -> DataFrame:
    final = final_revisions(spark.read.parquet(metrics_path))
    return final.select(
        "symbol",
        "window_start",
        "window_end",
        "current_price",
        "tick_ts",
        "var_95",
        "es_95",
        "num_simulations",
        "volatility_forecast",
        "volatility_method",
        "batch_id",
    )


def live_risk_stream_job(spark: SparkSession, data_dir: str, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Run the live job over the landed tick topic until drained; each
    window's final revision from the appended metrics table.  Messages that are
    no usable ticks are kept in ``live_quarantine`` with their raw bytes."""
    ensure_checkpoint_dir(spark)
    metrics_path = output_path(spark, "live_risk_metrics", data_dir)
    ckpt = output_path(spark, "live_risk_checkpoint", data_dir)
    source = message_stream(spark, table_path(data_dir, "tick_messages"))
    quarantine = output_path(spark, "live_quarantine", data_dir)
    risk = _live_risk_query(spark, source, metrics_path, ckpt, params, trigger={"availableNow": True})
    _drain(_quarantine_query(source, quarantine, f"{ckpt}_quarantine", {"availableNow": True}))
    _drain(risk)
    return _metrics_result(spark, metrics_path).drop("volatility_forecast", "volatility_method", "batch_id")


def streaming_dynamic_risk_job(spark: SparkSession, data_dir: str, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """The live job with each symbol's own stored volatility forecast, falling
    back to the fixed volatility where a symbol has none."""
    ensure_checkpoint_dir(spark)
    vols = stored_volatility(spark, data_dir)
    metrics_path = output_path(spark, "dynamic_risk_metrics", data_dir)
    ckpt = output_path(spark, "dynamic_risk_checkpoint", data_dir)
    source = message_stream(spark, table_path(data_dir, "tick_messages"))
    _drain(_live_risk_query(spark, source, metrics_path, ckpt, params, vols, trigger={"availableNow": True}))
    return _metrics_result(spark, metrics_path)


# -- replay of stored ticks ---------------------------------------------------


def replay_ticks(
    spark: SparkSession,
    data_dir: str,
    name: str,
    slice_days: int,
    write: Callable[[DataFrame, int], None],
    drop_late: bool = False,
) -> DataFrame:
    """Replay stored ticks in arrival order through the windowed prices.

    Each run takes the ticks that have not landed yet, known by ``seq``, and cuts
    them once into slices of arrival time.  Each slice lands as a whole and is
    drained in one micro-batch, whatever number of files it has, before the next
    one lands; ``write`` gets every batch.  A rerun goes on where the last one
    stopped and takes up what the table has gained.  Returns all landed ticks,
    copies counted once, with their slice.

    The stream's own watermark moves only between batches.  With ``drop_late``,
    ticks whose window had closed before they arrived are marked ``late`` and
    left out of the windows, as if every tick moved the watermark."""
    ensure_checkpoint_dir(spark)
    cuts, landing, checkpoint = (output_path(spark, f"{name}_{part}", data_dir) for part in ("slices", "landing", "checkpoint"))
    schema = f"{SCHEMAS['trade_ticks']}, late BOOLEAN"
    if not path_exists(spark, f"{landing}/empty/_SUCCESS"):  # a stream needs its folder to exist
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{landing}/empty")

    def drain() -> None:
        ticks = file_stream(spark, f"{landing}/*", schema).where(~F.coalesce("late", F.lit(False))).drop("late")
        query = (
            windowed_prices(ticks, tie="seq")
            .writeStream.outputMode("update")
            .foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        _drain(query)

    drain()  # a slice that landed just before an earlier run broke off
    landed = spark.read.schema(schema).parquet(f"{landing}/*")
    ticks = distinct_ticks(read_table(spark, data_dir, "trade_ticks")).join(landed.select("seq"), "seq", "left_anti")
    if drop_late:
        ticks = with_lateness(ticks, landed.agg(F.max(F.unix_micros("ts"))).first()[0])
    else:
        ticks = ticks.withColumn("late", F.lit(False))
    number = F.floor(F.unix_seconds("received_at") / (86_400 * slice_days)).cast("int")
    run = uuid.uuid4().hex
    ticks.withColumn("slice", number).write.partitionBy("slice").parquet(f"{cuts}/{run}")
    sliced = spark.read.schema(f"{schema}, slice INT").parquet(f"{cuts}/{run}")
    for (n,) in sliced.select("slice").distinct().orderBy("slice").collect():
        sliced.where(F.col("slice") == n).drop("slice").write.parquet(f"{landing}/{n}-{run}")
        drain()
    return spark.read.schema(schema).parquet(f"{landing}/*").withColumn("slice", number)


def tick_replay_stream_job(
    spark: SparkSession, data_dir: str, params: RiskParams = DEFAULT_PARAMS, slice_days: int = 7
) -> DataFrame:
    """Stored ticks replayed as a stream in arrival order through the live
    risk pipeline (valid ticks, 30-second windows, one-minute watermark);
    each window's final revision."""
    metrics_path = output_path(spark, "replay_risk_metrics", data_dir)
    replay_ticks(spark, data_dir, "tick_replay", slice_days, risk_batch_writer(metrics_path, params))
    return final_revisions(spark.read.parquet(metrics_path)).select(
        "symbol",
        "window_start",
        "window_end",
        "current_price",
        "tick_ts",
        F.col("tick_tie").alias("tick_seq"),
        "var_95",
        "es_95",
        "num_simulations",
    )


def late_tick_handling_job(spark: SparkSession, data_dir: str, slice_days: int = 7) -> DataFrame:
    """How the one-minute watermark treats late ticks when stored ticks are
    replayed in arrival order: per slice of arrival time, the ticks that came in,
    those that a window took up, and those dropped because their window had
    closed.  Late ticks within the watermark revise their open window instead.

    A tick counts as dropped by what had arrived before it, so the length of the
    slices changes no total.  Every revision of the windows, with the number of
    ticks in it, is kept in ``lateness_windows``."""
    path = output_path(spark, "lateness_windows", data_dir)
    sliced = replay_ticks(
        spark, data_dir, "lateness", slice_days, lambda windows, batch_id: write_batch_partition(
            windows.withColumn("revised_at", F.current_timestamp()), path, batch_id
        ), drop_late=True,
    )
    window = F.struct("symbol", F.window("ts", WINDOW_DURATION)["start"])
    return sliced.withColumn("_window", window).groupBy("slice").agg(
        F.min("received_at").alias("first_arrival"),
        F.count("*").alias("input_ticks"),
        F.count_if(~F.col("late")).alias("accepted_ticks"),
        F.count_if("late").alias("dropped_late_ticks"),
        F.count_distinct(F.when(~F.col("late"), F.col("_window"))).alias("windows_updated"),
    )
