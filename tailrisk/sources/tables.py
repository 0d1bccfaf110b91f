"""The stored tables of the risk system, read with explicit schemas.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Schemas are
declared, never inferred, so a reader only asks the scan for the columns it
uses and filters reach the Parquet reader as pushed predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "trade_ticks": (
        "seq BIGINT, symbol STRING, price DOUBLE, ts TIMESTAMP, volume BIGINT, received_at TIMESTAMP"
    ),
    "tick_messages": (
        "msg_partition INT, msg_offset BIGINT, msg_key BINARY, msg_value BINARY, msg_time TIMESTAMP"
    ),
    "feed_frames": (
        "frame_id BIGINT, connection_id STRING, received_at TIMESTAMP, payload STRING"
    ),
    "risk_metrics": (
        "metric_id BIGINT, ts TIMESTAMP, symbol STRING, current_price DOUBLE, var_95 DOUBLE, es_95 DOUBLE, "
        "num_simulations INT, volatility_forecast DOUBLE, volatility_method STRING, garch_params STRING, "
        "window_start TIMESTAMP, window_end TIMESTAMP, batch_id BIGINT"
    ),
    "backtest_results": (
        "result_id BIGINT, test_date DATE, symbol STRING, lookback_days INT, breach_count INT, "
        "total_observations INT, breach_rate DOUBLE, expected_breach_rate DOUBLE, kupiec_lr_stat DOUBLE, "
        "test_passed BOOLEAN, created_at TIMESTAMP"
    ),
    "booked_pnl": (
        "pnl_id BIGINT, ts TIMESTAMP, symbol STRING, opening_price DOUBLE, closing_price DOUBLE, "
        "actual_return DOUBLE, actual_pnl DOUBLE, position_size INT"
    ),
    "positions": (
        "position_id BIGINT, book STRING, symbol STRING, quantity INT, opened_at TIMESTAMP"
    ),
    "instruments": (
        "instrument_id BIGINT, symbol STRING, venue STRING, currency STRING, updated_at TIMESTAMP"
    ),
    "fx_rates": (
        "rate_id BIGINT, ts TIMESTAMP, currency STRING, usd_rate DOUBLE"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
