"""Parameters and output locations shared by the named jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from pyspark.sql import DataFrame

from tailrisk.workspace import ensure_checkpoint_dir, input_tag, workspace_path

UTC = dt.timezone.utc

# The stored dataset covers 4 March to 28 April 2024; reports and backtests
# default to its close, midnight UTC on 29 April 2024.
PERIOD_CLOSE = dt.datetime(2024, 4, 29, 0, 0, tzinfo=UTC)

# Default backtest lookback, in days.
BACKTEST_LOOKBACK_DAYS = 30


def output_path(spark: SparkSession, table: str, data_dir: str) -> str:
    """Where a job writes ``table`` for the input folder ``data_dir``."""
    return workspace_path(spark, "tables", table, input_tag(data_dir))


def fixed(df: DataFrame) -> DataFrame:
    """Materialize an intermediate result that is read more than once into the
    reliable checkpoint folder, cutting its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
