"""tailrisk: market-risk analytics as Spark DataFrame jobs.

Turns trade ticks and feed messages into windowed prices, Monte Carlo and
historical Value-at-Risk and Expected Shortfall, realized and GARCH volatility,
VaR backtests with the Kupiec test, and portfolio reports.  Every operator is a
``DataFrame -> DataFrame`` function that runs on the caller's SparkSession, so
batch jobs and Structured Streaming share the same transforms.
"""

from tailrisk.config import RiskParams, DEFAULT_PARAMS

__all__ = ["RiskParams", "DEFAULT_PARAMS"]
