"""Named jobs: each reads the stored tables under a data folder and returns its result.

Every job has the signature ``job(spark, data_dir, **parameters) -> DataFrame``.
Jobs that maintain a table (daily P&L, backtest results, risk metrics, breach
log, volatility table) write it under the session's checkpoint folder and
return what they wrote.
"""
