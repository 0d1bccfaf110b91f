"""Trading books in US dollars: daily value, joint scenarios, risk and its backtest.

Prices and exchange rates come at no fixed hours.  Each market day takes the latest
ones up to its end, however old.  The result is a short table, one row per symbol
with an array over all market days, so its size follows the calendar and the number
of symbols, not the ticks.  Positions of one symbol in a book are summed before they
meet that table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailrisk.functions.arrays import array_mean, array_quantile, array_shortfall, array_var, tail_above
from tailrisk.functions.columns import is_usable_price, order_key, utc_day
from tailrisk.operators.backtest import backtest_stats
from tailrisk.operators.screening import sound_ticks
from tailrisk.workspace import materialize, ship_package

# A book's VaR is tested on days with at least this many earlier scenarios.
MIN_SCENARIOS = 20
# Share of a book's gross value below which two amounts count as equal.
ROUNDING = 1e-12


def latest_by_day(rows: DataFrame, key: str, ts: str, tie: str, value: str, calendar: DataFrame) -> DataFrame:
    """As-of join with a calendar: (key, day, value) for each of its days from a
    key's first row on, with the value of the key's latest row, by (ts, tie), up to
    the end of that day.

    ``calendar`` is one row with an ascending array ``days``.  Rows are reduced to
    one per key and day first; each of these then covers the days until the next."""
    newest = rows.groupBy(key, utc_day(ts).alias("_from")).agg(F.max_by(value, order_key(ts, tie)).alias(value))
    until = F.lead("_from").over(Window.partitionBy(key).orderBy("_from"))
    covered = F.filter("days", lambda day: (day >= F.col("_from")) & (F.col("_until").isNull() | (day < F.col("_until"))))
    return newest.withColumn("_until", until).crossJoin(F.broadcast(calendar)).select(key, F.explode(covered).alias("day"), value)


def usd_histories(ticks: DataFrame, instruments: DataFrame, rates: DataFrame) -> DataFrame:
    """(symbol, days, usd_closes, moves), one row per symbol with a price in dollars.

    ``days`` are the market days: those with a sound tick of any symbol.  usd_closes
    has the symbol's closing price on each, null before the first known one.  moves
    has its relative change to each day from the one before, 0 where unknown.
    """
    sound = materialize(
        sound_ticks(ticks.select("seq", "symbol", "ts", "price"))
        .groupBy("symbol", utc_day("ts").alias("_day"))
        .agg(F.max_by(F.struct("ts", "seq", "price"), order_key("ts", "seq")).alias("_last"))
        .select("symbol", "_last.*")
    )
    calendar = materialize(sound.agg(F.array_sort(F.collect_set(utc_day("ts"))).alias("days")))
    closes = latest_by_day(sound, "symbol", "ts", "seq", "price", calendar)
    usable = rates.where(is_usable_price("usd_rate"))
    usd_rates = latest_by_day(usable, "currency", "ts", "rate_id", "usd_rate", calendar)
    currencies = instruments.groupBy("symbol").agg(
        F.max_by("currency", order_key("updated_at", "instrument_id")).alias("currency")
    )
    rate = F.when(F.col("currency") == "USD", F.lit(1.0)).otherwise(F.col("usd_rate"))
    in_usd = (
        closes.join(currencies, "symbol")
        .join(usd_rates, ["currency", "day"], "left")
        .select("symbol", "day", (F.col("price") * rate).alias("usd_close"))
        .where("usd_close IS NOT NULL")
    )
    # Once known, a price stays known, so the days without one all come first.
    known = in_usd.groupBy("symbol").agg(F.array_sort(F.collect_list(F.struct("day", "usd_close"))).alias("_known"))
    missing = F.array_repeat(F.lit(None).cast("double"), F.size("days") - F.size("_known"))
    later = F.slice("usd_closes", F.lit(2), F.size("days") - 1)
    earlier = F.slice("usd_closes", F.lit(1), F.size("days") - 1)
    moves = F.zip_with(later, earlier, lambda close, before: F.coalesce(close / before - 1, F.lit(0.0)))
    return materialize(
        known.crossJoin(F.broadcast(calendar))
        .withColumn("usd_closes", F.concat(missing, F.col("_known.usd_close")))
        .select("symbol", "days", "usd_closes", moves.alias("moves"))
    )


def book_holdings(positions: DataFrame, histories: DataFrame) -> DataFrame:
    """(book, symbol, positions, quantity, days, usd_closes, moves): positions with a
    quantity and a known price, summed over each book's lots of a symbol."""
    held = positions.where("quantity IS NOT NULL").groupBy("book", "symbol")
    return held.agg(F.count("*").alias("positions"), F.sum("quantity").alias("quantity")).join(histories, "symbol")


def book_daily_pnl(positions: DataFrame, histories: DataFrame) -> DataFrame:
    """(book, day, positions, value_usd, pnl_usd): every book marked to market on each
    market day on which one of its positions has a value."""
    before = F.concat(F.array(F.lit(None).cast("double")), "usd_closes")
    days = F.arrays_zip("days", "usd_closes", before.alias("before"))
    return (
        book_holdings(positions, histories)
        .select("book", "positions", "quantity", F.inline(days).alias("day", "usd_close", "before"))
        .where("usd_close IS NOT NULL")
        .groupBy("book", "day")
        .agg(
            F.sum("positions").alias("positions"),
            F.sum(F.col("quantity") * F.col("usd_close")).alias("value_usd"),
            F.sum(F.col("quantity") * F.coalesce(F.col("usd_close") - F.col("before"), F.lit(0.0))).alias("pnl_usd"),
        )
    )


def position_values(positions: DataFrame, histories: DataFrame) -> DataFrame:
    """(position_id, book, symbol, value_usd, moves) of every position with a value
    on the last market day."""
    value = F.col("quantity") * F.element_at("usd_closes", -1)
    return positions.join(histories, "symbol").select("position_id", "book", "symbol", value.alias("value_usd"), "moves").where(
        "value_usd IS NOT NULL"
    )


def book_losses(values: DataFrame) -> DataFrame:
    """(book, losses): what a book loses in each joint scenario, in which all symbols
    move as they did on one market day; an ascending array of (loss, scenario)."""
    by_symbol = values.groupBy("book", "symbol").agg(F.sum("value_usd").alias("_value"), F.first("moves").alias("moves"))
    return (
        by_symbol.select("book", "_value", F.posexplode("moves").alias("scenario", "_move"))
        .groupBy("book", "scenario")
        .agg(F.sum(-F.col("_value") * F.col("_move")).alias("loss"))
        .groupBy("book")
        .agg(F.array_sort(F.collect_list(F.struct("loss", "scenario"))).alias("losses"))
    )


def book_var(positions: DataFrame, histories: DataFrame, confidence: float = 0.95) -> DataFrame:
    """(book, positions, value_usd, scenarios, var_95, es_95, undiversified_var).

    var_95 and es_95 come from the book's summed losses, so hedges count;
    undiversified_var adds up what its positions would show on their own."""
    values = position_values(positions, histories)
    long_var = array_var(F.array_sort(F.transform("moves", lambda move: -move)), confidence)
    short_var = array_var(F.array_sort("moves"), confidence)
    alone = F.abs("value_usd") * F.when(F.col("value_usd") < 0, short_var).otherwise(long_var)
    totals = values.groupBy("book").agg(
        F.count("*").alias("positions"), F.sum("value_usd").alias("value_usd"),
        F.first(F.size("moves")).alias("scenarios"), F.sum(alone).alias("undiversified_var"),
    )
    losses = F.col("losses.loss")
    return totals.join(book_losses(values), "book", "left").select(
        "book", "positions", "value_usd", "scenarios",
        array_var(losses, confidence).alias("var_95"), array_shortfall(losses, confidence).alias("es_95"), "undiversified_var",
    )


def tail_attribution(positions: DataFrame, histories: DataFrame, confidence: float = 0.95) -> DataFrame:
    """(position_id, book, symbol, value_usd, es_contribution, share): each position's
    mean loss over the scenarios that make up its book's Expected Shortfall."""
    values = position_values(positions, histories)
    threshold = array_quantile(F.col("losses.loss"), confidence)
    tail = tail_above(F.col("losses"), threshold, lambda scenario: scenario["loss"])
    tails = materialize(book_losses(values).select("book", tail["scenario"].alias("_tail")))
    mean_move = array_mean(F.transform("_tail", lambda scenario: F.get("moves", scenario)))
    parts = materialize(
        values.join(tails, "book").select(
            "position_id", "book", "symbol", "value_usd", (-F.col("value_usd") * mean_move).alias("es_contribution")
        )
    )
    totals = parts.groupBy("book").agg(F.sum("es_contribution").alias("_total"))
    share = F.when(F.col("_total") > 0, F.col("es_contribution") / F.col("_total"))
    return parts.join(totals, "book").select(*parts.columns, share.alias("share"))


def _forecasts_of(values: np.ndarray, known: np.ndarray, gross: np.ndarray, confidence: float) -> pd.DataFrame:
    """Forecasts of one book.  ``values[d, s]`` is its gain in scenario s (the move to
    market day s + 1) at the prices of day d."""
    rows = []
    for day in range(MIN_SCENARIOS + 1, len(known)):
        if known[day - 1]:
            losses = np.sort(-values[day - 1, : day - 1])
            at = (len(losses) - 1) * confidence
            low, high = losses[int(np.floor(at))], losses[int(np.ceil(at))]
            rows.append((day, max(low + (at - np.floor(at)) * (high - low), 0.0), gross[day - 1] * ROUNDING))
    return pd.DataFrame(rows, columns=["at", "forecast", "rounding"])


def book_var_forecasts(positions: DataFrame, histories: DataFrame, confidence: float = 0.95) -> DataFrame:
    """(book, day, forecast, rounding): each book's VaR for a market day from what was
    known on the one before, its prices and the scenarios up to it.

    Gains of all days in all scenarios are the product of the book's values by day
    with its symbols' moves.  It is added up block by block of symbols, so a task
    holds one matrix of days by days whatever the size of the book."""
    ship_package(positions.sparkSession)

    def forecasts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        book = gains = known = gross = days = None
        for batch in batches:
            for name, block in batch.groupby("book", sort=False):
                if name != book:
                    if book is not None:
                        found = _forecasts_of(gains, known, gross, confidence)
                        yield found.assign(book=book, day=[days[i] for i in found["at"]]).drop(columns="at")
                    book, days = name, block["days"].iloc[0]
                    gains, known, gross = np.zeros((len(days), len(days) - 1)), np.zeros(len(days), int), np.zeros(len(days))
                closes = np.array(block["usd_closes"].tolist(), float)
                values = np.nan_to_num(closes) * block["quantity"].to_numpy(float)[:, None]
                gains += values.T @ np.array(block["moves"].tolist(), float).reshape(len(block), -1)
                known += (~np.isnan(closes)).sum(axis=0)
                gross += np.abs(values).sum(axis=0)
        if book is not None:
            found = _forecasts_of(gains, known, gross, confidence)
            yield found.assign(book=book, day=[days[i] for i in found["at"]]).drop(columns="at")

    return (
        book_holdings(positions, histories)
        .select("book", "quantity", "days", "usd_closes", "moves")
        .repartition("book")
        .sortWithinPartitions("book")
        .mapInPandas(forecasts, "forecast double, rounding double, book string, day date")
    )


def book_backtest_log(positions: DataFrame, histories: DataFrame, confidence: float = 0.95) -> DataFrame:
    """(book, day, forecast, loss, breach) for every day on which a book is tested."""
    breach = F.col("loss") > F.col("forecast") + F.col("rounding")
    return (
        book_var_forecasts(positions, histories, confidence)
        .join(book_daily_pnl(positions, histories), ["book", "day"])
        .withColumn("loss", -F.col("pnl_usd"))
        .select("book", "day", "forecast", "loss", breach.alias("breach"))
    )


def book_backtest(log: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Breaches, rates, Kupiec statistic and verdict of every book in the log."""
    flagged = log.select("book", F.col("breach").cast("int").alias("actual_loss"), F.lit(0).alias("var_95"))
    return backtest_stats(flagged, ["book"], confidence)
