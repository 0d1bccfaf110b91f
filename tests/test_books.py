"""Screened ticks and trading books: against reference SQL, plain loops and known cases."""

from __future__ import annotations

import datetime as dt

import pytest

from tailrisk.operators import books
from tailrisk.operators.screening import screened_ticks
from tailrisk.plans import books as jobs
from tests.compare import assert_close_rows
from tests.conftest import data_dir

CASES = [
    (jobs.tick_spike_screen_job, jobs.TICK_SPIKE_SCREEN_SQL, ["seq"]),
    (jobs.book_daily_pnl_job, jobs.BOOK_DAILY_PNL_SQL, ["book", "day"]),
    (jobs.book_var_diversified_job, jobs.BOOK_VAR_DIVERSIFIED_SQL, ["book"]),
    (jobs.book_tail_attribution_job, jobs.BOOK_TAIL_ATTRIBUTION_SQL, ["position_id"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, scale, job, sql, key):
    assert_close_rows(job(spark, data_dir(scale)), sql, data_dir(scale), key)


def at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2024, 1, 1, hour, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)


def ticks(spark, rows):
    return spark.createDataFrame(rows, "seq long, symbol string, price double, ts timestamp")


def test_spikes_across_hours_and_copies(spark):
    rows = [
        (1, "A", 10.0, at(0)), (2, "A", 1000.0, at(0, 15)), (2, "A", 1000.0, at(0, 15)), (3, "A", 11.0, at(2)),
        (4, "A", 1.0, at(3)), (5, "A", 12.0, at(3)), (6, "A", 500.0, at(4)), (7, "A", 510.0, at(5)), (8, "A", 9000.0, at(6)),
        (9, "B", 5.0, at(0)), (10, "B", 50.0, at(1)), (11, "B", 5.0, at(2)), (12, None, 1.0, at(0)),
    ]
    found = {r.seq: (r.previous_price, r.next_price, r.spike) for r in screened_ticks(ticks(spark, rows)).collect()}
    assert len(found) == 11
    assert found[2] == (10.0, 11.0, True) and found[4] == (11.0, 12.0, True)
    assert [seq for seq, (*_, spike) in found.items() if spike] in ([2, 4], [4, 2])
    assert found[1] == (None, 1000.0, False) and found[8] == (510.0, None, False)


@pytest.fixture(scope="module")
def market(spark):
    """30 market days of three symbols, one of them in euros and without ticks on some days."""
    prices = {
        "A": [100 + (d * 7) % 13 for d in range(30)],
        "B": [50 - (d * 5) % 11 for d in range(30)],
        "E": [10 + d % 3 if d % 4 == 0 else None for d in range(30)],
    }
    rows = [(s, d, p) for s, series in prices.items() for d, p in enumerate(series) if p is not None]
    table = ticks(spark, [(i, s, float(p), at(d)) for i, (s, d, p) in enumerate(rows)])
    instruments = spark.createDataFrame(
        [(1, "A", "USD", at(-9)), (2, "B", "USD", at(-9)), (3, "E", "USD", at(-9)), (4, "E", "EUR", at(-8))],
        "instrument_id long, symbol string, currency string, updated_at timestamp",
    )
    rates = spark.createDataFrame(
        [(1, at(5), "EUR", 1.5), (2, at(9), "EUR", 0.0), (3, at(20), "EUR", 1.25)],
        "rate_id long, ts timestamp, currency string, usd_rate double",
    )
    closes, last, rate = {s: [] for s in prices}, {}, None
    for d in range(30):
        rate = {5: 1.5, 20: 1.25}.get(d, rate)
        for s in prices:
            last[s] = prices[s][d] if prices[s][d] is not None else last.get(s)
            closes[s].append(last[s] if s != "E" else None if rate is None else last[s] * rate)
    return books.usd_histories(table, instruments, rates), closes


def held(spark, rows):
    return spark.createDataFrame(rows, "position_id long, book string, symbol string, quantity int")


def plain_quantile(losses, q=0.95):
    losses = sorted(losses)
    at = (len(losses) - 1) * q
    low, high = losses[int(at)], losses[min(int(at) + 1, len(losses) - 1)]
    return low + (at - int(at)) * (high - low)


def moves_of(closes, upto):
    return [closes[d] / closes[d - 1] - 1 if closes[d - 1] is not None else 0.0 for d in range(1, upto)]


def test_histories_take_the_latest_price_and_rate(market):
    histories, closes = market
    found = {r.symbol: r.usd_closes for r in histories.collect()}
    assert found == {s: pytest.approx(c) if None not in c else c for s, c in closes.items()}


def test_hedges_count(spark, market):
    histories, closes = market
    positions = held(spark, [(1, "one", "A", 5), (2, "hedged", "A", 5), (3, "hedged", "A", -4), (4, "mixed", "A", 5), (5, "mixed", "B", 9), (6, "none", "A", None)])
    found = {r.book: r for r in books.book_var(positions, histories).collect()}
    assert set(found) == {"one", "hedged", "mixed"}
    assert found["one"].var_95 == pytest.approx(found["one"].undiversified_var)
    assert found["one"].var_95 == pytest.approx(plain_quantile([-5 * closes["A"][-1] * m for m in moves_of(closes["A"], 30)]))
    assert found["hedged"].var_95 == pytest.approx(found["one"].var_95 / 5)
    assert found["mixed"].var_95 < found["mixed"].undiversified_var
    parts = books.tail_attribution(positions, histories).collect()
    for book, row in found.items():
        assert sum(p.es_contribution for p in parts if p.book == book) == pytest.approx(row.es_95)
        assert sum(p.share for p in parts if p.book == book) == pytest.approx(1)
    assert next(p for p in parts if p.position_id == 3).es_contribution < 0


def test_backtest_uses_earlier_days_only(spark, market):
    histories, closes = market
    lots = {"x": {"A": 3, "E": 40}, "y": {"B": -7}, "late": {"E": 1}}
    positions = held(spark, [(i, b, s, q) for i, (b, s, q) in enumerate((b, s, q) for b, h in lots.items() for s, q in h.items())])
    log = books.book_backtest_log(positions, histories)
    expected = {}
    for book, holding in lots.items():
        for day in range(21, 30):
            scenarios = [
                -sum(q * closes[s][day - 1] * moves_of(closes[s], day)[i] for s, q in holding.items()) for i in range(day - 1)
            ]
            loss = -sum(q * (closes[s][day] - closes[s][day - 1]) for s, q in holding.items())
            expected[book, at(day).date()] = (max(plain_quantile(scenarios), 0.0), loss)
    found = {(r.book, r.day): r for r in log.collect()}
    assert set(found) == set(expected)
    for key, (forecast, loss) in expected.items():
        assert (found[key].forecast, found[key].loss) == (pytest.approx(forecast), pytest.approx(loss))
        assert found[key].breach == (loss > forecast + 1e-9)
    verdicts = {r.book: r for r in books.book_backtest(log).collect()}
    assert {b: r.total_observations for b, r in verdicts.items()} == {"x": 9, "y": 9, "late": 9}
    assert verdicts["x"].breach_count == sum(r.breach for r in found.values() if r.book == "x")


def test_empty_tables(spark, market):
    histories, _ = market
    nothing = held(spark, [])
    for result in (books.book_daily_pnl, books.book_var, books.tail_attribution, books.book_backtest_log):
        assert result(nothing, histories).count() == 0
    empty = books.usd_histories(
        ticks(spark, []), spark.createDataFrame([], "instrument_id long, symbol string, currency string, updated_at timestamp"),
        spark.createDataFrame([], "rate_id long, ts timestamp, currency string, usd_rate double"),
    )
    assert books.book_var(held(spark, [(1, "b", "A", 1)]), empty).count() == 0
