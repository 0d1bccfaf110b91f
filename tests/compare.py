"""Comparison of a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

from tests.conftest import TABLES


def duckdb_rows(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return "null"
    if isinstance(v, float):
        if math.isnan(v):
            return "null"
        if v == 0:
            return "0"
        return f"{v:.9g}"
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return "null"
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat() + "T00:00:00"
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(_norm(x) for x in v) + "]"
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if v is pd.NaT:
        return "null"
    try:
        if pd.isna(v):
            return "null"
    except (TypeError, ValueError):
        pass
    return str(v)


def normalized(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None))


def assert_same_rows(spark_df, sql: str, data_dir: str) -> None:
    expected = duckdb_rows(sql, data_dir)
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    a, b = normalized(got, cols), normalized(expected, cols)
    assert len(a) == len(b), (len(a), len(b))
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, diffs[:3]


def assert_close_rows(spark_df, sql: str, data_dir: str, key: list[str], tolerance: float = 1e-9) -> None:
    """As assert_same_rows, for sums that may be added up in another order: numbers may
    differ by ``tolerance`` of themselves or of the column's greatest value."""
    expected = duckdb_rows(sql, data_dir).sort_values(key, ignore_index=True)
    got = spark_df.toPandas().sort_values(key, ignore_index=True)
    assert list(expected.columns) == list(got.columns)
    assert len(expected) == len(got)
    for column in got.columns:
        a, b = got[column], expected[column]
        if a.dtype.kind == "f" or b.dtype.kind == "f":
            a, b = a.astype(float), b.astype(float)
            assert (a.isna() == b.isna()).all(), column
            far = (a - b).abs() > tolerance * (b.abs() + b.abs().max())
        else:
            far = a.map(_norm) != b.map(_norm)
        assert not far.any(), (column, got[far].head(3).to_dict("records"), expected[far].head(3).to_dict("records"))
