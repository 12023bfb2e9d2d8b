"""Helpers: reference SQL on DuckDB and order-insensitive frame comparison."""

from __future__ import annotations

import glob
import math
import os
from datetime import date, datetime

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` on DuckDB with every table of ``folder`` as a view of its name."""
    con = duckdb.connect()
    try:
        for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
            name = os.path.basename(path)[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        return con.sql(sql).df()
    finally:
        con.close()


def _cell(value):
    if value is None:
        return None
    if not isinstance(value, (list, tuple, dict, np.ndarray)) and pd.isna(value):
        return None
    if isinstance(value, (np.floating, float)):
        return float(value)
    if isinstance(value, np.integer):
        return int(value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if type(value) is date:  # DuckDB hands dates over as timestamps
        return datetime(value.year, value.month, value.day)
    return value


def _rows(df: pd.DataFrame, digits: int) -> list[tuple]:
    rows = []
    for rec in df.itertuples(index=False, name=None):
        row = []
        for v in rec:
            v = _cell(v)
            if isinstance(v, float):
                v = round(v, digits) + 0.0
            row.append(v)
        rows.append(tuple(row))
    return sorted(rows, key=lambda r: tuple((x is not None, x if x is not None else 0) for x in r))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, digits: int = 6, rel: float = 1e-9) -> None:
    """Assert equal multisets of rows, columns matched by name and order.

    Floats are sorted after rounding to ``digits`` decimals and then compared
    with relative tolerance ``rel``; nulls compare equal to nulls.
    """
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a_rows, e_rows = _rows(actual, digits), _rows(expected, digits)
    for i, (a, e) in enumerate(zip(a_rows, e_rows)):
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=10.0 ** -digits), (i, a, e)
            else:
                assert x == y, (i, a, e)


def spark_rows(df) -> pd.DataFrame:
    """A Spark DataFrame as pandas, every value left as a Python object.

    Longs beside nulls would otherwise become doubles and lose digits.
    """
    return pd.DataFrame([tuple(row) for row in df.collect()], columns=df.columns, dtype="object")
