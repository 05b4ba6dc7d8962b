"""Comparison of a Spark result with a DuckDB reference statement over the same raw tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

from tests.conftest import RAW_TABLES


def duckdb_frame(data_dir: str, sql: str, tables=RAW_TABLES) -> pd.DataFrame:
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _canon(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if hasattr(value, "item"):
        return _canon(value.item())
    return value


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_canon(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, ordered: bool = False):
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"row {i}: {a} vs {e}"
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), f"row {i}: {a} vs {e}"
            else:
                assert x == y, f"row {i}: {a} vs {e}"


def assert_matches_sql(spark_df, data_dir: str, sql: str, rel: float = 1e-9, ordered: bool = False):
    columns = spark_df.columns
    actual = rows_of(spark_df.toPandas(), columns) if len(columns) else []
    expected_df = duckdb_frame(data_dir, sql)
    expected_df.columns = [c.lower() for c in expected_df.columns]
    expected = rows_of(expected_df, columns)
    assert_same_rows(actual, expected, rel=rel, ordered=ordered)
