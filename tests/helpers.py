"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["releases", "cube_variables", "responses", "landed_cells", "sheet_cells", "regions", "selections"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    assert sorted(names) == sorted(columns), (names, columns)
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def assert_same(spark_df, con, sql: str) -> int:
    """Spark result and DuckDB result hold the same rows (as multisets). Returns the row count."""
    columns = spark_df.columns
    left = normalise(spark_df.collect())
    right = normalise(duck_rows(con, sql, columns))
    if left != right:
        ls, rs = set(left), set(right)
        only_l = [r for r in left if r not in rs][:5]
        only_r = [r for r in right if r not in ls][:5]
        raise AssertionError(
            f"{len(left)} spark rows vs {len(right)} duckdb rows\nonly spark: {only_l}\nonly duckdb: {only_r}"
        )
    return len(left)
