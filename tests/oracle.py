"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("athlete_events", "noc_regions", "source_files", "games_hosts", "region_population")


def data_root() -> str:
    """The folder that holds the test tables by scale."""
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return ("nan",)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple(
        (v is None, str(type(v)), f"{v:.6g}" if isinstance(v, float) else str(v)) for v in row
    )


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(tables_dir: str, sql: str):
    return [tuple(_norm(v) for v in r) for r in duck(tables_dir).execute(sql).fetchall()]


def assert_same_rows(df, tables_dir: str, sql: str, ordered: bool = False) -> int:
    """Rows of ``df`` equal those of ``sql`` (as a multiset unless ``ordered``)."""
    got = spark_rows(df)
    want = duck_rows(tables_dir, sql)
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert _same(g, w), f"{g} != {w}"
    return len(got)
