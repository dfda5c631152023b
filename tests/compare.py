"""Comparing a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("txn_detail", "acct_list", "cust_profile", "alert_list", "answer_roster", "llm_replies")


def duck(table_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(table_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, datetime.datetime) != isinstance(b, datetime.datetime):
        if isinstance(a, datetime.date) and isinstance(b, datetime.date):
            a = a.date() if isinstance(a, datetime.datetime) else a
            b = b.date() if isinstance(b, datetime.datetime) else b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_df, sql: str, table_dir: str, key: list[str] | None, rel=1e-9, abs_=1e-9, ordered=False):
    """Spark rows equal the DuckDB rows of ``sql`` (by key, or in order)."""
    got = spark_df.toPandas()
    con = duck(table_dir)
    want = con.sql(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        sort_cols = key or list(got.columns)
        got = got.sort_values(sort_cols, kind="mergesort").reset_index(drop=True)
        want = want.sort_values(sort_cols, kind="mergesort").reset_index(drop=True)
    bad = []
    for i in range(len(got)):
        for c in got.columns:
            if not _close(got.at[i, c], want.at[i, c], rel, abs_):
                bad.append((i, c, got.at[i, c], want.at[i, c]))
    assert not bad, f"{len(bad)} differing cells, first: {bad[:5]}"


def frame(rows, columns) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=columns)
