"""Compare a job's DataFrame with its DuckDB reference query."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ["corpus_files", "corpus_lines", "stopword_lines", "stored_counts", "ranking_lines"]


class _Connection:
    """A DuckDB connection that remembers which tables folder it was built from."""

    def __init__(self, con, tables_dir: str):
        self._con = con
        self._tables_dir = tables_dir

    def execute(self, sql: str):
        return self._con.execute(sql)


def duck(tables_dir: str) -> "_Connection":
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE TABLE {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return _Connection(con, tables_dir)


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return sorted((tuple(_cell(v) for v in r) for r in pdf.itertuples(index=False)), key=repr)


def reference_rows(con, sql: str) -> pd.DataFrame:
    """Run a reference query, retrying a DuckDB internal error on a fresh connection.

    DuckDB 2.0 sometimes raises an internal dictionary-cache error on a
    correct query; a retry gives the same query another run.
    """
    tables_dir = getattr(con, "_tables_dir", None)
    for attempt in range(4):
        try:
            return con.execute(sql).df()
        except duckdb.InternalException:
            if attempt == 3 or tables_dir is None:
                raise
            con = duck(tables_dir)
    raise AssertionError("unreachable")


def assert_matches(df, con, sql: str) -> None:
    want = reference_rows(con, sql)
    got = df.toPandas()
    assert list(got.columns) == list(want.columns)
    g, w = rows(got), rows(want)
    assert len(g) == len(w), (len(g), len(w))
    assert g == w
