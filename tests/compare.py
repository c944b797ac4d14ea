"""Compare a Spark result with expected SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

FEED_TABLES = ("circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times", "qualifying")


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in FEED_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def spark_rows(df, columns: list[str] | None = None) -> list[tuple]:
    cols = columns or df.columns
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(_norm(v) for v in r))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(df, folder: str, sql: str, columns: list[str] | None = None, ordered: bool = False):
    cols = columns or df.columns
    got = spark_rows(df, cols)
    want = rows_of(duck(folder, sql), cols)
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
