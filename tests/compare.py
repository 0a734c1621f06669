"""Compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("station_lines", "station_messages", "text_lines", "station_roster")


def duckdb_rows(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _rows(pdf: pd.DataFrame, columns, digits: int) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (str, bytes, list, tuple)) and pd.isna(x)) else x, digits) for x in rec))
    return out


def spark_rows(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def diff(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, ordered: bool = False, digits: int = 4) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    if list(spark_pdf.columns) != list(duck_pdf.columns):
        return f"columns differ: {list(spark_pdf.columns)} vs {list(duck_pdf.columns)}"
    a = _rows(spark_pdf, spark_pdf.columns, digits)
    b = _rows(duck_pdf, duck_pdf.columns, digits)
    if not ordered:
        key = lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)
        a, b = sorted(a, key=key), sorted(b, key=key)
    if a == b:
        return None
    only_a = [r for r in a if r not in set(b)][:5]
    only_b = [r for r in b if r not in set(a)][:5]
    return f"rows {len(a)} vs {len(b)}; spark only {only_a}; sql only {only_b}"
