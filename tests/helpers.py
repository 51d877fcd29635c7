"""Comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("report_lines", "outage_detail", "weather_daily", "substation_gazetteer")


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
        return tuple(v) if isinstance(v, list) else v
    if isinstance(v, (pd.Timestamp, datetime.date)):
        return pd.Timestamp(v).to_pydatetime()
    return v


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def same_rows(left: list[tuple], right: list[tuple], tol: float = 1e-9) -> bool:
    if len(left) != len(right):
        return False
    for a, b in zip(left, right):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if not (x is None and y is None):
                        return False
                elif abs(float(x) - float(y)) > tol * max(1.0, abs(float(x))):
                    return False
            elif hasattr(x, "date") and hasattr(y, "date") and not isinstance(x, type(y)):
                if pd.Timestamp(x) != pd.Timestamp(y):
                    return False
            elif x != y:
                return False
    return True
