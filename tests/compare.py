"""Order-insensitive comparison of a Spark result with a DuckDB statement's result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("place_list", "geo_hits", "weather_hourly", "air_hourly", "api_pages", "cost_export")


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        return tuple(_norm(x) for x in list(v))
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(spark_df: pd.DataFrame, duck_df: pd.DataFrame, tolerance: float = 1e-6) -> str | None:
    """None when equal; otherwise a short description of the first difference."""
    if list(spark_df.columns) != list(duck_df.columns):
        return f"columns differ: {list(spark_df.columns)} vs {list(duck_df.columns)}"
    if len(spark_df) != len(duck_df):
        return f"row counts differ: {len(spark_df)} vs {len(duck_df)}"
    a, b = rows(spark_df, list(spark_df.columns)), rows(duck_df, list(duck_df.columns))
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (int, float)) and y is not None:
                if abs(x - y) > tolerance * max(1.0, abs(x)):
                    return f"value differs: {ra} vs {rb}"
            elif isinstance(y, float) and isinstance(x, (int, float)) and x is not None:
                if abs(x - y) > tolerance * max(1.0, abs(y)):
                    return f"value differs: {ra} vs {rb}"
            elif x != y:
                return f"value differs: {ra} vs {rb}"
    return None
