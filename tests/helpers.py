"""Comparing Spark results with DuckDB SQL or with expected rows, as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "users mediafiles albums tags mediafiles_albums mediafiles_tags duplicates user_preferences "
    "feed_users_mediafiles feed_albums_tags feed_duplicates feed_user_preferences "
    "object_inventory album_link_log preference_log"
).split()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def norm(v):
    if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, float):
        return round(v, 6)
    return v


def rows(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str, columns) -> list[tuple]:
    res = con.execute(sql).fetchdf()[list(columns)]
    return sorted((tuple(norm(x) for x in r) for r in res.itertuples(index=False)), key=repr)


def assert_same(df, con, sql: str) -> None:
    a, b = rows(df), sql_rows(con, sql, df.columns)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from SQL"
    assert a == b
