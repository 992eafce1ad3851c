"""Compare a Spark result with rows computed by DuckDB, as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "sites", "social_raw", "review_pages", "app_reviews", "web_pages", "doc_spans",
    "venue_list", "venue_reviews", "llm_calls", "model_specs",
]


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.01``) or of the odd tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A hashable, comparable form of one value."""
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 8)
    if isinstance(v, (float, np.floating)):
        return round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        items = list(v)
        if items and all(isinstance(i, tuple) and len(i) == 2 for i in items):
            return tuple(sorted((str(k), norm(x)) for k, x in items))
        return tuple(norm(i) for i in items)
    if isinstance(v, dt.date):
        return v
    return v


def rows_of_spark(df) -> list[tuple]:
    out = []
    for r in df.collect():
        out.append(tuple(norm(r[i] if not hasattr(r[i], "asDict") else r[i].asDict()) for i in range(len(r))))
    return out


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    rows = res.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(norm(r[i]) for i in idx) for r in rows]


def sort_key(row):
    return tuple((v is None, repr(type(v)), repr(v)) for v in row)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    from collections import Counter

    a, b = Counter(spark_rows), Counter(duck_rows)
    only_spark = list((a - b).elements())
    only_duck = list((b - a).elements())
    if not only_spark and not only_duck:
        return ""
    return (
        f"{len(only_spark)} rows only in Spark, {len(only_duck)} only in SQL\n"
        f"spark: {sorted(only_spark, key=sort_key)[:limit]}\nsql:   {sorted(only_duck, key=sort_key)[:limit]}"
    )
