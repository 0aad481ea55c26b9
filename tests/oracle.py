"""Compare a Spark result with a DuckDB query stating the same result over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["price_messages", "metric_messages", "market_responses", "metrics_log",
          "daily_summaries", "busy_price_messages", "metrics_table_reads"]


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _plain(v):
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return pd.Timestamp(v)
    return v


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            out[c] = s.map(_plain)
    return out


def _missing(v) -> bool:
    try:
        return v is None or bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def _same(a, b) -> bool:
    if _missing(a) or _missing(b):
        return _missing(a) and _missing(b)
    if isinstance(a, float) or isinstance(b, float):
        if float(a) == float(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-10)
    return a == b


def assert_frames_match(spark_df, expected: pd.DataFrame, columns=None):
    """Multiset equality of rows with float tolerance; column names must agree."""
    got = _normalise(spark_df.toPandas())
    exp = _normalise(expected)
    columns = columns or list(got.columns)
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), (len(got), len(exp))

    def key(row):
        return tuple((_missing(v), "" if _missing(v) else
                      (f"{float(v):.6e}" if isinstance(v, (int, float)) and not isinstance(v, bool)
                       else str(v))) for v in row)

    g = sorted((tuple(r) for r in got[columns].astype(object).itertuples(index=False)), key=key)
    e = sorted((tuple(r) for r in exp[columns].astype(object).itertuples(index=False)), key=key)
    bad = [(x, y) for x, y in zip(g, e) if not all(_same(a, b) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
