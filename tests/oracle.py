"""Compare a Spark result with reference SQL run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("listings", "listing_calendar", "reviews", "weather_seattle",
          "weather_boston", "sentiment_lexicon", "sentiment_modifiers")


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time(0) else v
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}" if v else "0"))
        else:
            out.append((1, str(v)))
    return out


def same_rows(left, right, rel=1e-9, abs_tol=1e-9):
    """Order-insensitive equality of two row lists, floats within a tolerance."""
    a = sorted([tuple(_norm(v) for v in r) for r in left], key=_sort_key)
    b = sorted([tuple(_norm(v) for v in r) for r in right], key=_sort_key)
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False, f"width {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return False, f"{x} vs {y}"
                elif not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{x} vs {y}"
            elif u != v:
                return False, f"{x} vs {y}"
    return True, ""


def assert_matches_sql(df, root: str, sql: str, columns=None):
    cols, expected = duckdb_rows(root, sql)
    got = [tuple(r) for r in df.collect()]
    if columns is not None:
        assert df.columns == list(columns), df.columns
    assert df.columns == cols, (df.columns, cols)
    ok, why = same_rows(got, expected)
    assert ok, why
