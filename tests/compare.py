"""Helpers that compare a Spark result with a DuckDB result over the same tables."""

import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def duck_views(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def rows_of(records, columns):
    return [tuple(_norm_value(r[c]) for c in columns) for r in records]


def spark_rows(df):
    cols = df.columns
    return cols, rows_of([r.asDict() for r in df.collect()], cols)


def duck_rows(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    out = []
    for t in res.fetchall():
        rec = dict(zip(names, t))
        out.append(rec)
    return rows_of(out, columns)


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if not isinstance(v, (int, float)) else v) for v in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(left, right, rel=1e-9, sort_cols=None):
    """Multiset equality with a float tolerance; rows are sorted by the non-float columns."""
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    if not left:
        return
    width = len(left[0])
    exact = sort_cols if sort_cols is not None else [
        i for i in range(width) if not any(isinstance(r[i], float) for r in left + right)
    ]

    def k(r):
        return _key([r[i] for i in exact] + [round(r[i], 6) if isinstance(r[i], float) else r[i]
                                              for i in range(width) if i not in exact])

    ls, rs = sorted(left, key=k), sorted(right, key=k)
    for a, b in zip(ls, rs):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"rows differ:\n spark {a}\n sql   {b}"


def assert_matches_sql(df, con, sql, rel=1e-9):
    cols, left = spark_rows(df)
    right = duck_rows(con, sql, cols)
    assert_same_rows(left, right, rel)
