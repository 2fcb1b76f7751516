"""Order-insensitive comparison of a Spark result with a DuckDB result of the same SQL views."""

import datetime
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("basket_lines", "invoice_lines", "pair_probes", "sequence_probes", "variable_notes")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, "" if x is None else (repr(x) if not isinstance(x, (int, float)) else x)) for x in row)


def _same(a, b, rel=1e-9, abs_=1e-12) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df, duck_pdf: pd.DataFrame, key=None, rel=1e-9):
    columns = list(spark_df.columns)
    got = spark_df.toPandas()
    assert list(duck_pdf.columns) == columns, (list(duck_pdf.columns), columns)
    left = rows(got, columns)
    right = rows(duck_pdf, columns)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    if key is not None:
        idx = [columns.index(k) for k in key]
        left.sort(key=lambda r: _key([r[i] for i in idx]))
        right.sort(key=lambda r: _key([r[i] for i in idx]))
    else:
        left.sort(key=_key)
        right.sort(key=_key)
    for a, b in zip(left, right):
        assert _same(a, b, rel), f"{a} != {b}"
    return len(left)
