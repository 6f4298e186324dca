"""Compare a Spark result with an independent DuckDB statement over the same tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["countries", "org_units", "data_elements", "category_combos", "periods",
          "import_history", "users", "facilities", "site_attributes", "indicator_values",
          "emr_values"]


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        a = pd.Timestamp(a)
        b = pd.Timestamp(b)
        a = a.tz_convert("UTC").tz_localize(None) if a.tzinfo else a
        b = b.tz_convert("UTC").tz_localize(None) if b.tzinfo else b
    return a == b


def assert_same_rows(spark_df, duck_pdf: pd.DataFrame, key: list[str], rel: float = 1e-9):
    """Same columns, same number of rows, and row-by-row equal after sorting by key
    (floats within ``rel``)."""
    cols = spark_df.columns
    assert list(duck_pdf.columns) == cols, (list(duck_pdf.columns), cols)
    left = spark_df.toPandas()
    kidx = [cols.index(k) for k in key]
    lrows = sorted(rows_of(left), key=lambda r: _key([r[i] for i in kidx]))
    rrows = sorted(rows_of(duck_pdf), key=lambda r: _key([r[i] for i in kidx]))
    assert len(lrows) == len(rrows), f"row counts differ: spark {len(lrows)} sql {len(rrows)}"
    for a, b in zip(lrows, rrows):
        for c, x, y in zip(cols, a, b):
            assert _close(x, y, rel), f"column {c}: spark {x!r} sql {y!r}\nspark row {a}\nsql row {b}"
