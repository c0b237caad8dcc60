"""Order-insensitive comparison of a Spark result with a DuckDB query over
the same Parquet tables."""

import datetime
import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


class Exact(float):
    """A decimal value: compared without the slack that rounded doubles get."""


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return Exact(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0:
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, float) or hasattr(v, "dtype"):
        v = v.item() if hasattr(v, "item") else v
        return None if isinstance(v, float) and math.isnan(v) else v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if type(v) is datetime.date:
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _rows(df: pd.DataFrame):
    rows = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        if isinstance(a, Exact) or isinstance(b, Exact):
            tol = 1e-12
        if math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol):
            return True
        if isinstance(a, Exact) or isinstance(b, Exact):
            return False
        # A tie such as 40.245 is stored as 40.24499...; Spark rounds the
        # shortest decimal form half up, DuckDB the binary value.  Accept one
        # unit in the last rounded place.
        places = max(_decimals(a), _decimals(b))
        return 0 < places <= 4 and abs(float(a) - float(b)) <= 10 ** -places * 1.0001
    return a == b


def _decimals(x):
    text = repr(float(x))
    return len(text.split(".")[1]) if "." in text and "e" not in text else 0


def assert_same(spark_df, base_dir: str, sql: str, tol: float = 1e-6):
    got = spark_df.toPandas()
    want = duckdb_frame(base_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = _rows(got), _rows(want)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    bad = [(x, y) for x, y in zip(g, w) if not _close(x, y, tol)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
