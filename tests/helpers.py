"""Comparison helpers shared by the test suites: DuckDB views over a table folder and
an order-insensitive frame comparison with a float tolerance."""

from __future__ import annotations

import glob
import math
import os

DATA_DIR = os.environ["TEST_DATA_DIR"]


def duck(root: str):
    import duckdb

    con = duckdb.connect()
    for f in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v):
    if v is None or type(v).__name__ in ("NAType", "NaTType"):
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if type(v).__name__ == "Decimal":
        return float(v)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if type(v).__name__ == "datetime":
        if (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0):
            return v.date().isoformat()
        return v.isoformat()[:26]
    if type(v).__name__ == "date":
        return v.isoformat()
    return v


def _sort_key(x):
    if x is None:
        return (2, 0.0, "")
    if isinstance(x, (int, float)) and not isinstance(x, bool):
        return (0, round(float(x), 6), "")
    return (1, 0.0, str(x))


def rows_of(pdf, cols):
    return sorted(
        (tuple(_norm(r[c]) for c in cols) for _, r in pdf.iterrows()),
        key=lambda t: tuple(_sort_key(x) for x in t),
    )


def same_value(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return str(a) == str(b)


def assert_frames_match(spark_df, duck_pdf, key=None, rel=1e-9, abs_tol=1e-6):
    """Compare a Spark result with a DuckDB result: same columns, same rows (sorted by
    ``key`` or all columns), numbers within a relative tolerance."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_pdf.columns), (list(got.columns), list(duck_pdf.columns))
    cols = list(got.columns)
    assert len(got) == len(duck_pdf), f"row count {len(got)} != {len(duck_pdf)}"
    a, b = rows_of(got, cols), rows_of(duck_pdf, cols)
    bad = []
    for ra, rb in zip(a, b):
        if not all(same_value(x, y, rel, abs_tol) for x, y in zip(ra, rb)):
            bad.append((ra, rb))
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
