"""Run reference SQL in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["order_lines", "factories", "locations", "scenarios", "what_if_orders", "report_filters"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and v == 0.0:
        return 0.0
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            if math.isnan(a) and math.isnan(b):
                return True
            return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
        return False
    return a == b


def compare(spark_df, con, sql: str, key: list[str] | None = None, *, rel=1e-9, abs_tol=1e-9,
            max_mismatch: int = 0, columns: list[str] | None = None):
    """Assert that ``spark_df`` equals the SQL result as a multiset of rows.

    Rows are matched by ``key`` (or by all columns); floats compare with a
    tolerance.  Returns the number of rows compared.
    """
    cols = columns or spark_df.columns
    expected = con.sql(sql).to_arrow_table().to_pylist()
    got = [r.asDict() for r in spark_df.select(*cols).collect()]
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    missing = [c for c in cols if expected and c not in expected[0]]
    assert not missing, f"SQL lacks columns {missing}"

    def k(r):
        return tuple((x is None, str(_norm(x))) for x in (r[c] for c in (cols if key is None else key)))

    exp_by = {}
    for r in expected:
        exp_by.setdefault(k(r), []).append(r)
    bad = []
    for r in got:
        cands = exp_by.get(k(r))
        assert cands, f"unexpected row {r}"
        e = cands.pop()
        diff = [c for c in cols if not _close(_norm(r[c]), _norm(e[c]), rel, abs_tol)]
        if diff:
            bad.append((r, {c: (r[c], e[c]) for c in diff}))
    assert len(bad) <= max_mismatch, f"{len(bad)} mismatching rows, e.g. {bad[:3]}"
    return len(got)
