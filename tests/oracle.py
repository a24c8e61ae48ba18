"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["resale_raw", "resale_feed", "resale_csv_lines", "hotel_bookings", "metrics_log"]


def duckdb_result(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = f"{tables_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        return ("nan",) if math.isnan(f) else ("num", f)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return ("str", str(v))


def _close(x, y, rel) -> bool:
    if len(x) != len(y):
        return False
    for u, v in zip(x, y):
        if u[0] != v[0]:
            return False
        if u[0] == "num":
            if not math.isclose(u[1], v[1], rel_tol=rel, abs_tol=1e-6):
                return False
        elif u[0] == "list":
            if not _close(u[1], v[1], rel):
                return False
        elif u != v:
            return False
    return True


def assert_matches_sql(spark_df, tables_dir: str, sql: str, rel: float = 1e-9, ordered: bool = False) -> None:
    """Spark rows equal DuckDB rows (as multisets unless ``ordered``), floats within ``rel``."""
    cols, expected = duckdb_result(tables_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    actual = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    expect = [tuple(_norm(x) for x in r) for r in expected]
    assert len(actual) == len(expect), f"row counts differ: spark {len(actual)} duckdb {len(expect)}"
    if not ordered:
        actual, expect = sorted(actual, key=repr), sorted(expect, key=repr)
    bad = [(a, e) for a, e in zip(actual, expect) if not _close(a, e, rel)]
    assert not bad, f"{len(bad)} of {len(actual)} rows differ, first: {bad[:3]}"
