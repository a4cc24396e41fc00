"""Compare a Spark result with the rows of a DuckDB statement over the same input tables."""

from __future__ import annotations

import math
import os

INPUT_TABLES = ["flight_records", "cancelled_flights", "airport_list", "weather_daily",
                "delay_scores", "airline_registry", "plane_registry"]


def duckdb_rows(folder: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for name in INPUT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    cols = [d[0] for d in result.description]
    return cols, result.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def normalise(rows, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def assert_same_rows(df, folder: str, sql: str, digits: int = 6):
    """The Spark result equals the DuckDB statement's rows (as a multiset, floats rounded)."""
    cols, expected = duckdb_rows(folder, sql)
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == cols, (df.columns, cols)
    got_n, exp_n = normalise(got, digits), normalise(expected, digits)
    assert len(got_n) == len(exp_n), (len(got_n), len(exp_n))
    mismatches = [(g, e) for g, e in zip(got_n, exp_n) if g != e]
    assert not mismatches, mismatches[:5]
