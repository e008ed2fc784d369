"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "placed_events",
    "status_events",
    "cancel_events",
    "topic_log",
    "order_commands",
    "consumer_commits",
    "restaurants",
    "couriers",
    "diners",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


class _Approx(float):
    """A float that compares equal to values within a relative 1e-9."""

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-9)

    def __hash__(self):
        return 0


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return _Approx(v)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _key(row):
    return tuple("" if isinstance(x, _Approx) else repr(x) for x in row)


def rows_of(df) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def sql_rows(tables_dir: str, sql: str) -> list:
    con = duck(tables_dir)
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def _unmatched(a: list, b: list) -> list:
    """Rows of ``a`` with no equal row left in ``b`` (multiset difference, approximate floats)."""
    pool = collections.defaultdict(list)
    for r in b:
        pool[_key(r)].append(r)
    out = []
    for r in a:
        bucket = pool.get(_key(r), [])
        for i, cand in enumerate(bucket):
            if cand == r:
                del bucket[i]
                break
        else:
            out.append(r)
    return out


def assert_same(df, tables_dir: str, sql: str) -> None:
    got, want = rows_of(df), sql_rows(tables_dir, sql)
    extra, missing = _unmatched(got, want), _unmatched(want, got)
    if extra or missing or len(got) != len(want):
        extra, missing = extra[:5], missing[:5]
        raise AssertionError(
            f"rows differ: spark {len(got)}, sql {len(want)}\n"
            f"only in spark: {extra}\nonly in sql: {missing}"
        )
