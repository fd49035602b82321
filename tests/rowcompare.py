"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ("online_log", "online_lines", "offline_log", "scoring_log", "scoring_landings")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Runs ``sql`` over views named after the Parquet tables of ``root``."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return names, rows


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    if isinstance(v, datetime.datetime):
        return v.date() if v.time() == datetime.time(0) else v
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 for x in row)


def normalise(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def assert_same_rows(spark_df, root: str, sql: str, digits: int = 9) -> None:
    """The DataFrame and the SQL give the same columns and the same multiset of rows."""
    names, expected = duckdb_rows(root, sql)
    assert spark_df.columns == names, (spark_df.columns, names)
    got = normalise([tuple(r) for r in spark_df.collect()], digits)
    want = normalise(expected, digits)
    if got != want:
        gs, ws = set(got), set(want)
        raise AssertionError(
            f"{len(got)} rows against {len(want)}; only in Spark: {sorted(gs - ws, key=repr)[:5]}; "
            f"only in SQL: {sorted(ws - gs, key=repr)[:5]}")
