"""Comparison of result tables as multisets, with a tolerance for doubles."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ("question_posts", "answer_posts", "post_tags", "question_updates")


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _key(row):
    return tuple((0, "") if isinstance(v, float) or v is None else (1, repr(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple]) -> None:
    """Equal as multisets; doubles compare with a small relative tolerance."""
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    g = sorted(got, key=_key)
    w = sorted(want, key=_key)
    for a, b in zip(g, w):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), f"{a} != {b}"
