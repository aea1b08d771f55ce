"""Comparison of a Spark result with rows from DuckDB or a brute-force check."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, digits)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(records, digits=6):
    return sorted((tuple(_norm(x, digits) for x in r) for r in records), key=repr)


def assert_same(spark_df, duck_rows, digits=6):
    got = rows_of([tuple(r) for r in spark_df.collect()], digits)
    want = rows_of(duck_rows, digits)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)}"
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"


def sql_rows(con, sql, columns):
    quoted = ', '.join(f'"{c}"' for c in columns)
    rel = con.execute(f"SELECT {quoted} FROM ({sql})")
    return [tuple(r) for r in rel.fetchall()]
