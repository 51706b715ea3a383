"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, f"{x:.3f}" if isinstance(x, float) else str(x)) for x in row)


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=_sort_key)


def same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> bool:
    """Row lists equal, with doubles compared to a relative tolerance (summation order differs)."""
    if len(got) != len(want):
        return False
    for a, b in zip(got, want):
        if len(a) != len(b):
            return False
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=rel):
                    return False
            elif x != y:
                return False
    return True


def spark_rows(df, columns=None) -> list[tuple]:
    columns = columns or df.columns
    return rows_of(tuple(r[c] for c in columns) for r in df.select(*columns).collect())


def duck_rows(con, sql: str, columns) -> list[tuple]:
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    picks = [names.index(c) for c in columns]
    return rows_of(tuple(rec[i] for i in picks) for rec in cursor.fetchall())
