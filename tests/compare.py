"""Result comparison helpers: multisets of rows with float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import numpy as np
import pandas as pd


def _cell(v, places: int | None):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (np.generic,)):
        v = v.item()
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, float):
        return v + 0.0 if places is None else round(v, places) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_cell(x, places) for x in v)
    if isinstance(v, bool):
        return v
    return v


def _rows(records: list[tuple], places: int | None) -> list[tuple]:
    return [tuple(_cell(v, places) for v in r) for r in records]


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _close(a, b) -> bool:
    if a == b:
        return True
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y) for x, y in zip(a, b))
    return False


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same_rows(got: list[tuple], want: list[tuple], places: int = 4) -> None:
    """Assert two row multisets are equal, floats within tolerance."""
    g, w = _rows(got, places), _rows(want, places)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    if Counter(g) == Counter(w):
        return
    # Order by the rounded rows, then compare the exact values with tolerance.
    order_g = sorted(range(len(g)), key=lambda i: _key(g[i]))
    order_w = sorted(range(len(w)), key=lambda i: _key(w[i]))
    raw_g, raw_w = _rows(got, None), _rows(want, None)
    bad = [(raw_g[i], raw_w[j]) for i, j in zip(order_g, order_w) if not _close(raw_g[i], raw_w[j])]
    assert not bad, f"{len(bad)} differing rows, e.g. {bad[:3]}"
