"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.7g}") + 0.0
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows(df_or_rows) -> list[tuple]:
    """Rows as sorted tuples of normalized values (order ignored, floats to 7 significant digits)."""
    items = df_or_rows.collect() if hasattr(df_or_rows, "collect") else df_or_rows
    out = [tuple(_norm(v) for v in r) for r in items]
    return sorted(out, key=repr)


def spark_rows_utc(df):
    """Collect with timestamps as naive UTC (the test session runs in UTC)."""
    return rows(df)
