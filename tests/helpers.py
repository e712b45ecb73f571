"""Comparison helpers: results as sorted, normalised row lists."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _value(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}") + 0.0
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return str(v.date()) if v == v.normalize() else str(v.to_pydatetime())
    if v is pd.NaT:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return str(v.date()) if v.time() == dt.time(0) else str(v)
    if isinstance(v, dt.date):
        return str(v)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return str(list(v))
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    """All rows as tuples of normalised values, sorted (a bag comparison)."""
    out = [tuple(_value(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple(str(x) for x in r))


def assert_same(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(got.columns) == list(expected.columns)
    g, e = rows(got), rows(expected)
    assert len(g) == len(e)
    assert g == e
