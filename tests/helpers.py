"""Comparison helpers shared by the tests."""

from __future__ import annotations

import decimal
import math


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, decimal.Decimal):
        return float(value)
    return value


def _sort_key(row):
    return tuple((v is None, type(v).__name__, v) for v in row)


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def same_rows(left, right) -> bool:
    """Equal as multisets of rows."""
    return sorted(left, key=_sort_key) == sorted(right, key=_sort_key)
