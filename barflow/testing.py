"""Helpers to compare query results as multisets of rows, across engines."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from collections.abc import Iterable, Sequence


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return float(f"{value:.{digits}g}")
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value != 0 else decimal.Decimal(0)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.time):
        return value.strftime("%H:%M:%S")
    return value


def normalize_rows(rows: Iterable[Sequence], digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def diff_rows(left: Iterable[Sequence], right: Iterable[Sequence], digits: int = 9):
    """(rows only in left, rows only in right) as Counters after normalization."""
    a = normalize_rows(left, digits)
    b = normalize_rows(right, digits)
    return a - b, b - a


def assert_same_rows(left, right, digits: int = 9, show: int = 5) -> None:
    only_left, only_right = diff_rows(left, right, digits)
    if only_left or only_right:
        raise AssertionError(
            f"{sum(only_left.values())} rows only on the left, e.g. {list(only_left)[:show]}; "
            f"{sum(only_right.values())} rows only on the right, e.g. {list(only_right)[:show]}"
        )
