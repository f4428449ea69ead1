"""Row-level comparison of small query results, used to check a job against its reference SQL.

Results are compared as multisets of rows after normalizing values (lists to tuples, decimals
and integral floats to ints), so row order and integer widths never matter.
"""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter


def normalize(value):
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, float) and value.is_integer():
        return int(value)
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        return normalize(value.tolist())
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def row_multiset(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in r) for r in rows)


def multiset_diff(left_rows, right_rows) -> tuple[list, list]:
    """Rows only in ``left_rows`` and rows only in ``right_rows`` (with multiplicity)."""
    a, b = row_multiset(left_rows), row_multiset(right_rows)
    return list((a - b).elements()), list((b - a).elements())
