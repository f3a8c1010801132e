"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime
import decimal
import math


def normalize(value):
    """A value in a form that compares equal across Spark and DuckDB results."""
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    return value


def _sort_key(row):
    return tuple((v is None, type(v).__name__, str(v)) for v in row)


def as_bag(rows):
    """Rows as a sorted list of normalized tuples (a multiset)."""
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=_sort_key)


def spark_bag(df):
    return as_bag(df.collect())
