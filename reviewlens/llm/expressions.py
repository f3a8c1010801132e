"""Helpers for expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = "[ \\t-\\r]+"
#: Arguments of ``translate`` that lower-case ASCII letters only.
TO_LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once a row, also where a lambda repeats it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def run_hashes(found: Column, length: int) -> Column:
    """Hashes of all runs of so many words; fewer words are one run.  Not for an empty array."""
    last = F.greatest(F.size(found) - length, F.lit(0))
    run = lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(length)])
    return F.transform(F.sequence(F.lit(0), last), run)
