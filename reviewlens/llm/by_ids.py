"""Choosing documents by a list of ids without moving their texts, where the list is short."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: So many ids at most go to every executor (some 100 MB there); more are joined by a shuffle.
SHORT_LIST = 2_000_000


def by_ids(
    docs: DataFrame, ids: DataFrame, how: str, then: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> DataFrame:
    """Rows of ``docs`` whose doc_id is (``left_semi``) or isn't (``left_anti``) in ``ids``.

    ``then`` is applied to them; it keeps doc_id and works on each row by itself, so that a
    shuffle can move its result instead of the texts.  A null doc_id is in no list.
    """
    ids = ids.select("doc_id").distinct().checkpoint()
    if ids.count() <= SHORT_LIST:
        return then(docs.join(F.broadcast(ids), "doc_id", how))
    return then(docs).join(ids, "doc_id", how)
