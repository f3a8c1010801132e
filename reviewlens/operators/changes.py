"""Later edits and removals, applied to the cleaned review table.

A review is known by its profile link and the instant of its review date, however that
date is written.  Changes are raw records with change_id, changed_at and removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import parse_review_date
from reviewlens.operators.cleaning import parsed_columns
from reviewlens.schema import CLEAN_COLUMNS

REVIEW = ["profile_link", "review_date"]


def changes_without_review(changes: DataFrame) -> DataFrame:
    """Changes as delivered that lack a profile link or a date that parses."""
    return changes.where(F.col("profile_link").isNull() | parse_review_date("review_date").isNull())


def apply_changes(clean: DataFrame, changes: DataFrame) -> DataFrame:
    """The cleaned table as it stands after all changes.

    Of the changes to one review the last counts: the latest changed_at, then the larger
    change_id.  It replaces every row of that review by its own version, or by nothing if
    it is a removal; a version of a review that the table lacks is added.  Changes that
    name no review change nothing.  The order of delivery plays no part.
    """
    parsed = changes.select("change_id", "changed_at", "removed", *parsed_columns())
    named = parsed.dropna(subset=REVIEW)
    newest = F.max_by(F.struct("removed", *[c for c in CLEAN_COLUMNS if c not in REVIEW]), F.struct("changed_at", "change_id"))
    last = named.groupBy(REVIEW).agg(newest.alias("version")).select(*REVIEW, "version.*")
    untouched = clean.join(last.select(REVIEW), REVIEW, "left_anti")
    return untouched.select(CLEAN_COLUMNS).unionByName(last.where("not removed").select(CLEAN_COLUMNS))
