"""All versions of reviews, with the time the site showed each."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.changes import REVIEW
from reviewlens.operators.cleaning import parsed_columns
from reviewlens.schema import CLEAN_COLUMNS

VERSION_COLUMNS = [*CLEAN_COLUMNS, "shown_from", "shown_until"]


def review_versions(clean: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per version: the twelve cleaned columns, shown_from and shown_until.

    A version is shown from the first instant up to, not including, the second; null means
    still shown.  Undated reviews are always shown, with null in both.  A review lasts from
    its date to its first change, and each change to the next; a removal gives no row.  Of
    changes to one review at the same instant the largest change_id counts.
    """
    rest = [c for c in CLEAN_COLUMNS if c not in REVIEW]
    named = changes.select("change_id", "changed_at", "removed", *parsed_columns()).dropna(subset=REVIEW)
    newest = F.max_by(F.struct("removed", *rest), "change_id").alias("version")
    settled = named.groupBy(*REVIEW, "changed_at").agg(newest).select(*REVIEW, "changed_at", "version.*")
    following = F.lead("changed_at").over(Window.partitionBy(REVIEW).orderBy("changed_at"))
    changed = settled.withColumns({"shown_from": F.col("changed_at"), "shown_until": following}).where("not removed")
    first = named.groupBy(REVIEW).agg(F.min("changed_at").alias("shown_until"))
    original = clean.join(first, REVIEW, "left").withColumn("shown_from", F.col("review_date"))
    original = original.where("shown_until is null or shown_until > shown_from")
    return original.select(VERSION_COLUMNS).unionByName(changed.select(VERSION_COLUMNS))


def reviews_as_of(versions: DataFrame, instant: datetime.datetime | Column) -> DataFrame:
    """The review table as the site showed it at an instant; both conditions reach the scan."""
    at = instant if isinstance(instant, Column) else F.lit(instant)
    begun = F.col("shown_from").isNull() | (F.col("shown_from") <= at)
    lasting = F.col("shown_until").isNull() | (F.col("shown_until") > at)
    return versions.where(begun & lasting).select(CLEAN_COLUMNS)
