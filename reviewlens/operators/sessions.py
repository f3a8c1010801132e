"""Reviews that a profile posts in quick succession."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def reviewer_sessions(clean: DataFrame, minutes: int = 30) -> DataFrame:
    """profile_link, session_start, session_end and reviews of every session.

    A review at most ``minutes`` after the profile's review before it is in the same
    session.  Sessions are first found within a profile's day, so that a profile with a
    large share of all reviews spreads over many tasks.  Only those that come near midnight
    can go on in another day: at most two a day, joined in a second step.
    """
    gap = F.make_dt_interval(mins=F.lit(minutes))
    dated = clean.select("profile_link", "review_date").dropna()
    times = dated.groupBy("profile_link", "review_date").agg(F.count("*").alias("reviews"))
    days = times.select("profile_link", F.col("review_date").alias("start"), F.col("review_date").alias("end"), "reviews")
    days = days.withColumn("day", F.date_trunc("day", "start"))

    def joined(parts: DataFrame, *key: str) -> DataFrame:
        """Parts of a key that follow each other closely, as one."""
        in_order = Window.partitionBy(*key).orderBy("start")
        new = F.coalesce(F.col("start") > F.lag("end").over(in_order) + gap, F.lit(True))
        numbered = parts.withColumn("new", new.cast("int")).withColumn("session", F.sum("new").over(in_order))
        ends = [F.min("start").alias("start"), F.max("end").alias("end"), F.sum("reviews").alias("reviews")]
        return numbered.groupBy(*key, "session").agg(*ends)

    within = joined(days, "profile_link", "day")
    near = (F.col("start") <= F.col("day") + gap) | (F.col("end") + gap >= F.col("day") + F.expr("interval 1 day"))
    columns = ["profile_link", "start", "end", "reviews"]
    # Marked once and kept, as both parts below read it.
    marked = within.select(*columns, near.alias("near")).checkpoint()
    across = joined(marked.where("near"), "profile_link")
    every = marked.where("not near").select(columns).unionByName(across.select(columns))
    return every.toDF("profile_link", "session_start", "session_end", "reviews")
