"""Different reviewers of any span of days, from one stored sketch a day.

A HyperLogLog sketch takes a few kilobytes however many reviewers it has seen, and sketches
merge without counting anyone twice.  New exports add their own sketches, so that older
reviews are never read again, and an export added twice changes nothing.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import parse_review_date

#: Sketches have 2**13 registers: a standard error of about 1 %.
REGISTER_BITS = 13


def add_reviewers(raw: DataFrame, store: str) -> None:
    """Adds the reviewers of raw records to the daily sketches in ``store``.

    Records without a profile link or a date that parses are left out.
    """
    dated = raw.select("profile_link", F.to_date(parse_review_date("review_date")).alias("day")).dropna()
    sketch = F.hll_sketch_agg("profile_link", F.lit(REGISTER_BITS)).alias("reviewers")
    dated.groupBy("day").agg(sketch).write.mode("append").parquet(store)


def compact(spark: SparkSession, store: str, target: str) -> None:
    """Writes the sketches of a store that took many additions to a new one, one a day."""
    spark.read.parquet(store).groupBy("day").agg(F.hll_union_agg("reviewers").alias("reviewers")).write.parquet(target)


def reviewers_between(spark: SparkSession, store: str, first: datetime.date, last: datetime.date) -> DataFrame:
    """One row: how many different reviewers wrote from the first to the last day."""
    days = spark.read.parquet(store).where(F.col("day").between(first, last))
    return days.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("reviewers")), F.lit(0)).alias("reviewers"))


def reviewers_by_period(spark: SparkSession, store: str) -> DataFrame:
    """Different reviewers of every day, month and year that has any."""
    days = spark.read.parquet(store)
    starts = [F.struct(F.lit(p).alias("period"), F.to_date(F.date_trunc(p, "day")).alias("period_start")) for p in ("day", "month", "year")]
    each = days.select("reviewers", F.inline(F.array(*starts)))
    merged = each.groupBy("period", "period_start").agg(F.hll_union_agg("reviewers").alias("reviewers"))
    return merged.withColumn("reviewers", F.hll_sketch_estimate("reviewers"))
