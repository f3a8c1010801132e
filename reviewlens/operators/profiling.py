"""Volume and variety profiles of raw and cleaned review tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.cleaning import raw_reviews
from reviewlens.schema import RAW_COLUMNS


def partition_profile(df: DataFrame) -> DataFrame:
    """One row: ``records`` and the number of non-empty ``partitions`` of df as held.

    Counts rows per ``spark_partition_id()`` with a partial aggregate, so only one
    small row per partition is shuffled.
    """
    per_partition = df.select(F.spark_partition_id().alias("pid")).groupBy("pid").count()
    return per_partition.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("partitions"),
    )


def dataset_profile(raw: DataFrame) -> DataFrame:
    """Raw input profile: records, review columns (9) and non-empty partitions."""
    r = raw_reviews(raw).select(F.lit(1).alias("one"))
    prof = partition_profile(r)
    return prof.select("records", F.lit(len(RAW_COLUMNS)).alias("columns"), "partitions")


def volume_profile(clean: DataFrame) -> DataFrame:
    """Cleaned table profile: records and non-empty partitions."""
    return partition_profile(clean.select(F.lit(1).alias("one")))


def country_counts(clean: DataFrame, count_name: str = "count") -> DataFrame:
    """Rows per country (exact strings, NULL kept), largest first, ties by country
    ascending with NULL last."""
    return (
        clean.groupBy("country")
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.desc(count_name), F.asc_nulls_last("country"))
    )


def top_countries(clean: DataFrame, n: int = 10) -> DataFrame:
    """The n largest country groups; the NULL group can take a place.

    The sort next to the limit plans as TakeOrderedAndProject (a per-task top-n,
    then a merge), not a global sort.
    """
    return country_counts(clean, "count").limit(n)


def unique_countries(clean: DataFrame) -> DataFrame:
    """Distinct non-NULL country strings (exact)."""
    return clean.agg(F.count_distinct("country").alias("unique_countries"))


def text_length_stats(clean: DataFrame) -> DataFrame:
    """Shortest, longest and mean review_text_length (NULL texts count as 0)."""
    return clean.agg(
        F.min("review_text_length").cast("int").alias("minimum"),
        F.max("review_text_length").cast("int").alias("maximum"),
        F.avg("review_text_length").alias("average"),
    )


def variety_report(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one-row variety summary, country counts table).

    The summary reads the table once: distinct countries come from a grouped
    country count that also feeds the second table's plan.
    """
    stats = clean.agg(
        F.count_distinct("country").alias("unique_countries"),
        F.min("review_text_length").cast("int").alias("minimum"),
        F.max("review_text_length").cast("int").alias("maximum"),
        F.avg("review_text_length").alias("average"),
    )
    return stats, country_counts(clean, "count")


def preview_rows(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """First n rows, after an optional sort (top-n when sorted)."""
    if order_by:
        df = df.orderBy(*[F.asc_nulls_first(c) for c in order_by])
    return df.limit(n)
