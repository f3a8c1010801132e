"""Data-quality operators: NULLs, repeats, invalid values, quarantines.

Most reports here are answered from one pass over the *distinct* raw rows with
their multiplicity: ``raw.groupBy(nine columns).count()`` is a partial
aggregate, so even a group of identical copies holding a third of the input is
collapsed inside each map task before it is shuffled.  Raw counts are then sums
weighted by the multiplicity and cleaned counts are plain row counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import is_blank, parse_rating, parse_review_count, parse_review_date, percentage
from reviewlens.operators.cleaning import parsed_columns, raw_reviews
from reviewlens.schema import CLEAN_COLUMNS, RAW_COLUMNS


def valid_review(clean_cols: dict[str, Column]) -> Column:
    """Usable review: named, with country, date, a 1-5 rating and non-blank text."""
    return (
        clean_cols["reviewer_name"].isNotNull()
        & clean_cols["country"].isNotNull()
        & clean_cols["review_date"].isNotNull()
        & F.coalesce(clean_cols["rating"].between(1, 5), F.lit(False))
        & ~is_blank(clean_cols["review_text"])
    )


def invalid_rating_flag(rating: Column) -> Column:
    """Rating missing or outside 1-5."""
    return rating.isNull() | ~rating.between(1, 5)


def validity_flags(clean: DataFrame) -> DataFrame:
    """The cleaned rows with five failure flags and an overall ``is_valid``."""
    return clean.select(
        *CLEAN_COLUMNS,
        F.col("reviewer_name").isNull().alias("missing_name"),
        F.col("country").isNull().alias("missing_country"),
        F.col("review_date").isNull().alias("invalid_date"),
        invalid_rating_flag(F.col("rating")).alias("invalid_rating"),
        is_blank("review_text").alias("blank_text"),
    ).withColumn(
        "is_valid",
        ~(
            F.col("missing_name")
            | F.col("missing_country")
            | F.col("invalid_date")
            | F.col("invalid_rating")
            | F.col("blank_text")
        ),
    )


def row_multiplicity(raw: DataFrame) -> DataFrame:
    """Distinct raw rows (nine columns) with ``copies``: how often each occurs."""
    return raw_reviews(raw).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def null_counts(raw: DataFrame) -> DataFrame:
    """NULLs per raw review column, counted before repeats are removed.

    One aggregate pass, then an unpivot to (column_name, null_count).
    """
    r = raw_reviews(raw)
    wide = r.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in RAW_COLUMNS])
    return wide.unpivot([], RAW_COLUMNS, "column_name", "null_count").select(
        "column_name", F.col("null_count").cast("bigint")
    )


def duplicate_stats(raw: DataFrame) -> DataFrame:
    """Raw rows before and after removing exact repeats."""
    m = row_multiplicity(raw)
    return m.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("records_before"),
        F.count(F.lit(1)).alias("records_after"),
    ).select(
        "records_before",
        "records_after",
        (F.col("records_before") - F.col("records_after")).alias("duplicates_removed"),
        F.col("records_after").alias("cleaned_count"),
    )


def invalid_ratings(clean: DataFrame) -> DataFrame:
    return clean.agg(F.count_if(invalid_rating_flag(F.col("rating"))).alias("invalid_rating_count"))


def invalid_dates(clean: DataFrame) -> DataFrame:
    return clean.agg(F.count_if(F.col("review_date").isNull()).alias("invalid_date_count"))


def empty_texts(clean: DataFrame) -> DataFrame:
    return clean.agg(F.count_if(is_blank("review_text")).alias("empty_text_count"))


def valid_reviews(clean: DataFrame) -> DataFrame:
    cols = {c: F.col(c) for c in CLEAN_COLUMNS}
    return clean.agg(F.count_if(valid_review(cols)).alias("valid_count"))


VERACITY_COLUMNS = [
    "raw_count",
    "cleaned_count",
    "duplicate_count",
    "duplicate_rate",
    "null_counts",
    "invalid_rating_count",
    "invalid_date_count",
    "empty_text_count",
    "valid_count",
    "valid_rate",
]


def veracity_totals(raw: DataFrame) -> DataFrame:
    """Additive totals behind the veracity report, in one aggregate.

    raw_count and the NULL counts are weighted by multiplicity (before repeats are
    removed); the cleaned counts count each distinct raw row once.  All columns
    are sums, so totals of disjoint inputs can be added.
    """
    return multiplicity_totals(row_multiplicity(raw))


def multiplicity_totals(m: DataFrame) -> DataFrame:
    """``veracity_totals`` from a table of distinct raw rows with ``copies``."""
    clean_cols = dict(zip(CLEAN_COLUMNS, parsed_columns()))
    aggs = [
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("raw_count"),
        F.count(F.lit(1)).alias("cleaned_count"),
    ]
    aggs += [
        F.coalesce(F.sum(F.when(F.col(c).isNull(), F.col("copies"))), F.lit(0))
        .cast("bigint")
        .alias(f"nulls_{c}")
        for c in RAW_COLUMNS
    ]
    aggs += [
        F.count_if(invalid_rating_flag(clean_cols["rating"])).alias("invalid_rating_count"),
        F.count_if(clean_cols["review_date"].isNull()).alias("invalid_date_count"),
        F.count_if(is_blank(clean_cols["review_text"])).alias("empty_text_count"),
        F.count_if(valid_review(clean_cols)).alias("valid_count"),
    ]
    return m.agg(*aggs)


def veracity_from_totals(totals: DataFrame) -> DataFrame:
    """Turn additive totals into the one-row veracity report."""
    null_map = F.create_map(
        *[x for c in RAW_COLUMNS for x in (F.lit(c), F.col(f"nulls_{c}"))]
    )
    dup = F.col("raw_count") - F.col("cleaned_count")
    return totals.select(
        "raw_count",
        "cleaned_count",
        dup.alias("duplicate_count"),
        percentage(dup, "raw_count").alias("duplicate_rate"),
        null_map.alias("null_counts"),
        "invalid_rating_count",
        "invalid_date_count",
        "empty_text_count",
        "valid_count",
        percentage("valid_count", "cleaned_count").alias("valid_rate"),
    )


def veracity_report(raw: DataFrame) -> DataFrame:
    """One-row quality report: raw, cleaned and duplicate counts, NULLs per raw
    column, invalid ratings and dates, blank texts, valid rows and rates."""
    return veracity_from_totals(veracity_totals(raw))


def quarantine_split(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, invalid rows with their failure flags)."""
    flagged = validity_flags(clean)
    valid = flagged.where("is_valid").select(*CLEAN_COLUMNS)
    invalid = flagged.where("NOT is_valid").drop("is_valid")
    return valid, invalid


def parse_failures(raw: DataFrame) -> DataFrame:
    """Distinct raw rows whose count, date or rating text is present but unparseable."""
    d = raw_reviews(raw).dropDuplicates(RAW_COLUMNS)
    flagged = d.select(
        *RAW_COLUMNS,
        (F.col("review_count").isNotNull() & parse_review_count("review_count").isNull()).alias(
            "bad_review_count"
        ),
        (F.col("review_date").isNotNull() & parse_review_date("review_date").isNull()).alias(
            "bad_review_date"
        ),
        (F.col("rating").isNotNull() & parse_rating("rating").isNull()).alias("bad_rating"),
    )
    return flagged.where("bad_review_count OR bad_review_date OR bad_rating")


def duplicate_groups(raw_with_export: DataFrame) -> DataFrame:
    """Raw records occurring more than once, with copies and distinct exports.

    Two partial aggregates (per record and export, then per record) instead of a
    COUNT(DISTINCT), so a hot record is pre-aggregated in every map task.
    """
    r = raw_with_export.select("export_id", *RAW_COLUMNS)
    per_export = r.groupBy(*RAW_COLUMNS, "export_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_export.groupBy(*RAW_COLUMNS)
        .agg(F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("exports"))
        .where(F.col("copies") >= 2)
    )


def cross_export_repeats(raw_with_export: DataFrame, exports: DataFrame) -> DataFrame:
    """Raw records found in two or more exports, with the export that delivered
    them first (earliest exported_at, ties by smaller export_id)."""
    r = raw_with_export.select("export_id", *RAW_COLUMNS)
    per_export = r.groupBy(*RAW_COLUMNS, "export_id").agg(F.count(F.lit(1)).alias("n"))
    e = exports.select("export_id", "exported_at")
    joined = per_export.join(e, "export_id", "left")
    return (
        joined.groupBy(*RAW_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("exports"),
            F.min(F.struct(F.col("exported_at").isNull(), "exported_at", "export_id")).alias("first"),
        )
        .where(F.col("exports") >= 2)
        .select(*RAW_COLUMNS, "exports", F.col("first.export_id").alias("first_export_id"))
    )


def per_export_quality(raw_with_export: DataFrame) -> DataFrame:
    """Per export: records, repeats within it, unparseable dates, missing ratings,
    blank texts and valid records (repeats counted, not removed)."""
    r = raw_with_export.select("export_id", *RAW_COLUMNS)
    per = r.groupBy("export_id", *RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    clean_cols = dict(zip(CLEAN_COLUMNS, parsed_columns()))

    def weighted(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("bigint")

    return per.groupBy("export_id").agg(
        F.sum("n").cast("bigint").alias("records"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("duplicate_records"),
        weighted(clean_cols["review_date"].isNull()).alias("invalid_dates"),
        weighted(clean_cols["rating"].isNull()).alias("invalid_ratings"),
        weighted(is_blank(clean_cols["review_text"])).alias("blank_texts"),
        weighted(valid_review(clean_cols)).alias("valid_records"),
    )


def late_reviews(raw_with_export: DataFrame, exports: DataFrame) -> DataFrame:
    """Per export, records dated before the window the export asked for.

    The export table grows with the data, so the join is left to the planner
    (broadcast only when the runtime size is under the broadcast threshold).
    """
    r = raw_with_export.select("export_id", parse_review_date("review_date").alias("d"))
    e = exports.select("export_id", "window_start").where(F.col("window_start").isNotNull())
    return (
        r.where(F.col("d").isNotNull())
        .join(e, "export_id")
        .where(F.col("d") < F.col("window_start"))
        .groupBy("export_id")
        .agg(F.count(F.lit(1)).alias("late_records"), F.min("d").alias("earliest_review_date"))
    )
