"""Ready-to-run jobs: each takes a SparkSession and the folder holding the review
tables (``review_rows``, ``review_exports``, ``export_lines`` as Parquet) and
returns a DataFrame.

Jobs that write result folders put them in a fresh run folder under the
session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import analytics, copies, distinct_reviewers, profiling, quality, rating_shifts, temporal
from reviewlens.operators import rising_words as _rising
from reviewlens.operators import sessions, versions
from reviewlens.operators.rating_model import rate_from_text
from reviewlens.operators.cleaning import clean_columns
from reviewlens.operators.cleaning import clean_reviews as _clean
from reviewlens.operators.changes import apply_changes, changes_without_review
from reviewlens.operators.cleaning import drop_duplicates as _drop_duplicates
from reviewlens.operators.scaling import replicate_union as _replicate
from reviewlens.plans import batch
from reviewlens.schema import PLACEHOLDER_PROFILE, RAW_COLUMNS
from reviewlens.session import ensure_utc, new_run_dir, prepare
from reviewlens.sources import lines as line_ops
from reviewlens.sources import tables
from reviewlens.sources.csv_exports import read_clean_csv, write_csv


def _clean_table(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return _clean(tables.raw_review_rows(spark, folder))


def _stored_clean(spark: SparkSession, folder: str, run: str) -> DataFrame:
    """The cleaned table stored as Parquet under ``run``, for jobs that read it
    in several branches or jobs: de-duplication then runs once, and each branch
    scans only the columns it uses."""
    return tables.stage(_clean_table(spark, folder), f"{run}/cleaned")


def _clean_columns(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The named columns of the cleaned table, for jobs that need no others."""
    ensure_utc(spark)
    return clean_columns(tables.raw_review_rows(spark, folder), *columns)


def _stored_columns(spark: SparkSession, folder: str, run: str, *columns: str) -> DataFrame:
    """``_stored_clean`` with the named columns only."""
    return tables.stage(_clean_columns(spark, folder, *columns), f"{run}/cleaned")


# ---- cleaning and stored copies -------------------------------------------------


def clean_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Clean review_rows, store the result as Parquet and as CSV (processed_reviews),
    and return the stored Parquet table."""
    clean = _clean_table(spark, folder)
    run = new_run_dir(spark, "clean_reviews")
    clean.write.mode("overwrite").parquet(f"{run}/cleaned")
    stored = spark.read.parquet(f"{run}/cleaned")
    write_csv(stored, f"{run}/processed_reviews", mode="overwrite")
    return stored


def current_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Store the cleaned table with all later changes applied, and in a quarantine table
    the changes that name no review; return the stored table.

    Both are worked out from the whole input and written to a new folder, so that a
    rerun, or a restart after a stop, gives the same table.
    """
    changes = tables.read_table(spark, folder, "review_changes")
    run = new_run_dir(spark, "current_reviews")
    unknown = changes_without_review(changes)
    current = apply_changes(_clean_table(spark, folder), changes)
    unknown.write.parquet(f"{run}/quarantine")
    return tables.stage(current, f"{run}/current")


def drop_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return _drop_duplicates(tables.raw_review_rows(spark, folder))


def parquet_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    clean = _clean_table(spark, folder)
    path = f"{new_run_dir(spark, 'parquet_round_trip')}/cleaned"
    clean.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    clean = _clean_table(spark, folder)
    path = f"{new_run_dir(spark, 'csv_round_trip')}/cleaned_csv"
    write_csv(clean, path, mode="overwrite")
    return read_clean_csv(spark, path)


def replicate_union(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return _replicate(_clean_table(spark, folder), k)


# ---- profiles -------------------------------------------------------------------


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.dataset_profile(tables.raw_review_rows(spark, folder))


def volume_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.volume_profile(_clean_table(spark, folder))


def unique_countries(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.unique_countries(_clean_columns(spark, folder, "country"))


def text_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.text_length_stats(_clean_columns(spark, folder, "review_text_length"))


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.top_countries(_clean_columns(spark, folder, "country"))


def variety_report(spark: SparkSession, folder: str) -> DataFrame:
    """Variety summary row; the country counts are written as CSV (reviews_by_country)."""
    run = new_run_dir(spark, "variety_report")
    summary, countries = profiling.variety_report(_stored_columns(spark, folder, run, "country", "review_text_length"))
    write_csv(countries, f"{run}/reviews_by_country", mode="overwrite")
    return summary


# ---- quality --------------------------------------------------------------------


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_counts(tables.raw_review_rows(spark, folder))


def duplicate_stats(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_stats(tables.raw_review_rows(spark, folder))


def invalid_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.invalid_ratings(_clean_columns(spark, folder, "rating"))


def invalid_dates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.invalid_dates(_clean_columns(spark, folder, "review_date"))


def empty_texts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.empty_texts(_clean_table(spark, folder))


def valid_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return quality.valid_reviews(_clean_table(spark, folder))


def veracity_report(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return quality.veracity_report(tables.raw_review_rows(spark, folder))


def quarantine_invalid_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid rows to a cleaned table and invalid rows with their flags to a
    quarantine table; return the quarantine table."""
    run = new_run_dir(spark, "quarantine_invalid_reviews")
    valid, invalid = quality.quarantine_split(_stored_clean(spark, folder, run))
    valid.write.mode("overwrite").parquet(f"{run}/valid")
    invalid.write.mode("overwrite").parquet(f"{run}/quarantine")
    return spark.read.parquet(f"{run}/quarantine")


def parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Write raw rows with unparseable fields to a quarantine table and return it."""
    ensure_utc(spark)
    failures = quality.parse_failures(tables.raw_review_rows(spark, folder))
    path = f"{new_run_dir(spark, 'parse_failures')}/quarantine"
    failures.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_groups(tables.review_rows(spark, folder))


def cross_export_repeats(spark: SparkSession, folder: str) -> DataFrame:
    return quality.cross_export_repeats(tables.review_rows(spark, folder), tables.review_exports(spark, folder))


def per_export_quality(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return quality.per_export_quality(tables.review_rows(spark, folder))


def late_reviews(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return quality.late_reviews(tables.review_rows(spark, folder), tables.review_exports(spark, folder))


# ---- questions ------------------------------------------------------------------


def total_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.total_reviews(_clean_columns(spark, folder))


def average_rating(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.average_rating(_clean_columns(spark, folder, "rating"))


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rating_distribution(_clean_columns(spark, folder, "rating"))


def reviews_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.reviews_by_country(_clean_columns(spark, folder, "country"))


def reviews_by_year_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.reviews_by_year_month(_clean_columns(spark, folder, "review_year", "review_month"))


def top_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_reviewers(_clean_columns(spark, folder, "reviewer_name", "review_count"))


def top_country_share(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_country_share(_clean_columns(spark, folder, "country"))


def country_rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.country_rating_distribution(_clean_columns(spark, folder, "country", "rating"))


def reviews_per_reviewer(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.reviews_per_reviewer(_clean_columns(spark, folder, "profile_link", "reviewer_name", "review_count", "review_date"))


def monthly_average_rating(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_average_rating(_clean_columns(spark, folder, "review_date", "review_year", "review_month", "rating"))


def country_monthly_average_rating(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.country_monthly_average_rating(_clean_columns(spark, folder, "country", "review_date", "review_year", "review_month", "rating"))


def rating_by_text_length_band(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rating_by_text_length_band(_clean_columns(spark, folder, "review_text_length", "rating"))


def reviewer_country_changes(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.reviewer_country_changes(_clean_columns(spark, folder, "profile_link", "country"))


def reviewer_name_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Name changes over the exported reviews and their later versions."""
    exported = tables.read_table(spark, folder, "review_rows").select(*RAW_COLUMNS)
    changed = tables.read_table(spark, folder, "review_changes").where("not removed").select(*RAW_COLUMNS)
    return analytics.reviewer_name_changes(exported.unionByName(changed))


def rating_drift_by_review_count(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rating_drift_by_review_count(_clean_columns(spark, folder, "review_count", "rating"))


def rating_by_word(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rating_by_word(_clean_columns(spark, folder, "rating", "review_title", "review_text"))


def sql_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """The six SQL answers over the cleaned table, stored once for all six."""
    return batch.sql_analytics_report(_stored_columns(spark, folder, new_run_dir(spark, "sql_analytics"), "rating", "country", "review_year", "review_month", "reviewer_name", "review_count"))


def reviews_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Store every version of each review with the time it was shown, and in a quarantine
    table the changes that name no review; return the stored versions.

    ``operators.versions.reviews_as_of`` reads the review table at an instant from them.
    """
    changes = tables.read_table(spark, folder, "review_changes")
    run = new_run_dir(spark, "reviews_as_of")
    shown = versions.review_versions(_clean_table(spark, folder), changes)
    changes_without_review(changes).write.parquet(f"{run}/quarantine")
    return tables.stage(shown, f"{run}/versions")


def distinct_reviewers_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Store a sketch of each day's reviewers, and count those of days, months and years."""
    ensure_utc(spark)
    store = f"{new_run_dir(spark, 'distinct_reviewers')}/days"
    distinct_reviewers.add_reviewers(tables.raw_review_rows(spark, folder), store)
    return distinct_reviewers.reviewers_by_period(spark, store)


def reviewer_sessions(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return sessions.reviewer_sessions(_clean_columns(spark, folder, "profile_link", "review_date"))


def rating_shift_months(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return rating_shifts.rating_shift_months(_clean_columns(spark, folder, "country", "review_date", "rating"))


def rising_words(spark: SparkSession, folder: str) -> DataFrame:
    return _rising.rising_words(_clean_columns(spark, folder, "review_date", "review_title", "review_text"))


def rating_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings guessed from the wording of each review; the model is saved beside the result
    for scoring new reviews (``operators.rating_model.load_model``)."""
    prepare(spark)
    run = new_run_dir(spark, "rating_from_text")
    clean = _stored_columns(spark, folder, run, "profile_link", "review_date", "review_title", "review_text", "rating")
    rated, model = rate_from_text(clean)
    model.save(spark, f"{run}/model")
    return tables.stage(rated, f"{run}/ratings")


# ---- copied texts ---------------------------------------------------------------


def _posted(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """All exported reviews, and their later versions."""
    prepare(spark)
    return tables.read_table(spark, folder, "review_rows"), tables.read_table(spark, folder, "review_changes").where("not removed")


def copied_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return copies.copied_reviews(*_posted(spark, folder))


def reviewer_rings(spark: SparkSession, folder: str) -> DataFrame:
    return copies.reviewer_rings(*_posted(spark, folder), shared=(PLACEHOLDER_PROFILE,))


# ---- velocity -------------------------------------------------------------------


def review_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Gap table, stored as Parquet and written as CSV (velocity_analysis).

    The cleaned table is stored first: the gap plan reads it twice (the instant
    table and the rows joined to it), and the stored copy spares a second
    de-duplication shuffle.
    """
    run = new_run_dir(spark, "review_gaps")
    clean = _stored_clean(spark, folder, run)
    gaps = tables.stage(temporal.review_gaps(clean), f"{run}/gaps")
    write_csv(gaps, f"{run}/velocity_analysis", mode="overwrite")
    return gaps


def gap_stats(spark: SparkSession, folder: str) -> DataFrame:
    return temporal.gap_stats(_clean_columns(spark, folder, "review_date"))


def gap_median(spark: SparkSession, folder: str) -> DataFrame:
    return temporal.gap_median(_clean_columns(spark, folder, "review_date"))


def reviews_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts, ascending; stored once, then also written as CSV
    (reviews_by_time) from the stored copy."""
    run = new_run_dir(spark, "reviews_by_day")
    by_day = tables.stage(temporal.reviews_by_day(_clean_columns(spark, folder, "review_date")), f"{run}/by_day").orderBy("date")
    write_csv(by_day, f"{run}/reviews_by_time", mode="overwrite")
    return by_day


def reviews_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return temporal.reviews_by_month(_clean_columns(spark, folder, "review_date"))


def review_burst_days(spark: SparkSession, folder: str) -> DataFrame:
    return temporal.review_burst_days(_clean_columns(spark, folder, "review_date"))


def velocity_report(spark: SparkSession, folder: str) -> DataFrame:
    return temporal.velocity_report(_clean_columns(spark, folder, "review_date"))


def reviewer_gap_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-reviewer gap figures; the cleaned table is stored once, since the
    per-reviewer lag reads it in two branches (rows and per-bucket carry)."""
    return temporal.reviewer_gap_stats(_stored_columns(spark, folder, new_run_dir(spark, "reviewer_gap_stats"), "profile_link", "review_date"))


# ---- composite runs -------------------------------------------------------------


def summary_report(spark: SparkSession, folder: str) -> DataFrame:
    """One-row headline summary.  The distinct raw rows with their copy counts
    are stored once; every figure is computed from that table."""
    ensure_utc(spark)
    raw = tables.raw_review_rows(spark, folder)
    m = tables.stage(quality.row_multiplicity(raw), f"{new_run_dir(spark, 'summary_report')}/multiplicity")
    return batch.summary_from_multiplicity(m)


def volume_variety_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, variety and velocity figures over the cleaned table, stored once."""
    return batch.volume_variety_velocity(_stored_columns(spark, folder, new_run_dir(spark, "volume_variety_velocity"), "country", "review_text_length", "review_date"))


def scale_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Scale sweep over the cleaned table, which is stored once as Parquet so
    that no copy repeats the cleaning."""
    run = new_run_dir(spark, "scale_sweep")
    clean = _stored_clean(spark, folder, run)
    return batch.scale_sweep(clean, run)


def export_results(spark: SparkSession, folder: str) -> DataFrame:
    """Write every result set as CSV; the cleaned table they all derive from is
    stored once as Parquet first."""
    run = new_run_dir(spark, "export_results")
    clean = _stored_clean(spark, folder, run)
    return batch.export_results(clean, run)


def review_batch_report(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    raw = tables.raw_review_rows(spark, folder)
    return batch.review_batch_report(raw, new_run_dir(spark, "review_batch_report"))


# ---- raw export files as line tables --------------------------------------------


def text_line_count(spark: SparkSession, folder: str) -> DataFrame:
    return line_ops.line_counts(tables.export_lines(spark, folder))


def raw_export_audit(spark: SparkSession, folder: str) -> DataFrame:
    audit = line_ops.export_audit(tables.export_lines(spark, folder))
    names = tables.review_exports(spark, folder).select("export_id", "file_name")
    return audit.join(names, "export_id", "left").select(
        "export_id", "file_name", "lines", "records", "short_records", "long_records", "crlf"
    )


def malformed_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write records without nine fields to a quarantine table and return it."""
    bad = line_ops.malformed_records(tables.export_lines(spark, folder))
    path = f"{new_run_dir(spark, 'malformed_csv_records')}/quarantine"
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
