"""From raw review records to the typed, de-duplicated review table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import parse_rating, parse_review_count, parse_review_date, row_key, text_length
from reviewlens.schema import CLEAN_COLUMNS, HEADER_TO_RAW, RAW_COLUMNS


def normalize_columns(raw: DataFrame) -> DataFrame:
    """Rename export header names ("Reviewer Name") to snake_case; values untouched.

    Columns that already carry the snake_case names pass through, so the operator
    accepts both a CSV read with the export header and an already split table.
    """
    cols = []
    for name in raw.columns:
        cols.append(F.col(f"`{name}`").alias(HEADER_TO_RAW.get(name, name)))
    return raw.select(*cols)


def raw_reviews(df: DataFrame) -> DataFrame:
    """The nine review columns of a raw table, as strings, in export order."""
    df = normalize_columns(df)
    return df.select(*[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS])


def drop_duplicates(raw: DataFrame) -> DataFrame:
    """One row per distinct combination of the nine raw review columns.

    NULL equals NULL and strings compare exactly.  Spark plans this as a partial
    (map-side) aggregate followed by a hash exchange, so a group of identical
    copies is reduced inside each input task before any shuffle.
    """
    return raw_reviews(raw).dropDuplicates(RAW_COLUMNS)


def parsed_columns(raw_cols: dict[str, Column] | None = None) -> list[Column]:
    """The twelve cleaned columns as expressions over the nine raw ones."""
    c = raw_cols or {name: F.col(name) for name in RAW_COLUMNS}
    review_date = parse_review_date(c["review_date"])
    return [
        c["reviewer_name"].alias("reviewer_name"),
        c["profile_link"].alias("profile_link"),
        c["country"].alias("country"),
        parse_review_count(c["review_count"]).alias("review_count"),
        review_date.alias("review_date"),
        parse_rating(c["rating"]).alias("rating"),
        c["review_title"].alias("review_title"),
        c["review_text"].alias("review_text"),
        c["date_of_experience"].alias("date_of_experience"),
        F.year(review_date).alias("review_year"),
        F.month(review_date).alias("review_month"),
        text_length(c["review_text"]).alias("review_text_length"),
    ]


def parse_reviews(raw: DataFrame) -> DataFrame:
    """Parse raw rows into the twelve cleaned columns without removing repeats."""
    return raw_reviews(raw).select(*parsed_columns())


def clean_reviews(raw: DataFrame) -> DataFrame:
    """The cleaned review table: exact raw repeats removed, then parsed.

    No row is dropped for bad values: unparseable counts, dates and ratings become
    NULL.  De-duplication runs on the raw text, so two raw rows that parse to the
    same values both survive.
    """
    return drop_duplicates(raw).select(*parsed_columns())


def clean_columns(raw: DataFrame, *columns: str) -> DataFrame:
    """``clean_reviews`` with these columns only.

    Repeats are found by the 32-byte key of a record, so that the shuffle carries the
    key and the columns asked for, but neither titles nor texts.
    """
    parsed = dict(zip(CLEAN_COLUMNS, parsed_columns(), strict=True))
    keyed = raw_reviews(raw).select(row_key().alias("_record"), *[parsed[c] for c in columns])
    return keyed.distinct().drop("_record")
