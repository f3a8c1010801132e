"""Column names and schemas of the raw and cleaned review tables."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The nine review columns of a raw export, in file order.
RAW_COLUMNS = [
    "reviewer_name",
    "profile_link",
    "country",
    "review_count",
    "review_date",
    "rating",
    "review_title",
    "review_text",
    "date_of_experience",
]

# Profile under which the site shows reviewers without one of their own.
PLACEHOLDER_PROFILE = "/users/5e0f7c2a9d3b4e1f8a6c2d07"

# Header line of a site export file, in the same order as RAW_COLUMNS.
EXPORT_HEADER = [
    "Reviewer Name",
    "Profile Link",
    "Country",
    "Review Count",
    "Review Date",
    "Rating",
    "Review Title",
    "Review Text",
    "Date of Experience",
]

HEADER_TO_RAW = dict(zip(EXPORT_HEADER, RAW_COLUMNS))

# The twelve columns of the cleaned review table, in table order.
CLEAN_COLUMNS = [
    "reviewer_name",
    "profile_link",
    "country",
    "review_count",
    "review_date",
    "rating",
    "review_title",
    "review_text",
    "date_of_experience",
    "review_year",
    "review_month",
    "review_text_length",
]

GAP_COLUMNS = CLEAN_COLUMNS + ["previous_review_date", "time_diff_seconds"]

RAW_SCHEMA = StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS])

CLEAN_SCHEMA = StructType(
    [
        StructField("reviewer_name", StringType(), True),
        StructField("profile_link", StringType(), True),
        StructField("country", StringType(), True),
        StructField("review_count", IntegerType(), True),
        StructField("review_date", TimestampType(), True),
        StructField("rating", IntegerType(), True),
        StructField("review_title", StringType(), True),
        StructField("review_text", StringType(), True),
        StructField("date_of_experience", StringType(), True),
        StructField("review_year", IntegerType(), True),
        StructField("review_month", IntegerType(), True),
        StructField("review_text_length", IntegerType(), False),
    ]
)

GAP_SCHEMA = StructType(
    CLEAN_SCHEMA.fields
    + [
        StructField("previous_review_date", TimestampType(), True),
        StructField("time_diff_seconds", LongType(), True),
    ]
)
