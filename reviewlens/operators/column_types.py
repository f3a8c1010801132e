"""Types that the values of text columns fit, to find columns that can be read typed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import parse_review_date

WHOLE = r"^[+-]?[0-9]+\z"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
EDGE_SPACE = r"^\s|\s\z"


def type_tests(value: Column) -> dict[str, Column]:
    """Whether a text fits each type, the narrowest first."""
    return {
        "int": value.rlike(WHOLE) & value.try_cast("int").isNotNull(),
        "bigint": value.rlike(WHOLE) & value.try_cast("bigint").isNotNull(),
        "double": value.rlike(DECIMAL),
        "date": value.rlike(DAY) & value.try_cast("date").isNotNull(),
        "timestamp": parse_review_date(value).isNotNull() & ~value.rlike(EDGE_SPACE),
        "boolean": F.lower(value).isin("true", "false"),
    }


def infer_column_types(records: DataFrame, files: DataFrame, file_key: str, columns: list[str]) -> DataFrame:
    """One row per file and column: the first type that fits all of its values.

    ``files`` names every file in ``file_key``, also those without records.  A column with
    no value, or with values that fit no other type, is a string.
    """
    pair = lambda c: F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
    cells = records.select(file_key, F.inline(F.array(*map(pair, columns)))).where("value is not null")
    fits = type_tests(F.col("value"))
    found = cells.groupBy(file_key, "column_name").agg(*[F.bool_and(test).alias(name) for name, test in fits.items()])
    every = files.select(file_key, F.explode(F.array(*map(F.lit, columns))).alias("column_name"))
    first = F.coalesce(*[F.when(F.col(name), F.lit(name)) for name in fits], F.lit("string"))
    return every.join(found, [file_key, "column_name"], "left").select(file_key, "column_name", first.alias("data_type"))
