"""Reading review CSV exports and writing CSV / Parquet result sets.

Export files use '"' as quote and escape, may hold commas, doubled quotes and
line breaks inside quoted fields, and may end lines with \\r\\n.  The reader
declares all nine columns as nullable strings (no inference pass) and keeps
Spark's PERMISSIVE mode: short records are padded with NULL, extra fields are
dropped, and empty fields (quoted or not) are NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlens.schema import CLEAN_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from reviewlens.sources.lines import record_texts


def read_review_csv(
    spark: SparkSession,
    paths: str | list[str],
    multiline: bool = True,
    schema: StructType | None = RAW_SCHEMA,
) -> DataFrame:
    """Read review export files, one row per record (``multiline=True``) or one row
    per physical line (``multiline=False``).

    A multi-line file is not split here, so each file is one task; many files read
    in parallel.  ``read_large_review_csv`` splits them.  Line mode splits large files.  The header of every file gives
    no row; blank lines give no row.

    Without a schema Spark infers one type per column from all files, which reads them
    twice; columns then keep the names of the header.
    """
    reader = spark.read.schema(schema) if schema else spark.read.option("inferSchema", True)
    reader = (
        reader.option("header", True)
        .option("multiLine", multiline)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    df = reader.csv(paths)
    return df.select(*[c.name for c in schema.fields]) if schema else df


def read_review_csv_with_source(spark: SparkSession, paths: str | list[str], multiline: bool = True) -> DataFrame:
    """Like ``read_review_csv`` plus ``source_file``: the file each record came from."""
    reader = (
        spark.read.schema(RAW_SCHEMA)
        .option("header", True)
        .option("multiLine", multiline)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    df = reader.csv(paths)
    return df.select(*RAW_COLUMNS, F.col("_metadata.file_path").alias("source_file"))


def read_large_review_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The records that ``read_review_csv`` gives, with every file read by many tasks.

    Splits of a file (``spark.sql.files.maxPartitionBytes``) are read as plain lines.
    Whether a split starts inside a quoted field follows from the splits before it, so
    records that cross splits come out whole.  This shuffles the lines, which pays for
    files larger than a task should read.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("id"),
    )
    # Lines have a byte at least, so numbers counted from twice the start of a split rise
    # through the file.
    place = F.col("id") - F.min("id").over(Window.partitionBy("file", "start"))
    numbered = lines.withColumn("line_no", 2 * F.col("start") + place + 1)
    options = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    fields = F.from_csv("record", RAW_SCHEMA.simpleString()[len("struct<") : -1].replace(":", " "), options)
    # Where the header ends in \r\n, so do line breaks in values, which come back as \n.
    ends = lines.groupBy("file").agg(F.min_by(F.endswith("line", F.lit("\r")), F.struct("start", "id")).alias("crlf"))
    records = record_texts(numbered, "file", F.col("start")).join(ends, "file")
    record = F.when(F.col("crlf"), F.replace("record", F.lit("\r\n"), F.lit("\n"))).otherwise(F.col("record"))
    return records.select(record.alias("record")).select(fields.alias("r")).select("r.*")


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Multi-part CSV with a header in every part, '"' as quote and escape,
    spaces kept and NULL as an empty field."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a cleaned table written by ``write_csv`` back with its declared types."""
    return (
        spark.read.schema(CLEAN_SCHEMA)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
