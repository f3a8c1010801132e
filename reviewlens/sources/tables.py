"""Loading the stored review tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.schema import RAW_COLUMNS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def review_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Already split export records: export_id plus the nine review columns."""
    return read_table(spark, folder, "review_rows").select("export_id", *RAW_COLUMNS)


def raw_review_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The nine review columns of review_rows (export_id left out)."""
    return read_table(spark, folder, "review_rows").select(*RAW_COLUMNS)


def review_exports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "review_exports")


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Physical lines of raw export files."""
    return read_table(spark, folder, "export_lines").select("export_id", "line_no", "line")


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write df as Parquet at ``path`` and return the stored table.

    Used where one derived table feeds several branches of a plan: the work
    behind it (a de-duplication shuffle, say) runs once, and each branch reads
    only the columns it needs from the stored copy.  Review texts take a third less
    room with zstd than with Spark's default.
    """
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
