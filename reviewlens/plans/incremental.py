"""Incremental ingest of raw review exports into a stored cleaned table.

The table lives in one folder:

``data/run=ID``
    the cleaned rows that one ingest run added, with their record key and the source
    that delivered them first;
``_ingest_log``
    one row per ingested source: its name, rows added, the run and the time of ingest.

A source is a raw table (the already split history) or one raw CSV export file.  A run
takes all waiting sources at once: it reads them, keeps each record for the source that
brought it first, drops records already in the table (compared by their 32-byte record key,
in one scan of that column however many exports wait), writes what is left to a new folder,
and then logs all its sources with one file.  Only folders of logged runs belong to the
table.  So a run stopped at any point has added nothing, the next one takes the same
sources again, and no record is ever added twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

from reviewlens.functions import row_key
from reviewlens.operators.cleaning import parsed_columns, raw_reviews
from reviewlens.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, RAW_COLUMNS
from reviewlens.session import path_exists
from reviewlens.sources.csv_exports import read_review_csv_with_source

#: Name under which the already split history is logged.
HISTORY = "history"
STORED_SCHEMA = StructType(
    CLEAN_SCHEMA.fields
    + [StructField("row_key", BinaryType(), True), StructField("source", StringType(), True)]
)
LOG_SCHEMA = StructType(
    [
        StructField("source", StringType(), False),
        StructField("rows_added", LongType(), False),
        StructField("run", StringType(), False),
        StructField("ingested_at", TimestampType(), False),
    ]
)


def _run_folder(table_dir: str, run: str) -> str:
    return f"{table_dir}/data/run={run}"


def _log(table_dir: str) -> str:
    return f"{table_dir}/_ingest_log"


def ingest_log(spark: SparkSession, table_dir: str) -> DataFrame:
    """The sources ingested so far, one row each."""
    if not path_exists(spark, _log(table_dir)):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(_log(table_dir))


def _stored(spark: SparkSession, table_dir: str) -> DataFrame:
    """All rows of logged runs."""
    runs = [r["run"] for r in ingest_log(spark, table_dir).select("run").distinct().collect()]
    if not runs:
        return spark.createDataFrame([], STORED_SCHEMA)
    return spark.read.schema(STORED_SCHEMA).parquet(*[_run_folder(table_dir, run) for run in runs])


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored cleaned table, twelve columns."""
    return _stored(spark, table_dir).select(*CLEAN_COLUMNS)


def _place(path: Column) -> Column:
    """A path without its scheme, as Spark writes some paths with and some without it."""
    return F.regexp_replace(path, "^[a-z0-9]+:/+", "/")


def _export_records(spark: SparkSession, exports: DataFrame) -> DataFrame:
    """Raw records of export files with the ``source`` and ``position`` of their file."""
    paths = [row["path"] for row in exports.select("path").collect()]
    records = read_review_csv_with_source(spark, paths).withColumn("_place", _place(F.col("source_file")))
    named = records.join(exports.select(_place(F.col("path")).alias("_place"), "source", "position"), "_place", "left")
    unknown = F.raise_error(F.concat(F.lit("Not a full path of an export: "), "source_file")).cast("string")
    return named.select(*RAW_COLUMNS, F.coalesce("source", unknown).alias("source"), "position")


def new_records(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct records of ``raw`` that aren't in ``stored``, cleaned, with their key and the
    source of the lowest position that has them."""
    # Records with the same key are equal, so any one's columns will do.
    columns = [F.first(c).alias(c) for c in RAW_COLUMNS]
    keyed = raw.withColumn("row_key", row_key()).groupBy("row_key").agg(F.min(F.struct("position", "source")).alias("_first"), *columns)
    fresh = keyed.join(stored.select("row_key"), "row_key", "left_anti")
    return fresh.select(*parsed_columns(), "row_key", F.col("_first.source").alias("source"))


def ingest(spark: SparkSession, table_dir: str, exports: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Bring the table up to date and return it.

    ``exports`` has one row per export file: ``source``, a name of its own; ``path``, the full
    path of a CSV file, whose records may span lines; and ``position``, a whole number from 1
    in order of arrival.  ``history`` (raw rows, nine review columns) comes before them all.
    Sources already logged are skipped, and without new ones nothing is read or written.
    """
    log = ingest_log(spark, table_dir)
    waiting = exports.select("source", "path", F.col("position").cast("bigint").alias("position"))
    waiting = waiting.join(log, "source", "left_anti").checkpoint()
    taken, parts = waiting.select("source"), []
    if history is not None and log.where(F.col("source") == HISTORY).isEmpty():
        parts.append(raw_reviews(history).select("*", F.lit(HISTORY).alias("source"), F.lit(0).cast("bigint").alias("position")))
        taken = taken.unionByName(spark.createDataFrame([(HISTORY,)], "source string"))
    if not waiting.isEmpty():
        parts.append(_export_records(spark, waiting))
    if parts:
        raw = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        run = uuid.uuid4().hex
        new_records(raw, _stored(spark, table_dir)).write.parquet(_run_folder(table_dir, run))
        added = spark.read.schema(STORED_SCHEMA).parquet(_run_folder(table_dir, run)).groupBy("source").agg(F.count("*").alias("rows_added"))
        entries = taken.join(added, "source", "left").select(
            "source", F.coalesce("rows_added", F.lit(0)).alias("rows_added"), F.lit(run).alias("run"), F.current_timestamp().alias("ingested_at")
        )
        entries.coalesce(1).write.mode("append").parquet(_log(table_dir))
    return read_table(spark, table_dir)
