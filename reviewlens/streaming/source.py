"""Raw review exports as a stream, cleaned and de-duplicated across the stream.

A landing folder receives each export as its own Parquet file (any layout Spark
lists recursively, e.g. ``export_id=N/part-*.parquet``).  The file source takes
files oldest first by modification time, ``files_per_batch`` at a time, so each
micro-batch holds whole exports in arrival order.  Which files were taken is
kept in the query's checkpoint, so a restart resumes with the next file.

Repeats are removed over the whole stream, however late they come: the
de-duplication state holds one 32-byte record key per distinct raw record, is
spread over the shuffle partitions and is kept in the checkpoint.  No watermark
is set, because a record may repeat one delivered any time earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from reviewlens.functions import row_key
from reviewlens.operators.cleaning import parsed_columns
from reviewlens.schema import CLEAN_COLUMNS, RAW_COLUMNS, RAW_SCHEMA

# Records as they land: the export they came from plus the nine review columns.
LANDING_SCHEMA = StructType([StructField("export_id", LongType(), True)] + RAW_SCHEMA.fields)

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_CHANGELOG_KEY = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
#: Where Spark 4.1 has the class that writes checkpoint files through Hadoop's FileSystem.
_PLAIN_RENAMES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
_MANAGER_KEY = "spark.sql.streaming.checkpointFileManagerClass"


#: Older than any file: a hundred years.
ANY_AGE = "36500d"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session names a provider.

    The de-duplication state grows with the distinct records seen; RocksDB keeps
    it on local disk with only a cache in memory and checkpoints it
    incrementally, where the default provider holds every key on the heap.
    Unless the session says otherwise, each batch commits only a changelog of
    the keys it added rather than a snapshot of the store.
    """
    if spark.conf.get(_PROVIDER_KEY, None) is None:
        spark.conf.set(_PROVIDER_KEY, ROCKSDB_PROVIDER)
    if spark.conf.get(_CHANGELOG_KEY, None) is None:
        spark.conf.set(_CHANGELOG_KEY, "true")


def take_arrived(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> None:
    """Runs a streaming query until it has taken all files that are there.

    Each batch puts a few small files in place for every state store.  On local and mounted
    disks Spark's usual way starts several processes for each file where Hadoop lacks its
    native library, which takes longer than the batch's own work.  Plain renames are atomic
    there too, so such folders use them, unless the session names a way.  Other stores keep
    Spark's choice.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(checkpoint)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    plain = store.getUri().getScheme() == "file" and spark.conf.get(_MANAGER_KEY, None) is None
    if plain:
        spark.conf.set(_MANAGER_KEY, _PLAIN_RENAMES)
    try:
        writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    finally:
        if plain:
            spark.conf.unset(_MANAGER_KEY)


def raw_review_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Stream of raw records (export_id and the nine review columns) from ``landing``.

    Files are read whatever their modification time, so that one which lands late with
    an old time isn't skipped.  The query's progress log therefore remembers every file.
    """
    return (
        spark.readStream.schema(LANDING_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .option("maxFileAge", ANY_AGE)
        .option("recursiveFileLookup", False)
        .parquet(landing)
        .select("export_id", *RAW_COLUMNS)
    )


def distinct_records(raw: DataFrame) -> DataFrame:
    """Each distinct raw record once, the first time it arrives (stateful)."""
    return raw.withColumn("row_key", row_key()).dropDuplicates(["row_key"])


def clean_stream(raw: DataFrame) -> DataFrame:
    """The cleaned review rows of a raw stream: repeats dropped, then parsed."""
    return distinct_records(raw).select(*parsed_columns()).select(*CLEAN_COLUMNS)
