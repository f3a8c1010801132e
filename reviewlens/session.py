"""Session settings and shared working folders used by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Review dates are UTC instants and calendar buckets (day, month, year) are UTC
    days and months, so the jobs run with a UTC session.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by the session's checkpoint setting.

    Jobs write their result folders, quarantine tables and streaming progress
    under it.  On a cluster it must be a folder every executor reaches (HDFS,
    an object store or a shared mount) and is read from the session, never
    invented.  Only a local-mode session (one machine, as in tests) without the
    setting gets a fresh scratch folder of its own.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
                "to a folder every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reviewlens-"))
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job; nothing else writes there."""
    return f"{shared_dir(spark)}/reviewlens/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


#: Rows that a Python worker gets at once.
BATCH_ROWS = 1200
_BATCH_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def prepare(spark: SparkSession) -> None:
    """Ready a session for jobs that checkpoint and that run library code in Python workers.

    Checkpoints go to the session's shared folder.  Workers get the library's own folder
    on their path, in case only the calling program has it there.  Unless the session says
    otherwise, they get texts in small batches, so that their memory stays low.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))
    if spark.conf.get(_BATCH_KEY, None) is None:
        spark.conf.set(_BATCH_KEY, BATCH_ROWS)
    home = str(Path(__file__).resolve().parent.parent)
    paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
    if home not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([home, *filter(None, paths)])
