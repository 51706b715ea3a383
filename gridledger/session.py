"""Session settings and the shared folder that layer tables are written to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


#: Partitions that one task writes side by side.  Spark sorts the rows of a task that meets more.
OPEN_PARTITIONS = 100


def use_market_session(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC, and let tasks write several days at once.

    Market wall-clock times are stored as ``timestamp_ntz`` and never shifted; audit times
    (file arrival, validity, run time) are instants.  A UTC session makes their text form,
    day boundaries and casts independent of the machine's zone.

    By default a task sorts all its rows by day before it writes them, which takes gigabytes where
    input splits are large.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", str(OPEN_PARTITIONS))
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage.  A local session without it (as in
    unit tests) gets a fresh private folder, which is then registered as its checkpoint
    folder too.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    folder = tempfile.mkdtemp(prefix="gridledger-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_root(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run's layer tables."""
    return f"{shared_folder(spark)}/gridledger/{label}-{uuid.uuid4().hex[:12]}"
