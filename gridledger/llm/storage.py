"""Intermediate tables that survive lost executors, and broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.session import new_run_root

#: Rows of one or two 64-bit columns that may be broadcast: at most 16 MB.
BROADCAST_ROWS = 1_000_000


#: Setting that removes a query's shuffle files when the query ends, not when its plan is collected as garbage.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write a frame as Parquet under the shared folder and read it back, which cuts its lineage.

    The shuffle files that the write needed are removed at once: the table takes their place.
    """
    spark = frame.sparkSession
    path = f"{new_run_root(spark, label)}/table"
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(frame.schema).parquet(path)


def hinted(keys: DataFrame) -> DataFrame:
    """Mark a stored table of 64-bit keys for broadcast if it has at most BROADCAST_ROWS rows."""
    return F.broadcast(keys) if keys.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else keys


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def unused_name(frame: DataFrame, name: str) -> str:
    """`name`, with underscores after it until no column of the frame is called so in any letter case."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name
