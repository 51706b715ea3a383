"""Raw-layer ingestion of a growing landing area, archiving, and replay of the archive.

One stream follows the manifest.  A micro-batch of landed files is appended to the raw tables by
file path: paths already in a table are skipped, so a batch replayed after a crash (Spark
re-runs the last uncommitted batch on restart) adds nothing.  With an archive, the files' folders
are moved there once their rows are stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridledger.plans import pipeline
from gridledger.plans.runtime import latest_arrival
from gridledger.session import use_market_session
from gridledger.sources import feeds
from gridledger.sources import tables as T
from gridledger.streaming import landing as L

_RAW = (T.BRONZE_PRICES, T.BRONZE_DISPATCH, T.BRONZE_REGISTER)


def load_files(landing: str, root: str, archive: str | None = None) -> Callable[[DataFrame, int], None]:
    """A micro-batch handler that stores landed files in the raw tables, then archives them."""

    def load(files: DataFrame, batch_id: int) -> None:
        spark = files.sparkSession
        use_market_session(spark)
        pipeline.load_bronze(spark, L.batch_of_files(spark, landing, files, archive), root)
        if archive:
            L.archive_files(spark, landing, archive, files)

    return load


def start_ingest(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    max_files: int | None = None,
    archive: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Load landed files into the raw tables; see :func:`landing.follow_manifest` for ``every``."""
    return L.follow_manifest(spark, landing, load_files(landing, root, archive), checkpoint, "ingest", max_files, every)


def loaded_files(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Per landed file: its feed, id, path and the rows its raw table holds for it."""
    counts = None
    for raw_table in _RAW:
        part = T.read_table(spark, root, raw_table).groupBy("source_file_path").agg(F.count(F.lit(1)).alias("n"))
        counts = part if counts is None else counts.unionByName(part)
    counts = counts.groupBy("source_file_path").agg(F.sum("n").alias("rows_loaded"))
    files = L.read_manifest(spark, landing).select("feed", "file_id", F.col("file_path").alias("source_file_path"))
    return files.join(counts, "source_file_path", "left").select(
        "feed",
        "file_id",
        "source_file_path",
        F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
    )


def ingest_new_files(
    spark: SparkSession, landing: str, root: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Load every newly landed file into its raw table exactly once; rows loaded per file."""
    start_ingest(spark, landing, root, checkpoint, max_files=max_files)
    return loaded_files(spark, landing, root)


def archived_rows(spark: SparkSession, archive: str) -> DataFrame:
    """Lines per file id found in the archive."""
    tables = [read_archived(spark, archive, table).select("file_id") for table in L.FEED_TABLES.values()]
    return tables[0].union(tables[1]).union(tables[2]).groupBy("file_id").agg(F.count(F.lit(1)).alias("archived_rows"))


def ingest_and_archive(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    archive: str,
    max_files: int | None = None,
) -> DataFrame:
    """As :func:`ingest_new_files`, moving each processed file into ``archive``.

    Returns the ingest summary with the lines of each file the archive holds.
    """
    start_ingest(spark, landing, root, checkpoint, max_files=max_files, archive=archive)
    loaded = loaded_files(spark, landing, root)
    return loaded.join(archived_rows(spark, archive), "file_id", "left").select(
        *loaded.columns, F.coalesce("archived_rows", F.lit(0)).cast("bigint").alias("archived_rows")
    )


def read_archived(spark: SparkSession, archive: str, table: str) -> DataFrame:
    """All archived split lines of one feed, with the declared schema.

    A feed of which nothing was archived is empty; a missing archive is an error.
    """
    if not L.exists(spark, archive):
        raise FileNotFoundError(f"there is no archive at {archive}")
    if not L.exists(spark, L.feed_folder(archive, table)):
        return spark.createDataFrame([], L.split_schema(table))
    reader = spark.read.schema(L.split_schema(table)).option("recursiveFileLookup", "true")
    return reader.option("pathGlobFilter", "*.parquet").parquet(L.feed_folder(archive, table))


def replay_archive(spark: SparkSession, archive: str, landing: str, root: str) -> DataFrame:
    """Rebuild every layer table under ``root`` from the archived files and the landing area's manifest.

    Each line joins its own file's manifest row, so its ingestion time is that file's
    arrival, not the replay time: register versions and duplicate winners come out as in
    the original loads.  The run time is the latest arrival, as in a batch load.
    """
    use_market_session(spark)
    manifest = L.read_manifest(spark, landing)
    lines = {table: read_archived(spark, archive, table) for table in L.FEED_TABLES.values()}
    return pipeline.daily_run(spark, feeds.LandedBatch(feed_files=manifest, **lines), root, latest_arrival(manifest))
