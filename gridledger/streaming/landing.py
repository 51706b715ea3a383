"""A landing area that grows while jobs run, read as streams of landed files.

Layout (written by the landing system, read-only to this library)::

    <landing>/feed_files/*.parquet                  the manifest, one row per landed file
    <landing>/<feed table>/file=<file_id>/*.parquet  the split lines of that file
    <landing>/<feed table>/bundle=<name>/*.parquet   the split lines of many files that landed together

The feed tables are ``price_feed``, ``dispatch_feed`` and ``register_feed`` with the same
columns as a split landing (``file_id``, the CSV columns, ``bad_record``).  The landing
system writes a file's lines first and its manifest row last, so a manifest row always
names lines that are complete.  An archive has the same layout, without the manifest.

A folder per file is costly where thousands land at a time: creating and opening them takes longer than
reading their lines.  Such files can share a bundle, which their manifest rows name in the column ``bundle``.
The rows of a bundle lie in one part of the manifest, so that a micro-batch has all of its files.

Streams follow the manifest alone and then read whole files: lines that land before their
manifest row wait for it.  The checkpoint records which manifest parts were processed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridledger import config, schemas
from gridledger.session import use_market_session
from gridledger.sources.feeds import LandedBatch

MANIFEST = "feed_files"

# The manifest as it lands: a file with a folder of its own has no bundle.
LANDED_MANIFEST = T.StructType([*schemas.FEED_FILES.fields, T.StructField("bundle", T.StringType(), True)])

# Manifest parts per micro-batch unless a job asks otherwise, so a restart over a large
# backlog proceeds in bounded batches.
DEFAULT_MAX_FILES = 1000

# Landing folder of each feed's split lines.
FEED_TABLES = {
    config.FEED_PRICES: "price_feed",
    config.FEED_DISPATCH: "dispatch_feed",
    config.FEED_REGISTER: "register_feed",
}

_SPLIT_CSV = {
    "price_feed": schemas.PRICE_FEED,
    "dispatch_feed": schemas.DISPATCH_FEED,
    "register_feed": schemas.REGISTER_FEED,
}


def split_schema(table: str) -> T.StructType:
    """Columns of a feed table of split lines: file id, the CSV columns, the unparsable text."""
    fields = [T.StructField("file_id", T.LongType(), True)]
    fields += list(_SPLIT_CSV[table].fields)
    fields.append(T.StructField("bad_record", T.StringType(), True))
    return T.StructType(fields)


def manifest_folder(landing: str) -> str:
    return f"{landing}/{MANIFEST}"


def feed_folder(landing: str, table: str) -> str:
    return f"{landing}/{table}"


def file_folder(landing: str, table: str, file_id: int) -> str:
    return f"{landing}/{table}/file={file_id}"


def bundle_folder(landing: str, table: str, bundle: str) -> str:
    return f"{landing}/{table}/bundle={bundle}"


def _folders(files: DataFrame, top: str) -> dict[str, list[str]]:
    """Per feed table, the folders under ``top`` for the lines of manifest rows, each once."""
    bundle = F.col("bundle") if "bundle" in files.columns else F.lit(None).cast("string")
    own = F.when(bundle.isNull(), F.col("file_id"))
    folders = {table: [] for table in FEED_TABLES.values()}
    for row in files.select("feed", own.alias("file_id"), bundle.alias("bundle")).distinct().collect():
        if row["feed"] in FEED_TABLES:
            table = FEED_TABLES[row["feed"]]
            folder = file_folder(top, table, row["file_id"]) if row["bundle"] is None else bundle_folder(top, table, row["bundle"])
            folders[table].append(folder)
    return folders


def read_manifest(spark: SparkSession, landing: str) -> DataFrame:
    """The manifest as landed so far (listed afresh on every call)."""
    return spark.read.schema(schemas.FEED_FILES).parquet(manifest_folder(landing))


def _storage(spark: SparkSession, path: str):
    """A path as Hadoop sees it, and the file system that it is on."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    place, system = _storage(spark, path)
    return system.exists(place)


def read_files(
    spark: SparkSession, landing: str, table: str, file_ids: Iterable[int], archive: str | None = None
) -> DataFrame:
    """Split lines of the listed files only, each file's folder as a whole.

    A file already moved is read from ``archive``; one without a folder has no lines.
    """
    return _read_folders(spark, table, [file_folder(landing, table, i) for i in file_ids], landing, archive)


def _read_folders(spark: SparkSession, table: str, folders: list[str], landing: str, archive: str | None) -> DataFrame:
    """Split lines in folders of the landing area, or where ``archive`` has them by now."""
    places = [[top + folder.removeprefix(landing) for top in (landing, archive) if top] for folder in folders]
    # Looked up once: a batch can hold thousands of files.
    path_of = spark._jvm.org.apache.hadoop.fs.Path
    systems = {top: _storage(spark, top)[1] for top in (landing, archive) if top}
    stored = [zip(options, systems.values()) for options in places]
    paths = [next((p for p, system in options if system.exists(path_of(p))), None) for options in stored]
    schema = split_schema(table)
    if not any(paths):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[p for p in paths if p])


def archive_files(spark: SparkSession, landing: str, archive: str, files: DataFrame) -> None:
    """Move the folders of landed files into ``archive``, on the same storage; moved ones are skipped."""
    path_of = spark._jvm.org.apache.hadoop.fs.Path
    _, system = _storage(spark, landing)
    for table, folders in _folders(files, landing).items():
        waiting = [folder for folder in folders if system.exists(path_of(folder))]
        if waiting:
            system.mkdirs(path_of(feed_folder(archive, table)))
        for source in waiting:
            if not system.rename(path_of(source), path_of(archive + source.removeprefix(landing))):
                raise OSError(f"could not move {source} to {archive}")


def stream_manifest(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """New manifest rows as a stream; each micro-batch is a set of newly landed files."""
    reader = spark.readStream.schema(LANDED_MANIFEST).option("maxFilesPerTrigger", max_files or DEFAULT_MAX_FILES)
    return reader.parquet(manifest_folder(landing))


def follow_manifest(
    spark: SparkSession,
    landing: str,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str,
    max_files: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Hand each micro-batch of new manifest rows to ``handler``.

    ``every`` (for example ``"1 minute"``) keeps the stream running on that trigger; without it
    everything landed so far is processed before the call returns.
    """
    use_market_session(spark)
    writer = (
        stream_manifest(spark, landing, max_files)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{checkpoint}/{name}")
        .queryName(name)
    )
    query = (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()
    if not every:
        query.awaitTermination()
    return query


def batch_of_files(spark: SparkSession, landing: str, files: DataFrame, archive: str | None = None) -> LandedBatch:
    """A landed batch of the manifest rows ``files`` and their split lines.

    Only the names of their folders travel to the driver; the lines are read by the executors.
    """
    lines = {table: _read_folders(spark, table, folders, landing, archive) for table, folders in _folders(files, landing).items()}
    return LandedBatch(feed_files=files.select(*schemas.names(schemas.FEED_FILES)), **lines)
