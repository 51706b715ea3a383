"""Landed feeds.

A landing system delivers CSV files; each file is recorded in a manifest (``feed_files``)
with its feed, name, path and arrival time.  Two inputs are supported:

* split landings: per-feed tables of already split lines keyed by ``file_id`` (with the
  unparsable lines' text in ``bad_record``) plus the manifest;
* CSV files read directly, where lineage comes from each file's metadata.

Both produce raw-layer rows with the same columns.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger import config, schemas
from gridledger.functions import in_month, interval_date

SPLIT_TABLES = ("feed_files", "dispatch_feed", "price_feed", "register_feed")


@dataclass(frozen=True)
class LandedBatch:
    """The manifest and the three split feeds of one landing."""

    feed_files: DataFrame
    dispatch_feed: DataFrame
    price_feed: DataFrame
    register_feed: DataFrame

    def feed_rows(self, feed: str) -> DataFrame:
        return {
            config.FEED_PRICES: self.price_feed,
            config.FEED_DISPATCH: self.dispatch_feed,
            config.FEED_REGISTER: self.register_feed,
        }[feed]


def read_split_landing(spark: SparkSession, folder: str) -> LandedBatch:
    """Read the manifest and the split feeds stored as ``<folder>/<table>.parquet``."""
    tables = {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in SPLIT_TABLES}
    return LandedBatch(**tables)


def only_month(batch: LandedBatch, month: str) -> LandedBatch:
    """The batch with the price and dispatch lines of one ``yyyy-MM`` month alone."""
    inside = in_month("interval_datetime", month)
    return replace(batch, price_feed=batch.price_feed.where(inside), dispatch_feed=batch.dispatch_feed.where(inside))


def files_of_feed(feed_files: DataFrame, feed: str) -> DataFrame:
    """Manifest rows of one feed with their lineage columns."""
    return feed_files.where(F.col("feed") == feed).select(
        "file_id",
        F.col("feed"),
        F.col("file_name").alias("source_file_name"),
        F.col("file_path").alias("source_file_path"),
        F.col("landed_at").alias("ingestion_timestamp"),
    )


def _with_manifest(rows: DataFrame, feed_files: DataFrame, feed: str) -> DataFrame:
    files = files_of_feed(feed_files, feed)
    # One row per file: broadcast, so that the lines stay where they are.
    return rows.join(F.broadcast(files), "file_id", "inner")


def bronze_price_rows(batch: LandedBatch) -> DataFrame:
    """Raw price rows with lineage, exactly as sent, in the raw table's column order."""
    rows = _with_manifest(batch.price_feed, batch.feed_files, config.FEED_PRICES)
    return rows.select(
        "interval_datetime",
        "region_id",
        "rrp",
        "total_demand_mw",
        "scheduled_generation_mw",
        interval_date("interval_datetime").alias("interval_date"),
        "source_file_name",
        "source_file_path",
        "ingestion_timestamp",
        F.col("bad_record").alias("_corrupt_record"),
        "file_id",
    )


def price_revision_rows(revisions: DataFrame) -> DataFrame:
    """Lines of price correction files in the raw price table's form; they carry their own file columns."""
    return revisions.select(
        "interval_datetime",
        "region_id",
        "rrp",
        "total_demand_mw",
        "scheduled_generation_mw",
        interval_date("interval_datetime").alias("interval_date"),
        F.col("file_name").alias("source_file_name"),
        F.col("file_path").alias("source_file_path"),
        F.col("landed_at").alias("ingestion_timestamp"),
        F.col("bad_record").alias("_corrupt_record"),
    )


def bronze_dispatch_rows(batch: LandedBatch) -> DataFrame:
    """Raw unit dispatch rows with lineage, exactly as sent."""
    rows = _with_manifest(batch.dispatch_feed, batch.feed_files, config.FEED_DISPATCH)
    return rows.select(
        "interval_datetime",
        "duid",
        "region_id",
        "dispatch_mw",
        "availability_mw",
        "fuel_type",
        interval_date("interval_datetime").alias("interval_date"),
        "source_file_name",
        "source_file_path",
        "ingestion_timestamp",
        F.col("bad_record").alias("_corrupt_record"),
        "file_id",
    )


def bronze_register_rows(batch: LandedBatch) -> DataFrame:
    """Raw register snapshot rows with lineage, exactly as sent."""
    rows = _with_manifest(batch.register_feed, batch.feed_files, config.FEED_REGISTER)
    return rows.select(
        "duid",
        "station_name",
        "fuel_type",
        "region_id",
        "registered_capacity_mw",
        "owner",
        "source_file_name",
        "source_file_path",
        "ingestion_timestamp",
        F.col("bad_record").alias("_corrupt_record"),
        "file_id",
    )


_CORRUPT = T.StructField("_corrupt_record", T.StringType(), True)


def read_feed_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    glob: str = "*.[cC][sS][vV]",
    recursive: bool = True,
) -> DataFrame:
    """Read landed CSV files with their declared schema, keeping malformed lines.

    A line is malformed unless it splits into as many fields as declared, each empty or of its declared
    type.  It gives a row that holds only the whole line, in ``_corrupt_record``, and lineage.

    Each row gets its file's name and path and, as its ingestion time, the file's
    modification time, so that a replay of archived files keeps each file's own arrival.
    """
    read_schema = T.StructType(list(schema.fields) + [_CORRUPT])
    df = (
        spark.read.schema(read_schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        # With pruned columns, lines with too few or too many fields would pass for whole ones.
        .option("columnPruning", False)
        .option("maxColumns", 100_000)
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", recursive)
        .csv(path)
    )
    df = with_file_metadata(df)
    whole = F.col("_corrupt_record").isNull()
    return df.withColumns({c: F.when(whole, F.col(c)) for c in schemas.names(schema)})


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Lineage columns from the hidden ``_metadata`` column of a file scan."""
    return (
        df.withColumn("source_file_name", F.col("_metadata.file_name"))
        .withColumn("source_file_path", F.col("_metadata.file_path"))
        .withColumn("ingestion_timestamp", F.col("_metadata.file_modification_time"))
    )


def csv_to_bronze(df: DataFrame, bronze_schema: T.StructType) -> DataFrame:
    """Order a CSV read into a raw-layer table's columns, deriving the day where it has one."""
    cols: list[Column] = []
    for field in bronze_schema.fields:
        if field.name == "interval_date":
            cols.append(interval_date("interval_datetime").alias("interval_date"))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(*cols)
