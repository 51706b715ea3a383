"""Upkeep of the raw tables: repairing damaged loads and merging small files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gridledger import config
from gridledger.plans import pipeline
from gridledger.plans.runtime import RunTime
from gridledger.session import new_run_root
from gridledger.sources import tables as T
from gridledger.sources.feeds import LandedBatch, bronze_dispatch_rows, files_of_feed

#: Size that data files of the raw tables should have.
FILE_BYTES = 128 << 20


def dispatch_load_state(spark: SparkSession, batch: LandedBatch, root: str) -> DataFrame:
    """Compare the raw dispatch table with the landed files.

    One row per dispatch file: file_id, source_file_path, rows_landed, rows_found and state, which is ok,
    missing (no row found), partial or surplus.
    """
    files = files_of_feed(batch.feed_files, config.FEED_DISPATCH).select("file_id", "source_file_path")
    landed = batch.dispatch_feed.groupBy("file_id").agg(F.count("*").alias("rows_landed"))
    found = T.read_table(spark, root, T.BRONZE_DISPATCH).groupBy("source_file_path").agg(F.count("*").alias("rows_found"))
    both = files.join(landed, "file_id", "left").join(found, "source_file_path", "left").fillna(0, ["rows_landed", "rows_found"])
    state = (
        F.when(F.col("rows_found") == F.col("rows_landed"), "ok")
        .when(F.col("rows_found") == 0, "missing")
        .when(F.col("rows_found") < F.col("rows_landed"), "partial")
        .otherwise("surplus")
    )
    return both.select("file_id", "source_file_path", "rows_landed", "rows_found", state.alias("state"))


def repair_raw_loads(spark: SparkSession, batch: LandedBatch, root: str, run_ts: RunTime) -> DataFrame:
    """Find damaged dispatch files, load them again, and rebuild what follows from them.

    Returns the columns of dispatch_load_state as they were, and rows_after, each file's rows after the repair.  Only the days on which a damaged file has or should have rows are rewritten in the raw and clean
    tables, and only their months in the monthly tables.  Repeated lines of a file stay repeated.
    """
    path = f"{new_run_root(spark, 'load-state')}/files"
    dispatch_load_state(spark, batch, root).write.parquet(path)
    state = spark.read.parquet(path)
    damaged = state.where("state != 'ok'").select("file_id", "source_file_path").collect()
    if damaged:
        _load_again(spark, batch, root, run_ts, damaged)
    after = T.read_table(spark, root, T.BRONZE_DISPATCH).groupBy("source_file_path").agg(F.count("*").alias("rows_after"))
    return state.join(after, "source_file_path", "left").fillna(0, ["rows_after"]).select(*state.columns, "rows_after")


def _load_again(spark: SparkSession, batch: LandedBatch, root: str, run_ts: RunTime, damaged: list[Row]) -> None:
    paths = F.broadcast(spark.createDataFrame([(r.source_file_path,) for r in damaged], "source_file_path string"))
    ids = F.broadcast(spark.createDataFrame([(r.file_id,) for r in damaged], "file_id bigint"))
    again = bronze_dispatch_rows(LandedBatch(batch.feed_files.join(ids, "file_id", "left_semi"), batch.dispatch_feed, batch.price_feed, batch.register_feed))
    again = again.select(*T.BRONZE_DISPATCH.schema.names)
    stored = T.read_table(spark, root, T.BRONZE_DISPATCH)
    touched = again.select("interval_date").union(stored.join(paths, "source_file_path", "left_semi").select("interval_date"))
    days = [r[0] for r in touched.distinct().collect()]
    others = T.read_table(spark, root, T.BRONZE_DISPATCH, days).join(paths, "source_file_path", "left_anti")
    T.replace_partitions(spark, others.unionByName(again), root, T.BRONZE_DISPATCH, days)
    pipeline.reload_dispatch_days(spark, root, days, run_ts)
    pipeline.write_quarantine(spark, root, days, batch.feed_files)
    pipeline.refresh_gold_months(spark, root, pipeline.months_of(days), run_ts)


def compact_days(spark: SparkSession, root: str, table: T.Table, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the data files of each day that has more than one per started `file_bytes` of its size.

    Other days keep their files, and a second run rewrites nothing.  Every row keeps all its values.
    Returns table_name, interval_date, row_count, files_before and files_after.
    """
    T.finish_rewrites(spark, root, table)
    # One row per day.
    before = T.partition_files(spark, root, table).withColumn("needed", F.greatest(F.lit(1), F.ceil(F.col("bytes") / file_bytes))).collect()
    crowded = [(r[table.partition], r.needed) for r in before if r.files > r.needed]
    if crowded:
        days = spark.createDataFrame(crowded, "day date, needed bigint")
        rows = T.read_table(spark, root, table, [day for day, _ in crowded])
        rows = rows.join(F.broadcast(days), F.col(table.partition).eqNullSafe(F.col("day")))
        piece = F.pmod(F.xxhash64("source_file_path", "interval_datetime"), "needed")
        T.replace_partitions(spark, rows, root, table, [day for day, _ in crowded], piece)
    earlier = spark.createDataFrame([(r[table.partition], r.files) for r in before], "day date, files_before bigint")
    after = T.partition_files(spark, root, table).withColumnRenamed("files", "files_after")
    return after.join(earlier, F.col(table.partition).eqNullSafe(F.col("day"))).select(
        F.lit(table.name).alias("table_name"), F.col(table.partition).alias("interval_date"), "row_count", "files_before", "files_after"
    )


def compact_raw_days(spark: SparkSession, root: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge small files in the days of the raw price and dispatch tables; see compact_days."""
    prices, dispatch = (compact_days(spark, root, table, file_bytes) for table in (T.BRONZE_PRICES, T.BRONZE_DISPATCH))
    return prices.unionByName(dispatch)
