"""Taking files back out of the tables, as if they had never been loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger import config
from gridledger.functions import report_month
from gridledger.plans import pipeline
from gridledger.plans.runtime import RunTime
from gridledger.session import new_run_root
from gridledger.sources import tables as T


def unexpected_mail(feed_files: DataFrame) -> DataFrame:
    """Manifest rows of dispatch files that did not come from their mailbox's own sender.

    The mailbox is the third part of the file's path; letter case doesn't matter.
    """
    before, after = config.DISPATCH_SENDER.split("{mailbox}")
    expected = F.concat(F.lit(before), F.split_part("file_path", F.lit("/"), F.lit(3)), F.lit(after))
    from_mailbox = F.lower("sender").eqNullSafe(F.lower(expected))
    return feed_files.where((F.col("feed") == config.FEED_DISPATCH) & (F.col("sender").isNull() | ~from_mailbox))


def region_energy(dispatch: DataFrame) -> DataFrame:
    """Clean rows and energy per month and region."""
    return dispatch.groupBy(report_month("interval_date").alias("report_month"), "region_id").agg(
        F.count("*").alias("n_rows"), F.sum("dispatch_mwh").alias("mwh")
    )


def withdraw_dispatch_files(spark: SparkSession, root: str, files: DataFrame, run_ts: RunTime) -> None:
    """Take dispatch files out of the raw, clean and monthly tables, for good.

    Their raw rows move to a table of their own.  Only the days and months that these rows fall
    on are rewritten.  The files are listed as withdrawn at the end, so a run that was
    stopped is finished by the next one, and a repeated run changes nothing.
    """
    done = T.read_table(spark, root, T.WITHDRAWN_FILES).select("file_path")
    pending = files.join(done, "file_path", "left_anti").select(*T.WITHDRAWN_FILES.schema.names)
    if pending.isEmpty():
        return
    paths = F.broadcast(pending.select(F.col("file_path").alias("source_file_path")))
    raw = T.read_table(spark, root, T.BRONZE_DISPATCH)
    T.append_new_files(spark, raw.join(paths, "source_file_path", "left_semi"), root, T.WITHDRAWN_DISPATCH)
    moved = T.read_table(spark, root, T.WITHDRAWN_DISPATCH).join(paths, "source_file_path", "left_semi")
    days = [row[0] for row in moved.select("interval_date").distinct().collect()]
    if days:
        # The remaining rows are written aside first, as they come from the partitions they replace.
        aside = new_run_root(spark, "remaining")
        remaining = T.read_table(spark, root, T.BRONZE_DISPATCH, days).join(paths, "source_file_path", "left_anti")
        T.overwrite_partitions(spark, remaining, aside, T.BRONZE_DISPATCH)
        T.overwrite_partitions(spark, T.read_table(spark, aside, T.BRONZE_DISPATCH), root, T.BRONZE_DISPATCH, days)
        pipeline.reload_dispatch_days(spark, root, days, run_ts)
        pipeline.write_quarantine(spark, root, days, T.read_table(spark, root, T.LANDED_FILES))
        pipeline.refresh_gold_months(spark, root, pipeline.months_of(days), run_ts)
    pending.write.mode("append").parquet(T.table_path(root, T.WITHDRAWN_FILES))


def withdraw_unexpected_mail(spark: SparkSession, root: str, run_ts: RunTime) -> DataFrame:
    """Withdraw all unexpected dispatch mail; clean rows and energy per month and region before and after."""
    earlier = f"{new_run_root(spark, 'before')}/region_energy"
    region_energy(T.read_table(spark, root, T.SILVER_DISPATCH)).write.parquet(earlier)
    withdraw_dispatch_files(spark, root, unexpected_mail(T.read_table(spark, root, T.LANDED_FILES)), run_ts)
    before = spark.read.parquet(earlier).withColumn("side", F.lit("before"))
    after = region_energy(T.read_table(spark, root, T.SILVER_DISPATCH)).withColumn("side", F.lit("after"))
    sides = ("before", "after")
    return before.unionByName(after).groupBy("report_month", "region_id").agg(
        *[F.coalesce(F.sum(F.when(F.col("side") == s, F.col("n_rows"))), F.lit(0)).alias(f"rows_{s}") for s in sides],
        *[F.sum(F.when(F.col("side") == s, F.col("mwh"))).alias(f"mwh_{s}") for s in sides],
    )
