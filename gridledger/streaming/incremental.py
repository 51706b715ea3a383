"""Incremental refresh of the clean and monthly tables as files land, and a running
regional energy total.

Both jobs follow the manifest as a stream: a micro-batch is a set of newly landed files.
A batch appends its files to the raw tables (idempotent per file path), then recomputes
only the day partitions its rows fall on, from *all* raw rows of those days, so a late or
corrected file competes with what arrived before it whatever the arrival order.  Months
of those days are recomputed from the stored clean days.

A register snapshot changes the current register that enriches dispatch, so a batch with
register files also recomputes the days holding rows of the units whose register
attributes changed.  Every step is an overwrite of named partitions, so re-running a
batch (as Spark does after a crash) changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridledger import config, schemas
from gridledger.functions import interval_date, landing_source, report_month
from gridledger.plans import pipeline, quality, silver
from gridledger.plans.runtime import latest_arrival
from gridledger.session import use_market_session
from gridledger.sources import feeds
from gridledger.sources import tables as T
from gridledger.streaming import landing as L

# Files a refresh batch touched, one row per (file, day); partitioned by batch so that a
# replayed batch rewrites its own rows.
REFRESH_LOG = T.Table(
    "refresh.touched_days",
    schemas.struct("file_id bigint, interval_date date, report_month string, batch_id bigint"),
    "batch_id",
)

# Clean energy per trading day and region, the state behind the running regional total.
REGION_DAY_ENERGY = T.Table(
    "state.region_day_energy",
    schemas.struct("region_id string, total_dispatch_mwh double, interval_date date"),
    "interval_date",
)

# Register columns that enrichment copies onto dispatch rows.
_ENRICHING = ("station_name", "registered_capacity_mw", "owner", "region_id", "fuel_type")


def _day_key(day: dt.date | None) -> tuple:
    return (day is not None, day)


def _has_register_files(files: DataFrame) -> bool:
    return bool(files.where(F.col("feed") == config.FEED_REGISTER).limit(1).count())


def _register_before(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """The current register as the stored snapshots give it without this batch's files.

    It is the same when a batch is replayed after its files and register were stored.
    """
    paths = files.select(F.col("file_path").alias("source_file_path"))
    others = T.read_accepted(spark, root, T.BRONZE_REGISTER).join(paths, "source_file_path", "left_anti")
    return silver.silver_generators(others, 0).select("duid", *_ENRICHING)


def _changed_unit_days(spark: SparkSession, root: str, before: DataFrame) -> list:
    """Days holding clean dispatch rows of units whose enriching register attributes changed."""
    after = T.read_table(spark, root, T.SILVER_GENERATORS).select("duid", *_ENRICHING)
    old = before.select("duid", *[F.col(c).alias(f"old_{c}") for c in _ENRICHING])
    same = F.lit(True)
    for c in _ENRICHING:
        same = same & F.col(c).eqNullSafe(F.col(f"old_{c}"))
    changed = after.join(old, "duid", "full_outer").where(~same).select("duid").distinct()
    days = T.read_table(spark, root, T.UNIT_DAYS).join(changed, "duid", "left_semi").select("interval_date").distinct().collect()
    return [r["interval_date"] for r in days if r["interval_date"] is not None]


def touched_rows(batch: feeds.LandedBatch) -> DataFrame:
    """One row per (price or dispatch file, interval day) the batch's rows fall on."""
    prices = feeds.bronze_price_rows(batch).select("file_id", "interval_date")
    dispatch = feeds.bronze_dispatch_rows(batch).select("file_id", "interval_date")
    return (
        prices.unionByName(dispatch)
        .distinct()
        .withColumn("report_month", report_month("interval_date"))
    )


def _hold_failing_files(spark: SparkSession, batch: feeds.LandedBatch, root: str) -> feeds.LandedBatch:
    """Store the files that fail the quality gate, with the checks they fail; returns the batch of all others.

    A file that is stored already is not stored again, so a replayed batch changes nothing.
    """
    stored = T.read_table(spark, root, T.HELD_FILES).select("file_path")
    quality.failing_files(batch).join(stored, "file_path", "left_anti").select(*schemas.names(schemas.HELD_FILES)).write.mode(
        "append"
    ).parquet(T.table_path(root, T.HELD_FILES))
    held = T.read_table(spark, root, T.HELD_FILES).select("file_path")
    files = batch.feed_files.join(held, "file_path", "left_anti").select(*batch.feed_files.columns)
    return replace(batch, feed_files=files)


def _refresh_batch(landing: str, root: str, gated: bool = False) -> Callable[[DataFrame, int], None]:
    def refresh(files: DataFrame, batch_id: int) -> None:
        spark = files.sparkSession
        use_market_session(spark)
        batch = L.batch_of_files(spark, landing, files)
        run_ts = latest_arrival(files)
        pipeline.load_bronze(spark, batch, root)
        if gated:
            batch = _hold_failing_files(spark, batch, root)
            files = batch.feed_files
        register_changed = _has_register_files(files)
        before = _register_before(spark, root, files) if register_changed else None
        days = pipeline.touched_days(batch)
        if register_changed:
            pipeline.write_generators(spark, root, run_ts)
        if not T.read_table(spark, root, T.SILVER_GENERATORS).limit(1).count():
            # No register landed yet: enrichment uses an empty register until one does.
            pipeline.write_generators(spark, root, run_ts)
        extra = _changed_unit_days(spark, root, before) if register_changed else []
        clean_days = sorted(set(days) | set(extra), key=_day_key)
        pipeline.reload_silver_days(spark, root, clean_days, run_ts)
        # Register rejects live in the quarantine's NULL-day partition.
        quarantine_days = clean_days + ([None] if register_changed and None not in clean_days else [])
        if quarantine_days:
            pipeline.write_quarantine(spark, root, quarantine_days, L.read_manifest(spark, landing))
        pipeline.refresh_gold_months(spark, root, pipeline.months_of(clean_days), run_ts)
        log = touched_rows(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        T.overwrite_partitions(spark, log, root, REFRESH_LOG, [batch_id])

    return refresh


def refresh_incremental(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    max_files: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Keep the clean and monthly tables under ``root`` current as files land.

    Returns the (file, day, month) rows every batch so far has touched.
    """
    L.follow_manifest(spark, landing, _refresh_batch(landing, root), checkpoint, "refresh_incremental", max_files, every)
    return T.read_table(spark, root, REFRESH_LOG).select("file_id", "interval_date", "report_month").distinct()


def file_states(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Per landed file, whether it was loaded or is held, and its rows in the clean tables.

    A held file is replaced once a passing file of its feed, name (in any letter case) and landing folder has
    landed later.  Columns: feed, file_id, file_path, state, clean_rows.
    """
    clean = {
        config.FEED_PRICES: T.SILVER_PRICES,
        config.FEED_DISPATCH: T.SILVER_DISPATCH,
        config.FEED_REGISTER: T.SILVER_GENERATORS,
    }
    parts = [
        T.read_table(spark, root, table)
        .groupBy(F.lit(feed).alias("feed"), F.col("source_file_path").alias("file_path"))
        .agg(F.count("*").alias("clean_rows"))
        for feed, table in clean.items()
    ]
    held = T.read_table(spark, root, T.HELD_FILES).select("file_path", F.lit(True).alias("held")).distinct()
    files = L.read_manifest(spark, landing).join(held, "file_path", "left")
    copies = Window.partitionBy("feed", F.lower("file_name"), landing_source("file_path"))
    last_good = F.max(F.when(F.col("held").isNull(), F.col("landed_at"))).over(copies)
    state = F.when(F.col("held").isNull(), "loaded").when(last_good > F.col("landed_at"), "replaced").otherwise("held")
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return (
        files.withColumn("state", state)
        .join(rows, ["feed", "file_path"], "left")
        .select("feed", "file_id", "file_path", "state", F.coalesce("clean_rows", F.lit(0)).cast("bigint").alias("clean_rows"))
    )


def refresh_gated(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    max_files: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """As refresh_incremental, but files that fail the quality gate on their own reach the raw tables alone.

    They are stored in ``gate.held_files`` with the checks they failed.  The other files of their batch load.
    Returns the state of every landed file; see file_states.
    """
    L.follow_manifest(spark, landing, _refresh_batch(landing, root, gated=True), checkpoint, "refresh_gated", max_files, every)
    return file_states(spark, landing, root)


# Running regional energy ------------------------------------------------------------------


def _region_day_energy(bronze_days: DataFrame, generators: DataFrame) -> DataFrame:
    clean = silver.silver_dispatch(bronze_days, generators, 0)
    return clean.groupBy("interval_date", "region_id").agg(F.sum("dispatch_mwh").alias("total_dispatch_mwh"))


def _energy_batch(landing: str, root: str) -> Callable[[DataFrame, int], None]:
    def update(files: DataFrame, batch_id: int) -> None:
        spark = files.sparkSession
        use_market_session(spark)
        files = files.where(F.col("feed").isin(config.FEED_DISPATCH, config.FEED_REGISTER))
        batch = L.batch_of_files(spark, landing, files)
        run_ts = latest_arrival(files)
        register_changed = _has_register_files(files)
        T.append_new_files(spark, feeds.bronze_dispatch_rows(batch), root, T.BRONZE_DISPATCH)
        T.append_new_files(spark, feeds.bronze_register_rows(batch), root, T.BRONZE_REGISTER)
        before = _register_before(spark, root, files) if register_changed else None
        if register_changed or not T.read_table(spark, root, T.SILVER_GENERATORS).limit(1).count():
            pipeline.write_generators(spark, root, run_ts)
        days = {
            r["interval_date"]
            for r in feeds.bronze_dispatch_rows(batch).select(interval_date("interval_datetime").alias("interval_date")).distinct().collect()
        }
        if register_changed:
            days |= set(_changed_unit_days(spark, root, before))
        days = sorted((d for d in days if d is not None))
        if not days:
            return
        generators = T.read_table(spark, root, T.SILVER_GENERATORS)
        rows = T.read_table(spark, root, T.BRONZE_DISPATCH, days)
        T.overwrite_partitions(spark, _region_day_energy(rows, generators), root, REGION_DAY_ENERGY, days)
        pipeline.index_unit_days(spark, silver.valid_dispatch(rows), root, days)

    return update


def region_energy_totals(spark: SparkSession, root: str) -> DataFrame:
    """Current clean energy per month and region from the per-day state."""
    return (
        T.read_table(spark, root, REGION_DAY_ENERGY)
        .groupBy(report_month("interval_date").alias("report_month"), "region_id")
        .agg(F.sum("total_dispatch_mwh").alias("total_dispatch_mwh"))
    )


def stream_region_energy(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    max_files: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Keep clean energy per region and month current while dispatch files land.

    A corrected or re-sent interval counts once, with the winning row of the clean
    dispatch rules, because every touched day is recomputed from all its raw rows.
    """
    L.follow_manifest(spark, landing, _energy_batch(landing, root), checkpoint, "stream_region_energy", max_files, every)
    return region_energy_totals(spark, root)
