"""Table-writing jobs: the daily load, partition refreshes and archive replay.

Every step reads its inputs from the layer below as stored, so each layer can be rebuilt
from the one under it.  Refreshes are scoped: a batch rewrites only the clean days its
rows fall on (from all raw rows of those days, so corrections compete with earlier
deliveries) and only the months of those days in the monthly tables.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger import config
from gridledger.functions import report_month
from gridledger.plans import gold, quality, reports, silver
from gridledger.plans.runtime import RunTime
from gridledger.sources import tables as T
from gridledger.sources.feeds import LandedBatch, bronze_dispatch_rows, bronze_price_rows, bronze_register_rows


class QualityGateFailed(RuntimeError):
    """Raised when the quality gate stops a load; ``checks`` holds the check rows."""

    def __init__(self, checks: list):
        super().__init__("quality gate failed; clean and monthly tables were not written")
        self.checks = checks


def load_bronze(spark: SparkSession, batch: LandedBatch, root: str) -> dict[str, int]:
    """Append the batch's files to the three raw tables; already loaded paths add nothing."""
    return {
        T.BRONZE_PRICES.name: T.append_new_files(spark, bronze_price_rows(batch), root, T.BRONZE_PRICES),
        T.BRONZE_DISPATCH.name: T.append_new_files(spark, bronze_dispatch_rows(batch), root, T.BRONZE_DISPATCH),
        T.BRONZE_REGISTER.name: T.append_new_files(spark, bronze_register_rows(batch), root, T.BRONZE_REGISTER),
    }


def touched_days(batch: LandedBatch) -> list:
    """Interval days of the batch's price and dispatch rows (``None`` for rows without a timestamp)."""
    days = (
        bronze_price_rows(batch)
        .select("interval_date")
        .unionByName(bronze_dispatch_rows(batch).select("interval_date"))
        .distinct()
        .collect()
    )
    return sorted((r["interval_date"] for r in days), key=lambda d: (d is not None, d))


def months_of(days: Iterable) -> list[str]:
    return sorted({d.strftime("%Y-%m") for d in days if d is not None})


def write_generators(spark: SparkSession, root: str, run_ts: RunTime) -> int:
    """Rebuild the current register from all stored snapshots."""
    return store_generators(spark, silver.silver_generators(T.read_accepted(spark, root, T.BRONZE_REGISTER), run_ts), root)


def store_generators(spark: SparkSession, generators: DataFrame, root: str) -> int:
    """Replace the stored register, and report the units that break its grain of one row each."""
    rows = T.overwrite_table(T.guard_not_null(generators, ["duid"], T.SILVER_GENERATORS.name), root, T.SILVER_GENERATORS)
    units = T.read_table(spark, root, T.SILVER_GENERATORS).groupBy("duid").agg(F.count("*").alias("row_count"))
    T.overwrite_table(units.where("row_count > 1"), root, T.REPEATED_UNITS)
    return rows


def reload_silver_days(spark: SparkSession, root: str, days: Iterable, run_ts: RunTime) -> None:
    """Rewrite the clean price and dispatch partitions of ``days`` from all raw rows of those days.

    Other day partitions keep their files; a listed day that comes out empty is cleared.
    The stored current register enriches dispatch.
    """
    days = [d for d in days if d is not None]
    if not days:
        return
    prices = silver.silver_prices(T.read_accepted(spark, root, T.BRONZE_PRICES, days), run_ts, by_day=True)
    T.overwrite_partitions(spark, prices, root, T.SILVER_PRICES, days, together=True)
    reload_dispatch_days(spark, root, days, run_ts)


def reload_dispatch_days(spark: SparkSession, root: str, days: Iterable, run_ts: RunTime) -> None:
    """Rewrite the clean dispatch partitions of ``days`` alone."""
    days = [d for d in days if d is not None]
    if not days:
        return
    generators = T.read_table(spark, root, T.SILVER_GENERATORS)
    dispatch = silver.silver_dispatch(T.read_accepted(spark, root, T.BRONZE_DISPATCH, days), generators, run_ts, by_day=True)
    dispatch = T.guard_not_null(dispatch, ["duid"], T.SILVER_DISPATCH.name)
    T.overwrite_partitions(spark, dispatch, root, T.SILVER_DISPATCH, days, together=True)
    index_unit_days(spark, T.read_table(spark, root, T.SILVER_DISPATCH, days), root, days)


def index_unit_days(spark: SparkSession, dispatch: DataFrame, root: str, days: Iterable) -> None:
    """Note which units have rows on each of ``days``."""
    T.overwrite_partitions(spark, dispatch.select("duid", "interval_date").distinct(), root, T.UNIT_DAYS, days)


def store_rejects(
    spark: SparkSession, bronze: DataFrame, feed: str, feed_files: DataFrame, root: str, days: Iterable | None = None
) -> None:
    """Write one feed's rejected rows to its part of the quarantine, replacing the days they fall on and ``days``."""
    rejects = quality.feed_rejects(bronze, feed, feed_files).withColumn("interval_date", F.to_date("interval_datetime"))
    T.overwrite_partitions(spark, rejects, root, T.quarantine_of(feed), days)


def write_quarantine(spark: SparkSession, root: str, days: Iterable, feed_files: DataFrame) -> None:
    """Rewrite the quarantine for ``days`` (the NULL day also holds register rejects)."""
    days = list(days)
    store_rejects(spark, T.read_accepted(spark, root, T.BRONZE_PRICES, days), config.FEED_PRICES, feed_files, root, days)
    store_rejects(spark, T.read_accepted(spark, root, T.BRONZE_DISPATCH, days), config.FEED_DISPATCH, feed_files, root, days)
    if None in days:
        store_rejects(spark, T.read_accepted(spark, root, T.BRONZE_REGISTER), config.FEED_REGISTER, feed_files, root, [None])


def _month_days(df: DataFrame, months: list[str]) -> DataFrame:
    return df.where(report_month("interval_date").isin(months))


def refresh_gold_months(spark: SparkSession, root: str, months: Iterable[str], run_ts: RunTime) -> None:
    """Recompute the three monthly tables for ``months`` from the stored clean tables.

    The month filter on the day partition column prunes the scan to those months' folders.
    """
    months = sorted(set(months))
    if not months:
        return
    prices = _month_days(T.read_table(spark, root, T.SILVER_PRICES), months)
    dispatch = _month_days(T.read_table(spark, root, T.SILVER_DISPATCH), months)
    T.overwrite_partitions(spark, gold.gold_price_summary(prices, run_ts), root, T.GOLD_PRICE_SUMMARY, months)
    T.overwrite_partitions(spark, gold.gold_generation_mix(dispatch, run_ts), root, T.GOLD_GENERATION_MIX, months)
    top = T.guard_not_null(gold.gold_top_generators(dispatch, run_ts), ["duid"], T.GOLD_TOP_GENERATORS.name)
    T.overwrite_partitions(spark, top, root, T.GOLD_TOP_GENERATORS, months)


def table_counts(spark: SparkSession, root: str, tables: Iterable[T.Table] = T.ALL_TABLES) -> DataFrame:
    """Row count of each stored table, as ``table_name, row_count``."""
    rows = [(t.name, T.read_table(spark, root, t).count()) for t in tables]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def month_counts(spark: SparkSession, root: str, month: str) -> DataFrame:
    """Rows each monthly table holds for ``month``."""
    rows = [
        (t.name, month, T.read_table(spark, root, t, [month]).count())
        for t in (T.GOLD_PRICE_SUMMARY, T.GOLD_GENERATION_MIX, T.GOLD_TOP_GENERATORS)
    ]
    return spark.createDataFrame(rows, "table_name string, report_month string, row_count bigint")


def daily_run(
    spark: SparkSession, batch: LandedBatch, root: str, run_ts: RunTime, feeds: Iterable[str] = config.FEEDS
) -> DataFrame:
    """Raw load, quality gate, clean load, quarantine and monthly refresh of one landed batch.

    Raises ``QualityGateFailed`` (after the raw load) when one of ``feeds`` fails its gate, which
    measures this batch's rows alone.  A feed that the batch lacks fails, so name only the feeds that are
    due, such as ``config.DAILY_FEEDS`` on a day without a register snapshot.  Running the same batch
    again leaves every table as it was.  Returns the row count of each table.
    """
    load_bronze(spark, batch, root)
    T.append_manifest(spark, batch.feed_files, root)
    days = touched_days(batch)
    checks = quality.quality_gate(bronze_price_rows(batch), bronze_dispatch_rows(batch), bronze_register_rows(batch))
    if not quality.gate_passed(checks, feeds):
        raise QualityGateFailed(checks.collect())
    write_generators(spark, root, run_ts)
    reload_silver_days(spark, root, days, run_ts)
    write_quarantine(spark, root, days + ([None] if None not in days else []), T.read_table(spark, root, T.LANDED_FILES))
    refresh_gold_months(spark, root, months_of(days), run_ts)
    return table_counts(spark, root)


def load_without_gate(spark: SparkSession, batch: LandedBatch, root: str, run_ts: RunTime) -> None:
    """Load a batch through all layers, whatever its quality.

    A batch with a register snapshot rebuilds every stored day, as its units may have run on any.
    """
    load_bronze(spark, batch, root)
    T.append_manifest(spark, batch.feed_files, root)
    days = touched_days(batch)
    if not bronze_register_rows(batch).isEmpty():
        stored = [T.read_table(spark, root, table).select("interval_date") for table in (T.BRONZE_PRICES, T.BRONZE_DISPATCH)]
        days = [r[0] for r in stored[0].union(stored[1]).distinct().collect()]
    write_generators(spark, root, run_ts)
    reload_silver_days(spark, root, days, run_ts)
    refresh_gold_months(spark, root, months_of(days), run_ts)


def gold_month_refresh(spark: SparkSession, root: str, month: str, run_ts: RunTime) -> DataFrame:
    """Recompute one month of the monthly tables and report the rows it now holds."""
    refresh_gold_months(spark, root, [month], run_ts)
    return month_counts(spark, root, month)


DEFAULT_RELOAD_DAYS = ("2024-08-31", "2024-09-01")
DEFAULT_SCAN_DAYS = ("2024-08-30", "2024-08-31")


def as_dates(days: Iterable) -> list:
    import datetime as dt

    return [dt.date.fromisoformat(d) if isinstance(d, str) else d for d in days]


def scan_clean_days(spark: SparkSession, root: str, days: Iterable) -> DataFrame:
    """Clean dispatch rows of the listed days only, in the declared column order."""
    return T.read_table(spark, root, T.SILVER_DISPATCH, [d for d in as_dates(days) if d is not None])


__all__ = [
    "QualityGateFailed",
    "daily_run",
    "gold_month_refresh",
    "load_bronze",
    "refresh_gold_months",
    "reload_silver_days",
    "scan_clean_days",
    "table_counts",
    "write_generators",
    "write_quarantine",
    "config",
]


def publish_month_reports(spark: SparkSession, root: str, month: str) -> int:
    """Replace one month of the published reports, read from that month of the stored monthly tables.

    Returns the number of rows published.  Other months keep their files.
    """
    monthly = (T.GOLD_PRICE_SUMMARY, T.GOLD_GENERATION_MIX, T.GOLD_TOP_GENERATORS)
    rows = reports.month_reports(*(T.read_table(spark, root, table, [month]) for table in monthly), month)
    return T.overwrite_partitions(spark, rows, root, T.PUBLISHED_REPORTS, [month])
