"""Data quality: quarantine of rejected rows and the gate in front of the clean load."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger import config, schemas
from gridledger.operators.validation import (
    dispatch_reject_reason,
    price_reject_reason,
    register_reject_reason,
)
from gridledger.sources.feeds import LandedBatch

PRICE_COLUMNS = ("interval_datetime", "region_id", "rrp", "total_demand_mw", "scheduled_generation_mw")
DISPATCH_COLUMNS = ("interval_datetime", "duid", "region_id", "dispatch_mw", "availability_mw", "fuel_type")
REGISTER_COLUMNS = ("duid", "station_name", "fuel_type", "region_id", "registered_capacity_mw", "owner")

FEED_COLUMNS = {
    config.FEED_PRICES: PRICE_COLUMNS,
    config.FEED_DISPATCH: DISPATCH_COLUMNS,
    config.FEED_REGISTER: REGISTER_COLUMNS,
}


def _rejects(df: DataFrame, reason: F.Column, entity: str, has_time: bool) -> DataFrame:
    return df.withColumn("reject_reason", reason).where(F.col("reject_reason").isNotNull()).select(
        "source_file_path",
        "source_file_name",
        (F.col("interval_datetime") if has_time else F.lit(None).cast("timestamp_ntz")).alias("interval_datetime"),
        F.col(entity).alias("entity_id"),
        "reject_reason",
        F.col("_corrupt_record").alias("bad_record"),
    )


def feed_rejects(bronze: DataFrame, feed: str, feed_files: DataFrame) -> DataFrame:
    """Raw rows of one feed that fail validation, with their first failing rule.

    The manifest maps each row's file path back to its file id.  Losers of deduplication are not rejects.
    """
    rejects = {
        config.FEED_PRICES: lambda: _rejects(bronze, price_reject_reason(), "region_id", True),
        config.FEED_DISPATCH: lambda: _rejects(bronze, dispatch_reject_reason(), "duid", True),
        config.FEED_REGISTER: lambda: _rejects(bronze, register_reject_reason(), "duid", False),
    }[feed]()
    files = feed_files.select("file_id", "feed", F.col("file_path").alias("source_file_path"))
    return rejects.join(F.broadcast(files), "source_file_path", "inner").select(*schemas.names(schemas.QUARANTINE))


def quarantine_rows(
    bronze_prices: DataFrame, bronze_dispatch: DataFrame, bronze_register: DataFrame, feed_files: DataFrame
) -> DataFrame:
    """The rejects of all three feeds; see feed_rejects."""
    return (
        feed_rejects(bronze_prices, config.FEED_PRICES, feed_files)
        .unionByName(feed_rejects(bronze_dispatch, config.FEED_DISPATCH, feed_files))
        .unionByName(feed_rejects(bronze_register, config.FEED_REGISTER, feed_files))
    )


def _counts(feed: str) -> list[F.Column]:
    """Rows, and NULLs per column, of one feed."""
    return [F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in FEED_COLUMNS[feed]]]


def _check_rows(feed: str, min_rows: int, max_null_share: float) -> list[F.Column]:
    """All checks of one feed, from its counts; the last is the gate, which needs all others to pass."""

    def check(name: str, column: str | None, measured: F.Column, threshold: float | None, passed: F.Column) -> F.Column:
        return F.struct(
            F.lit(name).alias("check_name"),
            F.lit(column).cast("string").alias("column_name"),
            measured.cast("double").alias("measured"),
            F.lit(threshold).cast("double").alias("threshold"),
            F.coalesce(passed, F.lit(False)).alias("passed"),
        )

    shares = {c: F.try_divide(F.col(f"nulls_{c}").cast("double"), F.col("rows")) for c in FEED_COLUMNS[feed]}
    enough = F.col("rows") >= min_rows
    every = enough
    for share in shares.values():
        every = every & F.coalesce(share <= max_null_share, F.lit(False))
    return [
        check("row_count", None, F.col("rows"), min_rows, enough),
        *[check("null_rate", c, share, max_null_share, share <= max_null_share) for c, share in shares.items()],
        check("gate", None, F.lit(None), None, every),
    ]


def _feed_checks(df: DataFrame, feed: str, min_rows: int, max_null_share: float) -> DataFrame:
    """All checks of one feed and its gate row, from a single aggregate row."""
    checks = F.array(*_check_rows(feed, min_rows, max_null_share))
    return df.agg(*_counts(feed)).select(F.lit(feed).alias("feed"), F.inline(checks))


def failing_files(
    batch: LandedBatch, min_rows: int = config.MIN_ROWS, max_null_share: float = config.MAX_NULL_SHARE
) -> DataFrame:
    """Manifest rows of the files that fail the gate's checks on their own, with the checks they fail.

    A file without rows fails.  Each feed is scanned once.
    """
    parts = []
    for feed in config.FEEDS:
        counts = batch.feed_rows(feed).groupBy("file_id").agg(*_counts(feed))
        files = batch.feed_files.where(F.col("feed") == feed).join(counts, "file_id", "left").fillna(0, counts.columns[1:])
        failed = F.filter(F.array(*_check_rows(feed, min_rows, max_null_share)[:-1]), lambda c: ~c["passed"])
        checked = files.withColumn("failed_checks", F.transform(failed, lambda c: c.dropFields("passed")))
        parts.append(checked.where(F.size("failed_checks") > 0).select(*schemas.names(schemas.HELD_FILES)))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def quality_gate(
    bronze_prices: DataFrame,
    bronze_dispatch: DataFrame,
    bronze_register: DataFrame,
    min_rows: int = config.MIN_ROWS,
    max_null_share: float = config.MAX_NULL_SHARE,
) -> DataFrame:
    """Row-count and NULL-share checks per feed, plus one ``gate`` row per feed that passes
    only when all of its checks pass.  Each feed is scanned once."""
    return (
        _feed_checks(bronze_prices, config.FEED_PRICES, min_rows, max_null_share)
        .unionByName(_feed_checks(bronze_dispatch, config.FEED_DISPATCH, min_rows, max_null_share))
        .unionByName(_feed_checks(bronze_register, config.FEED_REGISTER, min_rows, max_null_share))
    )


def gate_passed(checks: DataFrame, feeds: Iterable[str]) -> bool:
    """True when the gate row of each of ``feeds`` passed; the only value collected from the checks."""
    return bool(checks.where((F.col("check_name") == "gate") & F.col("feed").isin(list(feeds))).agg(F.bool_and("passed")).first()[0])
