"""Clean layer: validated, deduplicated and enriched facts, and the current register."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger import schemas
from gridledger.functions import canonical_code, interval_date, mw_to_mwh
from gridledger.operators.dedup import keep_newest
from gridledger.operators.enrich import enrich_from_register
from gridledger.operators.history import register_snapshots, unit_versions
from gridledger.operators.validation import dispatch_reject_reason, price_reject_reason
from gridledger.plans.runtime import RunTime, run_time

LINEAGE = ["source_file_name", "source_file_path", "ingestion_timestamp"]


def valid_prices(bronze_prices: DataFrame) -> DataFrame:
    """Raw price rows that pass validation, with the canonical region code."""
    return bronze_prices.where(price_reject_reason().isNull()).withColumn("region_id", canonical_code("region_id"))


def silver_prices(bronze_prices: DataFrame, run_ts: RunTime, by_day: bool = False) -> DataFrame:
    """One clean row per (region, interval): the newest delivery of it wins.

    ``by_day`` keeps days together, for writing; see :func:`deduplicated_dispatch`.
    """
    columns = ["rrp", "total_demand_mw", "scheduled_generation_mw"]
    valid = valid_prices(bronze_prices).withColumn("interval_date", interval_date("interval_datetime"))
    deduped = keep_newest(
        valid.select("interval_date", "region_id", "interval_datetime", *columns, *LINEAGE),
        bronze_prices,
        ["interval_date", "region_id", "interval_datetime"],
        columns,
        "interval_datetime" if by_day else None,
    )
    return deduped.select(
        "interval_datetime",
        "interval_date",
        "region_id",
        "rrp",
        "total_demand_mw",
        "scheduled_generation_mw",
        *LINEAGE,
        run_time(run_ts).alias("transformation_timestamp"),
    )


def valid_dispatch(bronze_dispatch: DataFrame) -> DataFrame:
    """Raw dispatch rows that pass validation; unit and region codes trimmed and upper-cased,
    fuel kept as sent."""
    return (
        bronze_dispatch.where(dispatch_reject_reason().isNull())
        .withColumn("duid", canonical_code("duid"))
        .withColumn("region_id", canonical_code("region_id"))
    )


def deduplicated_dispatch(bronze_dispatch: DataFrame, by_day: bool = False) -> DataFrame:
    """One valid row per (unit, interval), before any register column is added.

    With ``by_day``, each task holds the rows of neighbouring intervals, sorted by day: they can be
    written to a table of days as they are, without a second shuffle.
    """
    columns = ["dispatch_mw", "availability_mw", "region_id", "fuel_type"]
    valid = valid_dispatch(bronze_dispatch).withColumn("interval_date", interval_date("interval_datetime"))
    return keep_newest(
        valid.select("interval_date", "duid", "interval_datetime", *columns, *LINEAGE),
        bronze_dispatch,
        ["interval_date", "duid", "interval_datetime"],
        columns,
        "interval_datetime" if by_day else None,
    ).select(
        "interval_datetime",
        "interval_date",
        "duid",
        "region_id",
        "dispatch_mw",
        "availability_mw",
        "fuel_type",
        *LINEAGE,
    )


def silver_dispatch(bronze_dispatch: DataFrame, generators: DataFrame, run_ts: RunTime, by_day: bool = False) -> DataFrame:
    """Clean dispatch: deduplicated, enriched from the current register, with interval energy.

    ``by_day`` keeps days together, for writing; see :func:`deduplicated_dispatch`.
    """
    enriched = enrich_from_register(deduplicated_dispatch(bronze_dispatch, by_day), generators)
    return enriched.select(
        "interval_datetime",
        "interval_date",
        "duid",
        "region_id",
        "dispatch_mw",
        mw_to_mwh("dispatch_mw").alias("dispatch_mwh"),
        "availability_mw",
        "fuel_type",
        "station_name",
        "registered_capacity_mw",
        "owner",
        *LINEAGE,
        run_time(run_ts).alias("transformation_timestamp"),
    )


def generator_history(bronze_register: DataFrame) -> DataFrame:
    """All register versions with validity and audit times."""
    return unit_versions(register_snapshots(bronze_register)).select(*schemas.names(schemas.GENERATOR_HISTORY))


def silver_generators(bronze_register: DataFrame, run_ts: RunTime) -> DataFrame:
    """The current register: each unit's open version, with the lineage of the snapshot that opened it."""
    versions = unit_versions(register_snapshots(bronze_register))
    return versions.where(F.col("is_current")).select(
        *schemas.names(schemas.GENERATOR_HISTORY),
        *LINEAGE,
        run_time(run_ts).alias("transformation_timestamp"),
    )
