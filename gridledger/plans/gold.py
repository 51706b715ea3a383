"""Monthly layer: one aggregate table per report, partitioned by ``report_month``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger import config
from gridledger.functions import report_month, round_half_up
from gridledger.plans.runtime import RunTime, run_time

UNIT_ATTRIBUTES = ("station_name", "owner", "fuel_type", "region_id", "registered_capacity_mw")


def gold_price_summary(
    silver_prices: DataFrame,
    run_ts: RunTime,
    cap: float = config.PRICE_CAP,
    floor: float = config.PRICE_FLOOR,
) -> DataFrame:
    """Per month and region: mean price (2 places), unrounded extremes, and the counts of
    intervals at or beyond the cap and the floor (both tests inclusive)."""
    rrp = F.col("rrp")
    return (
        silver_prices.groupBy(report_month("interval_date").alias("report_month"), "region_id")
        .agg(
            round_half_up(F.avg(rrp), 2).alias("avg_rrp"),
            F.min(rrp).alias("min_rrp"),
            F.max(rrp).alias("max_rrp"),
            F.count_if(rrp >= F.lit(cap)).alias("intervals_count_above_price_cap"),
            F.count_if(rrp <= F.lit(floor)).alias("intervals_count_below_floor_price"),
        )
        .withColumn("transformation_timestamp", run_time(run_ts))
    )


def gold_generation_mix(silver_dispatch: DataFrame, run_ts: RunTime) -> DataFrame:
    """Unrounded energy per month, region and fuel type as delivered (NULLs are groups)."""
    return (
        silver_dispatch.groupBy(report_month("interval_date").alias("report_month"), "region_id", "fuel_type")
        .agg(F.sum("dispatch_mwh").alias("total_dispatch_mwh"))
        .withColumn("transformation_timestamp", run_time(run_ts))
    )


def gold_top_generators(silver_dispatch: DataFrame, run_ts: RunTime) -> DataFrame:
    """Energy per month and unit for every unit, with its attributes at its latest interval.

    Two hash aggregations: the first collapses rows by unit and attribute combination
    (partial aggregation makes a hot unit cheap), the second picks the combination of the
    latest interval from that small result.
    """
    month = report_month("interval_date").alias("report_month")
    by_attributes = silver_dispatch.groupBy(month, "duid", *UNIT_ATTRIBUTES).agg(
        F.sum("dispatch_mwh").alias("_mwh"), F.max("interval_datetime").alias("_latest")
    )
    attrs = F.struct(*UNIT_ATTRIBUTES)
    per_unit = by_attributes.groupBy("report_month", "duid").agg(
        F.sum("_mwh").alias("total_dispatch_mwh"), F.max_by(attrs, "_latest").alias("_attrs")
    )
    return per_unit.select(
        "report_month",
        "duid",
        "_attrs.station_name",
        "_attrs.owner",
        "_attrs.fuel_type",
        "_attrs.region_id",
        "_attrs.registered_capacity_mw",
        "total_dispatch_mwh",
        run_time(run_ts).alias("transformation_timestamp"),
    )
