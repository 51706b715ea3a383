"""Energy analyses by region, fuel and time of day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger import config
from gridledger.functions import fuel_category, report_month, share_pct

def _five_minutes() -> Column:
    return F.expr(f"INTERVAL {config.INTERVAL_MINUTES} MINUTES")


def unit_daily_profile(silver_dispatch: DataFrame) -> DataFrame:
    """Average output by hour of day (of the interval start) per month, region and fuel."""
    rows = silver_dispatch.where(F.col("dispatch_mw").isNotNull())
    hour = F.hour(F.col("interval_datetime") - _five_minutes())
    return rows.groupBy(
        report_month("interval_date").alias("report_month"), "region_id", "fuel_type", hour.alias("hour_of_day")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("dispatch_mw").alias("avg_unit_mw"),
        (F.sum("dispatch_mw") / F.count_distinct("interval_datetime")).alias("avg_total_mw"),
    )


def renewable_share_daily(
    silver_dispatch: DataFrame, renewables: Sequence[str] = config.RENEWABLES
) -> DataFrame:
    """Daily share of each region's energy from the renewable fuel codes (exact text)."""
    mwh = F.col("dispatch_mwh")
    rows = silver_dispatch.where(F.col("region_id").isNotNull() & mwh.isNotNull())
    daily = rows.groupBy("region_id", "interval_date").agg(
        F.coalesce(F.sum(F.when(F.col("fuel_type").isin(*renewables), mwh)), F.lit(0.0)).alias("renewable_mwh"),
        F.sum(mwh).alias("total_mwh"),
    )
    return daily.withColumn(
        "renewable_share_pct", share_pct("renewable_mwh", F.when(F.col("total_mwh") != 0, F.col("total_mwh")))
    )


def region_fuel_daily_energy(silver_dispatch: DataFrame) -> DataFrame:
    """Daily energy, rows and units per region and fuel type as delivered."""
    return silver_dispatch.groupBy("interval_date", "region_id", "fuel_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("duid").alias("units"),
        F.sum("dispatch_mwh").alias("total_dispatch_mwh"),
    )


def fuel_mix_pivot(gold_generation_mix: DataFrame, fuels: Sequence[str] = config.FUEL_CODES) -> DataFrame:
    """One row per month and region, one energy column per known fuel code plus the rest."""
    rows = gold_generation_mix.where(F.col("region_id").isNotNull())
    energy = F.col("total_dispatch_mwh")
    fuel = F.col("fuel_type")
    known = [F.coalesce(F.sum(F.when(fuel == code, energy)), F.lit(0.0)).alias(f"{code.lower()}_mwh") for code in fuels]
    other = F.coalesce(F.sum(F.when(fuel.isNull() | ~fuel.isin(*fuels), energy)), F.lit(0.0)).alias("other_mwh")
    out = rows.groupBy("report_month", "region_id").agg(*known, other)
    columns = [f"{code.lower()}_mwh" for code in fuels] + ["other_mwh"]
    total = F.lit(0.0)
    for c in columns:
        total = total + F.col(c)
    return out.withColumn("total_mwh", total)


def energy_rollup(
    gold_generation_mix: DataFrame, renewables: Sequence[str] = config.RENEWABLES
) -> DataFrame:
    """Monthly energy per region and fuel category with region and market subtotals (ROLLUP)."""
    rows = gold_generation_mix.where(F.col("region_id").isNotNull()).withColumn(
        "fuel_category", fuel_category("fuel_type", renewables)
    )
    rolled = rows.rollup("report_month", "region_id", "fuel_category").agg(
        F.sum("total_dispatch_mwh").alias("total_dispatch_mwh"), F.grouping_id().alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("region_fuel"))
        .when(F.col("_gid") == 1, F.lit("region"))
        .when(F.col("_gid") == 3, F.lit("market"))
    )
    return rolled.where(F.col("_gid") <= 3).select(
        "report_month", level.alias("level"), "region_id", "fuel_category", "total_dispatch_mwh"
    )


def approx_units_per_day(silver_dispatch: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct dispatching units per region and day (HyperLogLog++)."""
    rows = silver_dispatch.where(F.col("region_id").isNotNull() & F.col("dispatch_mw").isNotNull())
    return rows.groupBy("region_id", "interval_date").agg(
        F.approx_count_distinct("duid", relative_sd).alias("approx_units"),
        F.count(F.lit(1)).alias("rows"),
    )
