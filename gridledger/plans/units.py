"""Per-unit analyses: market value, headroom, ramps, storage cycles, gaps and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger import config
from gridledger.functions import (
    capacity_factor_pct,
    hours_in_month,
    mw_to_mwh,
    report_month,
    round_half_up,
    share_pct,
    trading_day,
)
from gridledger.operators.enrich import enrich_as_of
from gridledger.operators.sequences import consecutive_runs, interval_gaps, steps_by_trading_day


def _priced(silver_dispatch: DataFrame, silver_prices: DataFrame) -> DataFrame:
    """Dispatch rows left-joined to their region's clean price at the same interval.

    The price table is small next to dispatch (five regions, one row per interval), so it
    is broadcast when its size allows; NULL-region rows never match.
    """
    prices = (
        silver_prices.where(F.col("rrp").isNotNull()).select("region_id", "interval_datetime", "rrp")
    )
    return silver_dispatch.join(prices, ["region_id", "interval_datetime"], "left").withColumn(
        "_is_priced", F.col("dispatch_mwh").isNotNull() & F.col("rrp").isNotNull()
    )


def unit_market_value(silver_dispatch: DataFrame, silver_prices: DataFrame) -> DataFrame:
    """Energy sold at the regional price per unit and month: revenue and realised price."""
    priced = F.col("_is_priced")
    mwh = F.col("dispatch_mwh")
    out = _priced(silver_dispatch, silver_prices).groupBy(
        report_month("interval_date").alias("report_month"), "duid"
    ).agg(
        F.sum(F.when(priced, mwh)).alias("priced_mwh"),
        F.sum(F.when(priced, mwh * F.col("rrp"))).alias("revenue"),
        F.count_if(mwh.isNotNull() & ~priced).alias("unpriced_intervals"),
    )
    realised = round_half_up(
        F.try_divide(F.col("revenue"), F.when(F.col("priced_mwh") != 0, F.col("priced_mwh"))), 2
    )
    return out.select("report_month", "duid", "priced_mwh", "revenue", realised.alias("realised_price"), "unpriced_intervals")


def negative_price_output(silver_dispatch: DataFrame, silver_prices: DataFrame) -> DataFrame:
    """Energy each unit produced while its region's price was negative, and what it cost."""
    rows = _priced(silver_dispatch, silver_prices).where(F.col("_is_priced") & (F.col("rrp") < 0))
    return rows.groupBy(report_month("interval_date").alias("report_month"), "duid").agg(
        F.count(F.lit(1)).alias("negative_intervals"),
        F.sum("dispatch_mwh").alias("negative_price_mwh"),
        (F.lit(0.0) - F.sum(F.col("dispatch_mwh") * F.col("rrp"))).alias("negative_price_cost"),
    )


def region_supply_balance(silver_prices: DataFrame, silver_dispatch: DataFrame) -> DataFrame:
    """Summed unit output per region and interval against the region's demand and scheduled generation.

    Dispatch is aggregated to (region, interval) before the join, so both sides have one
    row per key.
    """
    units = (
        silver_dispatch.where(F.col("region_id").isNotNull() & F.col("dispatch_mw").isNotNull())
        .groupBy("region_id", "interval_datetime")
        .agg(F.count(F.lit(1)).alias("units"), F.sum("dispatch_mw").alias("unit_dispatch_mw"))
    )
    joined = silver_prices.select(
        "region_id", "interval_datetime", "total_demand_mw", "scheduled_generation_mw"
    ).join(units, ["region_id", "interval_datetime"], "left")
    return joined.select(
        "region_id",
        "interval_datetime",
        F.coalesce("units", F.lit(0)).alias("units"),
        "unit_dispatch_mw",
        "total_demand_mw",
        "scheduled_generation_mw",
        (F.col("scheduled_generation_mw") - F.col("unit_dispatch_mw")).alias("scheduled_minus_units"),
    )


def capacity_factor_all_units(gold_top_generators: DataFrame) -> DataFrame:
    """Capacity factor of every unit in every month, over the month's full hours."""
    hours = hours_in_month("report_month").cast("int")
    return gold_top_generators.select(
        "report_month",
        "duid",
        "registered_capacity_mw",
        "total_dispatch_mwh",
        hours.alias("hours"),
        capacity_factor_pct("total_dispatch_mwh", "registered_capacity_mw", hours).alias("capacity_factor_pct"),
    )


def top_generators_by_region(gold_top_generators: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` units with the most energy per region and month (a per-group top-k)."""
    w = Window.partitionBy("report_month", "region_id").orderBy(
        F.col("total_dispatch_mwh").desc_nulls_last(), F.col("duid").asc_nulls_first()
    )
    return (
        gold_top_generators.where(F.col("region_id").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(
            "report_month",
            "region_id",
            "rank",
            "duid",
            "station_name",
            round_half_up("total_dispatch_mwh", 2).alias("total_dispatch_mwh"),
        )
    )


def owner_energy_share(gold_top_generators: DataFrame) -> DataFrame:
    """Energy and market share of each owner per month (a NULL owner is its own group)."""
    owners = gold_top_generators.groupBy("report_month", "owner").agg(
        F.count(F.lit(1)).alias("units"), F.sum("total_dispatch_mwh").alias("_mwh")
    )
    month_total = F.sum("_mwh").over(Window.partitionBy("report_month"))
    return owners.withColumn("_month", month_total).select(
        "report_month",
        "owner",
        "units",
        round_half_up("_mwh", 2).alias("total_dispatch_mwh"),
        share_pct("_mwh", F.when(F.col("_month") != 0, F.col("_month"))).alias("share_pct"),
    )


def unit_headroom(silver_dispatch: DataFrame) -> DataFrame:
    """How far each unit's output stayed below its availability, per month."""
    rows = silver_dispatch.where(F.col("dispatch_mw").isNotNull() & F.col("availability_mw").isNotNull())
    headroom = F.col("availability_mw") - F.col("dispatch_mw")
    return rows.groupBy(report_month("interval_date").alias("report_month"), "duid").agg(
        F.count(F.lit(1)).alias("intervals"),
        F.avg(headroom).alias("avg_headroom_mw"),
        F.sum(mw_to_mwh(F.greatest(headroom, F.lit(0.0)))).alias("unused_mwh"),
        F.count_if(F.col("dispatch_mw") >= F.col("availability_mw")).alias("at_limit_intervals"),
    )


def unit_ramp_rates(silver_dispatch: DataFrame) -> DataFrame:
    """Largest five-minute rise and fall of each unit's output per trading day."""
    rows = silver_dispatch.where(F.col("dispatch_mw").isNotNull()).select("duid", "interval_datetime", "dispatch_mw")
    steps = steps_by_trading_day(rows, "duid", "dispatch_mw")
    return steps.groupBy("duid", "trading_day").agg(
        F.count(F.lit(1)).alias("steps"),
        F.max("change").alias("max_ramp_up_mw"),
        F.min("change").alias("max_ramp_down_mw"),
    )


def storage_charge_discharge(silver_dispatch: DataFrame, fuel: str = "BATTERY_STORAGE") -> DataFrame:
    """Daily energy charged and discharged by each battery, net energy and round-trip ratio."""
    mwh = F.col("dispatch_mwh")
    rows = silver_dispatch.where((F.col("fuel_type") == fuel) & mwh.isNotNull())
    daily = rows.groupBy("duid", trading_day("interval_datetime").alias("trading_day")).agg(
        (F.lit(0.0) - F.coalesce(F.sum(F.when(mwh < 0, mwh)), F.lit(0.0))).alias("charged_mwh"),
        F.coalesce(F.sum(F.when(mwh > 0, mwh)), F.lit(0.0)).alias("discharged_mwh"),
    )
    return daily.select(
        "duid",
        "trading_day",
        "charged_mwh",
        "discharged_mwh",
        (F.col("discharged_mwh") - F.col("charged_mwh")).alias("net_mwh"),
        round_half_up(
            F.try_divide(F.col("discharged_mwh"), F.when(F.col("charged_mwh") != 0, F.col("charged_mwh"))) * 100, 1
        ).alias("round_trip_pct"),
    )


def unit_missing_gaps(silver_dispatch: DataFrame) -> DataFrame:
    """Runs of missing intervals inside each unit's reporting span."""
    rows = silver_dispatch.where(F.col("dispatch_mw").isNotNull()).select("duid", "interval_datetime")
    return interval_gaps(rows, "duid")


def unit_outage_episodes(silver_dispatch: DataFrame) -> DataFrame:
    """Maximal runs of consecutive intervals in which a unit gives zero output with zero availability.

    Runs are first found per (unit, day), so a unit holding a large share of all rows is
    spread over its days; the day pieces (one row per piece, not per interval) are then
    stitched per unit wherever a piece starts one interval after the previous one ends.
    Returns ``duid, outage_start, outage_end, intervals``.
    """
    step = F.expr(f"INTERVAL {config.INTERVAL_MINUTES} MINUTES")
    idle = silver_dispatch.where((F.col("dispatch_mw") == 0) & (F.col("availability_mw") == 0)).select(
        "duid", "interval_datetime", F.to_date("interval_datetime").alias("_day")
    )
    pieces = (
        consecutive_runs(idle, ["duid", "_day"])
        .groupBy("duid", "_day", "_run")
        .agg(
            F.min("interval_datetime").alias("_start"),
            F.max("interval_datetime").alias("_end"),
            F.count(F.lit(1)).alias("_n"),
        )
    )
    by_unit = Window.partitionBy("duid").orderBy("_start")
    starts_episode = F.coalesce(F.lag("_end").over(by_unit) + step != F.col("_start"), F.lit(True))
    episodes = pieces.withColumn(
        "_episode", F.sum(starts_episode.cast("int")).over(by_unit.rowsBetween(Window.unboundedPreceding, 0))
    )
    return episodes.groupBy("duid", "_episode").agg(
        F.min("_start").alias("outage_start"),
        F.max("_end").alias("outage_end"),
        F.sum("_n").alias("intervals"),
    ).drop("_episode")


def dispatch_as_of_enrichment(deduplicated_dispatch: DataFrame, generator_history: DataFrame) -> DataFrame:
    """Clean dispatch rows with the register version valid at each interval."""
    return enrich_as_of(deduplicated_dispatch, generator_history).select(
        "duid",
        "interval_datetime",
        "region_id",
        "fuel_type",
        "dispatch_mw",
        "station_name",
        "owner",
        "registered_capacity_mw",
        "version_from",
    )
