"""The three monthly reports, read from the monthly tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger import config
from gridledger.functions import capacity_factor_pct, fuel_category, hours_in_month, round_half_up, share_pct


def regional_price_report(gold_price_summary: DataFrame, month: str = config.DEFAULT_REPORT_MONTH) -> DataFrame:
    """Report A: each region's price statistics for one month, by region."""
    return (
        gold_price_summary.where(F.col("report_month") == month)
        .select(
            "region_id",
            "avg_rrp",
            "min_rrp",
            "max_rrp",
            "intervals_count_above_price_cap",
            "intervals_count_below_floor_price",
        )
        .orderBy(F.col("region_id").asc_nulls_first())
    )


def category_energy(
    gold_generation_mix: DataFrame, month: str, renewables: Sequence[str] = config.RENEWABLES
) -> DataFrame:
    """One month's energy per region and fuel category (renewable codes rolled into one)."""
    return (
        gold_generation_mix.where((F.col("report_month") == month) & F.col("region_id").isNotNull())
        .groupBy("region_id", fuel_category("fuel_type", renewables).alias("fuel_category"))
        .agg(F.sum("total_dispatch_mwh").alias("category_mwh"))
    )


def generation_mix_report(
    gold_generation_mix: DataFrame,
    month: str = config.DEFAULT_REPORT_MONTH,
    renewables: Sequence[str] = config.RENEWABLES,
) -> DataFrame:
    """Report B: energy and share of regional energy per region and fuel category.

    The region total is a window sum over the category rows, so the month is scanned once.
    """
    categories = category_energy(gold_generation_mix, month, renewables)
    region_total = F.sum("category_mwh").over(Window.partitionBy("region_id"))
    return (
        categories.withColumn("_region_mwh", region_total)
        .select(
            "region_id",
            "fuel_category",
            round_half_up("category_mwh", 2).alias("total_dispatch_mwh"),
            share_pct("category_mwh", F.when(F.col("_region_mwh") != 0, F.col("_region_mwh"))).alias(
                "percentage_of_total_dispatch"
            ),
        )
        .orderBy(
            F.col("region_id").asc_nulls_first(),
            F.col("percentage_of_total_dispatch").desc_nulls_last(),
            F.col("fuel_category").asc_nulls_first(),
        )
    )


def month_reports(price_summary: DataFrame, generation_mix: DataFrame, top_generators: DataFrame, month: str) -> DataFrame:
    """The three reports of one month in one table, each row with its place in its report.

    Places are numbered over report rows only: a few per region, and the top units.
    """
    by_region = F.col("region_id").asc_nulls_first()
    by_share = [by_region, F.col("percentage_of_total_dispatch").desc_nulls_last(), F.col("fuel_category").asc_nulls_first()]
    parts = {
        "regional_price_report": regional_price_report(price_summary, month).withColumn(
            "position", F.row_number().over(Window.orderBy(by_region))
        ),
        "generation_mix_report": generation_mix_report(generation_mix, month).withColumn(
            "position", F.row_number().over(Window.orderBy(*by_share))
        ),
        "top_generators_report": top_generators_report(top_generators, month).withColumnRenamed("rank", "position"),
    }
    prices, mix, top = (rows.withColumn("report", F.lit(name)) for name, rows in parts.items())
    return (
        prices.unionByName(mix, allowMissingColumns=True)
        .unionByName(top, allowMissingColumns=True)
        .withColumn("report_month", F.lit(month))
    )


def top_generators_report(
    gold_top_generators: DataFrame, month: str = config.DEFAULT_REPORT_MONTH, n: int = config.DEFAULT_TOP_N
) -> DataFrame:
    """Report C: the ``n`` units with the most energy and their capacity factors.

    Top-k first (``TakeOrderedAndProject`` keeps ``n`` rows per task), numbering afterwards
    over those ``n`` rows only.
    """
    order = [F.col("total_dispatch_mwh").desc_nulls_last(), F.col("duid").asc_nulls_first()]
    top = gold_top_generators.where(F.col("report_month") == month).orderBy(*order).limit(n)
    return (
        top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
        .select(
            "rank",
            "station_name",
            "owner",
            "fuel_type",
            "region_id",
            round_half_up("total_dispatch_mwh", 2).alias("total_dispatch_mwh"),
            capacity_factor_pct("total_dispatch_mwh", "registered_capacity_mw", hours_in_month(F.lit(month))).alias(
                "capacity_factor_pct"
            ),
        )
        .orderBy("rank")
    )
