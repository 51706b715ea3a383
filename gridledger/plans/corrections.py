"""What corrections that arrive after a month's first full load change in its figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger import config
from gridledger.functions import report_month, round_half_up
from gridledger.functions.columns import file_revision, market_deadline
from gridledger.plans import silver
from gridledger.plans.runtime import RunTime


def after_first_full_load() -> Column:
    """True for a raw row that landed after 09:00 market time on the first day of the month after its own."""
    next_month = F.add_months(F.trunc("interval_date", "month"), 1)
    return F.coalesce(F.col("ingestion_timestamp") > market_deadline(next_month), F.lit(False))


def _is_correction(feed: str) -> Column:
    return F.coalesce(file_revision("source_file_name", F.lit(feed)) > 1, F.lit(False))


def late_correction_impact(
    bronze_prices: DataFrame,
    price_revisions: DataFrame,
    bronze_dispatch: DataFrame,
    generators: DataFrame,
    run_ts: RunTime,
) -> DataFrame:
    """Per month and region: energy and mean price without and with late corrections.

    Every row of ``price_revisions`` and of files with a correction number above 1 is a
    correction; originals count on both sides however late they land.  Each side is
    deduplicated on its own, as a late row can hide an earlier one.
    """
    late = after_first_full_load()
    prices = bronze_prices.withColumn("late", _is_correction(config.FEED_PRICES) & late).unionByName(
        price_revisions.withColumn("late", late)
    )
    dispatch = bronze_dispatch.withColumn("late", _is_correction(config.FEED_DISPATCH) & late)

    def clean(price_rows: DataFrame, dispatch_rows: DataFrame, side: str) -> DataFrame:
        priced = silver.silver_prices(price_rows, run_ts).select("interval_datetime", "region_id", "rrp")
        energy = silver.silver_dispatch(dispatch_rows, generators, run_ts).select(
            "interval_datetime", "region_id", "dispatch_mwh"
        )
        return priced.unionByName(energy, allowMissingColumns=True).withColumn("side", F.lit(side))

    rows = clean(prices.where("not late"), dispatch.where("not late"), "before").unionByName(
        clean(prices, dispatch, "after")
    )

    def of(side: str, column: str) -> Column:
        return F.when(F.col("side") == side, F.col(column))

    sides = (
        rows.where(F.col("region_id").isNotNull())
        .groupBy(report_month("interval_datetime").alias("report_month"), "region_id")
        .agg(
            *[F.sum(of(side, "dispatch_mwh")).alias(f"mwh_{side}") for side in ("before", "after")],
            *[F.avg(of(side, "rrp")).alias(f"avg_rrp_{side}") for side in ("before", "after")],
            F.count_if(F.col("side") == "after").alias("rows_after"),
        )
    )
    return sides.where("rows_after > 0").select(
        "report_month",
        "region_id",
        "mwh_before",
        "mwh_after",
        round_half_up(F.col("mwh_after") - F.col("mwh_before"), 2).alias("mwh_change"),
        "avg_rrp_before",
        "avg_rrp_after",
        round_half_up(F.col("avg_rrp_after") - F.col("avg_rrp_before"), 2).alias("avg_rrp_change"),
    )
