"""Regional price analyses over the clean price table."""

from __future__ import annotations

import pkgutil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger import config
from gridledger.functions import mw_to_mwh, report_month, round_half_up
from gridledger.operators.sequences import consecutive_runs, trailing_day_window

# Reference SQL (DuckDB, over the split landing tables registered as views) that states
# what some of these analyses return; tests compare the DataFrame jobs with it.
CLEAN_PRICES_SQL = pkgutil.get_data(__package__, "clean_prices.sql").decode()

PRICE_LIMIT_INTERVALS_SQL = CLEAN_PRICES_SQL + """
SELECT region_id, interval_datetime, rrp, rrp >= 17500 AS at_cap, rrp <= -1000 AS at_floor
FROM clean_prices
WHERE rrp >= 17500 OR rrp <= -1000
"""

DAILY_REGION_PRICE_STATS_SQL = CLEAN_PRICES_SQL + """
SELECT
    region_id,
    CAST(interval_datetime AS DATE) AS interval_date,
    count(*) AS intervals,
    count(rrp) AS priced_intervals,
    CAST(round(CAST(avg(rrp) AS DECIMAL(28, 6)), 2) AS DOUBLE) AS avg_rrp,
    min(rrp) AS min_rrp,
    max(rrp) AS max_rrp,
    count(*) FILTER (WHERE rrp < 0) AS negative_intervals,
    count(*) FILTER (WHERE rrp >= 17500) AS cap_intervals,
    count(*) FILTER (WHERE rrp <= -1000) AS floor_intervals
FROM clean_prices
GROUP BY 1, 2
"""

REGIONAL_PRICE_REPORT_SQL = CLEAN_PRICES_SQL + """
SELECT
    region_id,
    CAST(round(CAST(avg(rrp) AS DECIMAL(28, 6)), 2) AS DOUBLE) AS avg_rrp,
    min(rrp) AS min_rrp,
    max(rrp) AS max_rrp,
    count(*) FILTER (WHERE rrp >= 17500) AS intervals_count_above_price_cap,
    count(*) FILTER (WHERE rrp <= -1000) AS intervals_count_below_floor_price
FROM clean_prices
WHERE strftime(interval_datetime, '%Y-%m') = '2024-08'
GROUP BY region_id
ORDER BY region_id
"""

ROLLING_24H_PRICE_SQL = CLEAN_PRICES_SQL + """
SELECT region_id, interval_datetime, rrp,
       count(rrp) OVER w AS window_intervals,
       avg(rrp) OVER w AS rolling_avg_rrp,
       max(rrp) OVER w AS rolling_max_rrp
FROM clean_prices
WINDOW w AS (
    PARTITION BY region_id ORDER BY interval_datetime
    RANGE BETWEEN INTERVAL 86399 SECOND PRECEDING AND CURRENT ROW
)
"""

PRICE_SPIKE_EPISODES_SQL = CLEAN_PRICES_SQL + """
, spiking AS (
    SELECT region_id, interval_datetime, rrp,
           epoch_us(interval_datetime) // 300000000
             - row_number() OVER (PARTITION BY region_id ORDER BY interval_datetime) AS run
    FROM clean_prices
    WHERE rrp >= 300
)
SELECT region_id,
       min(interval_datetime) AS episode_start,
       max(interval_datetime) AS episode_end,
       count(*) AS intervals,
       max(rrp) AS max_rrp,
       CAST(round(CAST(avg(rrp) AS DECIMAL(28, 6)), 2) AS DOUBLE) AS avg_rrp
FROM spiking
GROUP BY region_id, run
"""

REGION_PRICE_SPREAD_SQL = CLEAN_PRICES_SQL + """
, priced AS (SELECT interval_datetime, region_id, rrp FROM clean_prices WHERE rrp IS NOT NULL),
ends AS (
    SELECT interval_datetime, count(*) AS regions_priced, max(rrp) AS max_rrp, min(rrp) AS min_rrp
    FROM priced
    GROUP BY interval_datetime
    HAVING count(*) >= 2
)
SELECT e.interval_datetime, e.regions_priced, e.max_rrp, e.min_rrp, e.max_rrp - e.min_rrp AS spread,
       (SELECT min(p.region_id) FROM priced p
        WHERE p.interval_datetime = e.interval_datetime AND p.rrp = e.max_rrp) AS max_region,
       (SELECT min(p.region_id) FROM priced p
        WHERE p.interval_datetime = e.interval_datetime AND p.rrp = e.min_rrp) AS min_region
FROM ends e
"""

INTRADAY_PRICE_VOLATILITY_SQL = CLEAN_PRICES_SQL + """
, steps AS (
    SELECT region_id, CAST(interval_datetime AS DATE) AS interval_date, rrp,
           CASE WHEN lag(interval_datetime) OVER w = interval_datetime - INTERVAL 5 MINUTE
                THEN abs(rrp - lag(rrp) OVER w) END AS jump
    FROM clean_prices
    WINDOW w AS (PARTITION BY region_id ORDER BY interval_datetime)
)
SELECT
    region_id,
    interval_date,
    count(rrp) AS priced_intervals,
    round(stddev_samp(rrp), 2) AS stddev_rrp,
    count(*) FILTER (WHERE jump > 300) AS jumps,
    max(jump) AS max_jump
FROM steps
GROUP BY 1, 2
"""

# Price bands of the histogram: name and [lower, upper) bounds, NULL meaning unbounded.
PRICE_BANDS = (
    ("negative", None, 0.0),
    ("0_100", 0.0, 100.0),
    ("100_300", 100.0, 300.0),
    ("300_1000", 300.0, 1000.0),
    ("1000_cap", 1000.0, config.PRICE_CAP),
    ("at_or_above_cap", config.PRICE_CAP, None),
)


def price_limit_intervals(
    silver_prices: DataFrame, cap: float = config.PRICE_CAP, floor: float = config.PRICE_FLOOR
) -> DataFrame:
    """Clean intervals at or beyond the cap or the floor."""
    rrp = F.col("rrp")
    return silver_prices.where((rrp >= cap) | (rrp <= floor)).select(
        "region_id", "interval_datetime", "rrp", (rrp >= cap).alias("at_cap"), (rrp <= floor).alias("at_floor")
    )


def daily_region_price_stats(
    silver_prices: DataFrame, cap: float = config.PRICE_CAP, floor: float = config.PRICE_FLOOR
) -> DataFrame:
    """Daily mean and extremes per region, and counts of negative, cap and floor intervals."""
    rrp = F.col("rrp")
    return silver_prices.groupBy("region_id", "interval_date").agg(
        F.count(F.lit(1)).alias("intervals"),
        F.count(rrp).alias("priced_intervals"),
        round_half_up(F.avg(rrp), 2).alias("avg_rrp"),
        F.min(rrp).alias("min_rrp"),
        F.max(rrp).alias("max_rrp"),
        F.count_if(rrp < 0).alias("negative_intervals"),
        F.count_if(rrp >= cap).alias("cap_intervals"),
        F.count_if(rrp <= floor).alias("floor_intervals"),
    )


def demand_weighted_price(silver_prices: DataFrame) -> DataFrame:
    """Monthly demand-weighted and simple mean price and demand energy per region.

    Only intervals with both a price and a demand count; a month without any has NULLs and 0 intervals.
    """
    usable = F.col("rrp").isNotNull() & F.col("total_demand_mw").isNotNull()
    rrp, demand = F.when(usable, F.col("rrp")), F.when(usable, F.col("total_demand_mw"))
    return silver_prices.groupBy(report_month("interval_date").alias("report_month"), "region_id").agg(
        round_half_up(F.try_divide(F.sum(rrp * demand), F.when(F.sum(demand) != 0, F.sum(demand))), 2).alias(
            "weighted_rrp"
        ),
        round_half_up(F.avg(rrp), 2).alias("simple_avg_rrp"),
        F.sum(mw_to_mwh(demand)).alias("demand_mwh"),
        F.count_if(usable).alias("intervals"),
    )


def price_spike_episodes(silver_prices: DataFrame, threshold: float = config.SPIKE_THRESHOLD) -> DataFrame:
    """Maximal runs of consecutive intervals priced at or above ``threshold``, per region.

    Only spiking rows enter the window, which is a small share of the table.
    """
    spiking = silver_prices.where(F.col("rrp") >= threshold).select("region_id", "interval_datetime", "rrp")
    runs = consecutive_runs(spiking, ["region_id"])
    return runs.groupBy("region_id", "_run").agg(
        F.min("interval_datetime").alias("episode_start"),
        F.max("interval_datetime").alias("episode_end"),
        F.count(F.lit(1)).alias("intervals"),
        F.max("rrp").alias("max_rrp"),
        round_half_up(F.avg("rrp"), 2).alias("avg_rrp"),
    ).drop("_run")


def rolling_24h_price(silver_prices: DataFrame) -> DataFrame:
    """Trailing 24-hour count, mean and maximum of priced intervals for every clean interval."""
    rows = silver_prices.select("region_id", "interval_datetime", "rrp")
    return trailing_day_window(
        rows,
        ["region_id"],
        "interval_datetime",
        {
            "window_intervals": F.count("rrp"),
            "rolling_avg_rrp": F.avg("rrp"),
            "rolling_max_rrp": F.max("rrp"),
        },
    )


def region_peak_demand(silver_prices: DataFrame) -> DataFrame:
    """Each region's daily peak demand, its earliest interval and the price then."""
    rows = silver_prices.where(F.col("total_demand_mw").isNotNull())
    peak = F.min_by(
        F.struct("interval_datetime", "rrp"), F.struct((-F.col("total_demand_mw")).alias("d"), F.col("interval_datetime"))
    )
    return rows.groupBy("region_id", "interval_date").agg(
        F.max("total_demand_mw").alias("peak_demand_mw"),
        peak.alias("_peak"),
        F.avg("total_demand_mw").alias("average_demand_mw"),
    ).select(
        "region_id",
        "interval_date",
        "peak_demand_mw",
        F.col("_peak.interval_datetime").alias("peak_interval"),
        F.col("_peak.rrp").alias("rrp_at_peak"),
        "average_demand_mw",
    )


def price_band_histogram(silver_prices: DataFrame) -> DataFrame:
    """Monthly count and share of priced intervals per region in fixed price bands.

    One aggregation counts every band at once; ``stack`` turns the counts into rows, so
    empty bands appear with 0.
    """
    rrp = F.col("rrp")
    aggs = []
    for name, lower, upper in PRICE_BANDS:
        cond = F.lit(True)
        if lower is not None:
            cond = cond & (rrp >= lower)
        if upper is not None:
            cond = cond & (rrp < upper)
        aggs.append(F.count_if(cond).alias(f"b_{name}"))
    counts = (
        silver_prices.where(rrp.isNotNull())
        .groupBy(report_month("interval_date").alias("report_month"), "region_id")
        .agg(F.count(F.lit(1)).alias("_priced"), *aggs)
    )
    items = ", ".join(f"'{name}', {i + 1}, b_{name}" for i, (name, _, _) in enumerate(PRICE_BANDS))
    long = counts.select(
        "report_month",
        "region_id",
        "_priced",
        F.expr(f"stack({len(PRICE_BANDS)}, {items}) AS (band, band_order, intervals)"),
    )
    return long.select(
        "report_month",
        "region_id",
        "band",
        F.col("band_order").cast("int").alias("band_order"),
        "intervals",
        round_half_up(F.col("intervals") / F.col("_priced") * 100, 2).alias("share_pct"),
    )


def price_percentiles(silver_prices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile price per region and month."""
    q = F.percentile_approx("rrp", [0.05, 0.5, 0.95], accuracy)
    return (
        silver_prices.where(F.col("rrp").isNotNull())
        .groupBy(report_month("interval_date").alias("report_month"), "region_id")
        .agg(q.alias("_q"), F.count(F.lit(1)).alias("priced_intervals"))
        .select(
            "report_month",
            "region_id",
            F.col("_q")[0].alias("p05"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p95"),
            "priced_intervals",
        )
    )


def region_price_spread(silver_prices: DataFrame) -> DataFrame:
    """Per interval priced in two or more regions: the price spread and the regions at its ends."""
    rows = silver_prices.where(F.col("rrp").isNotNull())
    return (
        rows.groupBy("interval_datetime")
        .agg(
            F.count(F.lit(1)).alias("regions_priced"),
            F.max("rrp").alias("max_rrp"),
            F.min("rrp").alias("min_rrp"),
            F.min_by("region_id", F.struct((-F.col("rrp")).alias("p"), F.col("region_id"))).alias("max_region"),
            F.min_by("region_id", F.struct(F.col("rrp"), F.col("region_id"))).alias("min_region"),
        )
        .where(F.col("regions_priced") >= 2)
        .select(
            "interval_datetime",
            "regions_priced",
            "max_rrp",
            "min_rrp",
            (F.col("max_rrp") - F.col("min_rrp")).alias("spread"),
            "max_region",
            "min_region",
        )
    )


def region_interconnector_balance(silver_prices: DataFrame) -> DataFrame:
    """Per interval, each region's scheduled generation minus demand, and their sum.

    A positive balance is power to export, a negative one must be imported.  Regions without
    both values are NULL and left out of the sum; ``regions_counted`` tells how many are in it.
    """
    surplus = F.col("scheduled_generation_mw") - F.col("total_demand_mw")
    nets = {region: f"{region.lower()}_net_mw" for region in config.REGIONS}
    balances = silver_prices.groupBy("interval_datetime").agg(
        *[F.max(F.when(F.col("region_id") == region, surplus)).alias(name) for region, name in nets.items()]
    )
    counted = sum((F.col(name).isNotNull().cast("int") for name in nets.values()), F.lit(0))
    total = sum((F.coalesce(F.col(name), F.lit(0.0)) for name in nets.values()), F.lit(0.0))
    return balances.select(
        "interval_datetime",
        *[round_half_up(name, 3).alias(name) for name in nets.values()],
        F.when(counted > 0, round_half_up(total, 3)).alias("market_net_mw"),
        counted.alias("regions_counted"),
    )


def intraday_price_volatility(silver_prices: DataFrame, jump: float = config.JUMP_THRESHOLD) -> DataFrame:
    """Per region and day: price standard deviation and jumps between consecutive intervals.

    A jump is the absolute price change between two clean intervals exactly five minutes
    apart; ``jumps`` counts those above ``jump``.  Each interval is joined to the one before it,
    so the step into midnight counts for the new day.
    """
    later = F.col("interval_datetime") + F.expr(f"INTERVAL {config.INTERVAL_MINUTES} MINUTES")
    before = silver_prices.select("region_id", later.alias("interval_datetime"), F.col("rrp").alias("_before"))
    steps = silver_prices.join(before, ["region_id", "interval_datetime"], "left").select(
        "region_id", "interval_date", "rrp", F.abs(F.col("rrp") - F.col("_before")).alias("_jump")
    )
    return steps.groupBy("region_id", "interval_date").agg(
        F.count("rrp").alias("priced_intervals"),
        round_half_up(F.stddev_samp("rrp"), 2).alias("stddev_rrp"),
        F.count_if(F.col("_jump") > F.lit(jump)).alias("jumps"),
        F.max("_jump").alias("max_jump"),
    )
