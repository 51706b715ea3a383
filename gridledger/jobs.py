"""Runnable jobs: each takes a session and the folder of a split landing and returns a DataFrame.

A split landing is the manifest ``feed_files`` plus the three feed tables of split CSV lines
(``price_feed``, ``dispatch_feed``, ``register_feed``), stored as ``<folder>/<table>.parquet``.
Jobs that maintain layer tables write them under a fresh folder inside the cluster's shared
folder (``spark.checkpoint.dir``) and return what they wrote, read back from storage.
All other jobs are lazy DataFrames over the same layer definitions (:class:`Layers`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger import config, schemas
from gridledger.functions import interval_date
from gridledger.plans import checks, corrections, energy, files, pipeline, prices, reports, silver, units, withdrawals
from gridledger.plans.layers import Layers
from gridledger.session import new_run_root, use_market_session
from gridledger.sources import feeds
from gridledger.sources import tables as T


def layers(spark: SparkSession, folder: str) -> Layers:
    return Layers.from_folder(spark, folder)


# Raw layer loads -------------------------------------------------------------------------


def month_layers(spark: SparkSession, folder: str, month: str) -> Layers:
    """Layers over the price and dispatch lines of one month."""
    use_market_session(spark)
    return Layers(feeds.only_month(feeds.read_split_landing(spark, folder), month))


def _bronze_load(spark: SparkSession, folder: str, table: T.Table, rows) -> DataFrame:
    use_market_session(spark)
    batch = feeds.read_split_landing(spark, folder)
    root = new_run_root(spark, "bronze")
    T.append_new_files(spark, rows(batch), root, table)
    return T.read_table(spark, root, table)


def bronze_load_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Append every landed price file to the raw price table, once per file path."""
    return _bronze_load(spark, folder, T.BRONZE_PRICES, feeds.bronze_price_rows)


def bronze_load_dispatch(spark: SparkSession, folder: str) -> DataFrame:
    """Append every landed unit dispatch file to the raw dispatch table, once per file path."""
    return _bronze_load(spark, folder, T.BRONZE_DISPATCH, feeds.bronze_dispatch_rows)


def bronze_load_register(spark: SparkSession, folder: str) -> DataFrame:
    """Append every register snapshot to the unpartitioned raw register table, once per file path."""
    return _bronze_load(spark, folder, T.BRONZE_REGISTER, feeds.bronze_register_rows)


# Clean layer -----------------------------------------------------------------------------


def _written(spark: SparkSession, frame: DataFrame, table: T.Table, root: str | None = None, together: bool = False) -> DataFrame:
    """Write a layer table, under a fresh root unless one is given, and read it back; a row without its unit stops the write."""
    root = root or new_run_root(spark, "layer")
    if "duid" in frame.columns:
        frame = T.guard_not_null(frame, ["duid"], table.name)
    if table.partition:
        T.overwrite_partitions(spark, frame, root, table, together=together)
    else:
        T.overwrite_table(frame, root, table)
    return T.read_table(spark, root, table).select(*frame.columns)


def silver_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Validated prices, one newest row per region and interval; rejected rows go to the quarantine beside them."""
    lay = layers(spark, folder)
    root = new_run_root(spark, "layer")
    pipeline.store_rejects(spark, lay.bronze_prices, config.FEED_PRICES, lay.feed_files, root)
    return _written(spark, silver.silver_prices(lay.bronze_prices, lay.run_ts, by_day=True), T.SILVER_PRICES, root, together=True)


def silver_dispatch(spark: SparkSession, folder: str) -> DataFrame:
    """Validated, deduplicated unit dispatch enriched from the current register; rejected rows go to the quarantine."""
    lay = layers(spark, folder)
    root = new_run_root(spark, "layer")
    pipeline.store_rejects(spark, lay.bronze_dispatch, config.FEED_DISPATCH, lay.feed_files, root)
    clean = silver.silver_dispatch(lay.bronze_dispatch, lay.silver_generators, lay.run_ts, by_day=True)
    return _written(spark, clean, T.SILVER_DISPATCH, root, together=True)


def silver_generators(spark: SparkSession, folder: str) -> DataFrame:
    """The current register: one row per unit, with a report of units that have more."""
    root = new_run_root(spark, "layer")
    pipeline.store_generators(spark, layers(spark, folder).silver_generators, root)
    return T.read_table(spark, root, T.SILVER_GENERATORS)


def generator_history(spark: SparkSession, folder: str) -> DataFrame:
    """Register versions with validity intervals."""
    return layers(spark, folder).generator_history


def quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row that fails validation, with its first failing rule, stored by feed and day."""
    lay = layers(spark, folder)
    root = new_run_root(spark, "layer")
    raw = {config.FEED_PRICES: lay.bronze_prices, config.FEED_DISPATCH: lay.bronze_dispatch, config.FEED_REGISTER: lay.bronze_register}
    for feed, rows in raw.items():
        pipeline.store_rejects(spark, rows, feed, lay.feed_files, root)
    return T.read_table(spark, root, T.QUARANTINE).select(*schemas.names(schemas.QUARANTINE))


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and NULL share checks per feed, with the gate decision."""
    return layers(spark, folder).quality_checks


# Monthly layer and reports ---------------------------------------------------------------


def gold_price_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, layers(spark, folder).gold_price_summary, T.GOLD_PRICE_SUMMARY)


def gold_generation_mix(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, layers(spark, folder).gold_generation_mix, T.GOLD_GENERATION_MIX)


def gold_top_generators(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, layers(spark, folder).gold_top_generators, T.GOLD_TOP_GENERATORS)


def regional_price_report(spark: SparkSession, folder: str, month: str = config.DEFAULT_REPORT_MONTH) -> DataFrame:
    """Report A: regional price statistics of one month."""
    return reports.regional_price_report(month_layers(spark, folder, month).gold_price_summary, month)


def generation_mix_report(spark: SparkSession, folder: str, month: str = config.DEFAULT_REPORT_MONTH) -> DataFrame:
    """Report B: energy and share per region and fuel category of one month."""
    return reports.generation_mix_report(month_layers(spark, folder, month).gold_generation_mix, month)


def top_generators_report(
    spark: SparkSession, folder: str, month: str = config.DEFAULT_REPORT_MONTH, n: int = config.DEFAULT_TOP_N
) -> DataFrame:
    """Report C: the units with the most energy in one month, with capacity factors."""
    return reports.top_generators_report(month_layers(spark, folder, month).gold_top_generators, month, n)


def publish_month_reports(spark: SparkSession, folder: str, month: str = config.DEFAULT_REPORT_MONTH) -> DataFrame:
    """Store the monthly tables, then publish one month's three reports from them alone."""
    lay = layers(spark, folder)
    root = new_run_root(spark, "reports")
    T.overwrite_partitions(spark, lay.gold_price_summary, root, T.GOLD_PRICE_SUMMARY)
    T.overwrite_partitions(spark, lay.gold_generation_mix, root, T.GOLD_GENERATION_MIX)
    T.overwrite_partitions(spark, lay.gold_top_generators, root, T.GOLD_TOP_GENERATORS)
    pipeline.publish_month_reports(spark, root, month)
    return T.read_table(spark, root, T.PUBLISHED_REPORTS)


# Table-maintaining runs ------------------------------------------------------------------


def daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load the whole landing through every layer into a fresh root; row count per table."""
    lay = layers(spark, folder)
    root = new_run_root(spark, "daily")
    return pipeline.daily_run(spark, lay.batch, root, lay.run_ts)


def _loaded_root(spark: SparkSession, folder: str) -> tuple[Layers, str]:
    lay = layers(spark, folder)
    root = new_run_root(spark, "daily")
    pipeline.daily_run(spark, lay.batch, root, lay.run_ts)
    return lay, root


def withdraw_unexpected_mail(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landing, then take out the dispatch files mailed by unexpected senders."""
    lay, root = _loaded_root(spark, folder)
    return withdrawals.withdraw_unexpected_mail(spark, root, lay.run_ts)


def reload_silver_days(spark: SparkSession, folder: str, days=pipeline.DEFAULT_RELOAD_DAYS) -> DataFrame:
    """Load the landing, then rewrite the clean day partitions of ``days`` alone; returns those days."""
    lay, root = _loaded_root(spark, folder)
    dates = pipeline.as_dates(days)
    pipeline.reload_silver_days(spark, root, dates, lay.run_ts)
    return pipeline.scan_clean_days(spark, root, dates)


def refresh_gold_month(spark: SparkSession, folder: str, month: str = config.DEFAULT_REPORT_MONTH) -> DataFrame:
    """Load the landing, then recompute one month of the monthly tables; rows per table."""
    lay, root = _loaded_root(spark, folder)
    return pipeline.gold_month_refresh(spark, root, month, lay.run_ts)


def scan_clean_days(spark: SparkSession, folder: str, days=pipeline.DEFAULT_SCAN_DAYS) -> DataFrame:
    """Load the landing, then read the clean dispatch table for ``days`` only."""
    _, root = _loaded_root(spark, folder)
    return pipeline.scan_clean_days(spark, root, days)


def conform_feed_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The dispatch feed cast and ordered to its declared schema."""
    use_market_session(spark)
    return checks.conform_schema(spark.read.parquet(f"{folder}/dispatch_feed.parquet"), schemas.DISPATCH_FEED)


# File and delivery checks ----------------------------------------------------------------


def delivery_check(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every expected daily file per feed and landing folder."""
    return files.delivery_check(layers(spark, folder).feed_files)


def file_covered_days(spark: SparkSession, folder: str) -> DataFrame:
    return files.file_covered_days(layers(spark, folder).feed_files)


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    lay = layers(spark, folder)
    return files.late_rows(lay.raw_prices, lay.raw_dispatch, lay.feed_files)


def file_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    lay = layers(spark, folder)
    return files.file_load_summary(lay.raw_prices, lay.raw_dispatch, lay.feed_files)


def revision_changes(spark: SparkSession, folder: str) -> DataFrame:
    lay = layers(spark, folder)
    return files.revision_changes(lay.raw_dispatch, lay.feed_files)


def column_null_rates(spark: SparkSession, folder: str) -> DataFrame:
    batch = layers(spark, folder).batch
    split = {feed: batch.feed_rows(feed) for feed in config.FEEDS}
    return files.column_null_rates(split, batch.feed_files)


# Data checks ------------------------------------------------------------------------------


def row_counts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    lay = layers(spark, folder)
    # The register adds no rows, so clean dispatch is counted before it is joined.
    clean = lay.deduplicated_dispatch.withColumn("interval_date", interval_date("interval_datetime"))
    return checks.row_counts_by_day(lay.raw_prices, lay.raw_dispatch, lay.silver_prices, clean)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    lay = layers(spark, folder)
    return checks.duplicate_keys(lay.raw_prices, lay.raw_dispatch, lay.raw_register)


def unregistered_units(spark: SparkSession, folder: str) -> DataFrame:
    lay = layers(spark, folder)
    return checks.unregistered_units(lay.silver_dispatch, lay.generator_history)


def silent_units(spark: SparkSession, folder: str, month: str = config.DEFAULT_REPORT_MONTH) -> DataFrame:
    lay = month_layers(spark, folder, month)
    return checks.silent_units(lay.silver_generators, lay.silver_dispatch, month)


def feed_register_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    lay = layers(spark, folder)
    return checks.feed_register_mismatches(lay.deduplicated_dispatch, lay.silver_generators)


def register_grain_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Units whose lines disagree within one register snapshot."""
    return checks.register_grain_conflicts(layers(spark, folder).raw_register)


def register_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    lay = layers(spark, folder)
    return checks.register_snapshot_diff(lay.raw_register, lay.feed_files)


def unit_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return checks.unit_completeness(layers(spark, folder).silver_dispatch)


def unit_missing_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return units.unit_missing_gaps(layers(spark, folder).silver_dispatch)


def unit_outage_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of zero output with zero availability per unit."""
    return units.unit_outage_episodes(layers(spark, folder).silver_dispatch)


def capacity_by_region_fuel(spark: SparkSession, folder: str) -> DataFrame:
    return checks.capacity_by_region_fuel(layers(spark, folder).silver_generators)


def dispatch_as_of_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    lay = layers(spark, folder)
    return units.dispatch_as_of_enrichment(lay.deduplicated_dispatch, lay.generator_history)


# Price analytics -------------------------------------------------------------------------


def price_limit_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return prices.price_limit_intervals(layers(spark, folder).silver_prices)


def daily_region_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    return prices.daily_region_price_stats(layers(spark, folder).silver_prices)


def demand_weighted_price(spark: SparkSession, folder: str) -> DataFrame:
    return prices.demand_weighted_price(layers(spark, folder).silver_prices)


def price_spike_episodes(spark: SparkSession, folder: str, threshold: float = config.SPIKE_THRESHOLD) -> DataFrame:
    return prices.price_spike_episodes(layers(spark, folder).silver_prices, threshold)


def rolling_24h_price(spark: SparkSession, folder: str) -> DataFrame:
    return prices.rolling_24h_price(layers(spark, folder).silver_prices)


def region_peak_demand(spark: SparkSession, folder: str) -> DataFrame:
    return prices.region_peak_demand(layers(spark, folder).silver_prices)


def price_band_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return prices.price_band_histogram(layers(spark, folder).silver_prices)


def price_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return prices.price_percentiles(layers(spark, folder).silver_prices)


def intraday_price_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return prices.intraday_price_volatility(layers(spark, folder).silver_prices)


def region_price_spread(spark: SparkSession, folder: str) -> DataFrame:
    return prices.region_price_spread(layers(spark, folder).silver_prices)


def late_correction_impact(spark: SparkSession, folder: str) -> DataFrame:
    """How corrections that landed after a month's first full load changed its energy and mean price."""
    lay = layers(spark, folder)
    revisions = feeds.price_revision_rows(spark.read.parquet(f"{folder}/price_revision_feed.parquet"))
    return corrections.late_correction_impact(
        lay.bronze_prices, revisions, lay.bronze_dispatch, lay.silver_generators, lay.run_ts
    )


def region_interconnector_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled generation minus demand per interval and region, and over the market."""
    return prices.region_interconnector_balance(layers(spark, folder).silver_prices)


# Unit and energy analytics ---------------------------------------------------------------


def region_supply_balance(spark: SparkSession, folder: str) -> DataFrame:
    lay = layers(spark, folder)
    return units.region_supply_balance(lay.silver_prices, lay.silver_dispatch)


def unit_market_value(spark: SparkSession, folder: str) -> DataFrame:
    lay = layers(spark, folder)
    return units.unit_market_value(lay.silver_dispatch, lay.silver_prices)


def negative_price_output(spark: SparkSession, folder: str) -> DataFrame:
    lay = layers(spark, folder)
    return units.negative_price_output(lay.silver_dispatch, lay.silver_prices)


def capacity_factor_all_units(spark: SparkSession, folder: str) -> DataFrame:
    return units.capacity_factor_all_units(layers(spark, folder).gold_top_generators)


def top_generators_by_region(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return units.top_generators_by_region(layers(spark, folder).gold_top_generators, n)


def owner_energy_share(spark: SparkSession, folder: str) -> DataFrame:
    return units.owner_energy_share(layers(spark, folder).gold_top_generators)


def unit_headroom(spark: SparkSession, folder: str) -> DataFrame:
    return units.unit_headroom(layers(spark, folder).silver_dispatch)


def unit_ramp_rates(spark: SparkSession, folder: str) -> DataFrame:
    return units.unit_ramp_rates(layers(spark, folder).silver_dispatch)


def storage_charge_discharge(spark: SparkSession, folder: str) -> DataFrame:
    return units.storage_charge_discharge(layers(spark, folder).silver_dispatch)


def unit_daily_profile(spark: SparkSession, folder: str) -> DataFrame:
    return energy.unit_daily_profile(layers(spark, folder).silver_dispatch)


def renewable_share_daily(spark: SparkSession, folder: str) -> DataFrame:
    return energy.renewable_share_daily(layers(spark, folder).silver_dispatch)


def region_fuel_daily_energy(spark: SparkSession, folder: str) -> DataFrame:
    return energy.region_fuel_daily_energy(layers(spark, folder).silver_dispatch)


def fuel_mix_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return energy.fuel_mix_pivot(layers(spark, folder).gold_generation_mix)


def energy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return energy.energy_rollup(layers(spark, folder).gold_generation_mix)


def approx_units_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return energy.approx_units_per_day(layers(spark, folder).silver_dispatch)
