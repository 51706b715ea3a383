"""Consistency checks across feeds, layers and the register."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger import config
from gridledger.functions import canonical_code, is_blank, landing_source, report_month, round_half_up, trading_day
from gridledger.operators.history import ATTRIBUTES, preference, register_snapshots, valid_register_lines
from gridledger.plans.silver import valid_dispatch, valid_prices

DEFAULT_FIRST_DAY = dt.date(2024, 7, 29)
DEFAULT_LAST_DAY = dt.date(2024, 9, 8)


def row_counts_by_day(
    raw_prices: DataFrame,
    raw_dispatch: DataFrame,
    silver_prices: DataFrame,
    silver_dispatch: DataFrame,
    first_day: dt.date = DEFAULT_FIRST_DAY,
    last_day: dt.date = DEFAULT_LAST_DAY,
    minimum: int = config.MIN_ROWS,
) -> DataFrame:
    """Raw and clean rows per feed and day over a fixed span, zero for empty days."""
    spark = raw_prices.sparkSession
    calendar = spark.range(1).select(
        F.explode(F.array(*[F.lit(f) for f in config.DAILY_FEEDS])).alias("feed")
    ).withColumn("interval_date", F.explode(F.sequence(F.lit(first_day), F.lit(last_day), F.expr("INTERVAL 1 DAY"))))

    def counts(prices: DataFrame, dispatch: DataFrame, name: str) -> DataFrame:
        rows = prices.select(F.lit(config.FEED_PRICES).alias("feed"), "interval_date").unionByName(
            dispatch.select(F.lit(config.FEED_DISPATCH).alias("feed"), "interval_date")
        )
        return rows.where(F.col("interval_date").between(first_day, last_day)).groupBy("feed", "interval_date").agg(
            F.count(F.lit(1)).alias(name)
        )

    raw = counts(raw_prices, raw_dispatch, "raw_rows")
    clean = counts(silver_prices, silver_dispatch, "clean_rows")
    out = calendar.join(raw, ["feed", "interval_date"], "left").join(clean, ["feed", "interval_date"], "left")
    return out.select(
        "feed",
        "interval_date",
        F.coalesce("raw_rows", F.lit(0)).alias("raw_rows"),
        F.coalesce("clean_rows", F.lit(0)).alias("clean_rows"),
        (F.coalesce("clean_rows", F.lit(0)) >= minimum).alias("passed"),
    )


def _duplicates(df: DataFrame, feed: str, key_1: str, key_2: str, text: Column, payload: list[str]) -> DataFrame:
    """Keys of ``df`` with several rows; ``text`` is the form in which ``key_2`` is reported.

    Each distinct count copies its input rows, so the many rows whose key is seen once are dropped before.
    """
    rows = df.select(*dict.fromkeys([key_1, key_2, "file_id", *payload])).repartition(key_1, key_2)
    repeated = rows.withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy(key_1, key_2))).where("_copies > 1")
    return (
        repeated.groupBy(F.col(key_1).alias("key_1"), F.col(key_2))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("file_id").alias("files"),
            F.count_distinct(F.struct(*payload)).alias("distinct_values"),
        )
        .select(F.lit(feed).alias("feed"), "key_1", text.alias("key_2"), "copies", "files", "distinct_values")
    )


def duplicate_keys(raw_prices: DataFrame, raw_dispatch: DataFrame, raw_register: DataFrame) -> DataFrame:
    """Keys seen more than once among valid rows, before deduplication (never blocks a load)."""
    text_ts = F.date_format("interval_datetime", "yyyy-MM-dd HH:mm:ss")
    prices = _duplicates(
        valid_prices(raw_prices), config.FEED_PRICES, "region_id", "interval_datetime", text_ts,
        ["rrp", "total_demand_mw", "scheduled_generation_mw"],
    )
    dispatch = _duplicates(
        valid_dispatch(raw_dispatch), config.FEED_DISPATCH, "duid", "interval_datetime", text_ts,
        ["region_id", "dispatch_mw", "availability_mw", "fuel_type"],
    )
    register_rows = raw_register.where(F.col("_corrupt_record").isNull() & ~is_blank("duid")).withColumn(
        "duid", canonical_code("duid")
    )
    register = _duplicates(
        register_rows, config.FEED_REGISTER, "duid", "file_id", F.col("file_id").cast("string"), list(ATTRIBUTES)
    )
    return prices.unionByName(dispatch).unionByName(register)


def unregistered_units(silver_dispatch: DataFrame, generator_history: DataFrame) -> DataFrame:
    """Units with clean dispatch that no register snapshot has ever listed, per month."""
    known = generator_history.select("duid").distinct()
    rows = silver_dispatch.join(known, "duid", "left_anti")
    return rows.groupBy(report_month("interval_date").alias("report_month"), "duid").agg(
        F.max_by(F.struct("region_id", "fuel_type"), "interval_datetime").alias("_latest"),
        F.count(F.lit(1)).alias("intervals"),
        F.sum("dispatch_mwh").alias("total_dispatch_mwh"),
    ).select("report_month", "duid", "_latest.region_id", "_latest.fuel_type", "intervals", "total_dispatch_mwh")


def silent_units(
    silver_generators: DataFrame, silver_dispatch: DataFrame, month: str = config.DEFAULT_REPORT_MONTH
) -> DataFrame:
    """Current registered units without a single clean dispatch row in the month."""
    active = (
        silver_dispatch.where(report_month("interval_date") == month).select("duid").distinct()
    )
    return silver_generators.join(active, "duid", "left_anti").select(
        "duid", "station_name", "fuel_type", "region_id", "registered_capacity_mw", "owner"
    )


def feed_register_mismatches(deduplicated_dispatch: DataFrame, silver_generators: DataFrame) -> DataFrame:
    """Registered units whose feed rows carry a region or fuel code differing from the register.

    Rows are counted per (unit, region, fuel) first, so the join sees one row per
    combination, not one per interval.
    """
    combos = deduplicated_dispatch.groupBy("duid", "region_id", "fuel_type").agg(F.count(F.lit(1)).alias("_rows"))
    register = (
        silver_generators.select(
            "duid",
            canonical_code("region_id").alias("_reg_region"),
            F.col("fuel_type").alias("_reg_fuel"),
        )
    )
    joined = combos.join(register, "duid", "inner")
    long = joined.select(
        "duid",
        "_rows",
        F.expr(
            "stack(2, 'region_id', region_id, _reg_region, 'fuel_type', fuel_type, _reg_fuel) "
            "AS (attribute, feed_value, register_value)"
        ),
    )
    differs = F.col("feed_value").isNotNull() & (
        F.col("register_value").isNull() | (F.col("feed_value") != F.col("register_value"))
    )
    return (
        long.where(differs)
        .groupBy("duid", "attribute", "feed_value", "register_value")
        .agg(F.sum("_rows").alias("rows"))
    )


def register_grain_conflicts(raw_register: DataFrame) -> DataFrame:
    """Units for which one snapshot holds lines that disagree: a row per distinct set of values.

    Sets are numbered in the order in which the register history prefers them, so position 1
    is the one it keeps.  ``decides_current`` marks conflicts in the unit's last snapshot, on
    which its current register row depends.  Repeated equal lines count as ``copies`` only.
    """
    arrival = F.struct("ingestion_timestamp", "source_file_name", "source_file_path")
    sets = (
        valid_register_lines(raw_register)
        .groupBy("file_id", "duid", *ATTRIBUTES, arrival.alias("arrival"))
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    in_file = Window.partitionBy("duid", "file_id")
    return (
        sets.withColumn("decides_current", F.col("arrival") == F.max("arrival").over(Window.partitionBy("duid")))
        .withColumn("sets", F.count(F.lit(1)).over(in_file))
        .withColumn("position", F.row_number().over(in_file.orderBy(*preference())))
        .where("sets > 1")
        .select("file_id", "duid", "position", *ATTRIBUTES, "copies", "decides_current")
    )


def register_snapshot_diff(bronze_register: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Units added, removed or changed between consecutive snapshots of each landing folder."""
    snapshots = feed_files.where(F.col("feed") == config.FEED_REGISTER).select(
        "file_id", F.col("file_path").alias("source_file_path"), landing_source("file_path").alias("_folder"),
        "landed_at", "file_name",
    )
    order = Window.partitionBy("_folder").orderBy("landed_at", "file_name", "source_file_path")
    pairs = (
        snapshots.withColumn("previous_file_id", F.lag("file_id").over(order))
        .where(F.col("previous_file_id").isNotNull())
        .select("file_id", "previous_file_id")
    )
    paths = snapshots.select("file_id", "source_file_path")
    units = register_snapshots(bronze_register).join(paths, "source_file_path", "inner").select(
        "file_id", "duid", *ATTRIBUTES
    )
    current = units.join(pairs, "file_id", "inner")
    previous = units.select(
        F.col("file_id").alias("previous_file_id"), "duid", *[F.col(a).alias(f"_p_{a}") for a in ATTRIBUTES]
    ).join(pairs, "previous_file_id", "inner")
    in_current = F.col("_in_cur").isNotNull()
    in_previous = F.col("_in_prev").isNotNull()
    changed_list = F.concat_ws(
        ",", *[F.when(~F.col(a).eqNullSafe(F.col(f"_p_{a}")), F.lit(a)) for a in ATTRIBUTES]
    )
    both = current.withColumn("_in_cur", F.lit(1)).join(
        previous.withColumn("_in_prev", F.lit(1)), ["file_id", "previous_file_id", "duid"], "full_outer"
    )
    change = (
        F.when(in_current & ~in_previous, F.lit("added"))
        .when(~in_current & in_previous, F.lit("removed"))
        .when(changed_list != "", F.lit("changed"))
    )
    return (
        both.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select(
            "file_id",
            "previous_file_id",
            "duid",
            "change",
            F.when(F.col("change") == "changed", changed_list).alias("changed_attributes"),
        )
    )


def unit_completeness(silver_dispatch: DataFrame) -> DataFrame:
    """Share of a unit's 288 daily intervals that carry a clean value, per trading day."""
    return (
        silver_dispatch.groupBy("duid", trading_day("interval_datetime").alias("trading_day"))
        .agg(
            F.count(F.lit(1)).alias("intervals_reported"),
            F.count("dispatch_mw").alias("intervals_with_value"),
        )
        .withColumn(
            "completeness_pct",
            round_half_up(F.col("intervals_with_value") / F.lit(float(config.INTERVALS_PER_DAY)) * 100, 2),
        )
    )


def capacity_by_region_fuel(silver_generators: DataFrame) -> DataFrame:
    """Registered capacity of the current register per region and fuel, values as stored."""
    cap = F.col("registered_capacity_mw")
    return silver_generators.groupBy("region_id", "fuel_type").agg(
        F.count(F.lit(1)).alias("units"),
        F.sum(cap).alias("total_capacity_mw"),
        F.count_if(cap.isNull() | (cap == 0)).alias("units_without_capacity"),
    )


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast and order columns to a declared schema; extra columns are dropped.

    Raises ``ValueError`` naming the declared columns the input lacks.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks declared columns: {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
