"""Dimension joins of dispatch rows to the generator register."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions import market_instant


def enrich_from_register(dispatch: DataFrame, generators: DataFrame) -> DataFrame:
    """Many-to-one left join on ``duid`` adding station, capacity and owner.

    Unknown units keep their rows with NULL attributes.  The feed's own region and fuel
    win; only a NULL one takes the register's value.  The register (one row per unit) is
    broadcast, so the fact side is never shuffled for this join.
    """
    reg = generators.select(
        "duid",
        F.col("station_name").alias("_reg_station_name"),
        F.col("registered_capacity_mw").alias("_reg_capacity"),
        F.col("owner").alias("_reg_owner"),
        F.col("region_id").alias("_reg_region_id"),
        F.col("fuel_type").alias("_reg_fuel_type"),
    )
    joined = dispatch.join(F.broadcast(reg), "duid", "left")
    return (
        joined.withColumn("region_id", F.coalesce("region_id", "_reg_region_id"))
        .withColumn("fuel_type", F.coalesce("fuel_type", "_reg_fuel_type"))
        .withColumn("station_name", F.col("_reg_station_name"))
        .withColumn("registered_capacity_mw", F.col("_reg_capacity"))
        .withColumn("owner", F.col("_reg_owner"))
        .drop("_reg_station_name", "_reg_capacity", "_reg_owner", "_reg_region_id", "_reg_fuel_type")
    )


def enrich_as_of(dispatch: DataFrame, history: DataFrame) -> DataFrame:
    """Left join each dispatch row to the register version valid at its interval.

    The interval end is read as market time; a version is valid on
    ``effective_from <= instant < effective_until`` (a NULL end is open).  The join is an
    equi-join on ``duid`` with a range condition: versions per unit are few, so the
    condition filters a handful of candidates per row.  The versions are broadcast, as a
    unit with many rows would otherwise fill one task.
    """
    versions = history.select(
        F.col("duid").alias("_v_duid"),
        F.col("station_name").alias("_v_station_name"),
        F.col("owner").alias("_v_owner"),
        F.col("registered_capacity_mw").alias("_v_capacity"),
        F.col("region_id").alias("_v_region_id"),
        F.col("fuel_type").alias("_v_fuel_type"),
        F.col("effective_from").alias("version_from"),
        F.col("effective_until").alias("_v_until"),
    )
    instant = market_instant("interval_datetime")
    facts = dispatch.withColumn("_instant", instant)
    cond = (
        (facts["duid"] == versions["_v_duid"])
        & (versions["version_from"] <= facts["_instant"])
        & (versions["_v_until"].isNull() | (facts["_instant"] < versions["_v_until"]))
    )
    joined = facts.join(F.broadcast(versions), cond, "left")
    return (
        joined.withColumn("region_id", F.coalesce("region_id", "_v_region_id"))
        .withColumn("fuel_type", F.coalesce("fuel_type", "_v_fuel_type"))
        .withColumnRenamed("_v_station_name", "station_name")
        .withColumnRenamed("_v_owner", "owner")
        .withColumnRenamed("_v_capacity", "registered_capacity_mw")
        .drop("_v_duid", "_v_region_id", "_v_fuel_type", "_v_until", "_instant")
    )
