"""Declared schemas of the landed feeds and of every layer table.

Schemas are fixed and enforced on write: readers always pass a ``StructType`` and never
infer one.  Column order here is the order every table is returned in.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(),
    "double": T.DoubleType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def struct(ddl: str) -> T.StructType:
    """Build a flat ``StructType`` from ``"name type, name type, ..."``."""
    fields = []
    for item in ddl.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]


LINEAGE = "source_file_name string, source_file_path string, ingestion_timestamp timestamp"
TRANSFORMED = "transformation_timestamp timestamp"

# Columns of each landed CSV file, in file order.
PRICE_FEED = struct(
    "interval_datetime timestamp_ntz, region_id string, rrp double, "
    "total_demand_mw double, scheduled_generation_mw double"
)
DISPATCH_FEED = struct(
    "interval_datetime timestamp_ntz, duid string, region_id string, dispatch_mw double, "
    "availability_mw double, fuel_type string"
)
REGISTER_FEED = struct(
    "duid string, station_name string, fuel_type string, region_id string, "
    "registered_capacity_mw double, owner string"
)

# The landing system's file manifest.
FEED_FILES = struct(
    "file_id bigint, feed string, file_name string, file_path string, landed_at timestamp, sender string"
)

# Files that the quality gate holds back, each with the checks it failed.
HELD_FILES = T.StructType(
    [
        *FEED_FILES.fields,
        T.StructField("failed_checks", T.ArrayType(struct("check_name string, column_name string, measured double, threshold double"))),
    ]
)

# Notes of partition rewrites; a rewrite has a second note once it is finished.
REWRITES = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rewrite", T.StringType()),
        T.StructField("partitions", T.ArrayType(T.StringType())),
        T.StructField("finished", T.BooleanType()),
    ]
)

# Raw layer: rows exactly as sent, with lineage and the unparsable line text.
BRONZE_PRICES = struct(
    "interval_datetime timestamp_ntz, region_id string, rrp double, total_demand_mw double, "
    f"scheduled_generation_mw double, interval_date date, {LINEAGE}, _corrupt_record string"
)
BRONZE_DISPATCH = struct(
    "interval_datetime timestamp_ntz, duid string, region_id string, dispatch_mw double, "
    f"availability_mw double, fuel_type string, interval_date date, {LINEAGE}, _corrupt_record string"
)
BRONZE_REGISTER = struct(
    "duid string, station_name string, fuel_type string, region_id string, "
    f"registered_capacity_mw double, owner string, {LINEAGE}, _corrupt_record string"
)

# Clean layer.
SILVER_PRICES = struct(
    "interval_datetime timestamp_ntz, interval_date date, region_id string, rrp double, "
    f"total_demand_mw double, scheduled_generation_mw double, {LINEAGE}, {TRANSFORMED}"
)
SILVER_DISPATCH = struct(
    "interval_datetime timestamp_ntz, interval_date date, duid string, region_id string, "
    "dispatch_mw double, dispatch_mwh double, availability_mw double, fuel_type string, "
    "station_name string, registered_capacity_mw double, owner string, "
    f"{LINEAGE}, {TRANSFORMED}"
)
GENERATOR_HISTORY = struct(
    "duid string, station_name string, fuel_type string, region_id string, "
    "registered_capacity_mw double, owner string, effective_from timestamp, "
    "effective_until timestamp, is_current boolean, created_timestamp timestamp, "
    "updated_timestamp timestamp"
)
SILVER_GENERATORS = struct(
    "duid string, station_name string, fuel_type string, region_id string, "
    "registered_capacity_mw double, owner string, effective_from timestamp, "
    "effective_until timestamp, is_current boolean, created_timestamp timestamp, "
    f"updated_timestamp timestamp, {LINEAGE}, {TRANSFORMED}"
)
QUARANTINE = struct(
    "feed string, file_id bigint, source_file_name string, interval_datetime timestamp_ntz, "
    "entity_id string, reject_reason string, bad_record string"
)
# Stored quarantine: partitioned by the rejected row's day (register rows and rows without a
# timestamp in the NULL day), so a refresh rewrites only the days it touches.
QUARANTINE_TABLE = struct(
    "feed string, file_id bigint, source_file_name string, interval_datetime timestamp_ntz, "
    "entity_id string, reject_reason string, bad_record string, interval_date date"
)

# Monthly layer.
GOLD_PRICE_SUMMARY = struct(
    "report_month string, region_id string, avg_rrp double, min_rrp double, max_rrp double, "
    "intervals_count_above_price_cap bigint, intervals_count_below_floor_price bigint, "
    f"{TRANSFORMED}"
)
PUBLISHED_REPORTS = struct(
    "report_month string, report string, position int, region_id string, avg_rrp double, min_rrp double, "
    "max_rrp double, intervals_count_above_price_cap bigint, intervals_count_below_floor_price bigint, "
    "fuel_category string, total_dispatch_mwh double, percentage_of_total_dispatch double, "
    "station_name string, owner string, fuel_type string, capacity_factor_pct double"
)
GOLD_GENERATION_MIX = struct(
    f"report_month string, region_id string, fuel_type string, total_dispatch_mwh double, {TRANSFORMED}"
)
GOLD_TOP_GENERATORS = struct(
    "report_month string, duid string, station_name string, owner string, fuel_type string, "
    "region_id string, registered_capacity_mw double, total_dispatch_mwh double, "
    f"{TRANSFORMED}"
)
