"""Generator register history: weekly snapshots become unit versions with validity intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions import canonical_code, is_blank
from gridledger.operators.dedup import keep_first

ATTRIBUTES = ("station_name", "fuel_type", "region_id", "registered_capacity_mw", "owner")
LINEAGE = ("source_file_name", "source_file_path", "ingestion_timestamp")


def preference() -> list[F.Column]:
    """Order in which a unit's conflicting lines of one snapshot are preferred, NULLs lowest."""
    return [
        F.col(c).desc_nulls_last()
        for c in ("registered_capacity_mw", "station_name", "owner", "fuel_type", "region_id")
    ]


def valid_register_lines(bronze_register: DataFrame) -> DataFrame:
    """Well-formed lines with a unit id, trimmed and upper-cased; other values stay as sent."""
    return bronze_register.where(F.col("_corrupt_record").isNull() & ~is_blank("duid")).withColumn(
        "duid", canonical_code("duid")
    )


def register_snapshots(bronze_register: DataFrame) -> DataFrame:
    """One row per (snapshot file, unit).

    Malformed lines and blank ids are dropped and ids are trimmed and upper-cased; other
    values stay as sent.  When a file lists a unit twice, the greatest
    (capacity, station name, owner, fuel, region) wins, NULLs lowest.
    """
    return keep_first(valid_register_lines(bronze_register), ["source_file_path", "duid"], preference()).select(
        "duid", *ATTRIBUTES, *LINEAGE
    )


def _same_attributes(prev: str) -> F.Column:
    same = None
    for a in ATTRIBUTES:
        eq = F.col(a).eqNullSafe(F.col(f"{prev}_{a}"))
        same = eq if same is None else same & eq
    return same


def unit_versions(snapshots: DataFrame) -> DataFrame:
    """Versions: runs of a unit's consecutive snapshots with equal attributes.

    A snapshot that lacks the unit neither opens nor closes a version.  Validity is
    ``[effective_from, effective_until)`` with a NULL end for the current version; the
    opening snapshot's lineage is kept.  Windows are per unit and span only its snapshots.
    """
    by_unit = Window.partitionBy("duid").orderBy("ingestion_timestamp", "source_file_name", "source_file_path")
    prev = "_prev"
    with_prev = snapshots
    for a in ATTRIBUTES:
        with_prev = with_prev.withColumn(f"{prev}_{a}", F.lag(a).over(by_unit))
    first_seen = F.min("ingestion_timestamp").over(Window.partitionBy("duid"))
    opened = (
        with_prev.withColumn("_n", F.row_number().over(by_unit))
        .withColumn("created_timestamp", first_seen)
        .where((F.col("_n") == 1) | ~_same_attributes(prev))
    )
    by_version = Window.partitionBy("duid").orderBy("ingestion_timestamp", "source_file_name", "source_file_path")
    return (
        opened.withColumn("effective_from", F.col("ingestion_timestamp"))
        .withColumn("effective_until", F.lead("ingestion_timestamp").over(by_version))
        .withColumn("is_current", F.col("effective_until").isNull())
        .withColumn("updated_timestamp", F.coalesce("effective_until", "effective_from"))
        .select(
            "duid",
            *ATTRIBUTES,
            "effective_from",
            "effective_until",
            "is_current",
            "created_timestamp",
            "updated_timestamp",
            *LINEAGE,
        )
    )
