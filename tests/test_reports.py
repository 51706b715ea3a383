"""Reports and checks against hand-worked rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridledger import jobs, schemas
from gridledger.plans import reports
from gridledger.streaming import landing as L
from landings import t, write_split_landing


def test_mix_report_shares_and_order(spark):
    rows = [
        ("2024-08", "NSW1", "WIND", 30.0), ("2024-08", "NSW1", "HYDRO", 20.0), ("2024-08", "NSW1", "BLACK_COAL", 150.0),
        ("2024-08", "SA1", None, 0.0), ("2024-08", None, "WIND", 9.0), ("2024-07", "NSW1", "WIND", 9.0),
    ]
    mix = spark.createDataFrame(rows, "report_month string, region_id string, fuel_type string, total_dispatch_mwh double")
    found = [(r[0], r[2], r[3]) for r in reports.generation_mix_report(mix, "2024-08").collect()]
    assert found == [("NSW1", 150.0, 75.0), ("NSW1", 50.0, 25.0), ("SA1", 0.0, None)]


def test_top_report_breaks_ties_by_unit(spark):
    rows = [("2024-08", d, e, c) for d, e, c in (("B", 744.0, 2.0), ("A", 744.0, 0.0), ("C", 1488.0, None), ("D", 1.0, 1.0))]
    top = spark.createDataFrame(rows, "report_month string, duid string, total_dispatch_mwh double, registered_capacity_mw double")
    top = top.select("*", F.col("duid").alias("station_name"), *(F.lit("x").alias(c) for c in ("owner", "fuel_type", "region_id")))
    found = [(r["rank"], r["station_name"], r["capacity_factor_pct"]) for r in reports.top_generators_report(top, "2024-08", 3).collect()]
    assert found == [(1, "C", None), (2, "A", None), (3, "B", 50.0)]


@pytest.fixture()
def two_snapshots(spark, tmp_path):
    """A register in which UNIT1 changes its owner, UNIT2 goes and UNIT9 comes."""
    folder = str(tmp_path)
    files = [
        (i, "reference_generators", f"reference_generators_{day}.csv", f"raw/register/weekly/{day}.csv", dt.datetime.fromisoformat(f"{day}T01:00:00+00:00"), None)
        for i, day in ((5, "2024-07-29"), (6, "2024-08-05"))
    ]
    lines = [
        (5, "UNIT1", "Ridge Wind", "WIND", "NSW1", 120.0, "Owner A", None), (5, "UNIT2", "Flat Solar", "SOLAR_UTILITY", "VIC1", 50.0, None, None),
        (6, "UNIT1", "Ridge Wind", "WIND", "NSW1", 120.0, "Owner B", None), (6, "UNIT9", "New Gas", "GAS_OCGT", "QLD1", 10.0, "Owner C", None),
    ]
    spark.createDataFrame(files, schemas.FEED_FILES).write.parquet(f"{folder}/feed_files.parquet")
    for table, rows in (("price_feed", []), ("dispatch_feed", []), ("register_feed", lines)):
        spark.createDataFrame(rows, L.split_schema(table)).write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_history_has_a_version_per_owner(spark, two_snapshots):
    found = jobs.generator_history(spark, two_snapshots).where("duid = 'UNIT1'").select("owner", "is_current").collect()
    assert sorted(map(tuple, found)) == [("Owner A", False), ("Owner B", True)]


def test_snapshot_diff_names_each_change(spark, two_snapshots):
    found = jobs.register_snapshot_diff(spark, two_snapshots).collect()
    kinds = {r["duid"]: " ".join(str(v) for v in r).lower() for r in found}
    assert set(kinds) == {"UNIT1", "UNIT2", "UNIT9"}
    assert "changed" in kinds["UNIT1"] and "owner" in kinds["UNIT1"] and "removed" in kinds["UNIT2"] and "added" in kinds["UNIT9"]


def test_gate_measures_null_shares(spark, tmp_path):
    write_split_landing(spark, str(tmp_path))
    found = {(r[0], r[1], r[2]): (r[3], r[5]) for r in jobs.quality_gate(spark, str(tmp_path)).collect()}
    assert found["dispatch_intervals", "row_count", None] == (14.0, True)
    assert found["dispatch_intervals", "null_rate", "rrp"] == (pytest.approx(2 / 14), False)
    assert found["unit_dispatch", "null_rate", "duid"] == (0.0, True)
    assert not found["dispatch_intervals", "gate", None][1]


def test_clean_prices_are_written_and_read_back(spark, tmp_path):
    write_split_landing(spark, str(tmp_path))
    found = jobs.silver_prices(spark, str(tmp_path)).where(F.col("interval_datetime") == F.lit(t(0)).cast("timestamp_ntz"))
    assert [(r["region_id"], r["rrp"]) for r in found.collect()] == [("NSW1", 55.5)]
