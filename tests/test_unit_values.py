"""Unit, energy and file analyses against values worked out by hand.  All rows are made up for the tests."""

import datetime as dt

from gridledger import config, jobs
from gridledger.plans import checks, energy, files, gold, units
from landings import write_split_landing

UTC = dt.timezone.utc
CLEAN = (
    "duid string, region_id string, fuel_type string, interval_datetime timestamp_ntz, interval_date date, dispatch_mw double, "
    "dispatch_mwh double, availability_mw double, station_name string, owner string, registered_capacity_mw double"
)


def _clean(spark, *rows):
    """Clean dispatch rows from (unit, region, fuel, interval, output, availability, owner)."""
    return spark.createDataFrame(
        [(u, r, f, t, t.date(), mw, None if mw is None else mw / 12, top, f"{u} station", owner, 50.0) for u, r, f, t, mw, top, owner in rows],
        CLEAN,
    )


def _at(hour, minute, day=1):
    return dt.datetime(2024, 8, day, hour, minute)


def _rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def test_market_value_and_negative_prices(spark):
    clean = _clean(
        spark,
        ("U1", "NSW1", "WIND", _at(1, 0), 12.0, 30.0, "A"),
        ("U1", "NSW1", "WIND", _at(1, 5), 24.0, 30.0, "A"),
        ("U1", "NSW1", "WIND", _at(1, 10), 12.0, 30.0, "A"),
        ("U1", "NSW1", "WIND", _at(1, 15), None, 30.0, "A"),
    )
    prices = spark.createDataFrame(
        [("NSW1", _at(1, 0), 50.0), ("NSW1", _at(1, 5), -10.0), ("NSW1", _at(1, 10), None), ("SA1", _at(1, 10), 9.0)],
        "region_id string, interval_datetime timestamp_ntz, rrp double",
    )
    assert _rows(units.unit_market_value(clean, prices)) == [("2024-08", "U1", 3.0, 30.0, 10.0, 1)]
    assert _rows(units.negative_price_output(clean, prices)) == [("2024-08", "U1", 1, 2.0, 20.0)]
    assert _rows(units.unit_headroom(clean)) == [("2024-08", "U1", 3, 14.0, 3.5, 0)]


def test_unit_totals_take_the_latest_attributes(spark):
    clean = _clean(
        spark,
        ("U1", "NSW1", "WIND", _at(1, 0), 24.0, 30.0, "Later"),
        ("U1", "NSW1", "WIND", _at(0, 5), 12.0, 30.0, "Earlier"),
        ("U2", "SA1", "HYDRO", _at(0, 5), None, 30.0, None),
    )
    top = gold.gold_top_generators(clean, 0)
    assert _rows(top.select("duid", "owner", "total_dispatch_mwh")) == [("U1", "Later", 3.0), ("U2", None, None)]
    assert _rows(units.owner_energy_share(top)) == [("2024-08", "Later", 1, 3.0, 100.0), ("2024-08", None, 1, None, None)]


def test_enrichment_uses_the_version_of_the_time(spark):
    # 10:00 market time is midnight in UTC, when the second version begins.
    change = dt.datetime(2024, 8, 1, tzinfo=UTC)
    history = spark.createDataFrame(
        [
            ("U1", "Old", "WIND", "NSW1", 10.0, "A", dt.datetime(2024, 7, 1, tzinfo=UTC), change),
            ("U1", "New", "WIND", "NSW1", 20.0, "B", change, None),
        ],
        "duid string, station_name string, fuel_type string, region_id string, registered_capacity_mw double, owner string, "
        "effective_from timestamp, effective_until timestamp",
    )
    rows = [("U1", _at(9, 55), None), ("U1", _at(10, 0), "SA1"), ("U1", dt.datetime(2024, 6, 1), None), ("U9", _at(10, 0), None)]
    dispatch = spark.createDataFrame(rows, "duid string, interval_datetime timestamp_ntz, region_id string").selectExpr(
        "*", "CAST(NULL AS STRING) AS fuel_type", "1.0D AS dispatch_mw"
    )
    found = units.dispatch_as_of_enrichment(dispatch, history).select("duid", "interval_datetime", "region_id", "station_name")
    assert _rows(found) == sorted(
        [("U1", _at(9, 55), "NSW1", "Old"), ("U1", _at(10, 0), "SA1", "New"), ("U1", dt.datetime(2024, 6, 1), None, None), ("U9", _at(10, 0), None, None)],
        key=str,
    )


def test_repeated_keys(spark, tmp_path):
    write_split_landing(spark, str(tmp_path))
    assert _rows(jobs.duplicate_keys(spark, str(tmp_path))) == [
        (config.FEED_PRICES, "NSW1", "2024-08-01 00:05:00", 3, 3, 2),
        (config.FEED_PRICES, "SA1", "2024-08-01 00:30:00", 3, 2, 1),
        (config.FEED_DISPATCH, "UNIT1", "2024-08-01 00:05:00", 2, 1, 2),
    ]


def test_corrections_count_changed_values(spark):
    def landed(file_id, minute, mw, day):
        return (file_id, "U1", "NSW1", "WIND", _at(0, minute), mw, 30.0, None, dt.datetime(2024, 8, day, tzinfo=UTC), f"f{file_id}", f"p{file_id}")

    raw = spark.createDataFrame(
        [landed(1, 5, 10.0, 2), landed(1, 10, 20.0, 2), landed(2, 5, 10.0, 3), landed(2, 10, 25.0, 3), landed(2, 15, 1.0, 3)],
        "file_id bigint, duid string, region_id string, fuel_type string, interval_datetime timestamp_ntz, dispatch_mw double, "
        "availability_mw double, _corrupt_record string, ingestion_timestamp timestamp, source_file_name string, source_file_path string",
    )
    manifest = spark.createDataFrame([(1, "f1"), (2, "f2")], "file_id bigint, file_name string")
    assert _rows(files.revision_changes(raw, manifest)) == [(2, "f2", 2, 1, 5.0)]


def test_batteries_ramps_and_completeness(spark):
    clean = _clean(
        spark,
        ("B1", "SA1", "BATTERY_STORAGE", _at(0, 5), -24.0, 30.0, "A"),
        ("B1", "SA1", "BATTERY_STORAGE", _at(0, 10), 12.0, 30.0, "A"),
        ("B1", "SA1", "BATTERY_STORAGE", _at(0, 15), None, 30.0, "A"),
    )
    day = dt.date(2024, 8, 1)
    assert _rows(units.storage_charge_discharge(clean)) == [("B1", day, 2.0, 1.0, -1.0, 50.0)]
    assert _rows(units.unit_ramp_rates(clean)) == [("B1", day, 1, 36.0, 36.0)]
    assert _rows(checks.unit_completeness(clean)) == [("B1", day, 3, 2, 0.69)]
    assert _rows(energy.unit_daily_profile(clean)) == [("2024-08", "SA1", "BATTERY_STORAGE", 0, 2, -6.0, -6.0)]


def test_energy_by_fuel(spark):
    mix = spark.createDataFrame(
        [("2024-08", "SA1", "WIND", 3.0), ("2024-08", "SA1", "HYDRO", 1.0), ("2024-08", "NSW1", "wind", 2.0), ("2024-08", None, "WIND", 9.0)],
        "report_month string, region_id string, fuel_type string, total_dispatch_mwh double",
    )
    assert _rows(energy.energy_rollup(mix)) == sorted(
        [
            ("2024-08", "region_fuel", "SA1", "Renewables", 4.0),
            ("2024-08", "region_fuel", "NSW1", "wind", 2.0),
            ("2024-08", "region", "SA1", None, 4.0),
            ("2024-08", "region", "NSW1", None, 2.0),
            ("2024-08", "market", None, None, 6.0),
        ],
        key=str,
    )
    pivot = energy.fuel_mix_pivot(mix).select("region_id", "wind_mwh", "hydro_mwh", "other_mwh", "total_mwh")
    assert _rows(pivot) == [("NSW1", 0.0, 0.0, 2.0, 2.0), ("SA1", 3.0, 1.0, 0.0, 4.0)]
