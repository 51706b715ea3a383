"""Loads behind the quality gate.  All feed content here is made up for the tests."""

import datetime as dt
from pathlib import Path

import pytest

from gridledger import config, jobs, schemas
from gridledger.plans import pipeline
from gridledger.sources import tables as T
from gridledger.streaming import incremental
from gridledger.streaming import landing as L


def _landed(day, hour):
    return dt.datetime(2024, 8, day, hour, tzinfo=dt.timezone.utc)


FILES = {
    1: (config.FEED_PRICES, "dispatch_intervals_2024-08-02.csv", "raw/prices/a/dispatch_intervals_2024-08-02.csv", _landed(1, 22)),
    2: (config.FEED_PRICES, "dispatch_intervals_2024-08-03.csv", "raw/prices/a/dispatch_intervals_2024-08-03.csv", _landed(2, 22)),
    3: (config.FEED_DISPATCH, "unit_dispatch_2024-08-02.csv", "raw/units/a/unit_dispatch_2024-08-02.csv", _landed(1, 22)),
    4: (config.FEED_REGISTER, "reference_generators_2024-08-01.csv", "raw/register/a/register.csv", _landed(1, 20)),
    5: (config.FEED_DISPATCH, "unit_dispatch_2024-08-03.csv", "raw/units/a/unit_dispatch_2024-08-03.csv", _landed(2, 22)),
    6: (config.FEED_PRICES, "DISPATCH_INTERVALS_2024-08-02.CSV", "raw/prices/a/again/DISPATCH_INTERVALS_2024-08-02.CSV", _landed(9, 22)),
}
# File 1 has no prices, file 3 no lines; file 6 is a whole copy of file 1.
LINES = {
    "price_feed": [
        (1, dt.datetime(2024, 8, 1, 0, 5), "NSW1", None, 7000.0, 6500.0, None),
        (2, dt.datetime(2024, 8, 2, 0, 5), "NSW1", 40.0, 7000.0, 6500.0, None),
        (2, dt.datetime(2024, 8, 2, 0, 10), "NSW1", 60.0, 7000.0, 6500.0, None),
        (6, dt.datetime(2024, 8, 1, 0, 5), "NSW1", 110.0, 7000.0, 6500.0, None),
    ],
    "dispatch_feed": [(5, dt.datetime(2024, 8, 2, 0, 5), "UNIT1", "NSW1", 120.0, 120.0, "WIND", None)],
    "register_feed": [(4, "UNIT1", "Ridge Wind", "WIND", "NSW1", 120.0, "Owner A", None)],
}


def _manifest(spark, ids):
    return spark.createDataFrame([(i, *FILES[i], None) for i in ids], schemas.FEED_FILES)


def _land(spark, landing, ids):
    for table, lines in LINES.items():
        for i in {r[0] for r in lines} & set(ids):
            own = spark.createDataFrame([r for r in lines if r[0] == i], L.split_schema(table))
            own.coalesce(1).write.parquet(L.file_folder(landing, table, i))
    _manifest(spark, ids).coalesce(1).write.mode("append").parquet(L.manifest_folder(landing))


def test_bad_files_wait_for_a_good_copy(spark, tmp_path):
    landing, root, checkpoint = (str(tmp_path / name) for name in ("landing", "root", "checkpoint"))

    def refresh():
        found = incremental.refresh_gated(spark, landing, root, checkpoint)
        return {r["file_id"]: (r["state"], r["clean_rows"]) for r in found.collect()}

    _land(spark, landing, (1, 2, 3, 4, 5))
    first = {1: ("held", 0), 2: ("loaded", 2), 3: ("held", 0), 4: ("loaded", 1), 5: ("loaded", 1)}
    assert refresh() == first
    held = {r["file_id"]: [(c["check_name"], c["column_name"]) for c in r["failed_checks"]] for r in T.read_table(spark, root, T.HELD_FILES).collect()}
    assert held[1] == [("null_rate", "rrp")] and held[3][0] == ("row_count", None)
    # The held rows are in the raw table, and a reload of their day by hand leaves them there.
    assert T.read_table(spark, root, T.BRONZE_PRICES).count() == 3
    pipeline.reload_silver_days(spark, root, [dt.date(2024, 8, 1)], 0)
    assert T.read_table(spark, root, T.SILVER_PRICES).count() == 2

    other_day = Path(T.table_path(root, T.SILVER_PRICES)) / "interval_date=2024-08-02"
    files_before = sorted(p.name for p in other_day.iterdir())
    _land(spark, landing, (6,))
    second = first | {1: ("replaced", 0), 6: ("loaded", 1)}
    assert refresh() == second
    assert refresh() == second
    assert sorted(p.name for p in other_day.iterdir()) == files_before
    assert T.read_table(spark, root, T.HELD_FILES).count() == 2
    assert [r["avg_rrp"] for r in T.read_table(spark, root, T.GOLD_PRICE_SUMMARY).collect()] == [70.0]


def test_replayed_batch_holds_a_file_once(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "root")
    _land(spark, landing, (1, 2))
    for _ in range(2):
        incremental._refresh_batch(landing, root, gated=True)(_manifest(spark, (1, 2)), 0)
    assert [r["file_id"] for r in T.read_table(spark, root, T.HELD_FILES).collect()] == [1]
    assert T.read_table(spark, root, T.SILVER_PRICES).count() == 2


def test_daily_run_needs_every_feed_that_is_due(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _land(spark, landing, (2, 5))
    batch = L.batch_of_files(spark, landing, _manifest(spark, (2, 5)))
    with pytest.raises(pipeline.QualityGateFailed):
        pipeline.daily_run(spark, batch, str(tmp_path / "stopped"), 0)
    counts = pipeline.daily_run(spark, batch, str(tmp_path / "loaded"), 0, config.DAILY_FEEDS)
    assert {r["table_name"]: r["row_count"] for r in counts.collect()}["silver.dispatch_intervals"] == 2


def test_clean_jobs_store_their_rejects(spark, tmp_path, monkeypatch):
    lines = {
        "price_feed": [*LINES["price_feed"], (2, dt.datetime(2024, 8, 2, 0, 7), "NSW1", 1.0, 1.0, 1.0, None)],
        "dispatch_feed": [*LINES["dispatch_feed"], (5, dt.datetime(2024, 8, 2, 0, 5), " ", "NSW1", 1.0, 1.0, "WIND", None)],
        "register_feed": LINES["register_feed"],
    }
    folder = str(tmp_path / "split")
    _manifest(spark, FILES).write.parquet(f"{folder}/feed_files.parquet")
    for table, rows in lines.items():
        spark.createDataFrame(rows, L.split_schema(table)).write.parquet(f"{folder}/{table}.parquet")
    monkeypatch.setattr(jobs, "new_run_root", lambda *_: str(tmp_path / "root"))
    jobs.silver_prices(spark, folder)
    jobs.silver_dispatch(spark, folder)
    jobs.silver_generators(spark, folder)
    stored = T.read_table(spark, str(tmp_path / "root"), T.QUARANTINE).collect()
    assert {(r["feed"], r["file_id"], r["reject_reason"]) for r in stored} == {
        (config.FEED_PRICES, 2, "off_grid"), (config.FEED_DISPATCH, 5, "null_key")
    }
    assert T.read_table(spark, str(tmp_path / "root"), T.REPEATED_UNITS).count() == 0


def test_repeated_units_are_reported(spark, tmp_path):
    row = ("UNIT1", "Ridge Wind", "WIND", "NSW1", 120.0, "Owner A", *[None] * 9)
    twice = spark.createDataFrame([row, row], schemas.SILVER_GENERATORS)
    pipeline.store_generators(spark, twice, str(tmp_path))
    assert [tuple(r) for r in T.read_table(spark, str(tmp_path), T.REPEATED_UNITS).collect()] == [("UNIT1", 2)]
