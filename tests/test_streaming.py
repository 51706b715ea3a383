"""Streaming jobs over a landing area that grows between runs on one checkpoint."""

import pytest
from pyspark.sql import functions as F

from gridledger import jobs, schemas
from gridledger.plans import files as file_checks
from gridledger.plans.runtime import latest_arrival
from gridledger.sources import tables as T
from gridledger.streaming import alerts, delivery, incremental, ingest
from gridledger.streaming import landing as L
from landings import DISPATCH, FILES, PRICES, REGISTER, land_files, write_split_landing

FIRST_WAVE = (1, 4, 5)
SECOND_WAVE = (2, 3)


@pytest.fixture()
def area(tmp_path):
    return {name: str(tmp_path / name) for name in ("landing", "root", "checkpoint", "archive", "split")}


def _lines_per_file():
    counts = {}
    for rows in (PRICES, DISPATCH, REGISTER):
        for r in rows:
            counts[r[0]] = counts.get(r[0], 0) + 1
    return counts


def test_ingest_loads_each_file_once_across_restarts(spark, area):
    land_files(spark, area["landing"], FIRST_WAVE)
    first = ingest.ingest_new_files(spark, area["landing"], area["root"], area["checkpoint"], max_files=1)
    assert {r["file_id"] for r in first.collect()} == set(FIRST_WAVE)
    land_files(spark, area["landing"], SECOND_WAVE)
    ingest.ingest_new_files(spark, area["landing"], area["root"], area["checkpoint"], max_files=1)
    # A restart with nothing new changes nothing.
    final = ingest.ingest_new_files(spark, area["landing"], area["root"], area["checkpoint"], max_files=1)
    expected = _lines_per_file()
    assert {r["file_id"]: r["rows_loaded"] for r in final.collect()} == {f[0]: expected.get(f[0], 0) for f in FILES}


def test_raw_append_skips_loaded_paths(spark, area):
    write_split_landing(spark, area["split"])
    rows = jobs.layers(spark, area["split"]).raw_prices
    assert T.append_new_files(spark, rows, area["root"], T.BRONZE_PRICES) == len(PRICES)
    assert T.append_new_files(spark, rows, area["root"], T.BRONZE_PRICES) == 0


def test_price_alerts_repeat_resent_rows(spark, area):
    land_files(spark, area["landing"], FIRST_WAVE)
    alerts.stream_price_limit_alerts(spark, area["landing"], area["root"], area["checkpoint"], max_files=1)
    land_files(spark, area["landing"], SECOND_WAVE)
    got = alerts.stream_price_limit_alerts(spark, area["landing"], area["root"], area["checkpoint"], max_files=1)
    hits = sorted((r["file_id"], r["region_id"], r["limit_hit"]) for r in got.collect())
    # The repeated floor line of file 1 alerts twice; its re-sent copy alerts again.
    assert hits == [
        (1, "NSW1", "cap"),
        (1, "SA1", "floor"),
        (1, "SA1", "floor"),
        (2, "SA1", "floor"),
        (3, "QLD1", "floor"),
    ]


def test_delivery_status_equals_batch_check(spark, area):
    land_files(spark, area["landing"], FIRST_WAVE)
    delivery.stream_delivery_status(spark, area["landing"], area["root"], area["checkpoint"], max_files=1)
    land_files(spark, area["landing"], SECOND_WAVE)
    got = delivery.stream_delivery_status(spark, area["landing"], area["root"], area["checkpoint"], max_files=1)
    manifest = L.read_manifest(spark, area["landing"])
    expected = file_checks.delivery_check(manifest, as_of=latest_arrival(manifest))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_incremental_refresh_equals_full_rebuild(spark, area):
    land_files(spark, area["landing"], FIRST_WAVE)
    incremental.refresh_incremental(spark, area["landing"], area["root"], area["checkpoint"], max_files=2)
    land_files(spark, area["landing"], SECOND_WAVE)
    touched = incremental.refresh_incremental(spark, area["landing"], area["root"], area["checkpoint"], max_files=2)
    assert {(r["file_id"], str(r["interval_date"])) for r in touched.collect()} == {
        (1, "2024-08-01"), (1, "None"), (2, "2024-08-01"), (3, "2024-08-01"), (4, "2024-08-01")
    }
    write_split_landing(spark, area["split"])
    full = jobs.layers(spark, area["split"])
    keep = ["region_id", "interval_datetime", "rrp", "source_file_path"]
    stored = T.read_table(spark, area["root"], T.SILVER_PRICES)
    assert sorted(map(tuple, stored.select(keep).collect())) == sorted(map(tuple, full.silver_prices.select(keep).collect()))
    mix = ["report_month", "region_id", "fuel_type", "total_dispatch_mwh"]
    stored_mix = T.read_table(spark, area["root"], T.GOLD_GENERATION_MIX).select(mix)
    assert sorted(map(tuple, stored_mix.collect())) == sorted(map(tuple, full.gold_generation_mix.select(mix).collect()))


def test_region_energy_totals(spark, area):
    land_files(spark, area["landing"], (4,))
    incremental.stream_region_energy(spark, area["landing"], area["root"], area["checkpoint"])
    # The register lands after the dispatch it enriches: the NULL region is filled afterwards.
    land_files(spark, area["landing"], (1, 2, 3, 5))
    got = incremental.stream_region_energy(spark, area["landing"], area["root"], area["checkpoint"])
    totals = {(r["report_month"], r["region_id"]): r["total_dispatch_mwh"] for r in got.collect()}
    assert totals == {("2024-08", "NSW1"): pytest.approx(100.0 / 12), ("2024-08", "VIC1"): pytest.approx(10.0 / 12)}


def _land_tables(spark, folder: str, landing: str, first: bool) -> None:
    """Land the files of a split landing, the earlier or the later half by arrival."""
    manifest = spark.read.parquet(f"{folder}/feed_files.parquet")
    cut = manifest.approxQuantile("file_id", [0.5], 0.0)[0]
    files = manifest.where((F.col("file_id") <= cut) if first else (F.col("file_id") > cut))
    for feed, table in L.FEED_TABLES.items():
        ids = files.where(F.col("feed") == feed).select("file_id")
        lines = spark.read.parquet(f"{folder}/{table}.parquet").join(ids, "file_id", "left_semi")
        lines.withColumn("file", F.col("file_id")).write.mode("append").partitionBy("file").parquet(
            L.feed_folder(landing, table)
        )
    files.write.mode("append").parquet(L.manifest_folder(landing))


def test_replay_of_archive_rebuilds_the_same_tables(spark, area, tiny_dir):
    for first in (True, False):
        _land_tables(spark, tiny_dir, area["landing"], first)
        ingest.ingest_and_archive(spark, area["landing"], area["root"], area["checkpoint"], area["archive"], max_files=5)
    archived = ingest.archived_rows(spark, area["archive"]).agg(F.sum("archived_rows")).first()[0]
    assert archived > 0
    replayed = ingest.replay_archive(spark, area["archive"], area["landing"], area["root"] + "-replayed")
    direct = jobs.daily_run(spark, tiny_dir)
    assert sorted(map(tuple, replayed.collect())) == sorted(map(tuple, direct.collect()))
    report = ["region_id", "avg_rrp", "min_rrp", "max_rrp"]
    stored = T.read_table(spark, area["root"] + "-replayed", T.GOLD_PRICE_SUMMARY).select("report_month", *report)
    expected = jobs.gold_price_summary(spark, tiny_dir).select("report_month", *report)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, expected.collect()))


def _manifest(spark, *file_ids):
    return spark.createDataFrame([f for f in FILES if f[0] in file_ids], schemas.FEED_FILES)


def test_replayed_micro_batch_changes_nothing(spark, area):
    # Spark re-runs the last uncommitted batch after a crash; the handlers must be idempotent.
    land_files(spark, area["landing"], FIRST_WAVE)
    for _ in range(2):
        ingest.load_files(area["landing"], area["root"], area["archive"])(_manifest(spark, 1), 0)
        alerts.alert_batch(area["landing"], area["root"], 17500.0, -1000.0, area["archive"])(_manifest(spark, 1), 0)
    assert T.read_table(spark, area["root"], T.BRONZE_PRICES).count() == sum(1 for r in PRICES if r[0] == 1)
    assert T.read_table(spark, area["root"], alerts.PRICE_ALERTS).count() == 3


def test_lines_wait_for_their_manifest_row_and_parts_stay_together(spark, area):
    lines = spark.createDataFrame([r for r in PRICES if r[0] == 1], L.split_schema("price_feed"))
    land_files(spark, area["landing"], (4,))
    lines.repartition(3).write.parquet(L.file_folder(area["landing"], "price_feed", 1))
    run = lambda: ingest.ingest_and_archive(
        spark, area["landing"], area["root"], area["checkpoint"], area["archive"], max_files=1
    )
    assert {r["file_id"] for r in run().collect()} == {4}
    _manifest(spark, 1).write.mode("append").parquet(L.manifest_folder(area["landing"]))
    expected = _lines_per_file()
    found = {r["file_id"]: (r["rows_loaded"], r["archived_rows"]) for r in run().collect()}
    assert found == {i: (expected[i], expected[i]) for i in (1, 4)}
    assert not L.exists(spark, L.file_folder(area["landing"], "price_feed", 1))


def test_missing_archive_is_an_error(spark, area):
    land_files(spark, area["landing"], (1,))
    with pytest.raises(FileNotFoundError):
        ingest.replay_archive(spark, area["archive"], area["landing"], area["root"])


def test_refresh_survives_a_crash_after_the_register_write(spark, area, monkeypatch):
    land_files(spark, area["landing"], FIRST_WAVE)
    handler = incremental._refresh_batch(area["landing"], area["root"])
    handler(_manifest(spark, 1, 4), 0)
    with monkeypatch.context() as broken:
        broken.setattr(incremental.pipeline, "reload_silver_days", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            handler(_manifest(spark, 5), 1)
    handler(_manifest(spark, 5), 1)
    stored = T.read_table(spark, area["root"], T.SILVER_DISPATCH).select("duid", "station_name", "region_id")
    assert sorted(map(tuple, stored.collect())) == [("UNIT1", "Ridge Wind", "NSW1"), ("UNIT2", "Flat Solar", "VIC1")]


def test_files_that_share_a_bundle_load_and_move_together(spark, area):
    for table, rows in (("price_feed", PRICES), ("dispatch_feed", DISPATCH), ("register_feed", REGISTER)):
        spark.createDataFrame(rows, L.split_schema(table)).write.parquet(L.bundle_folder(area["landing"], table, "a"))
    files = spark.createDataFrame(FILES, schemas.FEED_FILES).withColumn("bundle", F.lit("a"))
    files.coalesce(1).write.parquet(L.manifest_folder(area["landing"]))
    for _ in range(2):
        got = ingest.ingest_and_archive(spark, area["landing"], area["root"], area["checkpoint"], area["archive"])
        expected = _lines_per_file()
        assert {r["file_id"]: (r["rows_loaded"], r["archived_rows"]) for r in got.collect()} == {i: (n, n) for i, n in expected.items()}
    assert not L.exists(spark, L.bundle_folder(area["landing"], "price_feed", "a"))
    # A batch that is replayed after its files were moved finds them in the archive.
    assert L.batch_of_files(spark, area["landing"], files, area["archive"]).price_feed.count() == len(PRICES)
