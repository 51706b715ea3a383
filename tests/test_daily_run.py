"""The daily load over several days, and plans that read no more than they need."""

import os
import subprocess
import sys
import zipfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import gridledger
from gridledger import jobs, schemas
from gridledger.functions import file_revision
from gridledger.plans import pipeline, prices
from gridledger.plans.runtime import latest_arrival
from gridledger.sources import feeds
from gridledger.sources import tables as T


def _part(batch, condition):
    files = batch.feed_files.where(condition)
    ids = files.select("file_id")
    tables = {t: getattr(batch, t).join(ids, "file_id", "left_semi") for t in ("price_feed", "dispatch_feed", "register_feed")}
    return feeds.LandedBatch(feed_files=files, **tables)


def test_two_batches_equal_one(spark, tiny_dir, tmp_path):
    batch = jobs.layers(spark, tiny_dir).batch
    run_ts, middle = latest_arrival(batch.feed_files), F.lit("2024-08-13").cast("timestamp")
    root = str(tmp_path / "root")
    pipeline.daily_run(spark, _part(batch, F.col("landed_at") < middle), root, run_ts)
    two = pipeline.daily_run(spark, _part(batch, F.col("landed_at") >= middle), root, run_ts)
    one = pipeline.daily_run(spark, batch, str(tmp_path / "other"), run_ts)
    assert sorted(map(tuple, two.collect())) == sorted(map(tuple, one.collect()))


def test_bad_batch_is_stopped_whatever_came_before(spark, tiny_dir, tmp_path):
    batch, root = jobs.layers(spark, tiny_dir).batch, str(tmp_path / "root")
    pipeline.daily_run(spark, batch, root, 0)
    # Made up for the test: one price file whose lines have no price.
    files = batch.feed_files.where("feed = 'dispatch_intervals'").limit(1).withColumn("file_path", F.lit("raw/bad.csv")).withColumn("file_id", F.lit(-1).cast("long"))
    bad = batch.price_feed.limit(50).withColumn("file_id", F.lit(-1).cast("long")).withColumn("rrp", F.lit(None).cast("double"))
    with pytest.raises(pipeline.QualityGateFailed):
        pipeline.daily_run(spark, feeds.LandedBatch(files, batch.dispatch_feed.limit(0), bad, batch.register_feed.limit(0)), root, 0)


def test_reports_read_one_month(spark, tiny_dir):
    plan = jobs.regional_price_report(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(interval_datetime,2024-08-01" in plan and "< 2024-09-01 00:00:00" in plan


def test_month_without_usable_price_has_a_row(spark):
    rows = [("NSW1", "2024-08-01", None, 5.0), ("SA1", "2024-08-01", 10.0, 60.0)]
    clean = spark.createDataFrame(rows, "region_id string, interval_date string, rrp double, total_demand_mw double")
    found = {r["region_id"]: r for r in prices.demand_weighted_price(clean.withColumn("interval_date", F.to_date("interval_date"))).collect()}
    assert (found["NSW1"]["weighted_rrp"], found["NSW1"]["intervals"]) == (None, 0)
    assert (found["SA1"]["weighted_rrp"], found["SA1"]["demand_mwh"]) == (10.0, 5.0)


def test_jump_into_midnight_counts_for_the_new_day(spark):
    rows = [("NSW1", "2024-08-01 23:55:00", 10.0), ("NSW1", "2024-08-02 00:00:00", 5000.0)]
    clean = spark.createDataFrame(rows, "region_id string, t string, rrp double").select(
        "region_id", F.col("t").cast("timestamp_ntz").alias("interval_datetime"), F.to_date("t").alias("interval_date"), "rrp"
    )
    found = {str(r["interval_date"]): (r["jumps"], r["max_jump"]) for r in prices.intraday_price_volatility(clean).collect()}
    assert found == {"2024-08-01": (0, None), "2024-08-02": (1, 4990.0)}


def test_revision_too_large_for_a_number(spark):
    name = F.lit("unit_dispatch_2024-08-02_r99999999999.csv")
    assert spark.range(1).select(file_revision(name, F.lit("unit_dispatch"))).first()[0] is None


def test_csv_files_reach_the_raw_layer(spark, tmp_path):
    # Made up for the test: one good line and one that can't be split.
    (tmp_path / "A.CSV").write_text(",".join(schemas.names(schemas.PRICE_FEED)) + "\n2024-08-01 00:05:00,NSW1,50.5,7000,6500\nx;y\n")
    raw = feeds.csv_to_bronze(feeds.read_feed_csv(spark, str(tmp_path), schemas.PRICE_FEED), schemas.BRONZE_PRICES)
    assert T.append_new_files(spark, raw, str(tmp_path / "root"), T.BRONZE_PRICES) == 2
    assert sorted((r["rrp"] or 0, r["_corrupt_record"]) for r in raw.collect()) == [(0, "x;y"), (50.5, None)]


def test_package_works_from_a_zip(tmp_path):
    top = Path(gridledger.__file__).parent
    with zipfile.ZipFile(tmp_path / "package.zip", "w") as archive:
        for file in top.rglob("*"):
            if file.suffix in (".py", ".sql"):
                archive.write(file, file.relative_to(top.parent))
    env = os.environ | {"PYTHONPATH": str(tmp_path / "package.zip")}
    subprocess.run([sys.executable, "-c", "import gridledger.jobs"], cwd=tmp_path, env=env, check=True)
