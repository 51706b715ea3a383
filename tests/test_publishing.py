"""Published reports, register conflicts and regional balances against hand-worked rows."""

import datetime as dt

from pyspark.sql import functions as F

from gridledger import jobs
from gridledger.plans import checks, pipeline, prices
from gridledger.sources import tables as T
from landings import t, write_split_landing


def test_conflicting_register_lines_are_ranked(spark):
    lines = [
        # Unit A: two lines agree, one differs.  Unit B only repeats its line.  Unit C has a later snapshot.
        (1, " a", "Hill", "WIND", "NSW1", 10.0, None), (1, "A", "Hill", "WIND", "NSW1", 10.0, None), (1, "A", "Hill", "WIND", "NSW1", 12.0, None),
        (1, "B", "Dale", "HYDRO", "TAS1", 5.0, "X"), (1, "B", "Dale", "HYDRO", "TAS1", 5.0, "X"),
        (1, "C", "Lake", "HYDRO", "TAS1", None, "X"), (1, "C", "Lake", "HYDRO", "TAS1", None, None),
        (2, "C", "Lake", "HYDRO", "TAS1", None, "X"), (1, None, "No id", "HYDRO", "TAS1", 1.0, "X"),
    ]
    rows = spark.createDataFrame(
        lines, "file_id long, duid string, station_name string, fuel_type string, region_id string, registered_capacity_mw double, owner string"
    )
    raw = rows.select(
        "*",
        F.lit(None).cast("string").alias("_corrupt_record"),
        F.lit("register.csv").alias("source_file_name"),
        F.concat(F.lit("raw/"), "file_id").alias("source_file_path"),
        F.timestamp_seconds("file_id").alias("ingestion_timestamp"),
    )
    found = checks.register_grain_conflicts(raw).orderBy("duid", "position").collect()
    assert [(r.file_id, r.duid, r.position, r.registered_capacity_mw, r.owner, r.copies, r.decides_current) for r in found] == [
        (1, "A", 1, 12.0, None, 1, True), (1, "A", 2, 10.0, None, 2, True),
        (1, "C", 1, None, "X", 1, False), (1, "C", 2, None, None, 1, False),
    ]


def test_missing_regions_are_not_counted_as_zero(spark):
    rows = [
        (t(0), "NSW1", 100.0, 90.5), (t(0), "SA1", 10.0, 30.0), (t(0), "TAS1", None, 5.0),
        (t(5), "QLD1", None, None),
    ]
    clean = spark.createDataFrame(
        rows, "interval_datetime timestamp_ntz, region_id string, total_demand_mw double, scheduled_generation_mw double"
    )
    found = prices.region_interconnector_balance(clean).orderBy("interval_datetime").collect()
    assert [tuple(r)[1:] for r in found] == [(-9.5, None, None, 20.0, None, 10.5, 2), (None, None, None, None, None, None, 0)]


def test_published_month_equals_its_reports(spark, tmp_path):
    folder = str(tmp_path / "landing")
    write_split_landing(spark, folder)
    found = jobs.publish_month_reports(spark, folder)
    assert found.columns == T.PUBLISHED_REPORTS.schema.names
    for name in ("regional_price_report", "generation_mix_report", "top_generators_report"):
        report = getattr(jobs, name)(spark, folder)
        shared = [c for c in report.columns if c != "rank"]
        rows = found.where(F.col("report") == name).orderBy("position").select(*shared).collect()
        assert rows and rows == report.select(*shared).collect()


def test_publishing_a_month_leaves_others(spark, tmp_path):
    root = str(tmp_path)
    summary = spark.createDataFrame(
        [(m, "NSW1", 1.0, 1.0, 1.0, 0, 0, dt.datetime(2024, 9, 1)) for m in ("2024-07", "2024-08")], T.GOLD_PRICE_SUMMARY.schema
    )
    T.overwrite_partitions(spark, summary, root, T.GOLD_PRICE_SUMMARY)
    for month, rows in (("2024-07", 1), ("2024-08", 1), ("2024-08", 1), ("2024-06", 0)):
        assert pipeline.publish_month_reports(spark, root, month) == rows
    found = T.read_table(spark, root, T.PUBLISHED_REPORTS)
    assert sorted(r.report_month for r in found.collect()) == ["2024-07", "2024-08"]
