"""Late corrections against hand-worked rows; all rows are made up for the tests."""

import datetime as dt

from gridledger import jobs
from gridledger import schemas
from gridledger.streaming import landing as L
from landings import t


def test_only_late_corrections_change_a_month(spark, tmp_path):
    folder = str(tmp_path)
    # August is first loaded in full at 09:00 market time on 1 September, 23:00 UTC the day before.
    due = dt.datetime(2024, 8, 31, 23, 0, tzinfo=dt.timezone.utc)
    late = due + dt.timedelta(seconds=1)
    files = [
        (1, "dispatch_intervals", "dispatch_intervals_2024-08-02.csv", "p/1", due - dt.timedelta(days=9), None),
        (2, "unit_dispatch", "unit_dispatch_2024-08-02.csv", "d/1", late, None),
        (3, "unit_dispatch", "unit_dispatch_2024-08-02_r2.csv", "d/2", late + dt.timedelta(hours=1), None),
    ]
    spark.createDataFrame(files, schemas.FEED_FILES).write.parquet(f"{folder}/feed_files.parquet")
    feeds = {
        "price_feed": [(1, t(0), "NSW1", 10.0, None, None, None), (1, t(5), "NSW1", 20.0, None, None, None)],
        "dispatch_feed": [(2, t(0), "U", "NSW1", 12.0, None, "WIND", None), (3, t(0), "U", "NSW1", 24.0, None, "WIND", None)],
        "register_feed": [],
    }
    for table, rows in feeds.items():
        spark.createDataFrame(rows, L.split_schema(table)).write.parquet(f"{folder}/{table}.parquet")
    revisions = [
        (9, "dispatch_intervals_2024-08-02_r2.csv", "r/1", due, t(0), "NSW1", 30.0, None, None, None),
        (10, "dispatch_intervals_2024-08-02_r3.csv", "r/2", late, t(5), "NSW1", 40.0, None, None, None),
        (10, "dispatch_intervals_2024-08-02_r3.csv", "r/2", late, t(5), "SA1", 7.0, None, None, None),
    ]
    spark.createDataFrame(
        revisions,
        "file_id long, file_name string, file_path string, landed_at timestamp, interval_datetime timestamp_ntz, region_id string, "
        "rrp double, total_demand_mw double, scheduled_generation_mw double, bad_record string",
    ).write.parquet(f"{folder}/price_revision_feed.parquet")
    found = jobs.late_correction_impact(spark, folder).orderBy("region_id").collect()
    assert [tuple(r) for r in found] == [
        ("2024-08", "NSW1", 1.0, 2.0, 1.0, 25.0, 35.0, 10.0),
        ("2024-08", "SA1", None, None, None, None, 7.0, None),
    ]
