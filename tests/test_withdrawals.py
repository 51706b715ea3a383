"""Withdrawing dispatch files leaves the tables of a load without them.

All feed content here is made up for the test.
"""

import datetime as dt
from dataclasses import replace

from pyspark.sql import functions as F

from gridledger import schemas
from gridledger.plans import pipeline, withdrawals
from gridledger.session import use_market_session
from gridledger.sources import feeds
from gridledger.sources import tables as T
from gridledger.streaming import landing as L
from helpers import spark_rows
from landings import FILES, UTC, t, write_split_landing

RUN = "2024-09-01 00:00:00"
TABLES = (T.BRONZE_DISPATCH, T.SILVER_DISPATCH, T.SILVER_PRICES, T.QUARANTINE, T.GOLD_GENERATION_MIX, T.GOLD_TOP_GENERATORS)


def _mail(file_id, sender):
    name = f"unit_dispatch_2024-08-0{file_id - 4}.csv"
    return (file_id, "unit_dispatch", name, f"raw/unit_dispatch/Mbx1/{file_id}/{name}", dt.datetime(2024, 8, 3, file_id, tzinfo=UTC), sender)


def _landing(spark, folder):
    write_split_landing(spark, folder)
    files = [f for f in FILES if f[1] != "unit_dispatch"] + [
        _mail(6, "Dispatch-Feed@mbx1.meterline.example"), _mail(7, "dispatch-feed@mbx2.meterline.example"), _mail(8, None), _mail(9, "x@y.example"),
    ]
    lines = [
        (6, t(0), "UNIT1", "NSW1", 60.0, 120.0, "WIND", None), (6, t(5), "UNIT9", None, 12.0, 50.0, "HYDRO", None),
        # Newer values from the wrong mailbox, a day and a month that only unexpected mail has, and lines without a time.
        (7, t(0), "UNIT1", "NSW1", 600.0, 120.0, "WIND", None), (7, t(2880), "UNIT1", "NSW1", 24.0, 120.0, "WIND", None),
        (8, t(60000), "UNIT1", "QLD1", None, 120.0, "WIND", None), (8, None, None, None, None, None, None, "torn;line"),
    ]
    batch = feeds.read_split_landing(spark, folder)
    return replace(
        batch,
        feed_files=spark.createDataFrame(files, schemas.FEED_FILES),
        dispatch_feed=spark.createDataFrame(lines, L.split_schema("dispatch_feed")),
    )


def _content(spark, root):
    return {table.name: spark_rows(T.read_table(spark, root, table)) for table in TABLES}


def test_withdrawn_mail_leaves_no_trace(spark, tmp_path):
    use_market_session(spark)
    batch = _landing(spark, str(tmp_path / "landing"))
    root, clean = str(tmp_path / "all"), str(tmp_path / "expected")
    for place, files in ((root, batch.feed_files), (clean, batch.feed_files.where("file_id < 7"))):
        part = replace(batch, feed_files=files)
        pipeline.load_bronze(spark, part, place)
        T.append_manifest(spark, files, place)
        days = pipeline.touched_days(part)
        pipeline.write_generators(spark, place, RUN)
        pipeline.reload_silver_days(spark, place, days, RUN)
        pipeline.write_quarantine(spark, place, {*days, None}, files)
        pipeline.refresh_gold_months(spark, place, pipeline.months_of(days), RUN)

    found = withdrawals.withdraw_unexpected_mail(spark, root, RUN)
    assert spark_rows(found) == sorted([
        ("2024-08", "NSW1", 2, 1, 52.0, 5.0), ("2024-08", None, 1, 1, 1.0, 1.0), ("2024-09", "QLD1", 1, 0, None, None),
    ], key=lambda r: (r[0], r[1] is None))
    assert _content(spark, root) == _content(spark, clean)
    assert T.read_table(spark, root, T.WITHDRAWN_DISPATCH).where(F.col("source_file_path").contains("/7/")).count() == 2

    # Neither a second run nor a later load of the same files changes anything.
    again = withdrawals.withdraw_unexpected_mail(spark, root, RUN)
    assert again.where("rows_before != rows_after").isEmpty()
    assert set(pipeline.load_bronze(spark, batch, root).values()) == {0}
    assert _content(spark, root) == _content(spark, clean)
