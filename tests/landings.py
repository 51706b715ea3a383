"""Small landings built by the tests, with odd rows.

All feed content here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from gridledger import schemas
from gridledger.streaming import landing as L

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 8, 1, 0, 5)

# Manifest: two price files (the second a re-sent copy landing later), a correction, a
# dispatch file and a register snapshot.
FILES = [
    (1, "dispatch_intervals", "dispatch_intervals_2024-08-02.csv", "raw/prices/a/dispatch_intervals_2024-08-02.csv",
     dt.datetime(2024, 8, 1, 22, 0, tzinfo=UTC), None),
    (2, "dispatch_intervals", "dispatch_intervals_2024-08-02.csv", "raw/prices/a/resent/dispatch_intervals_2024-08-02.csv",
     dt.datetime(2024, 8, 2, 3, 0, tzinfo=UTC), None),
    (3, "dispatch_intervals", "DISPATCH_INTERVALS_2024-08-02_r2.csv", "raw/prices/a/dispatch_intervals_2024-08-02_r2.csv",
     dt.datetime(2024, 8, 2, 5, 0, tzinfo=UTC), None),
    (4, "unit_dispatch", "unit_dispatch_2024-08-02.csv", "raw/unit_dispatch/mbx1/unit_dispatch_2024-08-02.csv",
     dt.datetime(2024, 8, 2, 1, 0, tzinfo=UTC), "ops@example.test"),
    (5, "reference_generators", "reference_generators_2024-07-29.csv", "raw/register/reference_generators_2024-07-29.csv",
     dt.datetime(2024, 7, 29, 1, 0, tzinfo=UTC), None),
]

NAN = float("nan")


def t(minutes: int, seconds: int = 0) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes, seconds=seconds)


PRICES = [
    # file 1: ordinary rows and odd ones
    (1, t(0), "NSW1", 50.0, 7000.0, 6500.0, None),
    (1, t(5), " nsw1", 17500.0, 7100.0, 6400.0, None),   # lower case with a space: canonical NSW1
    (1, t(10), "NSW1", NAN, 7000.0, 6400.0, None),       # NaN price: rejected
    (1, t(12), "NSW1", 40.0, 7000.0, 6400.0, None),      # off the five-minute grid
    (1, t(15), "XX1", 40.0, 7000.0, 6400.0, None),       # unknown region
    (1, t(20), "  ", 40.0, 7000.0, 6400.0, None),        # blank region
    (1, None, None, None, None, None, "garbled;line"),   # unparsable
    (1, t(25), "SA1", -1000.0, 1200.0, 900.0, None),
    (1, t(25), "SA1", -1000.0, 1200.0, 900.0, None),     # repeated line
    (1, t(30), "VIC1", None, None, 5000.0, None),        # NULL price stays
    # file 2: re-sent copy of two rows, landing later (wins)
    (2, t(0), "NSW1", 50.0, 7000.0, 6500.0, None),
    (2, t(25), "SA1", -1000.0, 1200.0, 900.0, None),
    # file 3: correction changing one price, landing last (wins)
    (3, t(0), "NSW1", 55.5, 7000.0, 6500.0, None),
    (3, t(35), "QLD1", -1000.5, 5000.0, 4800.0, None),
]

DISPATCH = [
    (4, t(0), "UNIT1", "NSW1", 100.0, 120.0, "WIND", None),
    (4, t(0), "unit1 ", "NSW1", 90.0, 120.0, "WIND", None),   # same key after canonical form
    (4, t(5), "UNIT2", None, 10.0, 50.0, "SOLAR_UTILITY", None),
    (4, t(5), "UNIT3", "QLD1", NAN, 50.0, "GAS_OCGT", None),
]

REGISTER = [
    (5, "UNIT1", "Ridge Wind", "WIND", "NSW1", 120.0, "Owner A", None),
    (5, "UNIT2", "Flat Solar", "SOLAR_UTILITY", "VIC1", 50.0, None, None),
    (5, None, "No Id", "HYDRO", "TAS1", 10.0, "Owner B", None),
]


def write_split_landing(spark, folder: str) -> None:
    """The rows above as a split landing: ``<folder>/<table>.parquet``."""
    spark.createDataFrame(FILES, schemas.FEED_FILES).write.parquet(f"{folder}/feed_files.parquet")
    for table, rows in (("price_feed", PRICES), ("dispatch_feed", DISPATCH), ("register_feed", REGISTER)):
        spark.createDataFrame(rows, L.split_schema(table)).write.parquet(f"{folder}/{table}.parquet")


def land_files(spark, landing: str, file_ids) -> None:
    """Land the listed files into a landing area: lines first, manifest rows last."""
    file_ids = set(file_ids)
    for table, rows in (("price_feed", PRICES), ("dispatch_feed", DISPATCH), ("register_feed", REGISTER)):
        for file_id in sorted({r[0] for r in rows} & file_ids):
            lines = [r for r in rows if r[0] == file_id]
            spark.createDataFrame(lines, L.split_schema(table)).coalesce(1).write.parquet(
                L.file_folder(landing, table, file_id)
            )
    manifest = [f for f in FILES if f[0] in file_ids]
    spark.createDataFrame(manifest, schemas.FEED_FILES).coalesce(1).write.mode("append").parquet(
        L.manifest_folder(landing)
    )
