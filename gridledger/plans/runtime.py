"""The run timestamp stamped on clean and monthly rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

RunTime = Column | str | int | dt.datetime


def run_time(value: RunTime) -> Column:
    """A run timestamp as a ``timestamp`` column, independent of the session zone.

    Accepts a column, microseconds since the epoch, an aware ``datetime`` or UTC text
    ``yyyy-MM-dd HH:mm:ss[.ffffff]``.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            raise ValueError("run time datetimes must carry a time zone")
        value = int((value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    if isinstance(value, int):
        return F.timestamp_micros(F.lit(value))
    wall = F.lit(value).cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), wall))


def latest_arrival(feed_files: DataFrame) -> int:
    """Latest file arrival of a landing, in epoch microseconds: the run time of a batch load.

    Re-running a batch with this run time reproduces its tables exactly.
    """
    row = feed_files.select(F.unix_micros(F.max("landed_at")).alias("t")).first()
    return int(row["t"]) if row and row["t"] is not None else 0
