"""Scalar column functions.

All of them build JVM-side expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridledger import config

def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def interval_date(ts: Column | str) -> Column:
    """Calendar date of an interval end; the interval ending at midnight belongs to the new day."""
    return F.to_date(_col(ts))


def trading_day(ts: Column | str) -> Column:
    """Trading day of an interval end: the date of the interval's start, so 00:00 closes the day before."""
    return F.to_date(_col(ts) - F.expr(f"INTERVAL {config.INTERVAL_MINUTES} MINUTES"))


def report_month(day: Column | str) -> Column:
    """The ``yyyy-MM`` month bucket of a date (or date partition column)."""
    return F.date_format(_col(day), "yyyy-MM")


def in_month(ts: Column | str, month: str) -> Column:
    """Whether an interval end lies in a ``yyyy-MM`` month, as a range that a scan can skip files by."""
    first = F.lit(f"{month}-01 00:00:00").cast("timestamp_ntz")
    return (_col(ts) >= first) & (_col(ts) < first + F.expr("INTERVAL 1 MONTH"))


def mw_to_mwh(mw: Column | str, minutes: int = config.INTERVAL_MINUTES) -> Column:
    """Energy of one interval at an average power, sign kept, in double arithmetic."""
    return _col(mw) * F.lit(float(minutes)) / F.lit(60.0)


def days_in_month(month: Column | str) -> Column:
    """Number of days of a ``yyyy-MM`` month."""
    first = F.to_date(F.concat(_col(month), F.lit("-01")))
    return F.dayofmonth(F.last_day(first))


def hours_in_month(month: Column | str) -> Column:
    """Hours of a whole ``yyyy-MM`` month (744 for August), even when only part of it is loaded."""
    return days_in_month(month) * F.lit(24)


def round_half_up(x: Column | str, places: int = 2) -> Column:
    """Half-up rounding of a double for reports.

    The value first goes through ``decimal(28,6)`` so that sums which land on an exact half
    in decimal do not depend on the binary rounding error of their summation order.
    """
    return F.round(_col(x).cast("decimal(28,6)"), places).cast("double")


def share_pct(part: Column | str, total: Column | str, places: int = 2) -> Column:
    """``part / total * 100`` from unrounded inputs, rounded; NULL when the total is 0 or NULL."""
    return round_half_up(F.try_divide(_col(part), _col(total)) * F.lit(100.0), places)


def capacity_factor_pct(mwh: Column | str, capacity_mw: Column | str, hours: Column | str) -> Column:
    """Energy over (nameplate MW x hours) x 100, to one place; NULL for a NULL or zero capacity."""
    denominator = F.when(_col(capacity_mw) != 0, _col(capacity_mw) * _col(hours))
    return round_half_up(F.try_divide(_col(mwh), denominator) * F.lit(100.0), 1)


def fuel_category(fuel: Column | str, renewables: Iterable[str] = config.RENEWABLES) -> Column:
    """Renewable codes (exact text) roll into one category; any other value, NULL included, passes."""
    fuel = _col(fuel)
    return F.when(fuel.isin(*renewables), F.lit(config.RENEWABLES_CATEGORY)).otherwise(fuel)


def canonical_code(code: Column | str) -> Column:
    """Trimmed, upper-case form of an id or region code."""
    return F.upper(F.trim(_col(code)))


def is_blank(text: Column | str) -> Column:
    """NULL or nothing but spaces."""
    text = _col(text)
    return text.isNull() | (F.trim(text) == F.lit(""))


def is_non_finite(x: Column | str) -> Column:
    """True for NaN or an infinite double; NULL is not non-finite."""
    x = _col(x)
    return F.coalesce(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(False))


def is_on_grid(ts: Column | str) -> Column:
    """True when the timestamp is a whole multiple of five minutes (zero seconds and fraction)."""
    ts = _col(ts)
    return (F.minute(ts) % config.INTERVAL_MINUTES == 0) & (F.extract(F.lit("SECOND"), ts) == 0)


def ntz_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 of a wall-clock timestamp, independent of the session zone."""
    return F.timestamp_diff("SECOND", _epoch_ntz(), _col(ts))


def market_instant(ts: Column | str) -> Column:
    """The instant (zoned ``timestamp``) of a market wall-clock time, market time being UTC+10."""
    offset_us = config.MARKET_UTC_OFFSET_HOURS * 3600 * 1_000_000
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), _col(ts)) - F.lit(offset_us))


def market_deadline(day: Column | str, at: dt.time = config.DELIVERY_DEADLINE) -> Column:
    """The instant of a market wall-clock time of day on a date."""
    seconds = at.hour * 3600 + at.minute * 60 + at.second - config.MARKET_UTC_OFFSET_HOURS * 3600
    return F.timestamp_seconds(F.unix_date(_col(day)).cast("bigint") * F.lit(86400) + F.lit(seconds))


_FILE_NAME = r"^([a-z_]+?)_(\d{4}-\d{2}-\d{2})(_r(\d+))?\.csv$"


def file_name_date(file_name: Column | str, feed: Column | str) -> Column:
    """Date in a name ``<feed>_YYYY-MM-DD.csv`` or ``<feed>_YYYY-MM-DD_rN.csv``, compared
    case-insensitively; NULL if the name does not match its feed or the date is invalid."""
    name = F.lower(_col(file_name))
    matches = F.regexp_extract(name, _FILE_NAME, 1) == F.lower(_col(feed))
    text = F.regexp_extract(name, _FILE_NAME, 2)
    return F.when(matches, F.try_to_date(text, "yyyy-MM-dd"))


def file_revision(file_name: Column | str, feed: Column | str) -> Column:
    """Correction number of a file name: N for ``_rN``, 1 for an original, NULL for no match."""
    name = F.lower(_col(file_name))
    matches = F.regexp_extract(name, _FILE_NAME, 1) == F.lower(_col(feed))
    revision = F.regexp_extract(name, _FILE_NAME, 4)
    return F.when(matches, F.when(revision == "", F.lit(1)).otherwise(revision.try_cast("int")))


def is_daily_file(file_name: Column | str, feed: Column | str) -> Column:
    """A file named exactly ``<feed>_YYYY-MM-DD.csv`` (any case), with no correction suffix."""
    name = F.lower(_col(file_name))
    return (F.regexp_extract(name, _FILE_NAME, 1) == F.lower(_col(feed))) & (
        F.regexp_extract(name, _FILE_NAME, 3) == ""
    ) & (F.regexp_extract(name, _FILE_NAME, 2) != "")


def landing_source(file_path: Column | str) -> Column:
    """Landing folder of a file: its path up to the third slash-separated part."""
    parts = F.split(_col(file_path), "/")
    return F.array_join(F.slice(parts, 1, 3), "/")
