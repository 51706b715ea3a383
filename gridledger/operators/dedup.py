"""Deduplication to a table's grain with a deterministic survivor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column], range_key: str | None = None) -> DataFrame:
    """Keep one row per ``keys``: the first in ``order``.

    Rows are dealt out by the keys first and sorted once, after that.  Otherwise Spark would also sort every
    input split as a whole to thin repeated keys, which takes gigabytes a task where splits are large.
    With ``range_key``, one of the keys, rows are dealt out by its ranges: neighbouring values stay together.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    dealt = df.repartitionByRange(range_key) if range_key else df.repartition(*keys)
    return dealt.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


#: What is known of a row's file, in the order that decides which of two deliveries is newer.
FILE_COLUMNS = ("ingestion_timestamp", "source_file_name", "source_file_path")


def keep_newest(df: DataFrame, landed: DataFrame, keys: Sequence[str], payload: Sequence[str], range_key: str | None = None) -> DataFrame:
    """Keep one row per ``keys``: the latest landed file wins, then the greater file name, then the greater
    path, then the greatest ``payload`` values, with NULLs lowest.

    ``landed`` has the file columns of all rows of ``df``; they are read once more, without any other column.
    Names and paths make up most of a row, so rows are dealt out and sorted with their file's number in that
    order instead.  The list of files, with one row each, is broadcast.
    """
    order = Window.orderBy(*[F.col(c).asc_nulls_first() for c in FILE_COLUMNS])
    files = landed.select(*FILE_COLUMNS).distinct().withColumn("_file", F.row_number().over(order))
    named = files.select("_file", *[F.col(c).alias(f"_{c}") for c in FILE_COLUMNS])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in FILE_COLUMNS]
    numbered = df.join(F.broadcast(named), same).select(*[c for c in df.columns if c not in FILE_COLUMNS], "_file")
    newest = [F.col(c).desc_nulls_last() for c in ("_file", *payload)]
    return keep_first(numbered, keys, newest, range_key).join(F.broadcast(files), "_file").select(*df.columns)
