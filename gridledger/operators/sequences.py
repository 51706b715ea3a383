"""Time-series operators over the five-minute grid.

Per-entity sequence logic is split into bounded groups so that a unit or region holding a
large share of all rows never lands in one task:

* runs and steps are computed per (entity, day) with the few rows that cross a day
  boundary copied into the next day's group;
* gaps inside a day come from a per-(entity, day) window, gaps across days from a small
  per-day summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger import config
from gridledger.functions import ntz_seconds, trading_day

STEP_SECONDS = config.INTERVAL_MINUTES * 60
def _step() -> Column:
    return F.expr(f"INTERVAL {config.INTERVAL_MINUTES} MINUTES")


def consecutive_runs(df: DataFrame, partition: Sequence[str], ts: str = "interval_datetime") -> DataFrame:
    """Label maximal runs of rows exactly one interval apart with ``_run``.

    Within a run, interval number minus row number is constant.  Rows must be unique per
    (partition, ts).
    """
    w = Window.partitionBy(*partition).orderBy(ts)
    return df.withColumn("_run", F.floor(ntz_seconds(ts) / STEP_SECONDS) - F.row_number().over(w))


def interval_gaps(df: DataFrame, entity: str, ts: str = "interval_datetime") -> DataFrame:
    """Maximal runs of missing grid intervals between an entity's first and last rows.

    Returns ``entity, gap_start, gap_end, missing_intervals``.
    """
    rows = df.select(entity, ts, F.to_date(ts).alias("_day"))
    in_day = Window.partitionBy(entity, "_day").orderBy(ts)
    inner = (
        rows.withColumn("_next", F.lead(ts).over(in_day))
        .where(F.col("_next").isNotNull())
        .select(entity, F.col(ts).alias("_prev"), "_next")
    )
    days = rows.groupBy(entity, "_day").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    by_day = Window.partitionBy(entity).orderBy("_day")
    across = (
        days.withColumn("_next", F.lead("_first").over(by_day))
        .where(F.col("_next").isNotNull())
        .select(entity, F.col("_last").alias("_prev"), "_next")
    )
    gap_seconds = F.timestamp_diff("SECOND", F.col("_prev"), F.col("_next"))
    return (
        inner.unionByName(across)
        .where(gap_seconds > STEP_SECONDS)
        .select(
            entity,
            (F.col("_prev") + _step()).alias("gap_start"),
            (F.col("_next") - _step()).alias("gap_end"),
            (gap_seconds / STEP_SECONDS - 1).cast("bigint").alias("missing_intervals"),
        )
    )


def steps_by_trading_day(
    df: DataFrame, entity: str, value: str, ts: str = "interval_datetime"
) -> DataFrame:
    """Pairs of an entity's rows exactly one interval apart, with ``change = later - earlier``.

    A step belongs to the trading day of its later interval.  The interval ending at 00:00
    closes one trading day and precedes the next day's first interval, so it is also copied
    into the next day's group as a predecessor.  Returns ``entity, trading_day, change``.
    """
    day = trading_day(ts)
    closes_day = (F.hour(ts) == 0) & (F.minute(ts) == 0)
    native = df.select(entity, ts, value, day.alias("trading_day"), F.lit(True).alias("_native"))
    carried = df.where(closes_day).select(
        entity, ts, value, F.date_add(day, 1).alias("trading_day"), F.lit(False).alias("_native")
    )
    w = Window.partitionBy(entity, "trading_day").orderBy(ts)
    with_prev = native.unionByName(carried).withColumn("_prev_ts", F.lag(ts).over(w)).withColumn(
        "_prev_value", F.lag(value).over(w)
    )
    return with_prev.where(
        F.col("_native") & (F.col("_prev_ts") == F.col(ts) - _step())
    ).select(entity, "trading_day", (F.col(value) - F.col("_prev_value")).alias("change"))


def trailing_day_window(
    df: DataFrame, partition: Sequence[str], ts: str, aggregates: dict[str, Column]
) -> DataFrame:
    """Aggregates over each row's trailing 24 hours ``(t - 24h, t]`` of its partition.

    Rows are grouped per day; each day's group also holds the previous day's rows as
    context, which covers any 24-hour look-back.  Output has one row per input row.
    """
    native = df.withColumn("_bucket", F.to_date(ts)).withColumn("_native", F.lit(True))
    context = df.withColumn("_bucket", F.date_add(F.to_date(ts), 1)).withColumn("_native", F.lit(False))
    w = (
        Window.partitionBy(*partition, "_bucket")
        .orderBy(ntz_seconds(ts))
        .rangeBetween(-(24 * 3600 - 1), 0)
    )
    out = native.unionByName(context)
    for name, agg in aggregates.items():
        out = out.withColumn(name, agg.over(w))
    return out.where(F.col("_native")).drop("_bucket", "_native")
