"""Per-file analyses of the landing: names, deliveries, late rows, loads and revisions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger import config
from gridledger.functions import (
    canonical_code,
    file_name_date,
    file_revision,
    is_daily_file,
    landing_source,
    market_deadline,
    trading_day,
)
from gridledger.operators.dedup import keep_first
from gridledger.operators.validation import MALFORMED, dispatch_reject_reason, price_reject_reason
from gridledger.plans.runtime import RunTime, run_time
from gridledger.plans.silver import valid_dispatch

DEFAULT_DELIVERY_START = dt.date(2024, 7, 30)
DEFAULT_DELIVERY_END = dt.date(2024, 9, 9)
DEFAULT_AS_OF = "2024-09-12 00:00:00"


# Reference SQL (DuckDB) stating what :func:`file_covered_days` returns.
FILE_COVERED_DAYS_SQL = r"""
WITH named AS (
    SELECT file_id, feed, file_name,
           regexp_matches(lower(file_name), '^' || feed || '_[0-9]{4}-[0-9]{2}-[0-9]{2}(_r[0-9]+)?[.]csv$') AS matches,
           CAST(try_strptime(substr(lower(file_name), length(feed) + 2, 10), '%Y-%m-%d') AS DATE) AS parsed,
           regexp_extract(lower(file_name), '_r([0-9]+)[.]csv$', 1) AS correction
    FROM feed_files
)
SELECT file_id, feed, file_name,
       CASE WHEN matches THEN parsed END AS name_date,
       CASE WHEN NOT matches THEN NULL
            WHEN feed IN ('unit_dispatch', 'dispatch_intervals') THEN parsed - 1
            ELSE parsed END AS covered_date,
       CASE WHEN NOT matches THEN NULL WHEN correction = '' THEN 1 ELSE CAST(correction AS INTEGER) END AS revision
FROM named
"""


def file_covered_days(feed_files: DataFrame) -> DataFrame:
    """Delivery date, covered trading day and correction number read from each file name.

    Daily files cover the day before their delivery date; register snapshots cover their
    own date.
    """
    name_date = file_name_date("file_name", "feed")
    covered = F.when(F.col("feed").isin(*config.DAILY_FEEDS), F.date_sub(name_date, 1)).otherwise(name_date)
    return feed_files.select(
        "file_id",
        "feed",
        "file_name",
        name_date.alias("name_date"),
        covered.alias("covered_date"),
        file_revision("file_name", "feed").alias("revision"),
    )


def late_rows(raw_prices: DataFrame, raw_dispatch: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Rows that belong to a trading day other than their file's covered day, per file and day.

    Rows are first counted per (file, trading day), so only that small result meets the
    manifest.
    """
    rows = raw_prices.select("file_id", "interval_datetime").unionByName(
        raw_dispatch.select("file_id", "interval_datetime")
    )
    per_day = (
        rows.where(F.col("interval_datetime").isNotNull())
        .groupBy("file_id", trading_day("interval_datetime").alias("trading_day"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    covered = (
        file_covered_days(feed_files).where(F.col("covered_date").isNotNull()).select("file_id", "feed", "covered_date")
    )
    return (
        per_day.join(covered, "file_id", "inner")
        .where(F.col("trading_day") != F.col("covered_date"))
        .select(
            "feed",
            "file_id",
            "covered_date",
            "trading_day",
            F.datediff("trading_day", "covered_date").alias("days_off"),
            "row_count",
        )
    )


def file_load_summary(raw_prices: DataFrame, raw_dispatch: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Rows, rejects and the span and entities of accepted rows for every price or dispatch file."""
    prices = raw_prices.select(
        "file_id",
        price_reject_reason().alias("reason"),
        canonical_code("region_id").alias("entity"),
        "interval_datetime",
    )
    dispatch = raw_dispatch.select(
        "file_id",
        dispatch_reject_reason().alias("reason"),
        canonical_code("duid").alias("entity"),
        "interval_datetime",
    )
    accepted = F.col("reason").isNull()
    summary = (
        prices.unionByName(dispatch)
        .groupBy("file_id")
        .agg(
            F.count(F.lit(1)).alias("rows_total"),
            F.count_if(~accepted).alias("rows_rejected"),
            F.count_if(F.col("reason") == MALFORMED).alias("rows_malformed"),
            F.count_distinct(F.when(accepted, F.col("entity"))).alias("entities"),
            F.min(F.when(accepted, F.col("interval_datetime"))).alias("first_interval"),
            F.max(F.when(accepted, F.col("interval_datetime"))).alias("last_interval"),
        )
    )
    files = feed_files.select("file_id", "feed", "file_name")
    return summary.join(files, "file_id", "inner").select(
        "file_id",
        "feed",
        "file_name",
        "rows_total",
        "rows_rejected",
        "rows_malformed",
        "entities",
        "first_interval",
        "last_interval",
    )


# Reference SQL (DuckDB, over the manifest registered as ``feed_files``) stating what
# :func:`delivery_check` returns with its default parameters; tests compare the two.
DELIVERY_CHECK_SQL = r"""
WITH files AS (
    SELECT feed, array_to_string(string_split(file_path, '/')[1:3], '/') AS source,
           lower(file_name) AS name, landed_at
    FROM feed_files
    WHERE feed IN ('unit_dispatch', 'dispatch_intervals')
),
firsts AS (
    SELECT feed, source,
           CAST(try_strptime(substr(name, length(feed) + 2, 10), '%Y-%m-%d') AS DATE) AS delivery_date,
           min(landed_at) AS first_landed_at
    FROM files
    WHERE regexp_matches(name, '^' || feed || '_[0-9]{4}-[0-9]{2}-[0-9]{2}[.]csv$')
    GROUP BY ALL
),
calendar AS (
    SELECT feed, source,
           CAST(unnest(generate_series(DATE '2024-07-30', DATE '2024-09-09', INTERVAL 1 DAY)) AS DATE) AS delivery_date
    FROM (SELECT DISTINCT feed, source FROM files)
),
due AS (
    SELECT c.*, (CAST(c.delivery_date AS TIMESTAMP) + INTERVAL 9 HOUR - INTERVAL 10 HOUR) AT TIME ZONE 'UTC' AS deadline,
           f.first_landed_at
    FROM calendar c
    LEFT JOIN firsts f USING (feed, source, delivery_date)
)
SELECT feed, source, delivery_date, delivery_date - 1 AS covered_date,
       timezone('UTC', first_landed_at) AS first_landed_at,
       CASE WHEN first_landed_at IS NOT NULL AND first_landed_at <= deadline THEN 'on_time'
            WHEN first_landed_at IS NOT NULL THEN 'late'
            WHEN TIMESTAMPTZ '2024-09-12 00:00:00+00' > deadline THEN 'missing'
            ELSE 'pending' END AS status
FROM due
"""


def daily_arrivals(files: DataFrame) -> DataFrame:
    """Manifest rows reduced to (feed, source, delivery_date, landed_at).

    ``delivery_date`` is set for daily files only (a correction ``_rN`` is not one); every
    other file keeps a NULL date, so it still registers its landing folder.
    """
    daily = is_daily_file("file_name", "feed")
    return files.select(
        "feed",
        landing_source("file_path").alias("source"),
        F.when(daily, file_name_date("file_name", "feed")).alias("delivery_date"),
        "landed_at",
    )


def delivery_status(
    arrivals: DataFrame,
    start: dt.date = DEFAULT_DELIVERY_START,
    end: dt.date = DEFAULT_DELIVERY_END,
    as_of: RunTime = DEFAULT_AS_OF,
    deadline: dt.time = config.DELIVERY_DEADLINE,
    feeds: Iterable[str] = config.DAILY_FEEDS,
) -> DataFrame:
    """Status per (feed, folder, delivery date) from arrivals of :func:`daily_arrivals` shape.

    ``arrivals`` may already be reduced to the earliest ``landed_at`` per (feed, source,
    delivery_date).  The calendar is generated per (feed, folder) with
    ``explode(sequence(...))``; the earliest arrival of each day's daily file is joined
    to it, so a re-sent file counts by its first arrival.
    """
    arrivals = arrivals.where(F.col("feed").isin(*feeds))
    sources = arrivals.select("feed", "source").distinct()
    calendar = sources.withColumn(
        "delivery_date",
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))),
    )
    first = (
        arrivals.where(F.col("delivery_date").isNotNull())
        .groupBy("feed", "source", "delivery_date")
        .agg(F.min("landed_at").alias("first_landed_at"))
    )
    due = market_deadline("delivery_date", deadline)
    status = (
        F.when(F.col("first_landed_at").isNotNull() & (F.col("first_landed_at") <= due), F.lit("on_time"))
        .when(F.col("first_landed_at").isNotNull(), F.lit("late"))
        .when(run_time(as_of) > due, F.lit("missing"))
        .otherwise(F.lit("pending"))
    )
    return calendar.join(first, ["feed", "source", "delivery_date"], "left").select(
        "feed",
        "source",
        "delivery_date",
        F.date_sub("delivery_date", 1).alias("covered_date"),
        "first_landed_at",
        status.alias("status"),
    )


def delivery_check(
    feed_files: DataFrame,
    start: dt.date = DEFAULT_DELIVERY_START,
    end: dt.date = DEFAULT_DELIVERY_END,
    as_of: RunTime = DEFAULT_AS_OF,
    deadline: dt.time = config.DELIVERY_DEADLINE,
    feeds: Iterable[str] = config.DAILY_FEEDS,
) -> DataFrame:
    """Status of every expected daily file per feed, landing folder and delivery date."""
    return delivery_status(daily_arrivals(feed_files), start, end, as_of, deadline, feeds)


def revision_changes(raw_dispatch: DataFrame, feed_files: DataFrame) -> DataFrame:
    """For each file that repeats keys delivered earlier, how many repeated values changed.

    The value in force before a file landed is the key's value in the latest earlier file
    (arrival, then name, then path).  The window is per (unit, interval), so it only spans
    the few files that carry one key.
    """
    per_file = keep_first(
        valid_dispatch(raw_dispatch),
        ["file_id", "duid", "interval_datetime"],
        [F.col("dispatch_mw").desc_nulls_last()],
    )
    by_key = Window.partitionBy("duid", "interval_datetime").orderBy(
        "ingestion_timestamp", "source_file_name", "source_file_path"
    )
    prior = per_file.withColumn("_prior_file", F.lag("file_id").over(by_key)).withColumn(
        "_prior_mw", F.lag("dispatch_mw").over(by_key)
    )
    repeated = prior.where(F.col("_prior_file").isNotNull())
    changed = ~F.col("dispatch_mw").eqNullSafe(F.col("_prior_mw"))
    summary = repeated.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("keys_repeated"),
        F.count_if(changed).alias("keys_changed"),
        F.max(F.when(changed, F.abs(F.col("dispatch_mw") - F.col("_prior_mw")))).alias("max_abs_change_mw"),
    )
    files = feed_files.select("file_id", "file_name")
    return summary.join(files, "file_id", "inner").select(
        "file_id", "file_name", "keys_repeated", "keys_changed", "max_abs_change_mw"
    )


def column_null_rates(
    split_tables: dict[str, DataFrame], feed_files: DataFrame
) -> DataFrame:
    """NULL and NaN counts of every column of each split feed table, per landed file.

    ``split_tables`` maps a feed name to its table of split lines (``file_id`` plus data
    columns and ``bad_record``).  Each table is measured in one aggregation per file.
    """
    parts = []
    for feed, table in split_tables.items():
        columns = [f for f in table.schema.fields if f.name != "file_id"]
        aggs = [F.count(F.lit(1)).alias("rows")]
        stack_items = []
        for f in columns:
            aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n_{f.name}"))
            if f.dataType.simpleString() == "double":
                aggs.append(F.count_if(F.isnan(f.name)).alias(f"x_{f.name}"))
                nan = f"x_{f.name}"
            else:
                nan = "CAST(0 AS BIGINT)"
            stack_items.append(f"'{f.name}', n_{f.name}, {nan}")
        per_file = table.groupBy("file_id").agg(*aggs)
        long = per_file.select(
            "file_id",
            "rows",
            F.expr(f"stack({len(columns)}, {', '.join(stack_items)}) AS (column_name, null_rows, nan_rows)"),
        )
        parts.append(long.withColumn("_table_feed", F.lit(feed)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    files = feed_files.select("file_id", "feed")
    return out.join(files, "file_id", "inner").select(
        "feed",
        "file_id",
        "column_name",
        "rows",
        "null_rows",
        "nan_rows",
        (F.col("null_rows") / F.col("rows")).alias("null_share"),
    )
