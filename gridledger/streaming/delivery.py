"""Delivery status of the expected daily files, kept current as files land.

The manifest is read as a stream and reduced by a checkpointed streaming aggregation to
one state row per (feed, landing folder, delivery date) holding the first and latest
arrival; files that are not daily files register their folder under a NULL date.  The
state is bounded by folders times days, not by files.  Each trigger recomputes the
status table from the whole state (complete output mode) with the clock at the latest
arrival seen so far, so a pending day turns missing once the clock passes its deadline
and a late daily file turns a missing day late.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger import config, schemas
from gridledger.plans import files as file_checks
from gridledger.session import use_market_session
from gridledger.sources import tables as T
from gridledger.streaming import landing as L

DELIVERY_STATUS = T.Table(
    "state.delivery_status",
    schemas.struct(
        "feed string, source string, delivery_date date, covered_date date, first_landed_at timestamp, status string"
    ),
)


def _write_status(
    root: str, start: dt.date, end: dt.date, deadline: dt.time
) -> Callable[[DataFrame, int], None]:
    def write(state: DataFrame, batch_id: int) -> None:
        spark = state.sparkSession
        use_market_session(spark)
        # Read for the clock and twice for the status; without a copy each time updates the whole stored state.
        state = state.persist()
        try:
            clock = state.agg(F.unix_micros(F.max("last_landed_at")).alias("t")).first()["t"]
            if clock is not None:
                arrivals = state.select("feed", "source", "delivery_date", F.col("first_landed_at").alias("landed_at"))
                status = file_checks.delivery_status(arrivals, start, end, as_of=int(clock), deadline=deadline)
                T.overwrite_table(status, root, DELIVERY_STATUS)
        finally:
            state.unpersist()

    return write


def stream_delivery_status(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    start: dt.date = file_checks.DEFAULT_DELIVERY_START,
    end: dt.date = file_checks.DEFAULT_DELIVERY_END,
    deadline: dt.time = config.DELIVERY_DEADLINE,
    max_files: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Keep the delivery status table under ``root`` current; returns it as last written."""
    use_market_session(spark)
    state = (
        file_checks.daily_arrivals(L.stream_manifest(spark, landing, max_files))
        .groupBy("feed", "source", "delivery_date")
        .agg(F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"))
    )
    writer = (
        state.writeStream.outputMode("complete")
        .foreachBatch(_write_status(root, start, end, deadline))
        .option("checkpointLocation", f"{checkpoint}/stream_delivery_status")
        .queryName("stream_delivery_status")
    )
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    query = writer.start()
    if not every:
        query.awaitTermination()
    return T.read_table(spark, root, DELIVERY_STATUS)
