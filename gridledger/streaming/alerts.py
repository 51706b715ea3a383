"""Price-limit alerts raised as price files land.

Each micro-batch of landed price files is validated like the clean price table and every
valid row at or beyond the cap or floor becomes an alert; nothing is deduplicated, so a
re-sent or corrected file alerts again.  Alerts of batch ``n`` are written to the sink's
partition ``batch_id=n`` by overwrite, so a batch replayed after a crash replaces its own
alerts instead of adding them twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger import config, schemas
from gridledger.plans.silver import valid_prices
from gridledger.session import use_market_session
from gridledger.sources import feeds
from gridledger.sources import tables as T
from gridledger.streaming import landing as L

PRICE_ALERTS = T.Table(
    "alerts.price_limits",
    schemas.struct(
        "region_id string, interval_datetime timestamp_ntz, rrp double, limit_hit string, "
        "file_id bigint, alerted_at timestamp, batch_id bigint"
    ),
    "batch_id",
)


def limit_alerts(raw_prices: DataFrame, cap: float = config.PRICE_CAP, floor: float = config.PRICE_FLOOR) -> DataFrame:
    """Valid raw price rows at or beyond a limit, flagged ``cap`` or ``floor``."""
    rrp = F.col("rrp")
    hit = F.when(rrp >= F.lit(cap), F.lit("cap")).when(rrp <= F.lit(floor), F.lit("floor"))
    return (
        valid_prices(raw_prices)
        .withColumn("limit_hit", hit)
        .where(F.col("limit_hit").isNotNull())
        .select(
            "region_id",
            "interval_datetime",
            "rrp",
            "limit_hit",
            "file_id",
            F.col("ingestion_timestamp").alias("alerted_at"),
        )
    )


def alert_batch(landing: str, root: str, cap: float, floor: float, archive: str | None = None) -> Callable[[DataFrame, int], None]:
    """A micro-batch handler that writes the alerts of newly landed price files."""

    def alert(files: DataFrame, batch_id: int) -> None:
        spark = files.sparkSession
        use_market_session(spark)
        batch = L.batch_of_files(spark, landing, files.where(F.col("feed") == config.FEED_PRICES), archive)
        out = limit_alerts(feeds.bronze_price_rows(batch), cap, floor).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        T.overwrite_partitions(spark, out, root, PRICE_ALERTS, [batch_id])

    return alert


def stream_price_limit_alerts(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    cap: float = config.PRICE_CAP,
    floor: float = config.PRICE_FLOOR,
    max_files: int | None = None,
    every: str | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Append alerts for newly landed price files; returns every alert so far.

    ``archive`` names the archive to which another job moves loaded files, if one does.
    """
    handler = alert_batch(landing, root, cap, floor, archive)
    L.follow_manifest(spark, landing, handler, checkpoint, "stream_price_limit_alerts", max_files, every)
    return T.read_table(spark, root, PRICE_ALERTS).drop("batch_id")
