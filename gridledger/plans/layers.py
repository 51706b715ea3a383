"""All layers of one landed batch, built lazily as DataFrames.

``Layers`` wires raw rows into the clean and monthly builders so that every query reads
the same definitions.  Nothing is computed until a query result is used.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gridledger.plans import gold, quality, silver
from gridledger.plans.runtime import RunTime, latest_arrival
from gridledger.session import use_market_session
from gridledger.sources import feeds


class Layers:
    def __init__(self, batch: feeds.LandedBatch, run_ts: RunTime | None = None):
        self.batch = batch
        self.run_ts = latest_arrival(batch.feed_files) if run_ts is None else run_ts

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, run_ts: RunTime | None = None) -> "Layers":
        """Layers over a split landing stored as Parquet tables in ``folder``."""
        use_market_session(spark)
        return cls(feeds.read_split_landing(spark, folder), run_ts)

    @property
    def feed_files(self) -> DataFrame:
        return self.batch.feed_files

    # Raw layer, with the file id kept for per-file analyses.
    @cached_property
    def raw_prices(self) -> DataFrame:
        return feeds.bronze_price_rows(self.batch)

    @cached_property
    def raw_dispatch(self) -> DataFrame:
        return feeds.bronze_dispatch_rows(self.batch)

    @cached_property
    def raw_register(self) -> DataFrame:
        return feeds.bronze_register_rows(self.batch)

    @property
    def bronze_prices(self) -> DataFrame:
        return self.raw_prices.drop("file_id")

    @property
    def bronze_dispatch(self) -> DataFrame:
        return self.raw_dispatch.drop("file_id")

    @property
    def bronze_register(self) -> DataFrame:
        return self.raw_register.drop("file_id")

    # Clean layer.
    @cached_property
    def generator_history(self) -> DataFrame:
        return silver.generator_history(self.bronze_register)

    @cached_property
    def silver_generators(self) -> DataFrame:
        return silver.silver_generators(self.bronze_register, self.run_ts)

    @cached_property
    def silver_prices(self) -> DataFrame:
        return silver.silver_prices(self.bronze_prices, self.run_ts)

    @cached_property
    def deduplicated_dispatch(self) -> DataFrame:
        return silver.deduplicated_dispatch(self.bronze_dispatch)

    @cached_property
    def silver_dispatch(self) -> DataFrame:
        return silver.silver_dispatch(self.bronze_dispatch, self.silver_generators, self.run_ts)

    @cached_property
    def quarantine(self) -> DataFrame:
        return quality.quarantine_rows(self.bronze_prices, self.bronze_dispatch, self.bronze_register, self.feed_files)

    @cached_property
    def quality_checks(self) -> DataFrame:
        return quality.quality_gate(self.bronze_prices, self.bronze_dispatch, self.bronze_register)

    # Monthly layer.
    @cached_property
    def gold_price_summary(self) -> DataFrame:
        return gold.gold_price_summary(self.silver_prices, self.run_ts)

    @cached_property
    def gold_generation_mix(self) -> DataFrame:
        return gold.gold_generation_mix(self.silver_dispatch, self.run_ts)

    @cached_property
    def gold_top_generators(self) -> DataFrame:
        return gold.gold_top_generators(self.silver_dispatch, self.run_ts)
