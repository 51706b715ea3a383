"""Rows of the fact feeds are dealt out once, and sorted only after that, whatever the size of the small sides."""

import pytest
from pyspark.sql import functions as F

from gridledger import schemas
from gridledger.operators.dedup import keep_first
from gridledger.operators.enrich import enrich_from_register
from gridledger.plans.checks import duplicate_keys
from gridledger.plans.silver import deduplicated_dispatch
from gridledger.session import use_market_session
from gridledger.sources import feeds
from gridledger.sources import tables as T
from gridledger.streaming import landing as L


def plan(df) -> list[str]:
    """Steps of the physical plan, the last first."""
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def steps(df, name: str) -> list[int]:
    return [i for i, line in enumerate(plan(df)) if f" {name} " in line.replace("(", " ").replace("[", " ")]


@pytest.fixture
def no_automatic_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("range_key", [None, "t"])
def test_rows_are_sorted_after_they_are_dealt_out(spark, range_key):
    rows = spark.range(60).select((F.col("id") % 3).alias("unit"), (F.col("id") % 5).alias("t"), "id")
    kept = keep_first(rows, ["unit", "t"], [F.col("id").desc()], range_key)
    assert len(steps(kept, "Exchange")) == 1
    assert max(steps(kept, "Sort")) < steps(kept, "Exchange")[0]
    assert {(r.unit, r.t): r.id for r in kept.collect()} == {(i % 3, i % 5): i for i in range(45, 60)}


def test_rows_are_dealt_out_without_the_names_of_their_files(spark):
    files = [(1, "a", "x"), (1, "b", None), (1, "b", "x"), (1, None, "z"), (None, "c", "z")]
    rows = [("2024-08-01 00:05:00", "U1", "NSW1", float(i), None, "wind", *file) for i, file in enumerate(files)]
    raw = spark.createDataFrame(rows, "t string, duid string, region_id string, dispatch_mw double, availability_mw double, fuel_type string, s long, source_file_name string, source_file_path string")
    raw = raw.select(F.col("t").cast("timestamp_ntz").alias("interval_datetime"), *raw.columns[1:6], F.timestamp_seconds("s").alias("ingestion_timestamp"), "source_file_name", "source_file_path", F.lit(None).cast("string").alias("_corrupt_record"))
    clean = deduplicated_dispatch(raw)
    sorts = [line for line in plan(clean) if "Sort [" in line and "duid" in line]
    assert sorts and not any("source_file" in line for line in sorts)
    for left, winner in ((5, 2), (2, 1), (1, 0)):
        row = deduplicated_dispatch(raw.where(F.col("dispatch_mw") < left)).first() if left < 5 else clean.first()
        assert (row.dispatch_mw, row.source_file_name, row.source_file_path) == (winner, *files[winner][1:])


@pytest.mark.parametrize("gathered, files", [(40, 1), (39, 4)])
def test_large_raw_loads_are_written_without_a_shuffle(spark, tmp_path, monkeypatch, gathered, files):
    use_market_session(spark)
    monkeypatch.setattr(T, "GATHERED_ROWS", gathered)
    columns = {f.name: F.lit(None).cast(f.dataType) for f in T.BRONZE_DISPATCH.schema.fields}
    columns["source_file_path"] = F.concat(F.lit("landed/"), F.col("id").cast("string"))
    columns["interval_date"] = F.date_add(F.lit("2024-08-01").cast("date"), (F.col("id") % 2).cast("int"))
    rows = spark.range(0, 40, 1, 4).select(*[value.alias(name) for name, value in columns.items()])
    assert T.append_new_files(spark, rows, str(tmp_path), T.BRONZE_DISPATCH) == 40
    # A shuffle by day gathers each day in one file; without it, each of the four tasks writes its own.
    assert [(r.row_count, r.files) for r in T.partition_files(spark, str(tmp_path), T.BRONZE_DISPATCH).collect()] == [(20, files)] * 2
    assert T.append_new_files(spark, rows, str(tmp_path), T.BRONZE_DISPATCH) == 0


def test_keys_seen_once_are_dropped_before_distinct_counts(spark):
    raw = [schemas.BRONZE_PRICES, schemas.BRONZE_DISPATCH, schemas.BRONZE_REGISTER]
    found = duplicate_keys(*[spark.createDataFrame([], schema).withColumn("file_id", F.lit(1)) for schema in raw])
    # A distinct count copies its rows in an Expand step; the first steps of a plan come last.
    assert len(steps(found, "Window")) == 3
    assert all(any(window > expand for window in steps(found, "Window")) for expand in steps(found, "Expand"))


def test_large_manifests_and_registers_leave_the_lines_in_place(spark, no_automatic_broadcast):
    files = spark.createDataFrame([], schemas.FEED_FILES)
    empty = {table: spark.createDataFrame([], L.split_schema(table)) for table in L.FEED_TABLES.values()}
    lines = feeds.bronze_dispatch_rows(feeds.LandedBatch(feed_files=files, **empty))
    register = spark.createDataFrame([], schemas.SILVER_GENERATORS)
    enriched = enrich_from_register(lines, register)
    assert not steps(enriched, "SortMergeJoin") and not steps(enriched, "Exchange")
