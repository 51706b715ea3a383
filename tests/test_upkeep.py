"""Loading CSV files, repairing and compacting raw tables, and declaring tables.

All feed content here is made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridledger import jobs, schemas
from gridledger.plans import pipeline, upkeep
from gridledger.session import use_market_session
from gridledger.sources import catalog, feeds
from gridledger.sources import tables as T
from helpers import spark_rows
from landings import write_split_landing

RUN = "2024-09-01 00:00:00"
MONTHLY = (T.BRONZE_DISPATCH, T.SILVER_DISPATCH, T.GOLD_GENERATION_MIX, T.GOLD_TOP_GENERATORS)


@pytest.fixture
def batch(spark, tmp_path):
    use_market_session(spark)
    write_split_landing(spark, str(tmp_path / "landing"))
    return feeds.read_split_landing(spark, str(tmp_path / "landing"))


def _content(spark, root, tables=MONTHLY):
    return {table.name: spark_rows(T.read_table(spark, root, table)) for table in tables}


@pytest.mark.parametrize("state", ["missing", "partial", "surplus"])
def test_damaged_files_are_loaded_again(spark, batch, tmp_path, state):
    root, whole = str(tmp_path / "damaged"), str(tmp_path / "whole")
    for place in (root, whole):
        pipeline.load_without_gate(spark, batch, place, RUN)
    rows = feeds.bronze_dispatch_rows(batch)
    broken = {"missing": rows.limit(0), "partial": rows.where("duid = 'UNIT2'"), "surplus": rows.union(rows)}[state]
    T.overwrite_partitions(spark, broken, root, T.BRONZE_DISPATCH, [dt.date(2024, 8, 1)])
    pipeline.reload_dispatch_days(spark, root, [dt.date(2024, 8, 1)], RUN)
    (found,) = upkeep.repair_raw_loads(spark, batch, root, RUN).collect()
    assert (found.file_id, found.state, found.rows_found, found.rows_landed, found.rows_after) == (4, state, {"missing": 0, "partial": 1, "surplus": 8}[state], 4, 4)
    assert _content(spark, root) == _content(spark, whole)
    assert [r.state for r in upkeep.repair_raw_loads(spark, batch, root, RUN).collect()] == ["ok"]


def _stored_files(spark, root):
    return {r.stored_file for r in T.read_table(spark, root, T.BRONZE_PRICES, with_file=True).collect()}


def test_small_files_are_merged_once(spark, batch, tmp_path):
    root = str(tmp_path / "tables")
    for file_id in (1, 2, 3):
        rows = feeds.bronze_price_rows(batch).where(F.col("file_id") == file_id)
        T.append_new_files(spark, rows, root, T.BRONZE_PRICES)
    before = _content(spark, root, [T.BRONZE_PRICES])
    found = {r.interval_date: tuple(r)[2:] for r in upkeep.compact_days(spark, root, T.BRONZE_PRICES).collect()}
    assert found == {dt.date(2024, 8, 1): (13, 3, 1), None: (1, 1, 1)}
    assert _content(spark, root, [T.BRONZE_PRICES]) == before
    files = _stored_files(spark, root)
    assert all(r.files_before == r.files_after for r in upkeep.compact_days(spark, root, T.BRONZE_PRICES).collect())
    assert _stored_files(spark, root) == files
    assert upkeep.compact_days(spark, str(tmp_path / "none"), T.BRONZE_PRICES).count() == 0


@pytest.mark.parametrize("step", [1, 2, 3])
def test_a_stopped_compaction_loses_and_doubles_no_row(spark, batch, tmp_path, monkeypatch, step):
    root = str(tmp_path / "tables")
    for file_id in (1, 2):
        T.append_new_files(spark, feeds.bronze_price_rows(batch).where(F.col("file_id") == file_id), root, T.BRONZE_PRICES)
    # The first write is the one aside, the second the swap.  Stop before the one, before or amid the other.
    write, calls = T.overwrite_partitions, []

    def stopping(spark, df, place, table, *rest, **named):
        calls.append(place)
        if len(calls) == min(step, 2):
            if step == 3:
                T.clear_partitions(spark, root, table, ["2024-08-01"])
            raise KeyboardInterrupt
        return write(spark, df, place, table, *rest, **named)

    monkeypatch.setattr(T, "overwrite_partitions", stopping)
    with pytest.raises(KeyboardInterrupt):
        upkeep.compact_days(spark, root, T.BRONZE_PRICES)
    monkeypatch.setattr(T, "overwrite_partitions", write)
    # The next load finishes the rewrite before it adds its rows.
    T.append_new_files(spark, feeds.bronze_price_rows(batch), root, T.BRONZE_PRICES)
    wanted = feeds.bronze_price_rows(batch).select(*schemas.names(schemas.BRONZE_PRICES))
    assert _content(spark, root, [T.BRONZE_PRICES])["bronze.dispatch_intervals"] == spark_rows(wanted)


def test_declared_tables_show_each_load(spark, batch, tmp_path):
    root = str(tmp_path / "tables")
    catalog.create_tables(spark, root, "upkeep_")
    assert catalog.partition_rows(spark, "upkeep_").where("partition_value is not null").count() == 0
    pipeline.load_without_gate(spark, batch, root, RUN)
    catalog.create_tables(spark, root, "upkeep_")
    catalog.show_loads(spark, "upkeep_")
    rows = {(r.table_name, r.partition_value): r.row_count for r in catalog.partition_rows(spark, "upkeep_").collect()}
    assert rows["bronze.dispatch_intervals", "2024-08-01"] == 13 and rows["bronze.dispatch_intervals", None] == 1
    assert {name: sum(n for (t, _), n in rows.items() if t == name) for name in {t for t, _ in rows}} == {
        t.name: n for t in catalog.COMMENTS if (n := T.read_table(spark, root, t).count())
    }
    day = spark.sql("SELECT * FROM upkeep_bronze.dispatch_intervals WHERE interval_date = DATE'2024-08-01'")
    assert "PartitionFilters: [isnotnull(interval_date" in day._jdf.queryExecution().executedPlan().toString()
    assert spark.catalog.getTable("upkeep_gold.generation_mix").description == catalog.COMMENTS[T.GOLD_GENERATION_MIX]


def test_a_row_without_its_unit_stops_the_write(spark, tmp_path):
    frame = spark.createDataFrame([("2024-08", None)], "report_month string, duid string")
    full = frame.select(*(F.col(f.name) if f.name in frame.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in T.GOLD_TOP_GENERATORS.schema.fields))
    with pytest.raises(Exception, match="refusing to write a NULL duid"):
        jobs._written(spark, full, T.GOLD_TOP_GENERATORS)
