"""Layer tables stored as Parquet folders under one root.

* Raw tables are append-only.  A file is identified by its path: paths already present in
  the partitions a batch touches are skipped, so loading a file twice adds nothing.
* Clean and monthly tables are partitioned by day and by month.  A refresh replaces only
  the partitions it is asked for (dynamic partition overwrite) and clears requested
  partitions that came out empty, leaving every other partition's files untouched.
* The register tables are unpartitioned.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger import schemas


#: Spark's folder name for rows whose partition column is NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

#: Raw rows that a load may have to be gathered by day before it is written: some 64 MB when shuffled.
GATHERED_ROWS = 2_000_000


@dataclass(frozen=True)
class Table:
    """A layer table: its name, schema and partition column."""

    name: str
    schema: T.StructType
    partition: str | None = None


LANDED_FILES = Table("bronze.feed_files", schemas.FEED_FILES)
HELD_FILES = Table("gate.held_files", schemas.HELD_FILES)
WITHDRAWN_FILES = Table("withdrawn.feed_files", schemas.FEED_FILES)
WITHDRAWN_DISPATCH = Table("withdrawn.unit_dispatch", schemas.BRONZE_DISPATCH, "interval_date")
BRONZE_PRICES = Table("bronze.dispatch_intervals", schemas.BRONZE_PRICES, "interval_date")
BRONZE_DISPATCH = Table("bronze.unit_dispatch", schemas.BRONZE_DISPATCH, "interval_date")
BRONZE_REGISTER = Table("bronze.reference_generators", schemas.BRONZE_REGISTER)
SILVER_PRICES = Table("silver.dispatch_intervals", schemas.SILVER_PRICES, "interval_date")
SILVER_DISPATCH = Table("silver.unit_dispatch", schemas.SILVER_DISPATCH, "interval_date")
SILVER_GENERATORS = Table("silver.reference_generators", schemas.SILVER_GENERATORS)
QUARANTINE = Table("quarantine", schemas.QUARANTINE_TABLE, "interval_date")
#: Units with more than one row in the clean register.
REPEATED_UNITS = Table("checks.repeated_units", schemas.struct("duid string, row_count bigint"))
#: Days on which each unit has clean dispatch rows, so that a changed unit's days are found without reading them all.
UNIT_DAYS = Table("silver.unit_days", schemas.struct("duid string, interval_date date"), "interval_date")
GOLD_PRICE_SUMMARY = Table("gold.regional_price_summary", schemas.GOLD_PRICE_SUMMARY, "report_month")
GOLD_GENERATION_MIX = Table("gold.generation_mix", schemas.GOLD_GENERATION_MIX, "report_month")
GOLD_TOP_GENERATORS = Table("gold.top_generators", schemas.GOLD_TOP_GENERATORS, "report_month")
PUBLISHED_REPORTS = Table("published.month_reports", schemas.PUBLISHED_REPORTS, "report_month")

#: Day partitions that are being replaced by rows made from them: written aside, then swapped in.
REWRITES = Table("rewrites", schemas.REWRITES)

ALL_TABLES = (
    BRONZE_PRICES,
    BRONZE_DISPATCH,
    BRONZE_REGISTER,
    SILVER_PRICES,
    SILVER_DISPATCH,
    SILVER_GENERATORS,
    QUARANTINE,
    GOLD_PRICE_SUMMARY,
    GOLD_GENERATION_MIX,
    GOLD_TOP_GENERATORS,
)


def quarantine_of(feed: str) -> Table:
    """One feed's part of the quarantine: a partition of the whole table, which holds the feed's days."""
    fields = [f for f in QUARANTINE.schema.fields if f.name != "feed"]
    return Table(f"{QUARANTINE.name}.feed={feed}", T.StructType(fields), QUARANTINE.partition)


def table_path(root: str, table: Table) -> str:
    return f"{root}/{table.name.replace('.', '/')}"


def read_table(
    spark: SparkSession,
    root: str,
    table: Table,
    partitions: Iterable | None = None,
    with_file: bool = False,
) -> DataFrame:
    """Read a layer table in its declared column order.

    With ``partitions``, only those values of the partition column are read (the filter
    reaches the scan as a partition filter, so other folders are never listed).  A table
    that was never written reads as empty.  ``with_file`` adds each row's data file and its size,
    as ``stored_file`` and ``stored_bytes``.
    """
    path = table_path(root, table)
    try:
        df = spark.read.schema(table.schema).parquet(path)
        if with_file:
            df = df.select("*", F.col("_metadata.file_path").alias("stored_file"), F.col("_metadata.file_size").alias("stored_bytes"))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        df = spark.createDataFrame([], table.schema)
        if with_file:
            df = df.select("*", F.lit(None).cast("string").alias("stored_file"), F.lit(None).cast("long").alias("stored_bytes"))
    if partitions is not None:
        values = list(partitions)
        keep = F.col(table.partition).isin([v for v in values if v is not None])
        if any(v is None for v in values):
            keep = keep | F.col(table.partition).isNull()
        df = df.where(keep)
    return df.select(*schemas.names(table.schema), *(["stored_file", "stored_bytes"] if with_file else []))


def read_accepted(spark: SparkSession, root: str, table: Table, partitions: Iterable | None = None) -> DataFrame:
    """Rows of a raw table without those of files that the quality gate holds back."""
    rows = read_table(spark, root, table, partitions)
    held = read_table(spark, root, HELD_FILES).select(F.col("file_path").alias("source_file_path"))
    return rows if held.isEmpty() else rows.join(F.broadcast(held), "source_file_path", "left_anti").select(*rows.columns)


def _observed(counter: Observation, empty: dict) -> dict:
    """Metrics of an observed write, or ``empty`` when the write had no rows.

    Adaptive execution replaces a plan it proves empty with an empty relation, dropping
    the node that collects the metrics; Spark then has no metrics row to return.
    """
    try:
        return counter.get
    except Py4JJavaError as err:
        if "toPyRow" not in str(err):
            raise
        return empty


def _conform(df: DataFrame, table: Table) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in table.schema.fields])


def _writer(df: DataFrame, table: Table):
    if table.partition:
        df = df.hint("rebalance", table.partition)
    return df.write


def create_if_absent(spark: SparkSession, root: str, table: Table) -> None:
    """Create an empty table with its declared columns; one that is there keeps its rows."""
    writer = spark.createDataFrame([], table.schema).write.mode("ignore")
    (writer.partitionBy(table.partition) if table.partition else writer).parquet(table_path(root, table))


def append_new_files(spark: SparkSession, df: DataFrame, root: str, table: Table) -> int:
    """Append raw rows of files whose ``source_file_path`` the table does not hold yet.

    Files that were withdrawn stay out.  Rewrites of the table that were cut short are finished first.

    The days that the incoming rows fall on are collected, one value per day, so the check reads
    one column of those day folders alone.  The paths found are broadcast, one per file.  A small load is
    gathered by day, to leave few files.  In a large one each task writes its rows to their days as it reads
    them, without a shuffle or a sort (see :func:`gridledger.session.use_market_session`).  Returns the
    number of rows added.
    """
    finish_rewrites(spark, root, table)
    incoming = _conform(df, table)
    counts = incoming.groupBy(table.partition).count().collect() if table.partition else None
    existing = read_table(spark, root, table, None if counts is None else [r[0] for r in counts])
    withdrawn = read_table(spark, root, WITHDRAWN_FILES).select("file_path")
    loaded = existing.select("source_file_path").union(withdrawn).distinct()
    fresh = incoming.join(F.broadcast(loaded), "source_file_path", "left_anti").select(*schemas.names(table.schema))
    counter = Observation()
    fresh = fresh.observe(counter, F.count(F.lit(1)).alias("rows"))
    large = counts is not None and sum(r["count"] for r in counts) > GATHERED_ROWS
    writer = (fresh.write if large else _writer(fresh, table)).mode("append")
    if table.partition:
        writer = writer.partitionBy(table.partition)
    writer.parquet(table_path(root, table))
    return int(_observed(counter, {"rows": 0})["rows"])


def append_manifest(spark: SparkSession, feed_files: DataFrame, root: str) -> None:
    """Store the manifest rows of files whose path the stored manifest lacks."""
    stored = read_table(spark, root, LANDED_FILES).select("file_path")
    fresh = _conform(feed_files, LANDED_FILES).join(stored, "file_path", "left_anti")
    _conform(fresh, LANDED_FILES).write.mode("append").parquet(table_path(root, LANDED_FILES))


def overwrite_partitions(
    spark: SparkSession,
    df: DataFrame,
    root: str,
    table: Table,
    partitions: Iterable | None = None,
    pieces: Column | None = None,
    together: bool = False,
) -> int:
    """Replace the partitions present in ``df``; also clear requested ``partitions`` it lacks.

    Partitions neither present nor requested keep their files byte for byte.  With ``pieces``, a
    partition gets at most one file for each value of it.  ``together`` says that each task of ``df`` holds
    rows of few partitions already, so they are written without a shuffle.  Returns the number of rows written.
    """
    counter = Observation()
    dealt = df if pieces is None else df.repartition(table.partition, pieces)
    out = _conform(dealt, table).observe(
        counter,
        F.count(F.lit(1)).alias("rows"),
        F.collect_set(F.coalesce(F.col(table.partition).cast("string"), F.lit(NULL_PARTITION))).alias("written"),
    )
    writer = out.write if pieces is not None or together else _writer(out, table)
    (
        writer.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(table.partition)
        .parquet(table_path(root, table))
    )
    result = _observed(counter, {"rows": 0, "written": []})
    if partitions is not None:
        written = set(result["written"])
        empty = sorted({NULL_PARTITION if p is None else str(p) for p in partitions} - written)
        if empty:
            clear_partitions(spark, root, table, empty)
    return int(result["rows"])


def clear_partitions(spark: SparkSession, root: str, table: Table, values: list[str]) -> None:
    """Empty those of the given partitions that exist, with a static ``INSERT OVERWRITE`` of no rows."""
    name = f"gridledger_clear_{uuid.uuid4().hex[:12]}"
    data_cols = [f for f in table.schema.fields if f.name != table.partition]
    part_field = next(f for f in table.schema.fields if f.name == table.partition)
    col_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols)
    path = table_path(root, table)
    spark.sql(
        f"CREATE TABLE {name} ({col_ddl}, `{part_field.name}` {part_field.dataType.simpleString()}) "
        f"USING parquet PARTITIONED BY (`{part_field.name}`) LOCATION '{path}'"
    )
    empty = f"{name}_empty"
    spark.createDataFrame([], T.StructType(data_cols)).createOrReplaceTempView(empty)
    try:
        spark.catalog.recoverPartitions(name)
        literal = "DATE" if isinstance(part_field.dataType, T.DateType) else ""
        existing = {row[0].split("=", 1)[1] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()}
        for value in existing.intersection(values):
            constant = "NULL" if value == NULL_PARTITION else f"{literal}'{value}'"
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION (`{part_field.name}` = {constant}) "
                f"SELECT * FROM {empty}"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.dropTempView(empty)


def replace_partitions(spark: SparkSession, df: DataFrame, root: str, table: Table, partitions: Iterable, pieces: Column | None = None) -> None:
    """Replace ``partitions`` by rows that are made from the table itself, so that a stopped run loses and doubles none.

    The rows are written aside and noted before the first partition is touched.  A run that stops
    later is finished from there by `finish_rewrites`, which each load and rewrite of the table calls.
    """
    name = uuid.uuid4().hex
    overwrite_partitions(spark, df, f"{root}/rewritten/{name}", table, pieces=pieces)
    values = [None if p is None else str(p) for p in partitions]
    note = spark.createDataFrame([(table.name, name, values, False)], REWRITES.schema)
    note.coalesce(1).write.mode("append").parquet(table_path(root, REWRITES))
    finish_rewrites(spark, root, table)


def finish_rewrites(spark: SparkSession, root: str, table: Table) -> None:
    """Swap in the partitions of rewrites that were noted but not finished; doing so twice changes nothing."""
    notes = read_table(spark, root, REWRITES).where(F.col("table_name") == table.name).collect()
    done = {r.rewrite for r in notes if r.finished}
    for note in (r for r in notes if not r.finished and r.rewrite not in done):
        rows = read_table(spark, f"{root}/rewritten/{note.rewrite}", table, with_file=True)
        overwrite_partitions(spark, rows, root, table, note.partitions, F.col("stored_file"))
        end = spark.createDataFrame([(table.name, note.rewrite, note.partitions, True)], REWRITES.schema)
        end.coalesce(1).write.mode("append").parquet(table_path(root, REWRITES))


def partition_files(spark: SparkSession, root: str, table: Table) -> DataFrame:
    """Rows, data files and stored bytes of each partition; only file footers are read."""
    files = read_table(spark, root, table, with_file=True).groupBy(table.partition, "stored_file").agg(
        F.count("*").alias("rows"), F.max("stored_bytes").alias("bytes")
    )
    return files.groupBy(table.partition).agg(F.sum("rows").alias("row_count"), F.count("*").alias("files"), F.sum("bytes").alias("bytes"))


def overwrite_table(df: DataFrame, root: str, table: Table) -> int:
    """Replace an unpartitioned table."""
    counter = Observation()
    out = _conform(df, table).observe(counter, F.count(F.lit(1)).alias("rows"))
    out.write.mode("overwrite").parquet(table_path(root, table))
    return int(_observed(counter, {"rows": 0})["rows"])


def guard_not_null(df: DataFrame, columns: Iterable[str], what: str) -> DataFrame:
    """Make any write of ``df`` fail if one of ``columns`` is NULL.

    Parquet accepts a declared NOT NULL without enforcing it, so the check is part of the
    written plan itself: the task that meets such a row raises, the job aborts and its
    output is never committed.  No extra pass over the data is needed.
    """
    columns = list(columns)
    return df.select(
        *[
            F.coalesce(F.col(c), F.raise_error(F.lit(f"{what}: refusing to write a NULL {c}"))).alias(c)
            if c in columns
            else F.col(c)
            for c in df.columns
        ]
    )
