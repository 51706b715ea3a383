"""The layer tables under their names in the catalog, for queries in SQL."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from gridledger.sources import tables as T

#: What each table holds; also the tables that are declared.
COMMENTS = {
    T.BRONZE_PRICES: "Regional prices and demand as sent, one row per line of a file",
    T.BRONZE_DISPATCH: "Dispatch of generating units as sent, one row per line of a file",
    T.BRONZE_REGISTER: "Snapshots of the generator register as sent",
    T.SILVER_PRICES: "Valid prices, the newest row of each region and interval",
    T.SILVER_DISPATCH: "Valid dispatch with energy and register data, the newest row of each unit and interval",
    T.SILVER_GENERATORS: "The current register, one row per unit",
    T.GOLD_PRICE_SUMMARY: "Price statistics per month and region",
    T.GOLD_GENERATION_MIX: "Energy per month, region and fuel",
    T.GOLD_TOP_GENERATORS: "Energy per month and unit",
}


def catalog_name(table: T.Table, prefix: str = "") -> str:
    """`database.table`; a prefix keeps several sets of tables apart."""
    return prefix + table.name


def create_tables(spark: SparkSession, root: str, prefix: str = "") -> None:
    """Declare the layer tables stored under `root`, with column types, partitions and comments.

    Tables that are declared already stay as they are, and so do stored rows.
    """
    for table, comment in COMMENTS.items():
        T.create_if_absent(spark, root, table)
        name = catalog_name(table, prefix)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema.fields)
        parts = f"PARTITIONED BY (`{table.partition}`)" if table.partition else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {parts} COMMENT '{comment}' LOCATION '{T.table_path(root, table)}'")


def show_loads(spark: SparkSession, prefix: str = "", tables: Iterable[T.Table] = COMMENTS) -> None:
    """Make queries on the declared tables see partitions and files that were written since."""
    for table in tables:
        name = catalog_name(table, prefix)
        if table.partition:
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        spark.catalog.refreshTable(name)


def partition_rows(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Rows per partition as SQL sees them: table_name, partition_value (null without partitions) and row_count."""
    counts = []
    for table in COMMENTS:
        value = f"CAST(`{table.partition}` AS STRING)" if table.partition else "CAST(NULL AS STRING)"
        counts.append(f"SELECT '{table.name}' AS table_name, {value} AS partition_value, count(*) AS row_count FROM {catalog_name(table, prefix)} GROUP BY 1, 2")
    return spark.sql(" UNION ALL ".join(counts))
