"""Batches replaced in one step: written beside the old ones, then published through the catalog.

Every load writes its batches into a new folder.  Readers of the table name see
the folder that the catalog names for each batch, and that entry changes in a
single call, so they read the old batch or the new one, never a mix.  A load
that stops before leaves the old batches; its files are never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stratalake.sinks.tables import BATCH, Batch, create_schema, overwrite_batches, registered_at


def create_versioned_table(spark: SparkSession, table: str, root: str, like: DataFrame) -> None:
    """Registers a batch table without batches over a folder; an existing one is left as it is."""
    if registered_at(spark, table, root):
        return
    if spark.catalog.tableExists(table):
        raise ValueError(f"{table} stands for other files")
    create_schema(spark, table.split(".")[0])
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in like.drop(*BATCH).schema.fields)
    spark.sql(f"CREATE TABLE {table} ({columns}, batch_year INT, batch_month INT) USING parquet "
              f"PARTITIONED BY ({', '.join(BATCH)}) LOCATION '{root}'")


def stage_batches(rows: DataFrame, root: str, batches: list[Batch]) -> str:
    """Writes a new version of the batches in one job and returns its folder; no reader sees it yet."""
    version = f"{root.rstrip('/')}/version-{uuid.uuid4().hex}"
    overwrite_batches(rows, version, batches)
    return version


def publish_batches(spark: SparkSession, table: str, version: str, batches: list[Batch]) -> None:
    """Points the table to the staged version, one catalog change for each batch."""
    known = {tuple(r) for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    for year, month in batches:
        part, folder = f"PARTITION (batch_year = {year}, batch_month = {month})", f"{version}/batch_year={year}/batch_month={month}"
        change = f"{part} SET LOCATION" if (f"batch_year={year}/batch_month={month}",) in known else f"ADD {part} LOCATION"
        spark.sql(f"ALTER TABLE {table} {change} '{folder}'")
    spark.catalog.refreshTable(table)
