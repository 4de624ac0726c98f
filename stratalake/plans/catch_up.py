"""Catching up after missed or failed months: only batches whose gold rows differ from the delivered files are loaded.

Beside the fact lies a list of the deliveries that each loaded batch was built
from.  It is written after the batch, so a batch whose load stopped midway
still counts as outdated and is replaced by the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.plans import jobs
from stratalake.sinks.tables import BATCH, Batch, batch_filter, overwrite_batches, path_exists
from stratalake.sources.deliveries import FILE_KEY, latest_parquet_deliveries


def _loaded_path(lake: jobs.Lake) -> str:
    return lake.path("loaded", "fact_trip")


def batch_states(spark: SparkSession, lake: jobs.Lake, deliveries: DataFrame) -> DataFrame:
    """One row per batch with a Parquet delivery: its status, and the file names whose latest delivery is not in the fact.

    A batch is ``missing`` if nothing of it was ever loaded, ``stale`` if a
    file was corrected or added since, else ``current``.  Error bodies count
    for nothing.
    """
    latest = latest_parquet_deliveries(deliveries).select(*FILE_KEY, "landed_file_id")
    path = _loaded_path(lake)
    loaded = (spark.read.schema(latest.schema).parquet(path) if path_exists(spark, path) else latest.limit(0))
    known = loaded.select(*FILE_KEY, F.col("landed_file_id").alias("loaded_file_id"))
    ever = loaded.select(*BATCH).distinct().withColumn("ever", F.lit(True))
    new = F.count_if(~F.col("landed_file_id").eqNullSafe(F.col("loaded_file_id")))
    return (latest.join(known, FILE_KEY, "left").groupBy(*BATCH).agg(new.alias("new_files")).join(ever, BATCH, "left")
            .select(*BATCH, F.when(F.col("ever").isNull(), "missing").when(F.col("new_files") > 0, "stale").otherwise("current").alias("status"),
                    "new_files"))


def _fact_rows(spark: SparkSession, lake: jobs.Lake) -> dict[Batch, int]:
    if not path_exists(spark, lake.gold("fact_trip")):
        return {}
    return {(r["batch_year"], r["batch_month"]): r["count"] for r in jobs.read_fact(spark, lake).groupBy(*BATCH).count().collect()}


def catch_up(spark: SparkSession, lake: jobs.Lake, deliveries: DataFrame, trips: DataFrame) -> DataFrame:
    """Loads the missing and stale batches from their delivered files into the fact, one after the other.

    Current batches are not written.  Returns the states before the run with
    the fact rows of every batch before and after it.
    """
    states = [tuple(r) for r in batch_states(spark, lake, deliveries).orderBy(*BATCH).collect()]  # one row per month
    before = _fact_rows(spark, lake)
    outdated = [(year, month) for year, month, status, _ in states if status != "current"]
    if outdated:
        jobs.land_deliveries(spark, lake, deliveries, trips.where(batch_filter(outdated)))
        jobs.build_silver(spark, lake, outdated)
        jobs.validate_silver(spark, lake, outdated, strict=True)
        latest = latest_parquet_deliveries(deliveries).select(*FILE_KEY, "landed_file_id")
        for batch in outdated:
            jobs.load_fact(spark, lake, [batch])
            overwrite_batches(latest, _loaded_path(lake), [batch])
    after = _fact_rows(spark, lake)
    return spark.createDataFrame([(*s, before.get(s[:2], 0), after.get(s[:2], 0)) for s in states],
                                 "batch_year int, batch_month int, status string, new_files bigint, rows_before bigint, rows_after bigint")
