"""Tables kept beside the fact: batch summaries, a copy laid out for lookups, and trips with the zone labels of their day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.operators.history import labelled_as_of
from stratalake.operators.summaries import batch_summaries, run_estimates
from stratalake.plans.jobs import Lake
from stratalake.plans.loads import all_batches
from stratalake.plans.reports import fact, manifest
from stratalake.session import lake_root
from stratalake.sinks.layout import lookup_costs, write_along_curve
from stratalake.sinks.tables import Batch, overwrite_batches

TRIP_QUANTILES = {"duration_p50": ("trip_duration", 0.5), "duration_p90": ("trip_duration", 0.9),
                  "total_p50": ("total_amount", 0.5), "total_p90": ("total_amount", 0.9)}


def store_summaries(trips: DataFrame, path: str, batches: list[Batch]) -> None:
    """Renews the stored summaries of the given batches; those of other batches stay as they are."""
    overwrite_batches(batch_summaries(trips, "trip_id", ["trip_duration", "total_amount"]), path, batches)


def trip_estimates(summaries: DataFrame) -> DataFrame:
    """Trips, distinct trip ids and typical durations and totals of every run of months, from stored summaries alone."""
    return run_estimates(summaries, "trip_id", TRIP_QUANTILES).withColumnsRenamed(
        {"n_rows": "trips", "distinct_est": "distinct_trip_ids_est"})


def batch_summary_estimates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores one summary per batch of the fact and estimates every run of months from them."""
    path = Lake(lake_root(spark, "batch_summary_estimates", source_dir)).gold("batch_summaries")
    store_summaries(fact(spark, source_dir), path, all_batches(manifest(spark, source_dir)))
    return trip_estimates(spark.read.parquet(path))


def fact_file_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the fact along a curve of pickup zone and hour; returns how many files each lookup reads."""
    path = Lake(lake_root(spark, "fact_file_layout", source_dir)).gold("fact_trip_by_zone_hour")
    write_along_curve(fact(spark, source_dir), path, "pickup_locationId", "pickup_hour")
    return lookup_costs(spark, path, {"zone": "pickup_locationId", "hour": "pickup_hour"}).withColumnRenamed("n_rows", "trips")


def star_trips_as_of(trips: DataFrame, zone_history: DataFrame) -> DataFrame:
    """Every trip with the labels that its pickup and drop-off zones had on the day of pickup."""
    rows = trips.select("trip_id", "pickup_datetime", "pickup_locationId", "dropoff_locationId", "total_amount", "batch_year", "batch_month",
                        F.to_date("pickup_datetime").alias("day"))
    for end in ("pickup", "dropoff"):
        rows = labelled_as_of(rows, zone_history, "locationId", f"{end}_locationId", "day", f"{end}_")
    return rows.drop("day")
