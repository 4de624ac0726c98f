"""Read-only reports over a folder of delivered tables, one function per report.

Each function takes a session and the folder holding the delivered Parquet
tables (``green_trips``, ``trip_files``, ``taxi_zones``, ``applicants``) and
returns a DataFrame plan.  The fact is the silver transform of the current raw
rows, computed in the same plan: one narrow scan-filter-project stage feeding
the report, so Catalyst prunes the columns each report needs down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.plans import applicants as appl
from stratalake.plans import marts
from stratalake.plans.trips import (
    BATCH_COLUMNS,
    PAYMENT_LABELS,
    PAYMENT_SCHEMA,
    RAW_TRIP_COLUMNS,
    SILVER_COLUMNS,
    WEEKDAY_LABELS,
    WEEKDAY_SCHEMA,
    ZONE_RENAMES,
    conformed_rows,
    silver_rules,
    silver_transform,
)
from stratalake.operators.quality import rule_failure_counts
from stratalake.operators.star import star, summarize
from stratalake.sources.deliveries import (
    ERROR_CONTENT,
    PARQUET_CONTENT,
    code_table,
    current_file_ids,
    current_raw_trips,
    first_parquet_deliveries,
    read_table,
)


# ---------------------------------------------------------------- inputs

def trip_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "green_trips")


def manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "trip_files")


def current_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip rows of the latest Parquet delivery of every file name."""
    return current_raw_trips(trip_rows(spark, source_dir), manifest(spark, source_dir))


def fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The silver rows of all batches with their batch columns: what the gold fact holds."""
    return silver_transform(current_raw(spark, source_dir))


def dim_weekday(spark: SparkSession) -> DataFrame:
    return code_table(spark, WEEKDAY_LABELS, WEEKDAY_SCHEMA)


def dim_paymenttype(spark: SparkSession) -> DataFrame:
    return code_table(spark, PAYMENT_LABELS, PAYMENT_SCHEMA)


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    zones = read_table(spark, source_dir, "taxi_zones")
    return zones.withColumnsRenamed(ZONE_RENAMES).select("locationId", "borough", "zone", "service_zone")


def star_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact trip labelled with weekday, payment type and both zones."""
    return star(fact(spark, source_dir), dim_weekday(spark), dim_paymenttype(spark),
                dim_location(spark, source_dir))


def applicants(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "applicants")


# ---------------------------------------------------------------- star reports

def trips_by_borough_weekday_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.trips_by_borough_weekday_payment(star_trips(spark, source_dir))


def star_aggregate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chart table example: the five busiest pickup boroughs by service zone, all measures."""
    return summarize(star_trips(spark, source_dir), ["pickup_borough", "pickup_service_zone"],
                     ["trips", "revenue", "tips", "distance", "duration"], top=5)


def top_pickup_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.top_pickup_zones(fact(spark, source_dir), dim_location(spark, source_dir))


def tip_rate_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.tip_rate_by_borough(star_trips(spark, source_dir))


def airport_trips_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.airport_trips_monthly(star_trips(spark, source_dir))


def inter_borough_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.inter_borough_flows(star_trips(spark, source_dir))


def approx_trip_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.approx_trip_quantiles(star_trips(spark, source_dir))


def stratified_trip_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Independent one-percent draw within each pickup borough; a row's place in its file tells exact copies apart."""
    place = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    raw = current_raw_trips(trip_rows(spark, source_dir).withColumn("row_place", place), manifest(spark, source_dir))
    trips = silver_transform(raw, carry=[*BATCH_COLUMNS, "row_place"])
    return marts.stratified_trip_sample(star(trips, dim_weekday(spark), dim_paymenttype(spark), dim_location(spark, source_dir)))


def borough_month_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.borough_month_growth(star_trips(spark, source_dir))


def zone_rank_in_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.zone_rank_in_borough(star_trips(spark, source_dir))


def borough_zone_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.borough_zone_rollup(star_trips(spark, source_dir))


def payment_weekday_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.payment_weekday_cube(star_trips(spark, source_dir))


def payment_mix_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.payment_mix_pivot(star_trips(spark, source_dir))


def unknown_zone_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.unknown_zone_trips(fact(spark, source_dir), dim_location(spark, source_dir))


# ---------------------------------------------------------------- fact reports

def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.monthly_revenue(fact(spark, source_dir))


def top_zone_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.top_zone_pairs(fact(spark, source_dir))


def hourly_demand_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.hourly_demand_profile(fact(spark, source_dir))


def speed_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.speed_by_hour(fact(spark, source_dir))


def trip_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.trip_key_collisions(fact(spark, source_dir))


def off_month_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.off_month_trips(fact(spark, source_dir))


def approx_distinct_trip_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.approx_distinct_trip_ids(fact(spark, source_dir))


def daily_trips_rolling(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.daily_trips_rolling(fact(spark, source_dir))


def cumulative_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.cumulative_daily_revenue(fact(spark, source_dir))


def fare_per_mile_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.fare_per_mile_outliers(fact(spark, source_dir))


def trip_duration_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.trip_duration_histogram(fact(spark, source_dir))


def zone_hour_peak(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.zone_hour_peak(fact(spark, source_dir))


def vendor_share_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.vendor_share_by_month(fact(spark, source_dir))


def zone_idle_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.zone_idle_gaps(fact(spark, source_dir))


def zone_pair_travel_time_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.zone_pair_travel_time_trend(fact(spark, source_dir))


def trips_under_way_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.trips_under_way_daily(fact(spark, source_dir))


# ---------------------------------------------------------------- raw-layer profiles

def rule_failure_counts_by_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per batch and silver rule: complete conformed rows checked and rows failing the rule."""
    return rule_failure_counts(conformed_rows(current_raw(spark, source_dir)), silver_rules(),
                               ["batch_year", "batch_month"])


def raw_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per batch and raw column: rows, null values and NaN values, from one pass."""
    raw = current_raw(spark, source_dir)
    types = dict(raw.dtypes)
    aggs = [F.count(F.lit(1)).alias("rows")]
    entries = []
    for i, c in enumerate(RAW_TRIP_COLUMNS):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        if types.get(c) in ("double", "float"):
            aggs.append(F.count_if(F.isnan(c)).alias(f"x{i}"))
            nans = F.col(f"x{i}")
        else:
            nans = F.lit(0).cast("bigint")
        entries.append(F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"), nans.alias("nans")))
    wide = raw.groupBy("batch_year", "batch_month").agg(*aggs)
    return (wide.select("batch_year", "batch_month", "rows", F.inline(F.array(*entries)))
            .select("batch_year", "batch_month", "column_name", "rows", "nulls", "nans"))


def duplicate_raw_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per batch: rows, distinct rows over the 20 raw columns, copies and the largest repeat."""
    # nearly all rows differ, so what a task groups is bounded by dealing rows out evenly first
    raw = current_raw(spark, source_dir).hint("rebalance")
    copies = raw.groupBy("batch_year", "batch_month", *RAW_TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (copies.groupBy("batch_year", "batch_month")
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"), F.max("n").alias("max_repeat"))
            .select("batch_year", "batch_month", "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("copies"), "max_repeat"))


def redelivery_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows added and removed by the latest re-delivery of each file, as multisets over the raw columns."""
    files = manifest(spark, source_dir).where(F.col("content_type") == PARQUET_CONTENT)
    ordered = (files.groupBy("file_name")
               .agg(F.max_by("file_id", F.struct("delivered_at", "file_id")).alias("new_file_id"),
                    F.count(F.lit(1)).alias("n"),
                    F.collect_list(F.struct("delivered_at", "file_id")).alias("all"))
               .where(F.col("n") >= 2))
    # second latest: the largest (delivered_at, file_id) below the latest one; the
    # per-name delivery list is bounded by how often one file is re-delivered.
    ordered = ordered.select(
        "file_name", "new_file_id",
        F.element_at(F.array_sort(F.col("all")), -2)["file_id"].alias("old_file_id"))
    sides = ordered.select("file_name", F.col("new_file_id").alias("file_id"), F.lit(False).alias("is_old")).unionByName(
        ordered.select("file_name", F.col("old_file_id").alias("file_id"), F.lit(True).alias("is_old")))
    tagged = trip_rows(spark, source_dir).join(sides, "file_id")
    per_row = (tagged.groupBy("file_name", *RAW_TRIP_COLUMNS)
               .agg(F.count_if(F.col("is_old")).alias("o"), F.count_if(~F.col("is_old")).alias("w")))
    totals = (per_row.groupBy("file_name")
              .agg(F.sum("o").alias("old_rows"), F.sum("w").alias("new_rows"),
                   F.sum(F.greatest(F.col("w") - F.col("o"), F.lit(0))).alias("added"),
                   F.sum(F.greatest(F.col("o") - F.col("w"), F.lit(0))).alias("removed")))
    return (ordered.join(totals, "file_name", "left")
            .select("file_name", "old_file_id", "new_file_id",
                    F.coalesce("old_rows", F.lit(0)).cast("bigint").alias("old_rows"),
                    F.coalesce("new_rows", F.lit(0)).cast("bigint").alias("new_rows"),
                    F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
                    F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed")))


def late_delivery_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per batch, silver rows that re-deliveries added and removed since the first delivery of each file.

    A file delivered once gives the same rows to both states, so only rows of
    replaced files are held against each other; the others are just counted.
    """
    files = manifest(spark, source_dir)
    one = F.lit(1)
    states = (first_parquet_deliveries(files).select("file_id", one.alias("first"))
              .join(current_file_ids(files).select("file_id", one.alias("final")), "file_id", "full").fillna(0))
    # one state for each delivered file
    rows = silver_transform(trip_rows(spark, source_dir).join(F.broadcast(states), "file_id"), carry=[*BATCH_COLUMNS, "first", "final"])
    change = F.col("final") - F.col("first")
    row = F.when(change != 0, F.struct(*SILVER_COLUMNS)).alias("row")
    counted = (rows.groupBy(*BATCH_COLUMNS, row).agg(F.sum("first").alias("first"), F.sum("final").alias("final"))
               .groupBy(*BATCH_COLUMNS)
               .agg(F.sum("first").alias("first_rows"), F.sum("final").alias("final_rows"),
                    F.sum(F.greatest(change, F.lit(0))).alias("added"), F.sum(F.greatest(-change, F.lit(0))).alias("removed")))
    return (files.where(F.col("content_type") == PARQUET_CONTENT).groupBy(*BATCH_COLUMNS)
            .agg((F.count(one) - F.count_distinct("file_name")).alias("redeliveries")).join(counted, BATCH_COLUMNS, "left").fillna(0)
            .select(*BATCH_COLUMNS, "redeliveries", "first_rows", "final_rows", "added", "removed"))


def delivery_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per batch: files, deliveries by kind, and days from month end to the first and last good file."""
    m = manifest(spark, source_dir)
    parquet = F.col("content_type") == PARQUET_CONTENT
    month_end = F.make_timestamp_ntz(
        F.when(F.col("batch_month") == 12, F.col("batch_year") + 1).otherwise(F.col("batch_year")),
        F.when(F.col("batch_month") == 12, F.lit(1)).otherwise(F.col("batch_month") + 1),
        F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    per = (m.groupBy("batch_year", "batch_month")
           .agg(F.count_distinct("file_name").alias("files"),
                F.count_if(parquet).alias("parquet_deliveries"),
                F.count_if(F.col("content_type") == ERROR_CONTENT).alias("error_bodies"),
                F.min(F.when(parquet, F.col("delivered_at"))).alias("first_at"),
                F.max(F.when(parquet, F.col("delivered_at"))).alias("last_at")))

    def days(c):
        return ((F.unix_micros(F.col(c).cast("timestamp")) - F.unix_micros(month_end.cast("timestamp")))
                / 86_400_000_000.0)

    return per.select("batch_year", "batch_month", "files", "parquet_deliveries", "error_bodies",
                      days("first_at").alias("first_days"), days("last_at").alias("last_days"))


# ---------------------------------------------------------------- applicants

def applicants_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return appl.applicants_row_count(applicants(spark, source_dir))


def applicants_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return appl.applicants_preview(applicants(spark, source_dir))


def applicant_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return appl.applicant_near_duplicates(applicants(spark, source_dir))


def applicant_id_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return appl.applicant_id_conflicts(applicants(spark, source_dir))


def applicants_per_programme(spark: SparkSession, source_dir: str) -> DataFrame:
    return appl.applicants_per_programme(applicants(spark, source_dir))
