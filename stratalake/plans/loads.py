"""Load jobs over a folder of delivered tables, one function per job.

Each function takes a session and the folder holding the delivered tables,
runs the job against a lake kept under the session's lake root (see
:func:`stratalake.session.lake_root`) and returns the resulting table as a
DataFrame.  Runs are repeatable: running a job again over the same deliveries
leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.plans import applicants, jobs
from stratalake.plans.applicants import bronze_applicants as complete_distinct_rows
from stratalake.plans.trips import FACT_COLUMNS, RAW_TRIP_COLUMNS
from stratalake.session import lake_root
from stratalake.sinks.tables import BATCH, batch_filter, write_parquet
from stratalake.sources.deliveries import (
    ERROR_CONTENT,
    PARQUET_CONTENT,
    arrival_runs,
    read_csv_untyped,
    read_table,
)


def _lake(spark: SparkSession, job: str, source_dir: str) -> jobs.Lake:
    return jobs.Lake(lake_root(spark, job, source_dir))


def _inputs(spark: SparkSession, source_dir: str):
    return (read_table(spark, source_dir, "trip_files"), read_table(spark, source_dir, "green_trips"),
            read_table(spark, source_dir, "taxi_zones"))


def all_batches(deliveries: DataFrame) -> list[tuple[int, int]]:
    """The batches that have Parquet deliveries, in batch order (a list of months, not of rows)."""
    rows = deliveries.where(F.col("content_type") == PARQUET_CONTENT).select(*BATCH).distinct().orderBy(*BATCH).collect()
    return [(r["batch_year"], r["batch_month"]) for r in rows]


def _land_and_silver(spark: SparkSession, lake: jobs.Lake, source_dir: str):
    deliveries, trips, _ = _inputs(spark, source_dir)
    jobs.land_deliveries(spark, lake, deliveries, trips)
    batches = all_batches(deliveries.where(F.col("content_type") == PARQUET_CONTENT))
    counts = jobs.build_silver(spark, lake, batches)
    return batches, counts


def land_trip_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lands every delivery into the raw layer and returns what each file name holds."""
    lake = _lake(spark, "land_trip_deliveries", source_dir)
    deliveries, trips, _ = _inputs(spark, source_dir)
    jobs.land_deliveries(spark, lake, deliveries, trips)
    return jobs.landed_state(spark, lake)


def quarantine_error_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lands every delivery and lists the quarantined XML error bodies.

    ``after_good`` tells a failed re-download (a good Parquet file of the
    same name arrived earlier) from a failed first try.
    """
    lake = _lake(spark, "quarantine_error_deliveries", source_dir)
    deliveries, trips, _ = _inputs(spark, source_dir)
    jobs.land_deliveries(spark, lake, deliveries, trips)
    quarantined = spark.read.parquet(lake.quarantine)
    log = spark.read.parquet(lake.deliveries)
    first_good = (log.where(F.col("content_type") == PARQUET_CONTENT).groupBy("file_name")
                  .agg(F.min("delivered_at").alias("first_good")))
    has_code = F.col("error_body").rlike(r"<Code>[\s\S]*?</Code>")
    code = F.regexp_extract(F.col("error_body"), r"<Code>([\s\S]*?)</Code>", 1)
    return (quarantined.where(F.col("content_type") == ERROR_CONTENT).join(first_good, "file_name", "left")
            .select("file_id", "file_name", "batch_year", "batch_month", "delivered_at",
                    F.when(has_code, code).alias("error_code"),
                    F.coalesce(F.col("first_good") < F.col("delivered_at"), F.lit(False)).alias("after_good")))


def silver_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lands all deliveries and writes one silver folder per batch; returns the stored silver rows."""
    lake = _lake(spark, "silver_trips", source_dir)
    _land_and_silver(spark, lake, source_dir)
    return spark.read.parquet(lake.silver).select(*FACT_COLUMNS)


def validate_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes silver for every batch, then checks each stored batch (strict: invalid rows raise)."""
    lake = _lake(spark, "validate_silver", source_dir)
    batches, _ = _land_and_silver(spark, lake, source_dir)
    return jobs.validate_silver(spark, lake, batches, strict=True)


def fact_trip_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads every silver batch into gold.fact_trip (replacing reloaded batches); returns the fact."""
    lake = _lake(spark, "fact_trip_load", source_dir)
    batches, _ = _land_and_silver(spark, lake, source_dir)
    jobs.validate_silver(spark, lake, batches, strict=True)
    silver = spark.read.parquet(lake.silver)
    for batch in batches:
        jobs.load_fact(spark, lake, [batch], silver=silver)
    return jobs.read_fact(spark, lake).select(*FACT_COLUMNS)


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lands the zone lookup, builds gold.dim_location from it and returns the table."""
    lake = _lake(spark, "dim_location", source_dir)
    jobs.land_zone_lookup(spark, lake, read_table(spark, source_dir, "taxi_zones"))
    jobs.build_dim_location(spark, lake)
    return spark.read.parquet(lake.gold("dim_location"))


def monthly_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs the monthly load for every batch in batch order; one count row per batch.

    The delivered rows of all months are first stored by batch, so each run reads its own month only.
    """
    lake = _lake(spark, "monthly_load", source_dir)
    deliveries, trips, zones = _inputs(spark, source_dir)
    delivered = lake.path("delivered", "trips")
    trips.hint("rebalance", *BATCH).write.mode("overwrite").partitionBy(*BATCH).parquet(delivered)
    trips = spark.read.schema(trips.schema).parquet(delivered)
    rows = []
    for batch in all_batches(deliveries):
        rows += jobs.run_batches(spark, lake, deliveries, trips, zones, [batch])
    return spark.createDataFrame(rows, jobs.MONTHLY_COUNTS)


def publish_gold_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads all batches, then registers the gold tables under namespace gold; rows per name."""
    lake = _lake(spark, "publish_gold_catalog", source_dir)
    deliveries, trips, zones = _inputs(spark, source_dir)
    jobs.run_batches(spark, lake, deliveries, trips, zones, all_batches(deliveries))
    return jobs.publish(spark, lake)


def apply_redeliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replays all deliveries strictly in arrival order, in as few runs as that order allows.

    A run ends where a good file would replace one that arrived within it, so
    every delivery is landed and loaded, none before an earlier one.  Each run
    reloads every batch whose raw files changed, from raw through silver into
    the fact, replacing the batch.  Error bodies change nothing.
    Returns the fact after the last run.
    """
    lake = _lake(spark, "apply_redeliveries", source_dir)
    deliveries, trips, zones = _inputs(spark, source_dir)
    jobs.land_zone_lookup(spark, lake, zones)
    for run in arrival_runs(deliveries):
        arrived = deliveries.where(run)
        good = all_batches(arrived)
        jobs.land_deliveries(spark, lake, arrived, trips.where(batch_filter(good)) if good else trips.limit(0))
        if not good:
            continue
        jobs.build_silver(spark, lake, good)
        jobs.validate_silver(spark, lake, good, strict=True)
        jobs.load_fact(spark, lake, good)
    jobs.build_dimensions(spark, lake)
    return jobs.read_fact(spark, lake).select(*FACT_COLUMNS)


def bronze_applicants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lands the applicants export as CSV, then writes the bronze layer (complete, distinct, gzip Parquet)."""
    lake = _lake(spark, "bronze_applicants", source_dir)
    export = lake.path("raw", "applicants_csv")
    read_table(spark, source_dir, "applicants").write.mode("overwrite").options(**jobs.CSV_EXACT).csv(export)
    return bronze_csv(spark, export, lake.path("bronze", "applicants"))


def bronze_csv(spark: SparkSession, csv_path: str, bronze_path: str) -> DataFrame:
    """Replaces a bronze folder with the complete, distinct rows of any CSV with a header, as gzip Parquet.

    Every cell stays the text that it was; the header names the columns.
    """
    write_parquet(complete_distinct_rows(read_csv_untyped(spark, csv_path)), bronze_path, "gzip")
    return spark.read.parquet(bronze_path)


def silver_applicants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replaces the silver applicants table with the current, typed row of every applicant and returns it."""
    silver = _lake(spark, "silver_applicants", source_dir).path("silver", "applicants")
    write_parquet(applicants.silver_applicants(read_table(spark, source_dir, "applicants")), silver)
    return spark.read.parquet(silver)


def programme_score_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ranks of all applicants within their programme, from a fresh silver applicants table."""
    return applicants.programme_score_ranking(silver_applicants(spark, source_dir))


def rejected_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lands all deliveries and stores the rows that silver leaves out, with the reasons; returns them."""
    lake = _lake(spark, "rejected_trips", source_dir)
    deliveries, trips, _ = _inputs(spark, source_dir)
    jobs.land_deliveries(spark, lake, deliveries, trips)
    jobs.build_rejects(spark, lake, all_batches(deliveries))
    return spark.read.parquet(lake.rejects).select(*RAW_TRIP_COLUMNS, "file_id", *BATCH, "reasons")


def raw_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """The delivered raw columns against the expected raw schema."""
    from stratalake.operators.quality import schema_report
    from stratalake.plans.trips import RAW_TRIP_SCHEMA, RAW_TYPE_ALTERNATIVES

    trips = read_table(spark, source_dir, "green_trips")
    return schema_report(spark, trips, RAW_TRIP_SCHEMA, RAW_TYPE_ALTERNATIVES)


# Dashboard query: trips, revenue and average trip by pickup borough and
# weekday over the registered gold star schema (Spark SQL dialect).
BOROUGH_WEEKDAY_SQL = """
SELECT l.borough AS pickup_borough,
       w.description AS weekday_name,
       count(*) AS trips,
       CAST(sum(CAST(f.total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       avg(f.trip_distance) AS avg_distance,
       avg(f.trip_duration) AS avg_duration
FROM gold.fact_trip f
LEFT JOIN gold.dim_location l ON f.pickup_locationId = l.locationId
LEFT JOIN gold.dim_weekday w ON f.pickup_weekday = w.pickup_weekday
WHERE f.batch_year BETWEEN :from_year AND :to_year
GROUP BY l.borough, w.description
"""


def run_sql(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    """Runs SQL text in Spark's dialect over the registered tables, with named parameters."""
    return spark.sql(text, args=args or None)


def gold_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads and publishes gold, then answers a dashboard question in SQL over the gold names."""
    lake = _lake(spark, "gold_sql", source_dir)
    deliveries, trips, zones = _inputs(spark, source_dir)
    jobs.run_batches(spark, lake, deliveries, trips, zones, all_batches(deliveries))
    jobs.publish(spark, lake)
    return run_sql(spark, BOROUGH_WEEKDAY_SQL, {"from_year": 2023, "to_year": 2024})
