"""The lakehouse jobs: land, silver, validate, gold fact and dimensions, and the monthly load.

A :class:`Lake` names the folders of one lake.  Jobs take DataFrames of
delivered input (the delivery manifest and the delivered trip rows) and
write the layers:

* ``raw/trips``      delivered trip files, one folder per batch and file name
* ``raw/deliveries`` every delivery seen (the landing log)
* ``raw/zones``      the zone lookup as landed (CSV)
* ``quarantine``     XML error bodies, kept out of the raw layer
* ``silver/trips``   one folder per batch
* ``gold/...``       the fact (partitioned by batch) and three dimensions,
                     registered in the catalog namespace ``gold``

Every job can be run again with the same input and leaves the same tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stratalake.operators.quality import check_columns, check_types, count_invalid_rows, require_schema
from stratalake.plans.trips import (
    DEFAULT_YEARS,
    LOCATION_SCHEMA,
    PAYMENT_LABELS,
    PAYMENT_SCHEMA,
    RAW_TRIP_SCHEMA,
    RAW_TYPE_ALTERNATIVES,
    SILVER_SCHEMA,
    WEEKDAY_LABELS,
    WEEKDAY_SCHEMA,
    ZONE_LOOKUP_SCHEMA,
    ZONE_RENAMES,
    complete_rows,
    rejected_rows,
    silver_rules,
    silver_transform,
    used_raw_columns,
)
from stratalake.sinks.tables import (
    BATCH,
    Batch,
    batch_filter,
    batch_path,
    load_batches,
    overwrite_batches,
    overwrite_table,
    path_exists,
    per_batch_counts,
    register_table,
)
from stratalake.sources.deliveries import (
    ERROR_CONTENT,
    FILE_KEY,
    PARQUET_CONTENT,
    code_table,
    latest_parquet_deliveries,
    read_csv_typed,
)

GOLD = "gold"

# CSV writer options that keep every value exactly as delivered: leading and
# trailing blanks are kept (the writer trims them by default), every value is
# quoted, and quotes inside values are escaped by doubling.
CSV_EXACT = {"header": True, "quoteAll": True, "escape": '"',
             "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


@dataclass(frozen=True)
class Lake:
    root: str
    namespace: str = GOLD

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def raw_trips(self) -> str:
        return self.path("raw", "trips")

    @property
    def deliveries(self) -> str:
        return self.path("raw", "deliveries")

    @property
    def zones_csv(self) -> str:
        return self.path("raw", "zones", "taxi_zone_lookup")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine", "error_bodies")

    @property
    def rejects(self) -> str:
        return self.path("quarantine", "rejected_trips")

    @property
    def silver(self) -> str:
        return self.path("silver", "trips")

    def gold(self, name: str) -> str:
        return self.path("gold", name)

    def table(self, name: str) -> str:
        return f"{self.namespace}.{name}"


# ---------------------------------------------------------------- landing

def land_deliveries(spark: SparkSession, lake: Lake, deliveries: DataFrame, trips: DataFrame) -> None:
    """Lands deliveries into the raw layer (see :func:`landed_state` for what it then holds).

    Deliveries are logged once each (by file_id).  XML error bodies go to the
    quarantine folder and never touch the raw layer.  For every file name the
    raw layer holds its latest Parquet delivery: only names whose landed
    delivery changed are written (one job, dynamic partition overwrite by
    batch and file name), so landing the same deliveries again writes nothing.
    A missing or retyped column raises before anything is written, and error
    bodies are in quarantine before the raw layer changes.
    """
    require_schema(trips, RAW_TRIP_SCHEMA, used_raw_columns(), RAW_TYPE_ALTERNATIVES)
    known = (spark.read.parquet(lake.deliveries) if path_exists(spark, lake.deliveries)
             else deliveries.limit(0))
    incoming = deliveries.join(known.select("file_id"), "file_id", "left_anti")
    before = latest_parquet_deliveries(known)
    after = latest_parquet_deliveries(known.unionByName(incoming))
    changed = after.join(before.select(*FILE_KEY, "landed_file_id"), [*FILE_KEY, "landed_file_id"], "left_anti")
    changed_ids = (changed.select(F.col("landed_file_id").alias("file_id"),
                                                    F.col("file_name")))
    errors = incoming.where(F.col("content_type") == ERROR_CONTENT)
    if path_exists(spark, lake.quarantine):  # after a stop, some may be there already
        errors = errors.join(spark.read.parquet(lake.quarantine).select("file_id"), "file_id", "left_anti")
    errors.write.mode("append").parquet(lake.quarantine)
    # the rows of a file meet in one task, or in several of bounded size if they are many
    rows = trips.drop("file_name").join(changed_ids, "file_id").hint("rebalance", *FILE_KEY)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_year", "batch_month", "file_name").parquet(lake.raw_trips))
    _empty_replaced(spark, lake, before.join(changed.select(*FILE_KEY), FILE_KEY, "left_semi"))
    incoming.write.mode("append").parquet(lake.deliveries)


def _empty_replaced(spark: SparkSession, lake: Lake, replaced: DataFrame) -> None:
    """Empties the raw folders that still hold a replaced delivery, as its correction had no rows to write there."""
    batches = [tuple(r) for r in replaced.select(*BATCH).distinct().collect()]
    if not batches:
        return
    raw = _raw_batches(spark, lake, batches)
    left = (raw.select("file_id", F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder"))
            .join(replaced.select(F.col("landed_file_id").alias("file_id")), "file_id", "left_semi").select("folder").distinct())
    for row in left.collect():
        folder = spark.sparkContext._jvm.java.net.URI(row["folder"]).getPath() if "%" in row["folder"] else row["folder"]
        spark.createDataFrame([], raw.drop(*FILE_KEY).schema).write.mode("overwrite").parquet(folder)


def _raw_batches(spark: SparkSession, lake: Lake, batches: list[Batch]) -> DataFrame:
    """Stored raw rows of batches; only their folders are listed, however many files the other batches hold."""
    folders = [p for p in (batch_path(lake.raw_trips, b) for b in batches) if path_exists(spark, p)]
    return spark.read.option("basePath", lake.raw_trips).parquet(*folders or [lake.raw_trips]).where(batch_filter(batches))


def landed_state(spark: SparkSession, lake: Lake) -> DataFrame:
    """Per (batch, file name) in the raw layer: landed delivery, its rows and delivery counts."""
    state = latest_parquet_deliveries(spark.read.parquet(lake.deliveries))
    counts = (spark.read.parquet(lake.raw_trips).groupBy(*FILE_KEY, "file_id")
              .agg(F.count(F.lit(1)).alias("raw_rows")))
    return (state.join(counts.withColumnRenamed("file_id", "landed_file_id"), [*FILE_KEY, "landed_file_id"], "left")
            .select(*FILE_KEY, "landed_file_id", "landed_at",
                    F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"), "deliveries", "rejected"))


def land_zone_lookup(spark: SparkSession, lake: Lake, zones: DataFrame) -> str:
    """Puts the zone lookup at its fixed raw path as a CSV with a header; landing again replaces it."""
    (zones.select("LocationID", "Borough", "Zone", "service_zone").coalesce(1)
     .write.mode("overwrite").options(**CSV_EXACT).csv(lake.zones_csv))
    return lake.zones_csv


# ---------------------------------------------------------------- silver

def build_silver(spark: SparkSession, lake: Lake, batches: list[Batch],
                 years: tuple[int, int] = DEFAULT_YEARS) -> dict[Batch, dict[str, int]]:
    """Cleans the landed raw rows of ``batches`` into one silver folder per batch.

    Each batch folder is replaced with its schema, even when no row survives;
    other batches are untouched.  Rows stay in the batch they were delivered
    in.  Only rows of the landed delivery of each file count, so a corrected
    file without rows empties what it replaced; a batch that was never landed
    raises.  Returns per batch the raw, complete and silver row counts,
    observed during the single write job.
    """
    raw = landed_rows(spark, lake, batches)
    o_raw, o_complete = Observation("raw"), Observation("complete")
    raw = raw.observe(o_raw, F.count(F.lit(1)).alias("all"), *per_batch_counts(batches, "n"))
    complete = complete_rows(raw.drop("file_name", "file_id"))
    complete = complete.observe(o_complete, F.count(F.lit(1)).alias("all"), *per_batch_counts(batches, "n"))
    silver = silver_transform(complete, years)
    written = overwrite_batches(silver, lake.silver, batches)
    raw_m, complete_m = o_raw.get, o_complete.get
    return {(y, m): {"raw_rows": int(raw_m[f"n_{y}_{m}"]), "complete_rows": int(complete_m[f"n_{y}_{m}"]),
                     "silver_rows": written[(y, m)]} for y, m in batches}


def build_rejects(spark: SparkSession, lake: Lake, batches: list[Batch],
                  years: tuple[int, int] = DEFAULT_YEARS) -> dict[Batch, int]:
    """Stores the landed rows that silver leaves out, with the reasons, one folder per batch; replaces earlier ones."""
    return overwrite_batches(rejected_rows(landed_rows(spark, lake, batches), years), lake.rejects, batches)


def landed_rows(spark: SparkSession, lake: Lake, batches: list[Batch]) -> DataFrame:
    """Raw rows of the landed delivery of each file; a batch that was never landed raises."""
    landed = latest_parquet_deliveries(spark.read.parquet(lake.deliveries))
    there = {(r["batch_year"], r["batch_month"]) for r in landed.where(batch_filter(batches)).select(*BATCH).distinct().collect()}
    if unknown := sorted(set(batches) - there):
        raise ValueError(f"batches without a landed delivery: {unknown}")
    raw = (_raw_batches(spark, lake, batches)
           .join(landed.select(F.col("landed_file_id").alias("file_id")), "file_id", "left_semi"))
    require_schema(raw, RAW_TRIP_SCHEMA, used_raw_columns(), RAW_TYPE_ALTERNATIVES)
    return raw


def read_silver_batch(spark: SparkSession, lake: Lake, batch: Batch) -> DataFrame:
    """The current contents of one stored silver batch."""
    return spark.read.parquet(batch_path(lake.silver, batch))


def validate_silver(spark: SparkSession, lake: Lake, batches: list[Batch], strict: bool = False,
                    years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """Checks stored silver batches: columns, then types, then rows breaking the silver rules.

    Missing columns raise ``ValueError`` naming them all; a wrong type raises
    ``TypeError``.  Rows are counted for all batches in one aggregation.
    With ``strict`` a batch with invalid rows raises as well.  Returns one
    row per batch: total_rows, invalid_rows and passed.
    """
    with ThreadPoolExecutor(8) as pool:  # each reads the schema of one stored file
        stored_batches = list(pool.map(lambda b: read_silver_batch(spark, lake, b), batches))
    for stored in stored_batches:
        check_columns(stored, SILVER_SCHEMA)
        check_types(stored, SILVER_SCHEMA)
    rows = spark.read.parquet(lake.silver).where(batch_filter(batches))
    counted = count_invalid_rows(rows, silver_rules(years), BATCH)
    wanted = spark.createDataFrame(batches, "batch_year int, batch_month int")
    report = (wanted.join(counted, BATCH, "left")
              .select(*BATCH, F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
                      F.coalesce("invalid_rows", F.lit(0)).cast("bigint").alias("invalid_rows"))
              .withColumn("passed", F.col("invalid_rows") == 0))
    if strict:
        bad = report.where(~F.col("passed")).limit(1).collect()
        if bad:
            raise ValueError(f"silver batch {bad[0]['batch_year']}-{bad[0]['batch_month']:02d} "
                             f"has {bad[0]['invalid_rows']} invalid rows")
    return report


# ---------------------------------------------------------------- gold

def load_fact(spark: SparkSession, lake: Lake, batches: list[Batch], mode: str = "replace",
              silver: DataFrame | None = None) -> dict[Batch, int]:
    """Loads stored silver batches (or a given silver DataFrame, filtered to them) into the gold fact."""
    silver = (spark.read.parquet(lake.silver) if silver is None else silver).where(batch_filter(batches))
    return load_batches(spark, silver, lake.table("fact_trip"), lake.gold("fact_trip"), batches, mode)


def build_dim_weekday(spark: SparkSession, lake: Lake) -> None:
    overwrite_table(spark, code_table(spark, WEEKDAY_LABELS, WEEKDAY_SCHEMA).coalesce(1),
                    lake.table("dim_weekday"), lake.gold("dim_weekday"))


def build_dim_paymenttype(spark: SparkSession, lake: Lake) -> None:
    overwrite_table(spark, code_table(spark, PAYMENT_LABELS, PAYMENT_SCHEMA).coalesce(1),
                    lake.table("dim_paymenttype"), lake.gold("dim_paymenttype"))


def build_dim_location(spark: SparkSession, lake: Lake) -> None:
    """The zone dimension from the landed lookup, read against the fixed schema; values kept exactly."""
    zones = read_csv_typed(spark, lake.zones_csv, ZONE_LOOKUP_SCHEMA)
    dim = zones.withColumnsRenamed(ZONE_RENAMES).select(*LOCATION_SCHEMA.names)
    overwrite_table(spark, dim.coalesce(1), lake.table("dim_location"), lake.gold("dim_location"))


def build_dimensions(spark: SparkSession, lake: Lake) -> None:
    build_dim_weekday(spark, lake)
    build_dim_paymenttype(spark, lake)
    build_dim_location(spark, lake)


def read_fact(spark: SparkSession, lake: Lake) -> DataFrame:
    """The stored fact read by path, so the result does not follow later changes to the catalog name.

    Batches written before a column was added read it as null.
    """
    return spark.read.option("mergeSchema", "true").parquet(lake.gold("fact_trip"))


def fact_rows_by_batch(spark: SparkSession, lake: Lake, batches: list[Batch]) -> dict[Batch, int]:
    rows = (spark.table(lake.table("fact_trip")).where(batch_filter(batches))
            .groupBy(*BATCH).count().collect())
    got = {(r["batch_year"], r["batch_month"]): int(r["count"]) for r in rows}
    return {b: got.get(b, 0) for b in batches}


# ---------------------------------------------------------------- the monthly load

MONTHLY_COUNTS = "batch_year int, batch_month int, raw_rows bigint, complete_rows bigint, " \
                 "silver_rows bigint, invalid_rows bigint, fact_rows bigint"


def run_batches(spark: SparkSession, lake: Lake, deliveries: DataFrame, trips: DataFrame, zones: DataFrame,
                batches: list[Batch], mode: str = "replace", strict: bool = True,
                years: tuple[int, int] = DEFAULT_YEARS) -> list[tuple]:
    """Takes batches from delivery to gold and returns row counts per layer.

    Steps: land the batches' deliveries, write their silver folders,
    validate them, load them into the fact, rebuild and register the three
    dimensions.  A batch with no landable file fails before anything is
    written.  Each step is one job over all the given batches.
    """
    mine = deliveries.where(batch_filter(batches))
    landable = {(r["batch_year"], r["batch_month"]) for r in
                mine.where(F.col("content_type") == PARQUET_CONTENT).select(*BATCH).distinct().collect()}
    missing = [b for b in batches if b not in landable]
    if missing:
        raise FileNotFoundError(f"no landable trip file for batches {missing}")
    land_deliveries(spark, lake, mine, trips.where(batch_filter(batches)))
    land_zone_lookup(spark, lake, zones)
    counts = build_silver(spark, lake, batches, years)
    report = {(r["batch_year"], r["batch_month"]): r for r in
              validate_silver(spark, lake, batches, strict=strict, years=years).collect()}
    load_fact(spark, lake, batches, mode)
    build_dimensions(spark, lake)
    fact_rows = fact_rows_by_batch(spark, lake, batches)
    return [(y, m, counts[(y, m)]["raw_rows"], counts[(y, m)]["complete_rows"], counts[(y, m)]["silver_rows"],
             int(report[(y, m)]["invalid_rows"]), fact_rows[(y, m)]) for y, m in batches]


def run_month(spark: SparkSession, lake: Lake, deliveries: DataFrame, trips: DataFrame, zones: DataFrame,
              batch: Batch, mode: str = "replace", strict: bool = True) -> DataFrame:
    """One batch from delivery to gold; a one-row count report."""
    rows = run_batches(spark, lake, deliveries, trips, zones, [batch], mode, strict)
    return spark.createDataFrame(rows, MONTHLY_COUNTS)


def publish(spark: SparkSession, lake: Lake) -> DataFrame:
    """Creates the gold namespace and registers the fact and dimensions over their stored files.

    Repeating it changes nothing and never rewrites data.  Returns the rows
    readable through each registered name.
    """
    register_table(spark, lake.table("fact_trip"), lake.gold("fact_trip"), BATCH)
    for name in ("dim_weekday", "dim_paymenttype", "dim_location"):
        register_table(spark, lake.table(name), lake.gold(name))
    names = ("fact_trip", "dim_weekday", "dim_paymenttype", "dim_location")
    # One count per registered name: a four-row report, built from the counts
    # so it stays fixed even if a name is re-pointed later.
    counts = [(n, spark.table(lake.table(n)).count()) for n in names]
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")
