"""Readers for the delivered inputs: trip rows, the delivery manifest and CSV exports.

A trip file name can be delivered more than once: a corrected Parquet file
replaces the earlier one, and an XML error body (a failed download) never
replaces anything.  The *current* raw rows are those of the latest Parquet
delivery of every file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


PARQUET_CONTENT = "application/vnd.apache.parquet"
ERROR_CONTENT = "application/xml"
FILE_KEY = ["batch_year", "batch_month", "file_name"]


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One Parquet table of a source folder, ``<source_dir>/<name>.parquet``.

    All trip times are wall-clock times, so the session is pinned to UTC here,
    whoever created it.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_csv_untyped(spark: SparkSession, path: str) -> DataFrame:
    """A CSV with a header; every column is a string, empty cells are null."""
    return spark.read.csv(path, header=True, multiLine=True, escape='"')


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV with a header read against a fixed schema, by position.

    Values that do not parse become null; short rows are padded with nulls and
    long rows are cut.
    """
    return spark.read.csv(path, header=True, schema=schema, mode="PERMISSIVE",
                          multiLine=True, escape='"')


def code_table(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A small typed code-to-label table from literal rows."""
    return spark.createDataFrame(rows, schema)


def latest_parquet_deliveries(manifest: DataFrame) -> DataFrame:
    """Per (batch, file_name): every delivery counted, and the latest Parquet one.

    Deliveries are applied in arrival order, so the last Parquet delivery (by
    delivered_at, ties by the larger file_id) is what the raw layer holds.
    Names with error bodies only give no row.  The manifest has one row per
    delivered file, so this aggregation is tiny next to the trip rows.
    """
    is_parquet = F.col("content_type") == PARQUET_CONTENT
    order_key = F.struct("delivered_at", "file_id")
    return (manifest.groupBy(*FILE_KEY)
            .agg(F.max_by(F.when(is_parquet, F.col("file_id")),
                          F.when(is_parquet, order_key)).alias("landed_file_id"),
                 F.max(F.when(is_parquet, order_key)).alias("_last"),
                 F.count(F.lit(1)).alias("deliveries"),
                 F.count_if(F.col("content_type") == ERROR_CONTENT).alias("rejected"))
            .where(F.col("landed_file_id").isNotNull())
            .select(*FILE_KEY, "landed_file_id", F.col("_last.delivered_at").alias("landed_at"),
                    "deliveries", "rejected"))


def first_parquet_deliveries(manifest: DataFrame) -> DataFrame:
    """Per file name, its first Parquet delivery: the earliest, ties by smaller file_id."""
    is_parquet = F.col("content_type") == PARQUET_CONTENT
    return (manifest.where(is_parquet).groupBy(*FILE_KEY)
            .agg(F.min_by("file_id", F.struct("delivered_at", "file_id")).alias("file_id")))


def arrival_runs(manifest: DataFrame) -> list[Column]:
    """Cuts the deliveries into runs in order of arrival; one condition on the manifest for each run, earliest first.

    A run is as long as it can be without two Parquet deliveries of one file
    name, so landing it at once skips none.  Only re-deliveries are collected.
    """
    arrival = F.struct(F.unix_micros(F.col("delivered_at").cast("timestamp")).alias("at"), F.col("file_id").alias("id"))
    former = F.lag("arrival").over(Window.partitionBy(*FILE_KEY).orderBy("arrival"))
    repeats = (manifest.where(F.col("content_type") == PARQUET_CONTENT).withColumn("arrival", arrival)
               .select("arrival", former.alias("former")).where("former is not null").orderBy("arrival").collect())
    starts = []
    for repeat in repeats:
        if not starts or repeat["former"] >= starts[-1]:
            starts.append(repeat["arrival"])
    bounds = [F.struct(F.lit(s["at"]).cast("bigint").alias("at"), F.lit(s["id"]).cast("bigint").alias("id")) for s in starts]
    return [(arrival >= low if low is not None else F.lit(True)) & (arrival < high if high is not None else F.lit(True))
            for low, high in zip([None, *bounds], [*bounds, None])]


def current_file_ids(manifest: DataFrame) -> DataFrame:
    return latest_parquet_deliveries(manifest).select(F.col("landed_file_id").alias("file_id"))


def current_raw_trips(trips: DataFrame, manifest: DataFrame) -> DataFrame:
    """Trip rows of the latest Parquet delivery of each file name.

    A left-semi join on file_id against the list of current file ids; Spark
    broadcasts that list while it is small, so that trips are filtered where
    they are read.
    """
    ids = current_file_ids(manifest)
    return trips.join(ids, "file_id", "left_semi")
