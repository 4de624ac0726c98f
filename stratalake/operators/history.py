"""Labels that change over time: a history of validity periods, and joins by the labels of a day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.operators.star import one_row_per_key
from stratalake.sinks.tables import path_exists


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The history after the last lookup: key, labels, valid_from and valid_to (null while valid)."""
    stored = spark.read.parquet(path)
    return stored.where(F.col("loaded") == stored.agg(F.max("loaded")).first()[0]).drop("loaded")


def load_lookup(spark: SparkSession, path: str, lookup: DataFrame, key: str, valid_from: dt.date) -> DataFrame:
    """Takes up a new lookup and returns the history.

    A key whose labels stay the same keeps its period; one that changed or is
    gone has it closed the day before, and changed and new ones begin another.
    Every lookup writes the whole history into its own folder, so readers
    never see half of it, and a day that was loaded before is left alone.
    Lookups are loaded in the order of their days: an earlier one raises.
    """
    lookup = one_row_per_key(lookup, key)
    labels = [c for c in lookup.columns if c != key]
    day = F.lit(valid_from)
    fresh = lookup.select(key, *labels, day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    if path_exists(spark, path):
        loaded = {r["loaded"] for r in spark.read.parquet(path).select("loaded").distinct().collect()}
        if valid_from in loaded:
            return read_history(spark, path)
        if valid_from < max(loaded):
            raise ValueError(f"a lookup of {max(loaded)} is loaded already, {valid_from} comes too late")
        history = read_history(spark, path)
        now = lookup.select(F.col(key).alias("_key"), F.struct(*labels).alias("_now"))
        held = history.join(now, F.col(key) == F.col("_key"), "left")
        stays = F.coalesce(F.struct(*labels).eqNullSafe(F.col("_now")), F.lit(False)) & F.col("_key").isNotNull()
        closed = held.withColumn("valid_to", F.when(F.col("valid_to").isNull() & ~stays, F.date_sub(day, 1)).otherwise(F.col("valid_to")))
        kept = held.where(F.col("valid_to").isNull() & stays).select(key)
        fresh = closed.select(*fresh.columns).union(fresh.join(kept, key, "left_anti").select(*fresh.columns))
    fresh.coalesce(1).write.mode("overwrite").parquet(f"{path}/loaded={valid_from}")
    return read_history(spark, path)


def labelled_as_of(rows: DataFrame, history: DataFrame, key: str, row_key: str, day: str, prefix: str) -> DataFrame:
    """``rows`` with the labels valid on ``day``, named with a prefix, and the first day of their period.

    Rows meet only the periods of their own key, of which at most one holds
    the day; without one the labels are null.
    """
    names = {c: f"{prefix}{c}" for c in history.columns} | {key: "_key", "valid_to": "_until"}
    valid = (F.col(row_key) == F.col("_key")) & F.col(day).between(F.col(names["valid_from"]), F.coalesce("_until", F.lit(dt.date.max)))
    return rows.join(history.withColumnsRenamed(names), valid, "left").drop("_key", "_until")
