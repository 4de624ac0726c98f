"""Exact statistics that must not gather a whole group into one task.

A single pickup zone or hour can hold a large share of all trips, so these
operators first compact the data (counts per distinct value, or per time
bucket) with ordinary partial aggregation and only then order the much smaller
compacted rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, by: list[str], value: str, alias: str = "median") -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for an even count).

    Rows are compacted to (group, value, count) first; the running count over
    the distinct values of a group then locates the middle rank(s).  Memory per
    task is bounded by the number of distinct values in a group, not its rows.
    Null values are ignored.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    g = Window.partitionBy(*by)
    running = g.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(*by, value, "_c", F.sum("_c").over(running).alias("_hi"),
                           F.sum("_c").over(g).alias("_n"))
    lo = F.col("_hi") - F.col("_c") + 1
    k1 = F.floor((F.col("_n") + 1) / 2)
    k2 = F.floor(F.col("_n") / 2) + 1
    covers1 = (lo <= k1) & (F.col("_hi") >= k1)
    covers2 = (lo <= k2) & (F.col("_hi") >= k2)
    return (ranked.where(covers1 | covers2).groupBy(*by)
            .agg(((F.max(F.when(covers1, F.col(value))) + F.max(F.when(covers2, F.col(value)))) / 2.0)
                 .alias(alias)))


def max_consecutive_gap(df: DataFrame, keys: list[str], ts: str, bucket_seconds: int = 60) -> DataFrame:
    """Per group: row count ``n`` and the largest gap between consecutive ``ts`` values.

    Two levels keep every sort small: gaps inside each ``bucket_seconds`` time
    bucket first, then gaps between neighbouring non-empty buckets (the first
    time of a bucket minus the last time of the previous one).  Equal times
    give gaps of zero.  ``max_gap_seconds`` is null for a group of one row.
    """
    t = F.unix_micros(F.col(ts).cast("timestamp"))
    bucket = F.floor(t / (bucket_seconds * 1_000_000))
    rows = df.select(*keys, t.alias("_t"), bucket.alias("_b"))
    inner = Window.partitionBy(*keys, "_b").orderBy("_t")
    per_bucket = (rows.select(*keys, "_b", "_t", (F.col("_t") - F.lag("_t").over(inner)).alias("_g"))
                  .groupBy(*keys, "_b")
                  .agg(F.min("_t").alias("_lo"), F.max("_t").alias("_hi"), F.max("_g").alias("_gi"),
                       F.count(F.lit(1)).alias("_n")))
    across = Window.partitionBy(*keys).orderBy("_b")
    joined = per_bucket.select(*keys, "_n", "_gi", (F.col("_lo") - F.lag("_hi").over(across)).alias("_gx"))
    return (joined.groupBy(*keys)
            .agg(F.sum("_n").alias("n"), (F.max(F.greatest("_gi", "_gx")) / 1_000_000.0).alias("max_gap_seconds")))
