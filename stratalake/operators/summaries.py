"""Small mergeable summaries of batches, from which any run of months is estimated without reading its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratalake.sinks.tables import BATCH

#: Theta sketches keep 2^13 hashes (64 KB, a standard error of 1.1%); quantile sketches of this size err by 0.5% of the ranks.
LOG_HASHES, QUANTILE_SIZE = 13, 800


def batch_summaries(rows: DataFrame, distinct: str, measures: list[str]) -> DataFrame:
    """One row per batch: its row count, a sketch of the ``distinct`` column and one of each measure.

    Sketches are built where the rows lie and merged after the shuffle, so a
    large batch costs no task more than its share.
    """
    return rows.groupBy(*BATCH).agg(
        F.count(F.lit(1)).alias("n_rows"), F.theta_sketch_agg(distinct, LOG_HASHES).alias(distinct),
        *[F.kll_sketch_agg_double(m, QUANTILE_SIZE).alias(m) for m in measures])


def run_estimates(summaries: DataFrame, distinct: str, quantiles: dict[str, tuple[str, float]]) -> DataFrame:
    """One row for every first and last batch: rows, distinct values and quantiles of all batches between them.

    ``quantiles`` maps a result column to (measure, share of rows below).
    Each run is the run before it with one more summary merged in.
    """
    # one row per month meets here
    numbered = summaries.withColumn("last", F.row_number().over(Window.orderBy(*BATCH)))
    first = numbered.select(F.col("last").alias("first"), F.col("batch_year").alias("first_year"), F.col("batch_month").alias("first_month"))
    run = Window.partitionBy("first").orderBy("last").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = {m: F.kll_merge_agg_double(m, QUANTILE_SIZE).over(run).alias(f"merged_{m}") for m, _ in quantiles.values()}
    return (numbered.withColumn("first", F.explode(F.sequence(F.lit(1), "last"))).join(first, "first")
            .select("first_year", "first_month", F.col("batch_year").alias("last_year"), F.col("batch_month").alias("last_month"),
                    F.sum("n_rows").over(run).alias("n_rows"), F.theta_union_agg(distinct, LOG_HASHES).over(run).alias("seen"), *merged.values())
            .select("first_year", "first_month", "last_year", "last_month", "n_rows", F.theta_sketch_estimate("seen").alias("distinct_est"),
                    *[F.kll_sketch_get_quantile_double(f"merged_{m}", F.lit(q)).alias(name) for name, (m, q) in quantiles.items()]))
