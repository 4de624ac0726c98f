"""Drift of delivered values: each batch against all batches before it, on mergeable quantile sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratalake.sinks.tables import BATCH

#: Sketches of this size err by about 0.1% of the ranks; distributions are compared by this many quantiles of each.
SKETCH_SIZE, STEPS = 4096, 1000


def value_drift(rows: DataFrame, batches: DataFrame, columns: list[str], allowed: float = 0.05, z: float = 1.95) -> DataFrame:
    """One row for each column and batch of ``batches`` but the first: how far its values lie from those of all earlier batches.

    ``distance`` is the largest difference between the two shares of values
    that are at most v, over all v (the Kolmogorov-Smirnov statistic).
    ``drifted`` tells whether it exceeds ``allowed`` by more than samples of
    these sizes explain.  Null and NaN do not count; where either side has no
    values, both results are null.  Rows are read once and never sorted: what
    moves are one sketch per task, batch and column.
    """
    def value(c: str) -> Column:
        number = F.col(c).cast("double")
        return F.when(~F.isnan(number), number)

    summaries = (rows.select(*BATCH, *[value(c).alias(c) for c in columns]).groupBy(*BATCH)
                 .agg(*[F.struct(F.count(c).alias("n"), F.kll_sketch_agg_double(c, SKETCH_SIZE).alias("sketch")).alias(c) for c in columns]))
    each = (batches.select(*BATCH).distinct().join(summaries, BATCH, "left")
            .select(*BATCH, F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("own")) for c in columns])).alias("s"))
            .select(*BATCH, "s.column_name", F.coalesce("s.own.n", F.lit(0)).alias("n"), F.when(F.col("s.own.n") > 0, F.col("s.own.sketch")).alias("own")))
    months = Window.partitionBy("column_name").orderBy(*BATCH)  # one row per month meets here
    earlier = months.rowsBetween(Window.unboundedPreceding, -1)
    compared = (each.withColumns({"turn": F.row_number().over(months), "n_before": F.coalesce(F.sum("n").over(earlier), F.lit(0)),
                                  "before": F.kll_merge_agg_double("own", SKETCH_SIZE).over(earlier)}).where("turn > 1"))
    middles = F.array(*[F.lit((i + 0.5) / STEPS) for i in range(STEPS)])  # ranks of equally many values each

    def quantiles(sketch: str, side: int) -> DataFrame:
        return compared.where("n > 0 and n_before > 0").select(
            *BATCH, "column_name", F.explode(F.kll_sketch_get_quantile_double(sketch, middles)).alias("v"), F.lit(side).alias("side"))

    points = quantiles("own", 1).union(quantiles("before", -1))
    up_to = Window.partitionBy(*BATCH, "column_name").orderBy("v").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    distances = (points.withColumn("gap", F.abs(F.sum("side").over(up_to)) / STEPS)
                 .groupBy(*BATCH, "column_name").agg(F.max("gap").alias("distance")))
    return (compared.join(distances, [*BATCH, "column_name"], "left")
            .select(*BATCH, "column_name", "n", "n_before", "distance",
                    (F.col("distance") > allowed + z * F.sqrt(1 / F.col("n") + 1 / F.col("n_before"))).alias("drifted")))
