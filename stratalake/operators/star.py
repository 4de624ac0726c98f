"""Star join of the trip fact with its dimensions, and the generic chart summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratalake.functions.columns import cents_sum

STAR_LABELS = ["weekday_name", "payment_name", "pickup_borough", "pickup_zone", "pickup_service_zone",
               "dropoff_borough", "dropoff_zone", "dropoff_service_zone"]


def one_row_per_key(dim: DataFrame, key: str) -> DataFrame:
    """Guards the join against a dimension with a repeated id: the smallest row wins."""
    others = [c for c in dim.columns if c != key]
    if not others:
        return dim.dropDuplicates([key])
    return dim.groupBy(key).agg(F.min(F.struct(*others)).alias("_r")).select(key, "_r.*")


def star(fact: DataFrame, dim_weekday: DataFrame, dim_paymenttype: DataFrame,
         dim_location: DataFrame) -> DataFrame:
    """Labels each fact row with weekday, payment type and both zones.

    Joins are on ids only and keep every fact row (left joins); an id without a
    dimension row gets null labels.  Weekdays and payment types are seven and
    six codes, so they are broadcast; for zones Spark decides by size.
    """
    weekday = F.broadcast(one_row_per_key(
        dim_weekday.select("pickup_weekday", F.col("description").alias("weekday_name")), "pickup_weekday"))
    payment = F.broadcast(one_row_per_key(
        dim_paymenttype.select("payment_type", F.col("description").alias("payment_name")), "payment_type"))
    location = one_row_per_key(dim_location.select("locationId", "borough", "zone", "service_zone"),
                                "locationId")
    pickup = location.select(F.col("locationId").alias("pickup_locationId"),
                             F.col("borough").alias("pickup_borough"),
                             F.col("zone").alias("pickup_zone"),
                             F.col("service_zone").alias("pickup_service_zone"))
    dropoff = location.select(F.col("locationId").alias("dropoff_locationId"),
                              F.col("borough").alias("dropoff_borough"),
                              F.col("zone").alias("dropoff_zone"),
                              F.col("service_zone").alias("dropoff_service_zone"))
    out = (fact.join(weekday, "pickup_weekday", "left")
           .join(payment, "payment_type", "left")
           .join(pickup, "pickup_locationId", "left")
           .join(dropoff, "dropoff_locationId", "left"))
    return out.select(*fact.columns, *STAR_LABELS)


def measures() -> dict[str, Column]:
    """Measures a chart can ask for, by name."""
    return {
        "trips": F.count(F.lit(1)),
        "revenue": cents_sum("total_amount"),
        "tips": cents_sum("tip_amount"),
        "distance": F.sum("trip_distance"),
        "avg_distance": F.avg("trip_distance"),
        "duration": F.sum("trip_duration"),
        "avg_duration": F.avg("trip_duration"),
        "avg_fare": F.avg("fare_amount"),
    }


def summarize(star_rows: DataFrame, by: list[str], chosen_measures: list[str] | None = None,
              top: int | None = None, order_measure: str = "trips") -> DataFrame:
    """The table behind a chart: chosen measures grouped by chosen labels.

    With ``top`` only the ``top`` groups with the largest ``order_measure``
    are kept (ties broken by the labels, nulls first), ranked from 1.
    """
    known = measures()
    chosen = chosen_measures or ["trips", "revenue", "tips", "distance", "duration"]
    unknown = [m for m in chosen if m not in known]
    if unknown:
        raise ValueError("unknown measures: " + ", ".join(unknown))
    if top is not None and order_measure not in chosen:
        chosen = chosen + [order_measure]
    out = star_rows.groupBy(*by).agg(*[known[m].alias(m) for m in chosen])
    if top is None:
        return out
    order = [F.col(order_measure).desc()] + [F.col(c).asc_nulls_first() for c in by]
    ranked = out.orderBy(*order).limit(top)
    from pyspark.sql import Window

    return ranked.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
