"""Edge rows of the silver transform: both sides of every rule boundary."""

import datetime as dt
import math

import pytest
from pyspark.sql import types as T

from stratalake.plans.trips import RAW_TRIP_SCHEMA, SILVER_COLUMNS, silver_transform

SCHEMA = T.StructType(RAW_TRIP_SCHEMA.fields + [T.StructField("batch_year", T.IntegerType()),
                                               T.StructField("batch_month", T.IntegerType())])


def base_row(**changes):
    row = {
        "VendorID": 2, "lpep_pickup_datetime": dt.datetime(2024, 1, 7, 8, 5, 0),
        "lpep_dropoff_datetime": dt.datetime(2024, 1, 7, 8, 17, 30), "store_and_fwd_flag": "N",
        "RatecodeID": 1.0, "PULocationID": 74, "DOLocationID": 75, "passenger_count": 1.0,
        "trip_distance": 2.5, "fare_amount": 12.0, "extra": 0.0, "mta_tax": 0.5, "tip_amount": 0.0,
        "tolls_amount": 0.0, "ehail_fee": None, "improvement_surcharge": 1.0, "total_amount": 13.5,
        "payment_type": 1.0, "trip_type": 1.0, "congestion_surcharge": 0.0, "batch_year": 2024, "batch_month": 1,
    }
    row.update(changes)
    return tuple(row[f.name] for f in SCHEMA.fields)


def silver_of(spark, rows):
    return silver_transform(spark.createDataFrame(rows, SCHEMA)).collect()


def test_base_row_enrichment(spark):
    (r,) = silver_of(spark, [base_row()])
    assert r.pickup_weekday == 1
    assert r.trip_duration == 12.5
    assert r.trip_id == "0790570c5e402714b7a9d3b38da1eeaebf3f0dbd99422ae695a6d2c12b53df1a"
    assert (r.pickup_year, r.pickup_month, r.pickup_day, r.pickup_hour, r.pickup_minute) == (2024, 1, 7, 8, 5)
    assert list(r.asDict()) == SILVER_COLUMNS + ["batch_year", "batch_month"]


@pytest.mark.parametrize("change,kept", [
    ({"PULocationID": 1}, True), ({"PULocationID": 265}, True), ({"PULocationID": 0}, False),
    ({"DOLocationID": 266}, False), ({"payment_type": 5.0}, True), ({"payment_type": 0.0}, False),
    ({"payment_type": 6.0}, False), ({"passenger_count": 6.0}, True), ({"passenger_count": 6.9}, True),
    ({"passenger_count": 0.9}, False), ({"passenger_count": 7.0}, False), ({"passenger_count": 1e20}, False),
    ({"trip_distance": 0.01}, True), ({"trip_distance": math.inf}, True), ({"trip_distance": 0.0}, False),
    ({"fare_amount": -1.0}, False), ({"total_amount": math.nan}, False), ({"tip_amount": -0.01}, False),
    ({"ehail_fee": 3.0}, True), ({"store_and_fwd_flag": None}, True), ({"tip_amount": None}, False),
])
def test_rule_boundaries(spark, change, kept):
    assert len(silver_of(spark, [base_row(**change)])) == (1 if kept else 0)


@pytest.mark.parametrize("pickup,kept", [
    (dt.datetime(2023, 1, 1, 0, 0, 0), True), (dt.datetime(2024, 12, 31, 23, 59, 59), True),
    (dt.datetime(2022, 12, 31, 23, 59, 59), False), (dt.datetime(2025, 1, 1, 0, 0, 0), False),
])
def test_year_range(spark, pickup, kept):
    row = base_row(lpep_pickup_datetime=pickup, lpep_dropoff_datetime=pickup + dt.timedelta(minutes=5))
    assert len(silver_of(spark, [row])) == (1 if kept else 0)


@pytest.mark.parametrize("seconds,kept", [(1, True), (3 * 86400, True), (0, False), (-60, False)])
def test_duration_rule(spark, seconds, kept):
    pickup = dt.datetime(2024, 1, 7, 8, 5, 0)
    row = base_row(lpep_dropoff_datetime=pickup + dt.timedelta(seconds=seconds))
    assert len(silver_of(spark, [row])) == (1 if kept else 0)


def test_whole_seconds_and_fraction_in_key(spark):
    pickup = dt.datetime(2024, 1, 7, 8, 5, 0, 900000)
    row = base_row(lpep_pickup_datetime=pickup, lpep_dropoff_datetime=dt.datetime(2024, 1, 7, 8, 5, 1, 100000))
    (r,) = silver_of(spark, [row])
    assert r.trip_duration == pytest.approx(1 / 60)
    import hashlib

    assert r.trip_id == hashlib.sha256(b"2_2024-01-07 08:05:00.9_74").hexdigest()


def test_same_key_rows_both_kept(spark):
    rows = silver_of(spark, [base_row(), base_row(fare_amount=20.0, total_amount=21.5)])
    assert len(rows) == 2 and rows[0].trip_id == rows[1].trip_id
