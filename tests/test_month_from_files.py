"""The load of one month from a folder of files, and corrections that empty what they replace."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stratalake.plans import jobs
from stratalake.plans.trips import RAW_TRIP_SCHEMA
from stratalake.sources.deliveries import PARQUET_CONTENT


def trip(minute, fare=12.0):
    pickup = dt.datetime(2024, 3, 5, 8, minute)
    return (2, pickup, pickup + dt.timedelta(minutes=9), "N", 1.0, 74, 75, 1.0, 2.5, fare, 0.0, 0.5, 1.0, 0.0, None, 1.0, fare + 2.5,
            1.0, 1.0, 0.0)


@pytest.fixture()
def month(spark, scratch_dir):
    """A folder of made-up deliveries: two Parquet files without a fitting name, and an error body that is named like one."""
    folder = f"{scratch_dir}/in"
    os.makedirs(folder)

    def deliver(name, rows):
        rows.coalesce(1).write.mode("overwrite").parquet(f"{scratch_dir}/part")
        part = next(f for f in os.listdir(f"{scratch_dir}/part") if f.endswith(".parquet"))
        os.replace(f"{scratch_dir}/part/{part}", f"{folder}/{name}")

    deliver("green a%.dat", spark.createDataFrame([trip(1), trip(1), trip(2, fare=0.0)], RAW_TRIP_SCHEMA))
    more = spark.createDataFrame([trip(3)], RAW_TRIP_SCHEMA).withColumn("cbd_fee", F.lit(None).cast("double"))
    deliver("green b", more.withColumn("lpep_pickup_datetime", F.col("lpep_pickup_datetime").cast("timestamp")))
    with open(f"{folder}/green_c.parquet", "w") as f:
        f.write("<Error><Code>AccessDenied</Code></Error>")
    with open(f"{scratch_dir}/zones.csv", "w") as f:
        f.write('"LocationID","Borough","Zone","service_zone"\n74,"Manhattan","East Harlem North","Outer Zone"\n')
    return folder, f"{scratch_dir}/zones.csv", jobs.Lake(f"{scratch_dir}/lake"), deliver


def test_empty_correction_empties_the_raw_folder(spark, scratch_dir):
    lake = jobs.Lake(scratch_dir)
    trips = spark.createDataFrame([(*trip(m), f, 2024, 3) for f, m in ((1, 1), (1, 2), (2, 3))],
                                  RAW_TRIP_SCHEMA.simpleString()[7:-1].replace(":", " ") + ", file_id long, batch_year int, batch_month int")

    def delivered(*files):  # made-up manifest rows
        return spark.createDataFrame([(i, name, 2024, 3, dt.datetime(2024, 4, i), PARQUET_CONTENT, 1, None) for i, name in files],
                                     "file_id long, file_name string, batch_year int, batch_month int, delivered_at timestamp, "
                                     "content_type string, n_bytes long, error_body string")

    jobs.land_deliveries(spark, lake, delivered((1, "a b:%"), (2, "c")), trips)
    assert spark.read.parquet(lake.raw_trips).count() == 3
    jobs.land_deliveries(spark, lake, delivered((3, "a b:%")), trips)
    assert [r.file_id for r in spark.read.parquet(lake.raw_trips).collect()] == [2]
    assert {(r.file_name, r.landed_file_id, r.raw_rows) for r in jobs.landed_state(spark, lake).collect()} == {("a b:%", 3, 0), ("c", 2, 1)}
