"""The taxi-trip domain: raw and silver schemas, the silver rules and the dimension labels.

Transforms elsewhere are generic DataFrame functions; this module is the data
that makes them a trip pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratalake.functions.columns import datetime_parts, day_of_week, duration_minutes, surrogate_key
from stratalake.operators.quality import Rule, above, in_range, keep_valid
from stratalake.operators.transforms import conform, drop_columns, drop_incomplete

# The twenty columns of a delivered raw trip file with the types a delivery must
# carry.  Pickup and drop-off times may be timestamp or timestamp_ntz.
RAW_TRIP_SCHEMA = T.StructType([
    T.StructField("VendorID", T.IntegerType()),
    T.StructField("lpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("lpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("RatecodeID", T.DoubleType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("ehail_fee", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("payment_type", T.DoubleType()),
    T.StructField("trip_type", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
])
RAW_TRIP_COLUMNS = [f.name for f in RAW_TRIP_SCHEMA.fields]
TIMESTAMP_COLUMNS = {"lpep_pickup_datetime", "lpep_dropoff_datetime"}
RAW_TYPE_ALTERNATIVES = {c: ["timestamp", "timestamp_ntz"] for c in TIMESTAMP_COLUMNS}

# Columns the silver transform discards before removing incomplete rows
# (matched ignoring case).
DISCARDED_RAW_COLUMNS = [
    "store_and_fwd_flag",
    "RateCodeID",
    "extra",
    "mta_tax",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "Trip_type",
    "congestion_surcharge",
]

BATCH_COLUMNS = ["batch_year", "batch_month"]

# (raw column, silver column, cast type); the drop-off time is kept only to
# compute the duration.
CONFORM_MAPPING = [
    ("VendorID", "vendor_id", "int"),
    ("lpep_pickup_datetime", "pickup_datetime", "timestamp"),
    ("lpep_dropoff_datetime", "dropoff_datetime", "timestamp"),
    ("PULocationID", "pickup_locationId", "int"),
    ("DOLocationID", "dropoff_locationId", "int"),
    ("payment_type", "payment_type", "int"),
    ("passenger_count", "passenger_count", "int"),
    ("trip_distance", "trip_distance", "double"),
    ("total_amount", "total_amount", "double"),
    ("fare_amount", "fare_amount", "double"),
    ("tip_amount", "tip_amount", "double"),
]

# The silver contract: 18 columns with their types, in stored order.
SILVER_SCHEMA = T.StructType([
    T.StructField("vendor_id", T.IntegerType()),
    T.StructField("pickup_datetime", T.TimestampType()),
    T.StructField("pickup_locationId", T.IntegerType()),
    T.StructField("dropoff_locationId", T.IntegerType()),
    T.StructField("payment_type", T.IntegerType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("pickup_year", T.IntegerType()),
    T.StructField("pickup_month", T.IntegerType()),
    T.StructField("pickup_day", T.IntegerType()),
    T.StructField("pickup_hour", T.IntegerType()),
    T.StructField("pickup_minute", T.IntegerType()),
    T.StructField("pickup_weekday", T.IntegerType()),
    T.StructField("trip_id", T.StringType()),
    T.StructField("trip_duration", T.DoubleType()),
])
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]
FACT_COLUMNS = SILVER_COLUMNS + BATCH_COLUMNS

DEFAULT_YEARS = (2023, 2024)


def silver_rules(years: tuple[int, int] = DEFAULT_YEARS) -> list[Rule]:
    """The fourteen silver rules, named; ``years`` bounds the pickup year."""
    return [
        in_range("pickup_locationId", 1, 265, "pickup_location"),
        in_range("dropoff_locationId", 1, 265, "dropoff_location"),
        in_range("payment_type", 1, 5),
        in_range("passenger_count", 1, 6),
        above("trip_distance", 0),
        above("total_amount", 0),
        above("fare_amount", 0),
        above("tip_amount", 0, inclusive=True),
        in_range("pickup_year", years[0], years[1]),
        in_range("pickup_month", 1, 12),
        in_range("pickup_day", 1, 31),
        in_range("pickup_hour", 0, 23),
        in_range("pickup_minute", 0, 59),
        above("trip_duration", 0),
    ]


def complete_rows(raw: DataFrame) -> DataFrame:
    """Raw rows after the nine discarded columns go and incomplete rows are removed.

    Dropping first matters twice: a null in a discarded column (ehail_fee is
    always null) must not remove the row, and the scan then reads only the
    columns that are kept.
    """
    return drop_incomplete(drop_columns(raw, DISCARDED_RAW_COLUMNS))


def conformed_rows(raw: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Complete rows, renamed, cast and enriched, before the rule filter."""
    return enriched_rows(complete_rows(raw), carry)


def enriched_rows(df: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """All rows with the silver columns, incomplete ones with nulls, and carried columns."""
    carry = list(BATCH_COLUMNS if carry is None else carry)
    mapping = CONFORM_MAPPING + [(c, c, None) for c in carry]
    df = conform(df, mapping)
    enriched = {
        **datetime_parts("pickup_datetime", "pickup"),
        "pickup_weekday": day_of_week("pickup_datetime"),
        "trip_id": surrogate_key("vendor_id", "pickup_datetime", "pickup_locationId"),
        "trip_duration": duration_minutes("pickup_datetime", "dropoff_datetime"),
    }
    return df.withColumns(enriched).select(*SILVER_COLUMNS, *carry)


def used_raw_columns() -> list[str]:
    """Raw columns the silver transform reads."""
    return [source for source, _, _ in CONFORM_MAPPING]


def silver_transform(raw: DataFrame, years: tuple[int, int] = DEFAULT_YEARS,
                     carry: list[str] | None = None) -> DataFrame:
    """Raw trip rows to the 18 silver columns (plus carried columns such as the batch).

    Rows stay in the batch they were delivered in, even when the pickup falls
    in another month.  Repeats and equal trip keys are kept.  The whole
    transform is one narrow, code-generated stage: no shuffle, no Python.
    """
    return keep_valid(conformed_rows(raw, carry), silver_rules(years))


def rejected_rows(raw: DataFrame, years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """The raw rows that the silver transform leaves out, as delivered, with the reasons.

    ``reasons`` is ``incomplete`` when a used column is null or NaN, and names
    all broken silver rules otherwise.
    """
    unused = {c.lower() for c in DISCARDED_RAW_COLUMNS}
    used = [f for f in RAW_TRIP_SCHEMA.fields if f.name.lower() not in unused]
    incomplete = F.lit(False)
    for f in used:
        value = F.col(f"raw.{f.name}")
        incomplete |= value.isNull() | (F.isnan(value) if isinstance(f.dataType, T.DoubleType) else F.lit(False))
    packed = raw.withColumn("raw", F.struct(*RAW_TRIP_COLUMNS, "file_id"))
    broken = F.array(*[F.when(~r.passed(), F.lit(r.name)) for r in silver_rules(years)])
    return (enriched_rows(packed, [*BATCH_COLUMNS, "raw"])
            .select("raw.*", *BATCH_COLUMNS, F.when(incomplete, "incomplete").otherwise(F.array_join(broken, ",")).alias("reasons"))
            .where("reasons <> ''"))


# Weekday labels of the weekday dimension, 1 = Sunday.
WEEKDAY_LABELS = [
    (1, "Sunday"),
    (2, "Monday"),
    (3, "Tuesday"),
    (4, "Wednesday"),
    (5, "Thursday"),
    (6, "Friday"),
    (7, "Saturday"),
]

# Payment-type labels of the payment dimension.
PAYMENT_LABELS = [
    (1, "Credit card"),
    (2, "Cash"),
    (3, "No charge"),
    (4, "Dispute"),
    (5, "Unknown"),
    (6, "Voided trip"),
]

# Schema the zone lookup is read against, by position.
ZONE_LOOKUP_SCHEMA = T.StructType([
    T.StructField("LocationID", T.IntegerType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])
ZONE_RENAMES = {"LocationID": "locationId", "Borough": "borough", "Zone": "zone"}

WEEKDAY_SCHEMA = T.StructType([
    T.StructField("pickup_weekday", T.IntegerType()),
    T.StructField("description", T.StringType()),
])
PAYMENT_SCHEMA = T.StructType([
    T.StructField("payment_type", T.IntegerType()),
    T.StructField("description", T.StringType()),
])
LOCATION_SCHEMA = T.StructType([
    T.StructField("locationId", T.IntegerType()),
    T.StructField("borough", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])
