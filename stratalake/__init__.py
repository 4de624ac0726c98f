"""stratalake: a layered (raw, bronze, silver, gold) trip-data lakehouse on Spark.

Monthly trip deliveries are landed into a raw layer, cleaned and enriched into a
silver layer, validated against a schema contract and row rules, and loaded into
a gold star schema (one fact table and three dimensions) that is queried with
DataFrames or Spark SQL.  Everything runs as plain Spark DataFrame, SQL and
Structured Streaming jobs.
"""

from stratalake.session import build_session, pin_utc

__all__ = ["build_session", "pin_utc"]
