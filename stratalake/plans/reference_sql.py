"""Reference SQL (DuckDB dialect) stating what each job or report returns.

Each query's SQL sits in ``sql/<what it computes>.sql`` and reads the
delivered tables registered under their own names (green_trips, trip_files,
taxi_zones, applicants).  The shared definitions in ``sql/prelude.sql``
(current raw rows, silver rows, the dimensions and the star join) are put in
front of each, so every file states only its own computation.  The tests run
the Spark jobs and these queries over the same tables and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Query name -> file holding the SQL of what it computes.
SQL_FILES = {
    "land_trip_deliveries": "landed_files",
    "silver_trips": "silver_rows",
    "fact_trip_load": "silver_rows",
    "apply_redeliveries": "silver_rows",
    "validate_silver": "silver_batch_checks",
    "dim_location": "zone_dimension",
    "monthly_load": "layer_counts",
    "bronze_applicants": "bronze_rows",
    "applicants_row_count": "applicant_count",
    "applicants_preview": "applicant_preview",
    "publish_gold_catalog": "gold_table_counts",
    "resume_after_catalog_loss": "fact_rows_per_batch",
    "quarantine_error_deliveries": "error_deliveries",
    "star_trips": "star_rows",
    "trips_by_borough_weekday_payment": "borough_weekday_payment",
    "monthly_revenue": "batch_revenue",
    "top_pickup_zones": "busiest_pickup_zones",
    "top_zone_pairs": "busiest_zone_pairs",
    "hourly_demand_profile": "weekday_hour_demand",
    "tip_rate_by_borough": "card_tip_rates",
    "airport_trips_monthly": "airport_directions",
    "speed_by_hour": "hourly_speed",
    "inter_borough_flows": "borough_flow_matrix",
    "rule_failure_counts": "rule_failures",
    "raw_null_profile": "raw_column_nulls",
    "duplicate_raw_rows": "raw_row_copies",
    "trip_key_collisions": "collided_trip_keys",
    "off_month_trips": "stray_pickup_months",
    "redelivery_changes": "redelivered_file_changes",
    "unknown_zone_trips": "unknown_zone_ends",
    "applicant_near_duplicates": "applicant_name_variants",
    "applicant_id_conflicts": "applicant_versions",
    "applicants_per_programme": "programme_applicants",
    "delivery_latency": "batch_delivery_delays",
    "daily_trips_rolling": "daily_trend",
    "borough_month_growth": "borough_monthly_change",
    "zone_rank_in_borough": "zone_revenue_ranks",
    "cumulative_daily_revenue": "running_batch_revenue",
    "fare_per_mile_outliers": "fare_per_mile_z",
    "trip_duration_histogram": "duration_buckets",
    "zone_hour_peak": "zone_peak_hours",
    "borough_zone_rollup": "zone_borough_totals",
    "payment_weekday_cube": "payment_weekday_groupings",
    "vendor_share_by_month": "vendor_shares",
    "payment_mix_pivot": "borough_payment_counts",
    "zone_idle_gaps": "zone_day_gaps",
}


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql(query: str) -> str | None:
    """Complete DuckDB SQL for a query, or None when its result has no exact statement."""
    name = SQL_FILES.get(query)
    if name is None:
        return None
    body = _read(name).strip().rstrip(";")
    prelude = "\n".join(line for line in _read("prelude").splitlines() if not line.startswith("--"))
    if body.upper().startswith("WITH RECURSIVE"):
        # A recursive definition must sit in the top-level WITH: the file's
        # definitions join the prelude's, and the part after "-- result" is the query.
        definitions, result = body[len("WITH RECURSIVE"):].split("-- result")
        return f"WITH RECURSIVE {prelude},\n{definitions.strip().rstrip(',')},\nquery_result AS (\n{result.strip()}\n)\nSELECT * FROM query_result"
    return f"WITH {prelude},\nquery_result AS (\n{body}\n)\nSELECT * FROM query_result"
