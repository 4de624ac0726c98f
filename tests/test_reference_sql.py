"""Reports and load jobs against their reference SQL (DuckDB) over the smallest tables."""

import os

import pytest

from compare import compare, duckdb_rows
from stratalake.plans import loads, reports
from stratalake.plans.reference_sql import reference_sql

REPORTS = [
    "star_trips", "trips_by_borough_weekday_payment", "monthly_revenue", "top_pickup_zones", "top_zone_pairs",
    "hourly_demand_profile", "tip_rate_by_borough", "airport_trips_monthly", "speed_by_hour",
    "inter_borough_flows", "raw_null_profile", "duplicate_raw_rows", "trip_key_collisions", "off_month_trips",
    "redelivery_changes", "unknown_zone_trips", "applicant_near_duplicates", "applicant_id_conflicts",
    "applicants_per_programme", "delivery_latency", "daily_trips_rolling", "borough_month_growth",
    "zone_rank_in_borough", "cumulative_daily_revenue", "fare_per_mile_outliers", "trip_duration_histogram",
    "zone_hour_peak", "borough_zone_rollup", "payment_weekday_cube", "vendor_share_by_month",
    "payment_mix_pivot", "zone_idle_gaps", "applicants_row_count", "applicants_preview",
]

JOBS = {
    "land_trip_deliveries": loads.land_trip_deliveries,
    "silver_trips": loads.silver_trips,
    "validate_silver": loads.validate_silver,
    "fact_trip_load": loads.fact_trip_load,
    "dim_location": loads.dim_location,
    "bronze_applicants": loads.bronze_applicants,
    "publish_gold_catalog": loads.publish_gold_catalog,
    "quarantine_error_deliveries": loads.quarantine_error_deliveries,
}


def check(spark, source, name, fn):
    df = fn(spark, source)
    cols, rows = duckdb_rows(source, reference_sql(name))
    assert compare(df.collect(), df.columns, cols, rows) == []


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference(spark, sf001, name):
    fn = reports.rule_failure_counts_by_batch if name == "rule_failure_counts" else getattr(reports, name)
    check(spark, sf001, name, fn)


def test_rule_failures_match_reference(spark, sf001):
    check(spark, sf001, "rule_failure_counts", reports.rule_failure_counts_by_batch)


def test_job_rerun_changes_nothing(spark, sf001):
    first = sorted(loads.fact_trip_load(spark, sf001).collect())
    again = sorted(loads.fact_trip_load(spark, sf001).collect())
    assert first == again


def test_odd_tables(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    if not os.path.exists(odd):
        odd = os.path.join(data_dir, "sf0.01")
    for name in ["trips_by_borough_weekday_payment", "duplicate_raw_rows", "applicant_near_duplicates",
                 "zone_idle_gaps", "redelivery_changes"]:
        check(spark, odd, name, getattr(reports, name))
