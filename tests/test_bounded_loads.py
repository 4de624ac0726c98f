"""Loads and reports whose work must not grow with all other months or with one task."""

import datetime as dt

from pyspark.sql import functions as F
from stratalake.plans import jobs, loads, reports
from stratalake.sources.deliveries import PARQUET_CONTENT, arrival_runs

MANIFEST = ("file_id bigint, file_name string, batch_year int, batch_month int, delivered_at timestamp_ntz, "
            "content_type string, error_body string")


def test_runs_end_only_where_a_good_file_would_replace_one_of_the_same_run(spark):
    # made-up deliveries over five months: a and b come twice, an error body of c comes before its good file
    names = ["a", "b", "c!", "c", "a", "d", "b", "e"]
    rows = [(i, n.strip("!"), 2023, 1, dt.datetime(2023, 2 + i // 2, 1 + i), "application/xml" if "!" in n else PARQUET_CONTENT, None)
            for i, n in enumerate(names)]
    manifest = spark.createDataFrame(rows, MANIFEST)
    runs = [[r.file_id for r in manifest.where(run).orderBy("file_id").collect()] for run in arrival_runs(manifest)]
    assert runs == [[0, 1, 2, 3], [4, 5, 6, 7]]


def test_redeliveries_are_applied_in_few_runs(spark, sf001, monkeypatch):
    landed = []
    land = jobs.land_deliveries
    monkeypatch.setattr(jobs, "land_deliveries", lambda s, lake, d, t: (landed.append(d.agg(
        F.min("delivered_at"), F.max("delivered_at"), F.count("*")).first()), land(s, lake, d, t)))
    got = loads.apply_redeliveries(spark, sf001)
    assert all(a[1] <= b[0] for a, b in zip(landed, landed[1:]))
    assert sum(r[2] for r in landed) == reports.manifest(spark, sf001).count() and len(landed) <= 8
    want = reports.fact(spark, sf001).select(*got.columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_a_landed_file_is_stored_in_one_piece(spark, sf001, scratch_dir):
    lake = jobs.Lake(scratch_dir)
    trips = reports.trip_rows(spark, sf001).repartition(6)
    jobs.land_deliveries(spark, lake, reports.manifest(spark, sf001), trips)
    pieces = spark.read.parquet(lake.raw_trips).groupBy("file_id").agg(F.count_distinct("_metadata.file_path").alias("n"))
    assert pieces.agg(F.max("n")).first()[0] == 1


def test_unchanged_files_are_not_grouped_row_by_row(spark, sf001):
    plan = reports.late_delivery_impact(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "struct(vendor_id" in plan


def test_equal_rows_are_grouped_after_an_even_deal(spark, sf001):
    assert "RebalancePartitions" in reports.duplicate_raw_rows(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()


def test_each_monthly_run_reads_its_own_month(spark, sf001, monkeypatch):
    seen = []
    monkeypatch.setattr(jobs, "run_batches", lambda s, lake, d, trips, z, batches: seen.append(
        all("batch_year=%d/batch_month=%d/" % batches[0] in f for f in trips.where(jobs.batch_filter(batches))
            .select(F.input_file_name().alias("f")).distinct().toPandas().f)) or [])
    assert loads.monthly_load(spark, sf001).isEmpty() and seen and all(seen)
