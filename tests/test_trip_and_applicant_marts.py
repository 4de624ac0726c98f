"""Marts, rejects and applicants on small rows made up for the test, with expected rows written by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratalake.plans import applicants, loads, marts, reports
from stratalake.sinks.tables import load_batches, overwrite_table

FACT = "pickup_locationId int, dropoff_locationId int, batch_year int, batch_month int, trip_duration double, pickup_datetime timestamp"


def test_travel_times_of_frequent_pairs(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [(1, 2, 2023, 12, 10.0, at), (1, 2, 2023, 12, 20.0, at), (1, 2, 2024, 1, 30.0, at), (1, 2, 2024, 3, 5.0, at), (2, 1, 2024, 1, 9.0, at)]
    got = marts.zone_pair_travel_time_trend(spark.createDataFrame(rows, FACT), least_share=0.3).collect()
    assert sorted(tuple(r) for r in got) == [
        (1, 2, 2023, 12, 2, 15.0, None, None), (1, 2, 2024, 1, 1, 30.0, 15.0, 2.0), (1, 2, 2024, 3, 1, 5.0, None, None)]


def test_trips_under_way(spark):
    start = lambda *t: dt.datetime(2024, 1, *t)
    rows = [(1, 1, 2024, 1, 60.0, start(1, 10, 0, 0, 500_000)), (1, 1, 2024, 1, 30.0, start(1, 11)), (1, 1, 2024, 1, 30.0, start(1, 11, 10)),
            (1, 1, 2024, 1, 2 * 1440.0, start(1, 23))]
    got = marts.trips_under_way_daily(spark.createDataFrame(rows, FACT)).orderBy("trip_date").collect()
    assert [(r.trip_date.day, r.peak_trips, r.trip_hours) for r in got] == [(1, 2, 3.0), (2, 1, 24.0), (3, 1, 23.0)]
    peaks = marts.trips_under_way_daily(spark.createDataFrame(rows, FACT)).orderBy("trip_date").select(F.col("peak_at").cast("string")).collect()
    assert [r[0] for r in peaks] == ["2024-01-01 11:10:00", "2024-01-02 00:00:00", "2024-01-03 00:00:00"]


def test_rejected_and_silver_rows_make_up_the_landed_rows(spark, sf001):
    batch = ["batch_year", "batch_month"]
    rejected = loads.rejected_trips(spark, sf001)
    count = lambda df: {tuple(r)[:2]: r["count"] for r in df.groupBy(*batch).count().collect()}
    raw, silver, out = count(reports.current_raw(spark, sf001)), count(reports.fact(spark, sf001)), count(rejected)
    assert all(n == silver.get(b, 0) + out.get(b, 0) for b, n in raw.items()) and sum(out.values()) > 0
    assert rejected.where("reasons is null or reasons = ''").count() == 0
    wrong = rejected.where((F.col("reasons") == "incomplete") != (F.col("payment_type").isNull() | F.col("passenger_count").isNull()))
    assert wrong.count() == 0


def test_late_deliveries_add_up(spark, sf001):
    rows = reports.late_delivery_impact(spark, sf001).collect()
    assert all(r.final_rows - r.first_rows == r.added - r.removed for r in rows)
    assert sum(r.final_rows for r in rows) == reports.fact(spark, sf001).count()
    assert all(r.added == r.removed == 0 for r in rows if not r.redeliveries) and any(r.added for r in rows)


def test_silver_applicants_and_ranks(spark):
    columns = applicants.SILVER_COLUMNS[:-1]

    def row(key, submitted, score, **more):  # invented people
        return tuple((dict.fromkeys(columns) | {"applicant_id": key, "submitted_at": submitted, "exam_score": score, "programme_code": "p"} | more)[c]
                     for c in columns)

    rows = [row("1", "2024-01-02 10:00:00", "27,50", full_name=" Aná  B ", phone="+1 2 3", date_of_birth="31/12/2001"),
            row("1", "01/01/2024 23:59", "30"), row("2", "31/02/2024 10:00", "N/A", date_of_birth="2001-02-30"), row("2", None, None),
            row("3", None, "27.5"), row("4", None, "9"), row("5", None, "30")]
    silver = applicants.silver_applicants(spark.createDataFrame(rows + rows[:2], ", ".join(f"{c} string" for c in columns)))
    got = {r.applicant_id: r for r in silver.collect()}
    assert (got["1"].full_name, got["1"].phone, got["1"].date_of_birth, got["1"].exam_score, got["1"].unreadable) == (
        "Aná B", "+123", dt.date(2001, 12, 31), 27.5, None)
    assert got["1"].submitted_at == dt.datetime(2024, 1, 2, 10) and len(got) == 5
    assert got["2"].unreadable == "date_of_birth,exam_score,submitted_at"
    ranks = {r.applicant_id: (r["rank"], r.at_or_above) for r in applicants.programme_score_ranking(silver).collect()}
    assert ranks == {"5": (1, 1), "1": (2, 3), "3": (2, 3), "4": (4, 4)}


def test_added_column_survives_the_loss_of_the_catalog(spark, scratch_dir):
    rows = lambda month, **more: spark.range(3).select("id", *[F.lit(v).alias(k) for k, v in more.items()], F.lit(2024).alias("batch_year"),
                                                       F.lit(month).alias("batch_month"))
    path, name = f"{scratch_dir}/fact", "gold.lost_and_found"
    load_batches(spark, rows(1), name, path, [(2024, 1)])
    load_batches(spark, rows(2, fee=0.5), name, path, [(2024, 2)])
    spark.sql(f"DROP TABLE {name}")
    with pytest.raises(TypeError, match="fee"):
        load_batches(spark, rows(3, fee="x"), name, path, [(2024, 3)])
    load_batches(spark, rows(3), name, path, [(2024, 3)])
    assert spark.table(name).agg(F.count("id"), F.sum("fee")).first()[:] == (9, 1.5)


def test_two_lakes_under_one_name_stay_apart(spark, scratch_dir):
    rows = spark.range(2).select("id", F.lit(2024).alias("batch_year"), F.lit(1).alias("batch_month"))
    name = "gold.two_lakes"
    load_batches(spark, rows.withColumn("other", F.lit(1)).select("id", "other", "batch_year", "batch_month"), name, f"{scratch_dir}/a", [(2024, 1)])
    load_batches(spark, rows, name, f"{scratch_dir}/b", [(2024, 1)])
    assert spark.table(name).columns == ["id", "batch_year", "batch_month"]
    assert "other" in spark.read.parquet(f"{scratch_dir}/a").columns


def test_dimension_with_a_missing_column_is_refused(spark, scratch_dir):
    table = spark.range(2).withColumn("label", F.lit("x"))
    overwrite_table(spark, table, "gold.small", f"{scratch_dir}/small")
    with pytest.raises(ValueError, match="label"):
        overwrite_table(spark, table.drop("label"), "gold.small", f"{scratch_dir}/small")
    assert spark.table("gold.small").columns == ["id", "label"]
