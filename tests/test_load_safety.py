"""Loads that must not keep, lose or mix rows, on small tables and hand-made corrections."""

import pytest
from pyspark.sql import functions as F

from stratalake.operators.graph import connected_components
from stratalake.plans import jobs, loads, marts, reports
from stratalake.sinks.tables import batch_filter
from stratalake.sources.deliveries import PARQUET_CONTENT, read_table


@pytest.fixture()
def one_file(spark, sf001, scratch_dir):
    deliveries, trips, _ = loads._inputs(spark, sf001)
    first = deliveries.where(F.col("content_type") == PARQUET_CONTENT).orderBy("file_id").limit(1)
    batch = tuple(first.select("batch_year", "batch_month").first())
    return jobs.Lake(scratch_dir), first, trips, batch


def test_correction_without_rows_empties_the_batch(spark, one_file):
    lake, first, trips, batch = one_file
    jobs.land_deliveries(spark, lake, first, trips)
    assert jobs.build_silver(spark, lake, [batch])[batch]["raw_rows"] > 0
    empty = first.withColumn("file_id", F.lit(-5).cast("long")).withColumn("delivered_at", F.expr("delivered_at + INTERVAL 1 DAY"))
    jobs.land_deliveries(spark, lake, empty, trips)
    assert jobs.build_silver(spark, lake, [batch])[batch] == {"raw_rows": 0, "complete_rows": 0, "silver_rows": 0}


def test_missing_column_stops_before_anything_is_written(spark, one_file):
    lake, first, trips, batch = one_file
    with pytest.raises(Exception, match="tip_amount"):
        jobs.land_deliveries(spark, lake, first, trips.drop("tip_amount"))
    with pytest.raises(TypeError, match="tip_amount"):
        jobs.land_deliveries(spark, lake, first, trips.withColumn("tip_amount", F.lit("1")))
    jobs.land_deliveries(spark, lake, first, trips)
    assert jobs.build_silver(spark, lake, [batch])[batch]["raw_rows"] > 0


def test_unknown_batch_is_refused(spark, one_file):
    lake, first, trips, _ = one_file
    jobs.land_deliveries(spark, lake, first, trips)
    with pytest.raises(ValueError, match="1999"):
        jobs.build_silver(spark, lake, [(1999, 1)])


def test_batch_filter_reaches_the_scan(spark, sf001, capsys):
    read_table(spark, sf001, "green_trips").where(batch_filter([(2024, 3)])).explain("formatted")
    pushed = next(line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line)
    assert "2024" in pushed and "batch_month" in pushed


def test_sample_does_not_depend_on_splits(spark):
    rows = spark.range(5000).select(*[F.col("id").alias(c) for c in marts.STRATIFIED_SAMPLE_COLUMNS])
    first = {r[0] for r in marts.stratified_trip_sample(rows.repartition(3)).collect()}
    assert first == {r[0] for r in marts.stratified_trip_sample(rows.repartition(7)).collect()} and 20 < len(first) < 90


def test_sample_draws_exact_copies_singly(spark, sf001, scratch_dir):
    for name in ("trip_files", "taxi_zones"):
        read_table(spark, sf001, name).write.parquet(f"{scratch_dir}/{name}.parquet")
    kept = reports.fact(spark, sf001).where("payment_type = 1").limit(1).first()
    one = reports.current_raw(spark, sf001).where((F.col("lpep_pickup_datetime") == kept.pickup_datetime) & (F.col("PULocationID") == kept.pickup_locationId)).limit(1)
    one.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(20000)))).drop("n").repartition(3).write.parquet(f"{scratch_dir}/green_trips.parquet")
    sizes = [reports.stratified_trip_sample(spark, scratch_dir).count() for _ in range(2)]
    assert sizes[0] == sizes[1] and 140 <= sizes[0] <= 260


def test_session_of_another_zone_reads_utc(spark, sf001):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    read_table(spark, sf001, "green_trips")
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"


def test_unsettled_components_raise(spark):
    chain = spark.range(1, 30).select("id")
    links = spark.range(1, 29).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    with pytest.raises(RuntimeError):
        connected_components(chain, links, max_iter=3)
