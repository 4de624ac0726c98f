"""Physical plans: the silver transform stays one narrow stage, the star join broadcasts, filters reach the scan."""

from stratalake.plans import reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_has_no_shuffle_of_trip_rows_and_no_python(spark, sf001):
    text = plan(reports.fact(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_star_join_broadcasts_dimensions(spark, sf001):
    text = plan(reports.star_trips(spark, sf001))
    assert text.count("BroadcastHashJoin") >= 5
    assert "SortMergeJoin" not in text


def test_projection_is_pruned_at_scan(spark, sf001):
    df = reports.monthly_revenue(spark, sf001)
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().split("\n")
             if "FileScan parquet" in line and "green_trips" in line]
    assert scans
    for line in scans:
        read_columns = line.split("FileScan parquet [")[1].split("]")[0]
        for unused in ("ehail_fee", "store_and_fwd_flag", "congestion_surcharge", "mta_tax"):
            assert unused not in read_columns
        assert "PushedFilters: [IsNotNull(PULocationID)" in line
