"""Catching up with deliveries, and drift between batches, on rows made up for the tests."""

import datetime as dt
import random

import pytest

from stratalake.operators.drift import value_drift
from stratalake.plans import catch_up, jobs
from stratalake.plans.trips import RAW_TRIP_SCHEMA
from stratalake.sources.deliveries import ERROR_CONTENT, PARQUET_CONTENT


def test_drift_equals_the_largest_gap_between_shares(spark):
    r = random.Random(5)
    months = {1: [], 2: [round(r.gauss(10, 3), 1) for _ in range(3000)], 3: [round(r.gauss(10, 3), 1) for _ in range(2000)],
              4: [round(r.gauss(16, 4), 1) for _ in range(2500)] + [None, float("nan")], 5: [7.0], 6: [None], 7: [float(r.randrange(3)) for _ in range(900)]}
    rows = spark.createDataFrame([(2024, m, v) for m, values in months.items() for v in values], "batch_year int, batch_month int, fare double")
    batches = spark.createDataFrame([(2024, m) for m in months], "batch_year int, batch_month int")
    got = {x.batch_month: x for x in value_drift(rows, batches, ["fare"]).collect()}
    assert set(got) == set(months) - {1}
    before = []
    for m, values in months.items():
        own = [v for v in values if v is not None and v == v]
        if m > 1:
            assert (got[m].n, got[m].n_before) == (len(own), len(before))
            if own and before:
                want = max(abs(sum(x <= v for x in own) / len(own) - sum(x <= v for x in before) / len(before)) for v in {*own, *before})
                assert abs(got[m].distance - want) <= 0.01
            else:
                assert got[m].distance is None and got[m].drifted is None
        before += own
    assert {m for m in got if got[m].drifted} == {4, 7}


def test_only_outdated_batches_are_loaded(spark, scratch_dir, monkeypatch):
    def trip(month, minute):
        pickup = dt.datetime(2024, month, 5, 8, minute)
        return (2, pickup, pickup + dt.timedelta(minutes=9), "N", 1.0, 74, 75, 1.0, 2.5, 12.0, 0.0, 0.5, 1.0, 0.0, None, 1.0, 14.5, 1.0, 1.0, 0.0)

    files = [(1, "a", 1, 1, PARQUET_CONTENT, 2), (2, "b", 2, 2, PARQUET_CONTENT, 1), (3, "a", 1, 3, ERROR_CONTENT, 0), (4, "b", 2, 4, PARQUET_CONTENT, 1),
             (5, "c", 3, 5, PARQUET_CONTENT, 3), (6, "d", 4, 6, ERROR_CONTENT, 0)]
    log = spark.createDataFrame([(i, name, 2024, m, dt.datetime(2024, 6, day), kind, None) for i, name, m, day, kind, _ in files],
                                "file_id long, file_name string, batch_year int, batch_month int, delivered_at timestamp, content_type string, error_body string")
    names = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_TRIP_SCHEMA.fields)
    trips = spark.createDataFrame([(*trip(m, i * 5 + k), i, name, 2024, m) for i, name, m, _, _, n in files for k in range(n)],
                                  f"{names}, file_id long, file_name string, batch_year int, batch_month int")
    lake = jobs.Lake(f"{scratch_dir}/lake")

    def states(df):
        return [tuple(r)[1:] for r in df.orderBy("batch_month").collect()]

    assert states(catch_up.catch_up(spark, lake, log.where("file_id <= 2"), trips)) == [(1, "missing", 1, 0, 2), (2, "missing", 1, 0, 1)]
    load, loaded = jobs.load_fact, []

    def stopping(spark, lake, batches):
        if batches == [(2024, 3)]:
            raise RuntimeError("stopped")
        loaded.extend(batches)
        return load(spark, lake, batches)

    monkeypatch.setattr(jobs, "load_fact", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        catch_up.catch_up(spark, lake, log, trips)
    monkeypatch.setattr(jobs, "load_fact", load)
    assert loaded == [(2024, 2)]
    assert states(catch_up.catch_up(spark, lake, log, trips)) == [(1, "current", 0, 2, 2), (2, "current", 0, 1, 1), (3, "missing", 1, 0, 3)]
    assert {s[1] for s in states(catch_up.catch_up(spark, lake, log, trips))} == {"current"}
    assert jobs.read_fact(spark, lake).where("batch_month = 2").first().pickup_minute == 20
