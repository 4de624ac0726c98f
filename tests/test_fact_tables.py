"""Summaries, file layout, CSV quarantine, person groups and zone history against brute force on rows made up for the tests."""

import csv
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratalake.operators.history import labelled_as_of, load_lookup
from stratalake.operators.matching import person_groups
from stratalake.operators.summaries import batch_summaries, run_estimates
from stratalake.sinks.layout import lookup_costs, write_along_curve
from stratalake.sources.csv_records import csv_records, load_with_quarantine


def test_run_estimates_from_summaries(spark):
    rows = spark.range(60000).select(
        F.lit(2024).alias("batch_year"), (F.col("id") % 3 + 1).cast("int").alias("batch_month"),
        (F.col("id") % 9000).cast("string").alias("key"), (F.col("id") % 1000).cast("double").alias("value"))
    got = {(r.first_month, r.last_month): r for r in run_estimates(
        batch_summaries(rows, "key", ["value"]), "key", {"low": ("value", 0.1), "half": ("value", 0.5)}).collect()}
    assert set(got) == {(a, b) for a in (1, 2, 3) for b in (1, 2, 3) if a <= b}
    for (a, b), r in got.items():
        assert r.n_rows == 20000 * (b - a + 1)
        assert abs(r.distinct_est - 3000 * (b - a + 1)) <= 0.05 * 3000 * (b - a + 1)
        assert abs(r.low - 100) <= 20 and abs(r.half - 500) <= 20


def test_layout_keeps_rows_and_skips_files(spark, scratch_dir):
    r = random.Random(2)
    rows = [(82 if r.random() < 0.12 else r.randrange(1, 266), min(23, int(r.gauss(15, 5)) % 24), k // 2) for k in range(20000)]
    rows += [(None, 3, 1), (5, None, 2)]
    df = spark.createDataFrame(rows, "zone int, hour int, n int")
    write_along_curve(df, scratch_dir, "zone", "hour")
    stored = spark.read.parquet(scratch_dir).select("zone", "hour", "n")
    assert sorted(map(str, stored.collect())) == sorted(map(str, df.collect()))
    sizes = [x["count"] for x in spark.read.parquet(scratch_dir).groupBy(F.input_file_name()).count().collect()]
    assert len(sizes) >= 64 and max(sizes) <= 0.05 * len(rows)
    cost = lookup_costs(spark, scratch_dir, {"zone": "zone", "hour": "hour"}).where("value is not null").collect()
    for name, bound in (("zone", 0.25), ("hour", 0.35)):
        shares = [c.files_read / c.files for c in cost if c.lookup == name]
        assert 0 < sum(shares) / len(shares) <= bound


def test_records_and_their_lines(spark, scratch_dir):
    r = random.Random(6)
    rows = [["".join(r.choice(['a', '"', ',', '\n', ' ', 'é', '\r']) for _ in range(r.randrange(9))) for _ in range(r.randrange(1, 5))] + ["end"]
            for _ in range(3000)] + [["long " * 20000, 'x" ' * 5000, ""]]
    path = f"{scratch_dir}/in.csv"
    with open(path, "w", newline="") as f:
        f.write("a,b\n")
        csv.writer(f, lineterminator="\n", quoting=csv.QUOTE_ALL).writerows(rows)
    want, line = [], 2
    for cells in rows:
        want.append((line, [c or None for c in cells]))
        line += 1 + sum(c.count("\n") for c in cells)
    kept = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")  # so that records cross the edges of blocks
        got = csv_records(spark, path).select("line", "cells").orderBy("line").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", kept)
    assert [tuple(g) for g in got] == want


def test_records_that_do_not_fit_are_set_apart(spark, scratch_dir):
    with open(f"{scratch_dir}/in.csv", "w", newline="") as f:
        f.write('id,day,score,at\r\n1,2024-02-29,1.5,2024-01-01 10:00:00\r\n2,2023-02-29,"1,5",\n3,,\n\n4,2024-1-1,,,"more\nlines"\n5,,7,\n')
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("day", T.DateType()), T.StructField("score", T.DoubleType()),
                           T.StructField("at", T.TimestampNTZType())])
    bad = load_with_quarantine(spark, f"{scratch_dir}/in.csv", schema, f"{scratch_dir}/good", f"{scratch_dir}/bad")
    assert [tuple(b) for b in bad.select("line", "reasons", "cells").orderBy("line").collect()] == [
        (3, "day,score", ["2", "2023-02-29", "1,5", None]), (4, "short", ["3", None, None]),
        (6, "long,day", ["4", "2024-1-1", None, None, "more\nlines"])]
    good = spark.read.parquet(f"{scratch_dir}/good")
    assert good.schema == schema and [tuple(g) for g in good.orderBy("id").collect()] == [
        ("1", dt.date(2024, 2, 29), 1.5, dt.datetime(2024, 1, 1, 10)), ("5", None, 7.0, None)]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_person_groups_equal_brute_force(spark):
    r = random.Random(9)
    names = ["Ana Ruiz", "ana ruz", "An Ruizz", "Ana", "Bo Li", "bo", "Eva Maria Sol", "Eva Mria Sl", None, ""]
    people = []  # made-up people, a third of whom share all contact data
    for k in range(260):
        hot = k % 3 == 0
        name = r.choice(names)
        if name and r.random() < 0.5:
            at = r.randrange(len(name))
            name = name[:at] + r.choice(["", "x", "yz"]) + name[at + 1:]
        people.append((f"p{k:03d}", name, *(("1", "m", "t") if hot else (r.choice("123"), r.choice("mnop"), r.choice(["t", "u", "v", None])))))
    label = list(range(len(people)))

    def linked(p, q):
        return (p[1] is not None and q[1] is not None and sum(a is not None and a == b for a, b in zip(p[2:], q[2:])) >= 2
                and distance(p[1].lower(), q[1].lower()) <= 2)

    links = [(i, j) for i, p in enumerate(people) for j, q in enumerate(people[:i]) if linked(p, q)]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            if label[i] != label[j]:
                label[i] = label[j] = min(label[i], label[j])
                changed = True
    got = {g.id: (g.person_id, g.records) for g in person_groups(
        spark.createDataFrame(people, "id string, name string, born string, mail string, phone string"), "id", "name", ["born", "mail", "phone"]).collect()}
    assert got == {p[0]: (people[label[i]][0], label.count(label[i])) for i, p in enumerate(people)}


def test_history_of_labels(spark, scratch_dir):
    def lookup(*rows):
        return spark.createDataFrame(rows, "id int, borough string, zone string")

    path, days = f"{scratch_dir}/history", [dt.date(2024, m, 1) for m in (1, 3, 5, 7)]
    load_lookup(spark, path, lookup((1, "A", None), (2, "B", "x"), (3, "C", "y")), "id", days[0])
    load_lookup(spark, path, lookup((1, "A", None), (2, "B", "new")), "id", days[1])
    for _ in range(2):
        history = load_lookup(spark, path, lookup((1, "A", None), (2, "B", "new"), (3, "C", "y")), "id", days[2])
    before = dt.timedelta(days=1)
    assert sorted(tuple(h) for h in history.collect()) == [
        (1, "A", None, days[0], None), (2, "B", "new", days[1], None), (2, "B", "x", days[0], days[1] - before),
        (3, "C", "y", days[0], days[1] - before), (3, "C", "y", days[2], None)]
    with pytest.raises(ValueError, match="too late"):
        load_lookup(spark, path, lookup((1, "A", "z")), "id", dt.date(2024, 2, 1))
    trips = spark.createDataFrame([(i, d) for i in (1, 2, 3, 9, None) for d in (days[0] - before, days[1] - before, days[1], days[3])], "at int, day date")
    got = labelled_as_of(trips, history, "id", "at", "day", "p_").collect()
    assert len(got) == 20 and {(g.at, g.day, g.p_zone, g.p_valid_from) for g in got if g.at == 3} == {
        (3, days[0] - before, None, None), (3, days[1] - before, "y", days[0]), (3, days[1], None, None), (3, days[3], "y", days[2])}
    assert all(g.p_borough is None for g in got if g.at in (9, None))
