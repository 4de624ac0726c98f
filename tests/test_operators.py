"""Operators checked against brute force on small rows built here (odd rows included)."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratalake.operators.graph import connected_components, pagerank
from stratalake.operators.stats import exact_median, max_consecutive_gap


def test_exact_median_matches_numpy(spark):
    rng = random.Random(3)
    rows = [(g, float(rng.randint(0, 20))) for g in range(4) for _ in range(rng.randint(1, 30))]
    rows += [(9, None), (9, 5.0), (8, 1.0), (8, 1.0)]
    got = {r.g: r.median for r in exact_median(spark.createDataFrame(rows, "g int, v double"), ["g"], "v").collect()}
    for g in {r[0] for r in rows}:
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g] == pytest.approx(float(np.median(vals)))


def test_max_gap_matches_brute_force(spark):
    rng = random.Random(5)
    base = dt.datetime(2024, 3, 1)
    rows = [(z, base + dt.timedelta(seconds=rng.randint(0, 86399), microseconds=rng.choice([0, 120000])))
            for z in range(3) for _ in range(rng.randint(1, 200))]
    rows += [(7, base), (7, base)]
    df = spark.createDataFrame(rows, "z int, t timestamp")
    got = {r.z: (r.n, r.max_gap_seconds) for r in max_consecutive_gap(df, ["z"], "t").collect()}
    for z in {r[0] for r in rows}:
        ts = sorted(t for k, t in rows if k == z)
        gaps = [(b - a).total_seconds() for a, b in zip(ts, ts[1:])]
        assert got[z][0] == len(ts)
        assert got[z][1] == (pytest.approx(max(gaps)) if gaps else None)


def brute_pagerank(edges, d=0.85, iters=2000):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    w = np.zeros((n, n))
    for u, v, c in edges:
        w[idx[u], idx[v]] += c
        out[idx[u]] += c
    r = np.full(n, 1 / n)
    for _ in range(iters):
        dangling = r[out == 0].sum()
        contrib = np.array([(r * np.divide(w[:, j], out, out=np.zeros(n), where=out > 0)).sum() for j in range(n)])
        r = (1 - d) / n + d * (contrib + dangling / n)
    return dict(zip(nodes, r))


def test_pagerank_matches_power_iteration(spark):
    edges = [(1, 2, 3), (2, 3, 1), (3, 1, 2), (3, 4, 1), (4, 4, 2), (5, 1, 1), (2, 6, 1)]
    got = {r.id: r.pagerank for r in pagerank(spark.createDataFrame(edges, "src int, dst int, weight long")).collect()}
    want = brute_pagerank(edges)
    assert sum(got.values()) == pytest.approx(1.0)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-9)


def test_connected_components_small_graph(spark):
    nodes = spark.createDataFrame([(i,) for i in [1, 2, 3, 4, 5, 6, 9]], "id int")
    links = spark.createDataFrame([(2, 3), (3, 6), (4, 5)], "a int, b int")
    got = {r.id: r.comp for r in connected_components(nodes, links).collect()}
    assert got == {1: 1, 2: 2, 3: 2, 6: 2, 4: 4, 5: 4, 9: 9}
