"""Exact top-k inner products with a pivot-distance index.

Each vector is filed under its nearest pivot and sorted by its distance to it,
in cells of bounded size: annuli around the pivots.  One more coordinate gives
all vectors the same length, so the largest inner product is the smallest
distance and the triangle inequality bounds what a cell can hold for a query.
Queries visit the cells of a partition from the most promising on and skip
every cell whose bound is below their k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.llm.common import read_table, staged

PIVOTS, CELL_ROWS = 32, 1024
#: Queries sent to all tasks at once; more take several passes over the index.
BLOCK_QUERIES = 16_384
STRIP = 256


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(column), width))
    for i, v in enumerate(column):
        out[i, :len(v)] = v
    return out


def _lifted(x: np.ndarray, longest: float) -> np.ndarray:
    return np.column_stack([x, np.sqrt(np.maximum(0, longest - (x ** 2).sum(axis=1)))])


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (x ** 2).sum(axis=1)[:, None] + (pivots ** 2).sum(axis=1)[None, :] - 2 * x @ pivots.T))


def _best(query: np.ndarray, score: np.ndarray, vec: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each query, ties to the smaller id."""
    order = np.lexsort((vec, -score, query))
    query, score, vec = query[order], score[order], vec[order]
    first = np.flatnonzero(np.append(True, query[1:] != query[:-1])) if len(query) else np.zeros(0, int)
    rank = np.arange(len(query)) - np.repeat(first, np.diff(np.append(first, len(query))))
    return query[rank < k], score[rank < k], vec[rank < k]


def nearest_by_product(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For each of ``queries``, the ``k`` rows of ``vectors`` with the highest inner product, itself left out.

    Both have vec_id (long) and vec (array<double>) of whole numbers; products
    are exact below 2**53.  Shorter vectors count as padded with zeros.  Rows
    whose id or vector is null, or whose vector has a null or non-finite
    component, take no part, and a repeated id asks once.
    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id, and fewer rows come back when there are fewer candidates.
    """
    spark = vectors.sparkSession
    sound = F.col("vec_id").isNotNull() & F.col("vec").isNotNull() & F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors, queries = vectors.where(sound), queries.where(sound)
    result = "query_id long, rank int, vec_id long, score long"
    length = F.aggregate("vec", F.lit(0.0), lambda total, x: total + x * x)
    shape = vectors.agg(F.max(F.size("vec")).alias("width"), F.max(length).alias("longest")).first()
    ask = queries.agg(F.count("*").alias("n"), F.max(F.size("vec")).alias("width")).first()
    if not ask.n or shape.width is None:
        return spark.createDataFrame([], result)
    width, longest = max(1, shape.width, ask.width), shape.longest
    drawn = vectors.orderBy(F.xxhash64("vec_id")).limit(PIVOTS).toPandas()
    pivots = _lifted(_matrix(drawn["vec"], width), longest)

    def file(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 4096):
                part = frame.iloc[at:at + 4096]
                x = _matrix(part["vec"], width)
                far = _distances(_lifted(x, longest), pivots)
                pivot = far.argmin(axis=1)
                yield pd.DataFrame({"pivot": pivot, "distance": far[np.arange(len(x)), pivot], "vec_id": part["vec_id"].to_numpy(),
                                    "vec": [v.tobytes() for v in x]})

    def cells(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for pivot, group in frame.groupby("pivot", sort=True):
                for at in range(0, len(group), CELL_ROWS):
                    part = group.iloc[at:at + CELL_ROWS]
                    rows.append((pivot, part["distance"].min(), part["distance"].max(), part["vec_id"].to_numpy(np.int64).tobytes(), b"".join(part["vec"])))
            yield pd.DataFrame(rows, columns=["pivot", "near", "far", "ids", "vecs"])

    index = staged(vectors.select("vec_id", "vec").mapInPandas(file, "pivot int, distance double, vec_id long, vec binary")
                   .repartitionByRange("pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id")
                   .mapInPandas(cells, "pivot int, near double, far double, ids binary, vecs binary"), "index")

    blocks = -(-ask.n // BLOCK_QUERIES)
    found = None
    for b in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).select("vec_id", "vec").toPandas().drop_duplicates("vec_id")
        shared = spark.sparkContext.broadcast((block["vec_id"].to_numpy(np.int64), _matrix(block["vec"], width)))

        def search(frames: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            ids, asked = shared.value
            size = (asked ** 2).sum(axis=1)
            away = _distances(np.column_stack([asked, np.zeros(len(asked))]), pivots)
            strips = [slice(at, at + STRIP) for at in range(0, len(ids), STRIP)]
            none = np.zeros(0, np.int64)
            best = [(none, np.zeros(0), none) for _ in strips]
            for frame in frames:
                held = [(p, n, f, np.frombuffer(i, np.int64), np.frombuffer(v).reshape(-1, width))
                        for p, n, f, i, v in frame.itertuples(index=False)]
                for s, own in enumerate(strips):
                    n = len(ids[own])
                    # no vector of a cell is nearer to the query than its annulus
                    gap = np.array([np.maximum(0, np.maximum(away[own, p] - f, r - away[own, p])) for p, r, f, *_ in held]).reshape(-1, n)
                    most = (size[own] + longest - gap ** 2) / 2
                    for c in np.argsort(-most.sum(axis=1), kind="stable"):
                        query, score, vec = best[s]
                        least = np.full(n, -np.inf)
                        if len(query):
                            full = np.bincount(query, minlength=n) >= k
                            low = np.full(n, np.inf)
                            np.minimum.at(low, query, score)
                            least[full] = low[full]
                        open_ = np.flatnonzero(most[c] * (1 + 1e-9) + 1 >= least)
                        if not len(open_):
                            continue
                        product = asked[own][open_] @ held[c][4].T
                        q, v = np.nonzero((product >= least[open_, None]) & (held[c][3][None, :] != ids[own][open_, None]))
                        best[s] = _best(np.append(query, open_[q]), np.append(score, product[q, v]), np.append(vec, held[c][3][v]), k)
            for own, (query, score, vec) in zip(strips, best):
                cut = np.flatnonzero(np.diff(query)) + 1
                if len(query):
                    yield pd.DataFrame({"query_id": ids[own][query[np.append(0, cut)]], "vec_ids": np.split(vec, cut), "scores": np.split(score, cut)})

        part = index.mapInPandas(search, "query_id long, vec_ids array<long>, scores array<double>")
        found = part if found is None else found.union(part)
    pairs = F.transform(F.arrays_zip("scores", "vec_ids"), lambda p: F.struct((-p["scores"]).cast("long").alias("s"), p["vec_ids"].alias("v")))
    top = (found.select("query_id", pairs.alias("p")).groupBy("query_id")
           .agg(F.slice(F.array_sort(F.flatten(F.collect_list("p"))), 1, k).alias("p")))
    return (top.select("query_id", F.posexplode("p").alias("rank", "p"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("p.v").alias("vec_id"), (-F.col("p.s")).alias("score")))


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best partners of every twentieth embedding, by the product of components scaled to whole 64ths."""
    scaled = F.transform("embedding", lambda x: F.when(F.abs(x.cast("double")) < float("inf"), F.floor(64 * x.cast("double")).cast("double")))
    vectors = read_table(spark, source_dir, "embeddings").select("vec_id", scaled.alias("vec"))
    return nearest_by_product(vectors, vectors.where("vec_id % 20 = 0"))
