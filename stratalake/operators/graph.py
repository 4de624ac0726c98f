"""Iterative graph algorithms over edge DataFrames.

Both algorithms iterate in DataFrame joins and aggregations over the node
and edge tables (the trip data is aggregated into weighted edges first, so
each iteration touches only zones and zone pairs).  Lineage is cut with
``checkpoint()`` into the session's checkpoint folder, and only one scalar
per round (a convergence measure) comes back to Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalake.session import checkpoint_dir


def _nodes(edges: DataFrame, src: str, dst: str) -> DataFrame:
    return edges.select(F.col(src).alias("id")).union(edges.select(F.col(dst).alias("id"))).distinct()


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight",
             damping: float = 0.85, tol: float = 1e-10, max_iter: int = 500) -> DataFrame:
    """Weighted PageRank with dangling nodes spreading their rank evenly over all nodes.

    rank(v) = (1-d)/N + d * (sum_u rank(u) w(u,v)/out(u) + dangling/N).
    Each round: contributions (the transition table joined with the
    rank table) are unioned with the previous ranks and summed per
    node in one aggregation; the round is cached, the L1 change and the
    dangling mass come back as two scalars, and the lineage is cut with
    ``checkpoint()`` (read from the cache) so plans never grow.  Stops when
    the L1 change falls below ``tol``; ranks sum to 1.  Returns (id, pagerank).
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    e = edges.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")).agg(F.sum(weight).alias("w"))
    out = e.groupBy("src").agg(F.sum("w").alias("out_w"))
    trans = e.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")).checkpoint()
    nodes = (_nodes(e, "src", "dst")
             .join(out.select(F.col("src").alias("id"), F.lit(True).alias("has_out")), "id", "left")
             .select("id", F.coalesce("has_out", F.lit(False)).alias("has_out"))).checkpoint()
    n = nodes.count()
    ranks = nodes.select("id", "has_out", F.lit(1.0 / n).alias("rank")).checkpoint()
    dm = ranks.agg(F.sum(F.when(~F.col("has_out"), F.col("rank")))).first()[0] or 0.0
    for _ in range(max_iter):
        contrib = (trans.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
                   .select(F.col("dst").alias("id"), (F.col("p") * F.col("rank")).alias("c"),
                           F.lit(None).cast("double").alias("prev"), F.lit(None).cast("boolean").alias("has_out")))
        own = ranks.select("id", F.lit(0.0).alias("c"), F.col("rank").alias("prev"), "has_out")
        nxt = (contrib.unionByName(own).groupBy("id")
               .agg(F.sum("c").alias("c"), F.max("prev").alias("prev"), F.max("has_out").alias("has_out"))
               .select("id", "has_out", "prev",
                       ((1 - damping) / n + damping * (F.col("c") + dm / n)).alias("rank")))
        nxt = nxt.cache()
        row = nxt.agg(F.sum(F.abs(F.col("rank") - F.col("prev"))).alias("delta"),
                      F.sum(F.when(~F.col("has_out"), F.col("rank"))).alias("dm")).first()
        ranks = nxt.select("id", "has_out", "rank").checkpoint()
        nxt.unpersist()
        dm = row["dm"] or 0.0
        if row["delta"] < tol:
            break
    else:
        raise RuntimeError(f"PageRank did not converge within {max_iter} rounds")
    return ranks.select("id", F.col("rank").alias("pagerank"))


def connected_components(nodes: DataFrame, links: DataFrame, max_iter: int = 1000) -> DataFrame:
    """Connected components of an undirected graph by minimum-label propagation.

    ``nodes`` has ``id``; ``links`` has ``a``, ``b`` (each undirected link
    once).  Every node takes the smallest label among itself and its
    neighbours until nothing changes; the label is the smallest id in the
    component.  Returns (id, comp).
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    labels = nodes.select("id", F.col("id").alias("comp")).checkpoint()
    for _ in range(max_iter):
        neigh = (both.join(labels.select(F.col("id").alias("a"), "comp"), "a")
                 .groupBy(F.col("b").alias("id")).agg(F.min("comp").alias("nc")))
        nxt = (labels.join(neigh, "id", "left")
               .select("id", F.least("comp", F.coalesce("nc", "comp")).alias("comp"),
                       (F.coalesce("nc", "comp") < F.col("comp")).alias("changed"))).checkpoint()
        moved = nxt.where("changed").limit(1).count()
        labels = nxt.select("id", "comp")
        if moved == 0:
            return labels
    raise RuntimeError(f"components did not settle within {max_iter} rounds")
