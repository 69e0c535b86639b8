"""Graph algorithms as iterated DataFrame joins and aggregations.

Each round is a few shuffles over the edge table; the driver only decides when
to stop from a single number per round. Every round is checkpointed to the
shared checkpoint directory so lineage stays short and a lost executor costs one
round, not the whole history.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlhouse import session


def _checkpoint(df: DataFrame) -> DataFrame:
    session.checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


class NotConverged(RuntimeError):
    """An iteration reached its limit before its result was final."""


def _large_star(e: DataFrame) -> DataFrame:
    """Link each node's greater neighbours to the least node around it."""
    both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Link each node and its lesser neighbours to the least of these."""
    least = e.groupBy("u").agg(F.min("v").alias("m"))
    spokes = e.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return spokes.unionByName(least.withColumnRenamed("m", "v")).distinct()


def _are_stars(e: DataFrame) -> bool:
    """Whether every greater node has a single edge, to a node that is itself no greater one."""
    ends = e.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("greater")),
                                      F.struct(F.col("v").alias("node"), F.lit(0).alias("greater")))).alias("end"))
    nodes = ends.groupBy("end.node").agg(F.sum("end.greater").alias("up"), F.min("end.greater").alias("least"))
    return not nodes.agg(F.max(F.col("up") > F.col("least"))).first()[0]


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label each node with the smallest node id of its connected component.

    ``nodes`` has column ``id``; ``edges`` has ``src`` and ``dst`` (direction is
    ignored). Alternates large-star and small-star rounds (Kiveris et al., 2014)
    until the edges are a star per component around its smallest id. Isolated nodes
    label themselves. Raises ``NotConverged`` rather than return an unfinished labelling."""
    e = _checkpoint(edges.where("src <> dst").select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct())
    left = max_rounds
    while not _are_stars(e):
        if not left:
            raise NotConverged(f"components still changed after {max_rounds} rounds")
        left -= 1
        e = _checkpoint(_small_star(_large_star(e)))
    return nodes.select("id").distinct().join(e.select(F.col("u").alias("id"), F.col("v").alias("component")), "id", "left").select(
        "id", F.coalesce("component", "id").alias("component"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_rounds: int = 200,
             checkpoint_every: int = 5) -> DataFrame:
    """PageRank over weighted directed edges ``(src, dst, weight)``.

    Nodes are all edge ends. A node passes rank to its successors in proportion
    to edge weight; nodes without out-edges spread theirs evenly over all nodes;
    every node also gets (1 - damping) / N. Iterates until the L1 change is below
    ``tol``; raises ``NotConverged`` if that takes more than ``max_rounds``. Scores sum to 1."""
    edges = _checkpoint(edges)
    nodes = _checkpoint(edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct())
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("score", F.lit(0.0))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    trans = _checkpoint(edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("_w")).alias("p")))
    sinks = _checkpoint(nodes.join(out_w.select(F.col("src").alias("id")), "id", "left_anti"))
    ranks = _checkpoint(nodes.withColumn("score", F.lit(1.0 / n)))
    for i in range(max_rounds):
        dangling = ranks.join(sinks, "id").agg(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
        contrib = trans.join(ranks.select(F.col("id").alias("src"), "score"), "src").groupBy(
            F.col("dst").alias("id")).agg(F.sum(F.col("score") * F.col("p")).alias("_in"))
        base = (1.0 - damping) / n + damping * dangling / n
        new = nodes.join(contrib, "id", "left").select(
            "id", (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("score"))
        new = _checkpoint(new) if i % checkpoint_every == checkpoint_every - 1 else new.cache()
        delta = new.join(ranks.withColumnRenamed("score", "_old"), "id").agg(
            F.sum(F.abs(F.col("score") - F.col("_old")))).first()[0]
        if ranks.is_cached:
            ranks.unpersist()
        ranks = new
        if delta is not None and delta < tol:
            return ranks
    raise NotConverged(f"ranks still changed by {delta} after {max_rounds} rounds")
