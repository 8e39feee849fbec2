"""Rank the nodes of a weighted graph by the weight that flows to them (PageRank).

The scores solve a linear system, found by repeated sparse products: each is one join of the
scores with the links and one aggregation that combines within tasks first, so that a node with
very many links is never gathered.  What nodes without outgoing links hold would have to be dealt
out to all nodes in every step; it only scales the solution, so it is left out and the scores are
brought to a sum of 1 at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscore.session import work_root

#: Products between two checks of the change; their links are planned as one job.
STEPS = 5


def weighted_ranks(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """(node, score) for every node of ``links``, three columns: from, to and a positive weight.

    A node passes ``damping`` of its score on in proportion to its links' weights, all of it
    to every node alike if it has none; the rest of each score is the same for all nodes.
    Each score is right to about ``tolerance`` of itself, and all sum to 1.  Several links
    between two nodes count together.  Links with a null end or weight are left out.
    """
    work_root(links.sparkSession)
    a, b, w = links.columns
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b"), F.col(w).alias("w")).dropna()
    out = links.groupBy("a").agg(F.sum("w").alias("all"))
    steps = links.join(out, "a").select("a", "b", (damping * F.col("w") / F.col("all")).alias("share")).checkpoint()
    nodes = steps.select(F.col("a").alias("node")).union(steps.select("b")).distinct().checkpoint()
    start = nodes.select("node", F.lit((1 - damping) / max(1, nodes.count())).alias("score"), F.lit(0.0).alias("old"))
    scores, change = start, 1.0
    while change > tolerance * (1 - damping) / damping:
        for _ in range(STEPS):
            passed = scores.join(steps, scores["node"] == steps["a"])
            passed = passed.select(F.col("b").alias("node"), (F.col("score") * F.col("share")).alias("score"), F.lit(0.0).alias("old"))
            before = scores.select("node", F.lit(0.0).alias("score"), F.col("score").alias("old"))
            scores = start.union(passed).union(before).groupBy("node").agg(F.sum("score").alias("score"), F.sum("old").alias("old"))
        scores = scores.checkpoint()
        change = scores.agg(F.max(F.abs(F.col("score") - F.col("old")) / F.col("score"))).first()[0] or 0.0
    total = scores.agg(F.sum("score")).first()[0]
    return scores.select("node", (F.col("score") / F.lit(total)).alias("score"))
