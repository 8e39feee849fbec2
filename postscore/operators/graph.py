"""Connected components of linked nodes, by alternating large and small stars.

Every round hooks each node's neighbours to the least node it can see, so long
chains shorten geometrically and the work ends in about log(n) rounds, each a
few partially aggregated ``min`` shuffles and joins on narrow rows.  A very
popular node is never gathered whole: its least neighbour comes from a map-side
combined aggregate and its links are dealt out by the join, which Spark splits
where it is skewed.  Each round's links are checkpointed, which keeps the plan
short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscore.session import work_root


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
    return row[0], row[1]


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the two columns of ``links``.

    The root is the least node of the component.  Links with a null end and
    links of a node to itself join nothing and are left out.
    """
    work_root(links.sparkSession)  # makes sure a checkpoint folder is set
    a, b = links.columns
    stars = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct()
        .checkpoint()
    )
    before = _fingerprint(stars)
    while before[0]:
        both = stars.select(F.col("u").alias("x"), F.col("v").alias("y")).union(stars.select("v", "u"))
        least = both.groupBy("x").agg(F.min("y").alias("m")).select("x", F.least("x", "m").alias("m"))
        large = both.join(least, "x").where("y > x").select(F.col("y").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = small.union(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        after = _fingerprint(stars)
        if after == before:
            break
        before = after
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        stars.select("v", "v").distinct()
    )


def connected_components(links: DataFrame, node: str, item: str, min_size: int = 1) -> DataFrame:
    """Components of ``node`` values connected through shared ``item`` values.

    Returns (node, group_id, group_size) for nodes in components of at least
    ``min_size`` nodes; group_id is the component's least node (string order).
    Only items shared by two or more nodes link anything: each is a star around
    its least node.
    """
    pairs = links.select(F.col(node).alias("n"), F.col(item).alias("i")).where(F.col("n").isNotNull()).distinct()
    hubs = pairs.groupBy("i").agg(F.min("n").alias("hub"), F.max("n").alias("last")).where("hub != last")
    labels = component_roots(pairs.join(hubs, "i").select("n", "hub"))
    sizes = labels.groupBy("root").agg(F.count("*").alias("group_size")).where(F.col("group_size") >= min_size)
    return labels.join(sizes, "root").select(
        F.col("node").alias(node), F.col("root").alias("group_id"), F.col("group_size").cast("bigint")
    )
