"""Connected components: inside one task over arrays, and over a distributed table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import materialize


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the groups of ``left[i]`` and ``right[i]`` for every i; ``labels`` holds each node's smallest member."""
    while left.size:
        a, b = labels[left], labels[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := labels[labels], labels):
            labels[:] = up


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """One row ``(node, root)`` for each node of ``links(a, b)``; nodes share a root when links join them.

    Every round hooks each node to its neighbour of smallest random priority and contracts the links, which
    shrinks the graph by a constant share whatever its shape; it ends when no link is left. Links with a null
    end and links of a node to itself are ignored. Each round is written to the shared checkpoint folder.
    """
    links = materialize(links.select("a", "b").where("a != b").distinct(), spark, "links")
    hops: list[DataFrame] = []
    while not hops or not links.isEmpty():
        priority = lambda c, seed=len(hops): F.struct(F.xxhash64(F.lit(seed), c), F.col(c).alias("node"))
        both = links.union(links.select("b", "a"))
        hop = materialize(
            both.groupBy("a").agg(F.min(priority("b")).alias("best"))
            .select(F.col("a").alias("node"), F.least("best", priority("a")).getField("node").alias("root")),
            spark, "hops")
        hops.append(hop)
        links = materialize(
            links.join(hop.toDF("a", "left"), "a").join(hop.toDF("b", "right"), "b")
            .select(F.col("left").alias("a"), F.col("right").alias("b")).where("a != b").distinct(),
            spark, "links")
    roots = hops.pop()
    while hops:
        roots = (
            hops.pop().join(roots.toDF("root", "above"), "root", "left")
            .select("node", F.coalesce("above", "root").alias("root"))
        )
    return roots
