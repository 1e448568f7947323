"""Connected components of a graph, computed by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermowatch.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has the columns ``a`` and ``b`` of one ordered type; direction,
    repeats and self-links don't matter, links to null are ignored.  Returns
    ``node`` and ``component`` for the nodes that are not their own component.

    Each round hangs the larger neighbours of every node on its smallest
    neighbour, then does the same with the smaller ones, until every component
    is a star.  A node with very many links is reduced by partial minima and
    its links stay spread over the join's partitions.
    """
    stars = saved(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
                  .distinct(), "links")
    state = None
    while state != (state := _signature(stars)):
        both = stars.union(stars.select("component", "node"))
        lowest = both.groupBy("node").agg(F.least("node", F.min("component")).alias("root"))
        larger = (both.join(lowest, "node").where("component > node")
                  .select(F.col("component").alias("node"), F.col("root").alias("component")).distinct())
        lowest = larger.groupBy("node").agg(F.min("component").alias("root"))
        smaller = larger.join(lowest, "node").select(
            F.when(F.col("component") == F.col("root"), F.col("node")).otherwise(F.col("component")).alias("node"),
            F.col("root").alias("component"))
        stars = saved(smaller.distinct(), "links")
    return stars


def _signature(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first())


def local_roots(linked: np.ndarray) -> np.ndarray:
    """First member of the component of each member, from a symmetric matrix of links."""
    roots = np.arange(len(linked))
    while True:
        lower = np.minimum(roots, np.where(linked, roots, len(linked)).min(axis=1, initial=len(linked)))
        lower = lower[lower]
        if (lower == roots).all():
            return roots
        roots = lower
