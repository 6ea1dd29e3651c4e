"""Connected components: inside one task with numpy, and across the cluster with Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.sources.sinks import cut_lineage


def merge_links(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the links ``a[i] - b[i]`` into ``labels``, where each index names its group's smallest member.

    Start with ``np.arange(n)``; calls can follow one another, so links need never be held all at once.
    """
    while True:
        la, lb = labels[a], labels[b]
        apart = la != lb
        if not apart.any():
            return labels
        a, b = a[apart], b[apart]
        la, lb = la[apart], lb[apart]
        np.minimum.at(labels, np.maximum(la, lb), np.minimum(la, lb))
        while not np.array_equal(up := labels[labels], labels):
            labels = up


def connected_components(links: DataFrame) -> DataFrame:
    """Components of an undirected graph given as bigint columns ``a`` and ``b``.

    Returns ``node`` and ``component`` (the smallest node reachable) for every node
    that is not its own component's smallest; all others are their own component.
    Each round hooks neighbours first to a node's smallest neighbour (larger ones
    only), then likewise downwards, until nothing changes; the number of rounds grows
    with the logarithm of a component's width. Work per round is one pass over the
    links that are left, and no node's neighbours are gathered in one place.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    links = cut_lineage(links.distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = cut_lineage(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")))
        up = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        up = cut_lineage(up.distinct())
        least = cut_lineage(up.groupBy("u").agg(F.min("v").alias("m")))
        down = up.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = cut_lineage(down.union(least.select("u", F.col("m").alias("v"))).distinct())


def smallest_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node``, ``root`` (one node of its component) and ``component_id``, the smallest ``first_id`` that its links reach.

    ``nodes`` has node and first_id (null ids count only where a component has no other);
    ``links`` has a and b.
    """
    found = connected_components(links)
    named = cut_lineage(nodes.join(found, "node", "left").select("node", "first_id", F.coalesce("component", "node").alias("root")))
    roots = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return named.join(roots, "root").select("node", "root", "component_id")
