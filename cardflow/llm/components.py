"""Connected components: of links within one task, and of links spread over the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.session import materialize


def union_links(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the groups of ``labels`` joined by links left[i] - right[i], in place.

    ``labels[i]`` is the smallest position in i's group, before and after.
    """
    while len(left):
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while True:
            jumped = labels[labels]
            if np.array_equal(jumped, labels):
                break
            labels[:] = jumped


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the smallest node reached.

    Alternates two steps until the links stop changing: every node's larger
    neighbours are linked to its smallest neighbour, then its smaller ones.
    Links turn into stars, so the number of rounds grows with the logarithm of
    the longest chain. Each round is written to the shared checkpoint folder.
    Rows with a null end and links of a node to itself are ignored.
    """
    a, b = F.col("a"), F.col("b")
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links = materialize(links.where("a > b").distinct())
    seen = None
    while True:
        both = links.unionByName(links.select(b.alias("a"), a.alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(smallest, "a").select(b.alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(b.alias("a"), F.col("m").alias("b")))).alias("x")
        )
        links = materialize(small.select("x.*").where("a > b").distinct())
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select(b.alias("node"), b.alias("component")).distinct()
    return links.select(a.alias("node"), b.alias("component")).unionByName(roots)
