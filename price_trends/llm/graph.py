"""Connected components of a link table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from price_trends.config import cut_lineage


def lowest_reachable(nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of the nodes 0, 1, ... the lowest node it reaches over the links ``a``-``b``."""
    root = np.arange(nodes)
    while len(a):
        before, lowest = root.copy(), np.minimum(root[a], root[b])
        np.minimum.at(root, a, lowest)
        np.minimum.at(root, b, lowest)
        root = root[root]
        if (root == before).all():
            break
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node but the smallest itself.

    ``links`` has two columns of one type, the ends of each link; direction,
    repeats, self-links and null ends do not matter.  Returns ``node`` and
    ``component``, one row per node that is not the smallest of its component;
    an empty link table gives an empty result.

    Every round ties each node's larger neighbours to its smallest one, then
    each node and its smaller neighbours to their smallest, until the links
    form stars.  Rounds grow with the logarithm of the longest chain, and no
    component is ever gathered in one place.
    """
    a, b = links.columns
    edges = cut_lineage(links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
                        .where((F.col(a).isNotNull()) & F.col(b).isNotNull() & (F.col("hi") > F.col("lo"))).distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        before = state
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
            edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where(F.col("v") > F.col("u")).join(smallest, "u")
                 .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())
        rooted = large.join(large.groupBy("hi").agg(F.min("lo").alias("m")), "hi")
        edges = cut_lineage(
            rooted.select(F.explode(F.array(F.struct("hi", F.col("m").alias("lo")),
                                            F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("e"))
            .select("e.*").where(F.col("hi") > F.col("lo")).distinct())
