"""Connected components of a link table, by rounds of joins in which every node moves its
neighbours towards the smallest node it knows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargotally.sources.workspace import checkpoint_root


def spanning_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links ``(node, smallest node of its component)`` that connect the same nodes as
    ``left[i] - right[i]`` do, at most one per node."""
    if not len(left):
        return left, right
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = np.split(ends.astype(np.int64), 2)
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        moved = label.copy()
        np.minimum.at(moved, label[a], low)
        np.minimum.at(moved, label[b], low)
        np.minimum.at(moved, a, low)
        np.minimum.at(moved, b, low)
        moved = moved[moved]
        if np.array_equal(moved, label):
            break
        label = moved
    own = label != np.arange(len(nodes))
    return nodes[own], nodes[label[own]]


def _round(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over ``(node, other)``."""
    both = links.union(links.select(F.col("other"), F.col("node"))).toDF("node", "other")
    low = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
    larger = both.where("other > node").join(low, "node").select(F.col("other").alias("node"), F.col("low").alias("other"))
    low = larger.groupBy("node").agg(F.min("other").alias("low"))
    moved = larger.join(low, "node").where("other > low").select(F.col("other").alias("node"), F.col("low").alias("other"))
    return low.toDF("node", "other").union(moved).where("node > other").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node but the roots: the smallest node reachable.

    ``links`` has two columns of longs; direction, repeats and self-links do not matter.
    Rounds grow with the logarithm of a component's diameter.  Each is written to the
    checkpoint folder, so that neither the plan nor a recomputation grows with them.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where("node > other").distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.toDF("node", "root")
        before = state
        links = _round(links).checkpoint()
