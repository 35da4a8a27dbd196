"""Connected components: of one block in numpy, of a whole link table in Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Copies of a small side in a join whose other side may have hot keys.
SALTS = 8


def local_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``size`` nodes reaches over links ``a``-``b``."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for ends in (a, b, label[a], label[b]):
            np.minimum.at(new, ends, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def salted_join(rows: DataFrame, small: DataFrame, key: str, spread: str) -> DataFrame:
    """Join ``rows`` to ``small`` (unique ``key``), with a hot key's rows dealt out by ``spread``."""
    copies = small.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = rows.withColumn("__salt", F.pmod(F.xxhash64(spread), F.lit(SALTS)).cast("int"))
    return salted.join(copies, [key, "__salt"]).drop("__salt")


def components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``links`` (a, b long): the smallest node it reaches.

    Star contraction: every round hangs each node's neighbours on the smallest
    node known to it, so the number of rounds grows with the logarithm of the
    longest chain. Each round's links are checkpointed; only their count and
    checksum come to the driver.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    seen = None
    while True:
        edges = edges.checkpoint()
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
        if state == seen:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct()
            )
        seen = state
        ends = edges.union(edges.select("low", "high")).toDF("low", "other")
        least = ends.groupBy("low").agg(F.min("other").alias("other"))
        least = least.select("low", F.least("low", "other").alias("top"))
        hung = salted_join(edges, least, "low", "high").select("high", F.col("top").alias("low"))
        roots = hung.groupBy("high").agg(F.min("low").alias("top"))
        moved = salted_join(hung, roots, "high", "low").where("low <> top").select(F.col("low").alias("high"), "top")
        edges = moved.union(roots).toDF("high", "low").distinct()
