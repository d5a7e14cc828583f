"""Connected components of a table of links, without leaving Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscope.llm.staging import Staging


def connected_components(links: DataFrame, staging: Staging, name: str) -> DataFrame:
    """``node`` and ``label`` (the smallest node of its component) for all linked nodes.

    ``links`` has columns ``a`` and ``b``.  In every round each node takes the
    smallest label around it and then that label's own label, so long chains
    shorten by more than half a round.
    """
    edges = staging.put(links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                        .distinct(), f"{name}-edges")
    labels = staging.put(edges.groupBy(F.col("a").alias("node"))
                         .agg(F.least("node", F.min("b")).alias("label")), f"{name}-0")
    number = 0
    while True:
        number += 1
        near = (edges.join(labels.select(F.col("node").alias("b"), "label"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        moved = (labels.join(near, "node").select("node", F.least("label", "near").alias("label"),
                                                  F.col("label").alias("old")))
        moved = staging.put(moved, f"{name}-{number}-near")
        further = moved.select(F.col("node").alias("label"), F.col("label").alias("further"))
        following = staging.put(moved.join(further, "label")
                                .select("node", F.least("label", "further").alias("label"), "old"), f"{name}-{number}")
        done = not following.filter("label != old").take(1)
        staging.drop(f"{name}-{number}-near", f"{name}-{number - 1}")
        labels = following.select("node", "label")
        if done:
            staging.drop(f"{name}-edges")
            return labels
