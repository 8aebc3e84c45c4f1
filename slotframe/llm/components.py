"""Connected components: of a few thousand nodes inside a task, and of a whole table of
links as a Spark job."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from slotframe.session import stored

# What is left of the links is written in files of about so many rows, and in LEAST_FILES at least.
FILE_ROWS, LEAST_FILES = 50_000, 8


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Labels after joining ``left[i]`` with ``right[i]``: every node gets the smallest
    index in its component. ``labels`` holds the components known so far."""
    while True:
        apart = labels[left] != labels[right]
        left, right = left[apart], right[apart]
        if not len(left):
            return labels
        a, b = labels[left], labels[right]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        # Only roots may get a new pointer, or a link already left out would be undone.
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for the nodes of ``links`` (two columns of integers), where
    the component is the smallest node reachable.

    Every node is merged into its smallest neighbour, unless it is smaller itself, and the
    links are redrawn between what is left, until none are. Only nodes smaller than all
    their neighbours stay, so the links shrink quickly, however long the chains are.
    Links with a null end are left out.
    """
    a, b = (F.col(c).cast("long") for c in links.columns[:2])
    links = stored(_both_ways(links.select(a.alias("a"), b.alias("b")).where("a IS NOT NULL AND b IS NOT NULL")), "links")
    found, left_over = None, links.count()
    while True:
        files = max(LEAST_FILES, left_over // FILE_ROWS)
        into = links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("into"))
        merged = stored(into.coalesce(files), "merged")
        if found is None:
            found = merged.withColumnRenamed("into", "component")
        else:
            later = merged.select(F.col("node").alias("component"), "into")
            found = found.join(later, "component", "left").select("node", F.coalesce("into", "component").alias("component"))
        left = merged.select(F.col("node").alias("a"), F.col("into").alias("left"))
        right = merged.select(F.col("node").alias("b"), F.col("into").alias("right"))
        apart = links.join(left, "a").join(right, "b").where("left < right")
        links = stored(_both_ways(apart.select(F.col("left").alias("a"), F.col("right").alias("b"))).coalesce(files), "links")
        left_over = links.count()
        if not left_over:
            return found


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
