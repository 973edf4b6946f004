"""Connected components of links between 64-bit numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import saved

#: A forest of so many links is finished in one task (it takes a few hundred MB there).
ONE_TASK_LINKS = 2_000_000
LINK = "a long, b long"


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every linked number with the smallest one of its component; roots are left out."""
    nodes, codes = np.unique(np.concatenate([a, b]), return_inverse=True)
    parent = list(range(len(nodes)))
    for x, y in zip(codes[: len(a)].tolist(), codes[len(a) :].tolist()):
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        while parent[y] != y:
            parent[y] = y = parent[parent[y]]
        if x < y:
            parent[y] = x
        elif y < x:
            parent[x] = y
    root = np.array(parent, np.int64)
    while len(root) and (root[root] != root).any():
        root = root[root]
    below = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[below], nodes[root[below]]


def _contract(batches):
    """A task's links reduced to a forest."""
    links = [np.stack([x.column(0).to_numpy(), x.column(1).to_numpy()]) for x in batches]
    if links:
        a, b = forest(*np.concatenate(links, axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def connected(links: DataFrame, one_task_links: int = ONE_TASK_LINKS) -> DataFrame:
    """``node`` and ``root`` for every number in the columns ``a`` and ``b`` that isn't itself the smallest of its component.

    Tasks first reduce their links to forests. While the union of the forests
    is too large for one task, every number is linked to the smallest number
    next to it, in turn among its larger and its smaller neighbours, which
    shortens all paths until each component is a star.
    """
    edges = saved(links.select("a", "b").mapInArrow(_contract, LINK), "links")
    while edges.count() > one_task_links:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = larger.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        smaller = down.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        stars = saved(smaller.where("a != b").distinct(), "links")
        if not stars.exceptAll(edges).limit(1).count() and stars.count() == edges.count():
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        edges = stars
    return edges.coalesce(1).mapInArrow(_contract, LINK).select(F.col("a").alias("node"), F.col("b").alias("root"))
