"""Connected components of links between rows, however large a component is."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import kept

LINKS_AT_ONCE = 500_000


def forest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of some links, and the smallest node that they join it to."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[:len(left)], ends[len(left):]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        new = new[new]
        while (new != new[new]).any():
            new = new[new]
        if (new == root).all():
            return nodes, nodes[root]
        root = new


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[np.ndarray] = []

    def joined() -> pa.RecordBatch:
        node, root = forest(*np.concatenate(held, axis=1))
        own = node != root
        return pa.RecordBatch.from_arrays([pa.array(node[own]), pa.array(root[own])], ["a", "b"])

    for batch in batches:
        held.append(np.array([batch.column(0).to_numpy(), batch.column(1).to_numpy()]))
        if sum(h.shape[1] for h in held) > LINKS_AT_ONCE:
            yield joined()
            held.clear()
    if held:
        yield joined()


def _tangled(links: DataFrame) -> bool:
    """Whether a node has two roots, or a root is itself below another node."""
    ends = links.select(F.col("a").alias("node"), "b").unionByName(
        links.select(F.col("b").alias("node"), F.lit(None).cast("long").alias("b")))
    bounds = ends.groupBy("node").agg(F.min("b").alias("low"), F.max("b").alias("high"),
                                      F.max(F.col("b").isNull()).alias("above"))
    return not bounds.where("low <> high or (low is not null and above)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node that ``links`` (two long columns) join to another.

    The root is the smallest node of the component, which has a row as well.
    Links point from the larger node to the smaller. Each pass first moves every
    link's lower end to that node's own smallest neighbour, then points each
    node and its smaller neighbours to the smallest of them, and joins links
    within tasks. Every step lowers the ends of links until only stars are left,
    however the links are dealt over tasks. Passes are checkpointed.
    """
    links = links.toDF("a", "b").where("a <> b")
    now = kept(links.mapInArrow(_contract, "a long, b long").distinct())   # a > b
    while _tangled(now):
        below = now.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("lower"))
        moved = now.join(below, "b", "left").select("a", F.coalesce("lower", "b").alias("b"))
        low = moved.withColumn("least", F.min("b").over(Window.partitionBy("a")))
        small = low.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                             F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
                           .alias("e")).select("e.*").where("a <> b")
        now = kept(small.mapInArrow(_contract, "a long, b long").distinct())
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
