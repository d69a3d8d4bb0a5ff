"""Connected components of a graph given as an edge list, by local forests and alternating stars.

Every task first reduces the links it holds to one link per node, to the
smallest node that they reach, with no shuffle. What one task's links cannot
join is joined by a round of two steps: link every node's larger neighbours to
its smallest one, then its smaller neighbours to the smallest of them. All of
this keeps the components as they are and shortens every path, so the rounds
grow with the logarithm of the longest chain. A node with very many edges is
never gathered in one group: its smallest neighbour comes from a partial
aggregation, and the join that hands it out can be split. Each round's edges are
checkpointed to the shared folder.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.session import checkpoint_root

#: Links that a task reduces at once; bounds its memory.
LINKS_PER_TASK = 1 << 19


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(id)``, ``edges(src, dst)`` -> ``(id, component)``; component is the smallest id.

    Repeated edges, self-links and links given in either direction count once;
    a null end links nothing. A node without links is its own component.
    """
    checkpoint_root(nodes.sparkSession)
    links = (edges.where(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("root"))
             .distinct().checkpoint())
    while True:
        links = _local_forests(links).checkpoint()
        if _settled(links):
            break
        links = _small_star(_large_star(links)).checkpoint()
    return (nodes.select("id").distinct()
            .join(links.withColumnRenamed("node", "id"), "id", "left")
            .select("id", F.coalesce("root", "id").alias("component")))


def _local_forests(links: DataFrame) -> DataFrame:
    """The links of each task as stars around the smallest node of each of its components."""
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= LINKS_PER_TASK:
                yield _forest(held)
                held, size = [], 0
        if size:
            yield _forest(held)

    tasks = -(-links.count() // LINKS_PER_TASK)
    return links.coalesce(max(1, tasks)).mapInArrow(reduce, links.schema)


def _forest(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """``node, root`` for every node that the links join to a smaller one."""
    table = pa.Table.from_batches(batches)
    ends = np.concatenate([table.column(c).to_numpy() for c in ("node", "root")])
    ids, at = np.unique(ends, return_inverse=True)
    a, b = at[: len(table)], at[len(table) :]
    label = np.arange(len(ids))
    while (label[a] != label[b]).any():
        np.minimum.at(label, np.maximum(label[a], label[b]), np.minimum(label[a], label[b]))
        while (label != label[label]).any():
            label = label[label]
    joined = label != np.arange(len(ids))
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[joined], table.schema.field("node").type), pa.array(ids[label[joined]], table.schema.field("root").type)],
        names=["node", "root"])


def _settled(links: DataFrame) -> bool:
    """Whether every node has one root, which has none itself."""
    ends = links.select(F.col("node").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")) \
        .unionByName(links.select(F.col("root").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    unsettled = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")) \
        .where("up > 0 and up + down > 1")
    return unsettled.count() == 0


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    smallest = both.groupBy("node").agg(F.min("root").alias("low")) \
        .select("node", F.least("node", "low").alias("low"))
    return (both.where(F.col("root") > F.col("node")).join(smallest, "node")
            .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("node").agg(F.min("root").alias("low"))
    moved = links.join(smallest, "node").where(F.col("root") != F.col("low")) \
        .select(F.col("root").alias("node"), F.col("low").alias("root"))
    return moved.unionByName(smallest.withColumnRenamed("low", "root")).distinct()
