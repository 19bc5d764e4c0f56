"""Connected components of an edge table by union-find inside partitions.

Each round joins the edges of a partition with union-find and keeps one
``(node, root)`` row per node.  Roots that one node got in different
partitions are linked in the next round.  A partition holds only its share of
the edges, and a hub's edges are spread by their other end.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hushflow.plans.staging import written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Edges that one task joins; more are dealt to several tasks.
EDGES_PER_TASK = 500_000


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[int, int] = {}

    def find(x: int) -> int:
        root = x
        while (up := parent.get(root, root)) != root:
            root = up
        while x != root:
            parent[x], x = root, parent.get(x, x)
        return root

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
            a, b = find(a), find(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    nodes = list(parent)
    for i in range(0, len(nodes), 50_000):
        part = nodes[i:i + 50_000]
        yield pa.RecordBatch.from_pydict({"node": pa.array(part, pa.int64()), "root": pa.array([find(x) for x in part], pa.int64())})


def components(edges: DataFrame, share: int = EDGES_PER_TASK) -> DataFrame:
    """(node, root) for the edges (a, b): root is the smallest id of the component.

    A component's smallest node itself has no row.
    """
    while True:
        ends = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b"), "edges")
        tasks = -(-ends.count() // share)
        dealt = ends.repartition(tasks, "a") if tasks > 1 else ends.coalesce(1)
        stars = written(dealt.mapInArrow(_forest, "node long, root long").where("node <> root"), "components")
        if tasks <= 1:
            return stars
        least = stars.groupBy("node").agg(F.min("root").alias("root"), F.max("root").alias("last"))
        chained = least.join(least.select(F.col("node").alias("root")), "root", "left_semi")
        if least.where("root <> last").union(chained.select("node", "root", "last")).isEmpty():
            return stars
        split = stars.join(least.withColumnRenamed("root", "lowest").where("lowest <> last"), "node")
        # A root that has a root of its own is skipped, which halves every chain.
        above = least.select(F.col("node").alias("root"), F.col("root").alias("top"))
        edges = (least.join(above, "root", "left").select(F.col("node").alias("a"), F.coalesce("top", "root").alias("b"))
                 .union(split.where("root <> lowest").select("root", "lowest")).distinct())
