"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from drivesense.llm.storage import stored


def connected_components(edges: DataFrame, folder: str, name: str) -> DataFrame:
    """The smallest node reachable from every node that has an edge.

    ``edges`` has two columns of one orderable type, in any order and direction;
    edges with a null end or equal ends are ignored. Returns ``node, root`` with
    one row per node other than the roots themselves; no edges give no rows.

    Alternating large-star and small-star steps: the first hangs the larger
    neighbours of every node below its smallest neighbour, the second does the
    same with its smaller neighbours, until nothing changes. Each step is a
    grouped minimum, which combines before the shuffle, and a join against the
    written minima, which the planner can split where a node has very many
    neighbours.
    """
    left, right = edges.columns
    pairs = (edges.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root"))
             .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("node") != F.col("root")))
             .distinct())
    pairs = stored(pairs, folder, f"{name}-edges")
    step = 0
    while True:
        step += 1
        least = stored(pairs.groupBy("node").agg(F.min("root").alias("least")), folder, f"{name}-{step}-least")
        hanging = pairs.join(least.select(F.col("node").alias("root")), "root", "left_semi")
        if pairs.count() == least.count() and hanging.isEmpty():  # only stars are left
            return least.select("node", F.col("least").alias("root"))
        above = least.select(F.col("node").alias("root"), F.col("least").alias("higher"))
        large = stored(pairs.join(above, "root", "left")
                       .select("node", F.coalesce("higher", "root").alias("root")).distinct(), folder, f"{name}-{step}-large")
        least = stored(large.groupBy("node").agg(F.min("root").alias("least")), folder, f"{name}-{step}-small")
        small = (large.join(least, "node").where(F.col("root") != F.col("least"))
                 .select(F.col("root").alias("node"), F.col("least").alias("root"))
                 .union(least.select("node", F.col("least").alias("root"))).distinct())
        pairs = stored(small, folder, f"{name}-{step}-pairs")
