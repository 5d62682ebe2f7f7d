"""Connected components by star contraction.

Each step reconnects every node's larger neighbours, then its smaller ones,
to the smallest node it knows. Paths shorten by a constant factor per step,
so the number of steps grows with the logarithm of the longest chain, not
with its length. Edge rows never exceed the input's, and a node with many
edges is only aggregated with a map-side combine and joined by a join that
adaptive execution can split. The number of tasks follows the number of edges,
so a small graph doesn't write many tiny files in each of its steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nftlens.session import checkpoint_dir, shuffles_freed

EDGES_PER_TASK = 20_000


def _larger_to_minimum(e: DataFrame, tasks: int) -> DataFrame:
    both = e.unionByName(e.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    least = both.groupBy(F.col("hi").alias("centre")).agg(F.min("lo").alias("seen"))
    least = least.select("centre", F.least("seen", "centre").alias("least")).coalesce(tasks)
    return e.join(least, e["lo"] == least["centre"]).select("hi", F.col("least").alias("lo")).coalesce(tasks).distinct().coalesce(tasks)


def _smaller_to_minimum(e: DataFrame, tasks: int) -> DataFrame:
    least = e.groupBy(F.col("hi").alias("centre")).agg(F.min("lo").alias("least")).coalesce(tasks)
    moved = e.join(least, e["hi"] == least["centre"]).where(F.col("lo") != F.col("least"))
    return (
        moved.select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        .unionByName(least.select(F.col("centre").alias("hi"), F.col("least").alias("lo")))
        .coalesce(tasks)
        .distinct()
        .coalesce(tasks)
    )


def star_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges(a, b)``; ``component`` is
    the smallest node reachable. Direction, repeated edges, self edges and
    null ends don't matter; nodes without an edge to another node are absent.
    """
    checkpoint_dir(edges.sparkSession)
    with shuffles_freed(edges.sparkSession):
        e = (
            edges.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
            .distinct()
            .checkpoint()
        )
        state = None
        while True:
            seen = e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo")), F.sum(F.hash("hi", "lo").cast("long"))).first()
            if seen == state or seen[0] == 0:
                break
            state = seen
            tasks = 1 + seen[0] // EDGES_PER_TASK
            e = _smaller_to_minimum(_larger_to_minimum(e.coalesce(tasks), tasks), tasks).checkpoint()
    return e.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        e.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    )
