"""Connected components of a graph given as an edge table.

Alternating star contraction: every pass points each node at the smallest
node it sees, first through its larger neighbours, then through its smaller
ones. The number of passes grows with the logarithm of the longest chain.
Every pass is a pair of aggregates and joins, written to the shared scratch
folder, so a lost executor costs a re-read; no component or edge list is ever
held by one task or by the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.sources.workspace import materialize, new_work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (longs ``a, b``) but the roots.

    ``root`` is the component's smallest node. Loops, repeated edges and
    edges with a null end are ignored; without edges the result is empty.
    """
    spark = edges.sparkSession
    folder = new_work_dir(spark, "components")
    current = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        f"{folder}/edges-0",
    )
    state, step = _state(current), 0
    while True:
        step += 1
        following = materialize(_small_star(_large_star(current, f"{folder}/least-{step}")), f"{folder}/edges-{step}")
        new_state = _state(following)
        if new_state == state:
            return following.select(F.col("a").alias("node"), F.col("b").alias("root"))
        current, state = following, new_state


def _state(edges: DataFrame) -> tuple:
    """Count and order-free digest of an edge table; equal tables agree."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())


def _large_star(edges: DataFrame, path: str) -> DataFrame:
    """Point each node's larger neighbours at the smallest node it sees."""
    both = edges.select("a", "b").unionAll(edges.select(F.col("b"), F.col("a"))).toDF("u", "v")
    least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    # A written table on this side lets adaptive execution split a hub's rows.
    least = materialize(least, path)
    return both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them.

    A node has few smaller neighbours after the large step, so these groups
    are small.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    joined = edges.join(least, "a")
    return (
        joined.select("a", F.col("m").alias("b"))
        .unionAll(joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
        .distinct()
    )
