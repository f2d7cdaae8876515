"""Connected components of an undirected graph given as an edge DataFrame.

Uses the alternating large-star / small-star iteration of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): every round is
a few joins and aggregations over the edge list, the number of rounds grows
with log^2 of the node count rather than with the graph's diameter, and the
result links every node to the smallest node of its component. Each round is
checkpointed, so lineage stays short and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from filingspark.session import checkpoint_root


EDGES_PER_TASK = 500_000


def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    sym = _symmetric(edges)
    low = sym.groupBy("a").agg(F.min("b").alias("m")).select(
        "a", F.least("a", "m").alias("m"))
    return (sym.filter(F.col("b") > F.col("a")).join(low, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    sym = _symmetric(edges)
    down = sym.filter(F.col("b") <= F.col("a"))
    low = down.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    members = down.unionByName(down.select("a", F.col("a").alias("b")))
    return (members.join(low, "a").filter(F.col("b") != F.col("m"))
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _fingerprint(edges: DataFrame) -> Row:
    """Number of distinct edges and two digests of them all; equal for equal edge sets."""
    return edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """``node, component`` for every node; ``component`` is the smallest node of its component.

    ``edges`` has columns ``a`` and ``b`` of one orderable type; ``nodes``
    (column ``node``) adds isolated nodes.
    """
    checkpoint_root(edges.sparkSession)
    current = edges.select("a", "b").filter(F.col("a") != F.col("b")).distinct().checkpoint()
    # The number of edges never grows, so each round is kept in as few files as the first needs.
    tasks = 1 + current.count() // EDGES_PER_TASK
    before = _fingerprint(current)
    while True:
        current = _small_star(_large_star(current)).coalesce(tasks).checkpoint()
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    linked = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = (current.select(F.col("b").alias("node")).distinct()
             .join(linked.select("node"), "node", "left_anti")
             .select("node", F.col("node").alias("component")))
    result = linked.unionByName(roots)
    if nodes is not None:
        isolated = (nodes.select("node").distinct().join(result.select("node"), "node", "left_anti")
                    .select("node", F.col("node").alias("component")))
        result = result.unionByName(isolated)
    return result
