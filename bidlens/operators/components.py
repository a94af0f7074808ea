"""Connected components of an undirected graph given as an edge DataFrame.

The large-star / small-star algorithm (Kiveris, Lattanzi, Mirrokni, Rastogi
and Vassilvitskii, "Connected Components in MapReduce and Beyond", SoCC 2014)
alternates two rewrites of the edge set:

* large-star: every node links its larger neighbours to the least node of its
  neighbourhood (itself included);
* small-star: every node links itself and its smaller neighbours to the least
  of them.

Both keep the components and shrink their diameter, converging in
O(log^2 n) rounds to one star per component centred on its least node. Each
round is a few grouped aggregations and joins on the node key, so it scales
with the edge count. A hub node is a skewed join key: the grouped side is dealt
out anew before each join, which leaves adaptive execution free to split it. The edge set is checkpointed every round to cut lineage, and the loop
runs until every component is a star.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.session import shared_root

# Rounds after which the loop gives up with an error rather than return a
# partial labelling; the algorithm needs O(log^2 n) rounds.
MAX_ROUNDS = 200


def dealt(grouped: DataFrame) -> DataFrame:
    """Grouped rows spread without regard to their key, so that a join on it can split hot keys."""
    return grouped.repartition(int(grouped.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    least = both.groupBy("u").agg(F.min("v").alias("mv")).select(
        "u", F.least(F.col("u"), F.col("mv")).alias("m")
    )
    return (
        both.join(dealt(least), "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(
        F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")
    )
    least = oriented.groupBy("hi").agg(F.min("lo").alias("m"))
    linked = (
        oriented.join(dealt(least), "hi")
        .where(F.col("lo") != F.col("m"))
        .select(F.col("lo").alias("a"), F.col("m").alias("b"))
    )
    centres = least.select(F.col("hi").alias("a"), F.col("m").alias("b"))
    return linked.unionByName(centres).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every node has at most one edge and no edge target has an edge of its own.

    Edges always point from a larger node to a smaller one, so such an edge set
    is a set of stars, each centred on its least node; as the rewrites keep
    components intact, each star is then a whole component and the rounds are done.
    """
    if not edges.groupBy("a").count().where(F.col("count") > 1).isEmpty():
        return False
    sources = edges.select(F.col("a").alias("b"))
    return edges.join(sources, "b", "left_semi").isEmpty()


def component_edges(edges: DataFrame) -> DataFrame:
    """Star edges ``(a, b)``: every non-least node ``a`` of a component and its least node ``b``.

    ``edges`` has columns ``a`` and ``b`` of one comparable type; direction and
    repeats do not matter, and self-loops are ignored.
    """
    shared_root(edges.sparkSession)
    current = (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    for _ in range(MAX_ROUNDS):
        current = _small_star(_large_star(current)).checkpoint()
        if _is_star_forest(current):
            return current
    raise RuntimeError(f"connected components did not converge in {MAX_ROUNDS} rounds")


def component_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node: the least node of its component.

    ``nodes`` has one column ``node``; nodes without edges are their own component.
    """
    stars = component_edges(edges)
    return (
        nodes.select("node").distinct()
        .join(stars, F.col("node") == F.col("a"), "left")
        .select("node", F.coalesce(F.col("b"), F.col("node")).alias("component"))
    )
