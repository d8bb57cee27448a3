"""Connected components by iterative graph contraction, similar to Boruvka's algorithm."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.relational import skew_aware_join
from forecourt.session import materialize

# Number of consecutive hops to the lowest-ranked neighbour in each iteration.
_HOPS = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with its `component`, a representative node.

    Each iteration merges every node into a neighbour with a low random rank and drops the resulting
    self-loops. The graph shrinks by a constant factor each time, so even a long chain takes O(log n)
    iterations, and no task ever holds a whole component or adjacency list.
    """
    merge_mappings = []
    for seed in count():
        merge_mappings.append(materialize(_find_merge_targets(edges, seed)))
        edges = materialize(_contract_edges(edges, merge_mappings[-1]))
        if edges.isEmpty():
            break
    labels = merge_mappings.pop()
    for mapping in reversed(merge_mappings):
        labels = _relabel(mapping, "component", labels)
    return labels


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Find each node's merge target by following the lowest-ranked neighbour for `_HOPS` hops.

    These paths eventually enter a two-node cycle, so the smaller of the last two nodes is used.
    The first iteration ranks nodes by ID, because chains in real data tend to follow that order.
    """

    def directed_edge(node: str, neighbour: str) -> Column:
        random_rank = F.xxhash64(neighbour, F.lit(seed)) if seed else F.lit(0)
        rank = F.struct(
            random_rank.alias("chance"), F.col(neighbour).alias("neighbour")
        )
        return F.struct(F.col(node).alias("node"), rank.alias("rank"))

    directed_edges = edges.select(
        F.inline(F.array(directed_edge("a", "b"), directed_edge("b", "a")))
    )
    targets = next_hop = directed_edges.groupBy("node").agg(
        F.min("rank")["neighbour"].alias("component")
    )
    for _ in range(_HOPS - 1):
        targets = _relabel(
            targets.withColumn("came_from", F.col("component")), "component", next_hop
        )
    return targets.select("node", F.least("came_from", "component").alias("component"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their components, leaving unlabelled nodes unchanged."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    labelled = skew_aware_join(df, lookup, [column], "left")
    return labelled.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    contracted = _relabel(_relabel(edges, "a", labels), "b", labels).filter(
        F.col("a") != F.col("b")
    )
    return contracted.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
