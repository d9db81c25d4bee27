"""Graph algorithms whose iteration count is logarithmic in the length of the longest chain.

Each iteration is checkpointed to the shared directory, which keeps query plans short and limits
recomputation after an executor failure to one iteration.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.operators.joins import lookup_join
from cardledger.operators.lineage import materialize


def build_edges_from_shared_keys(
    df: DataFrame, node_col: str, keys: Sequence[str]
) -> DataFrame:
    """Build ``(high, low)`` edges that connect all nodes with equal, non-null ``keys``.

    Each node is linked to the minimum node for its key, so a key with n nodes yields n - 1 edges.
    """
    min_nodes = (
        df.groupBy(*keys)
        .agg(F.min(node_col).alias("low"), F.max(node_col).alias("_highest"))
        .filter(F.col("low") < F.col("_highest"))
        .drop("_highest")
    )
    edges = lookup_join(df, min_nodes, keys).select(
        F.col(node_col).alias("high"), "low"
    )
    return edges.filter(F.col("high") != F.col("low"))


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the low endpoint of each edge with that node's minimum lower neighbour, if any."""
    joined = lookup_join(edges, _find_min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the minimum among them."""
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup_join(edges, _find_min_neighbours(edges, "high"), ["high"])
    return joined.select(high.alias("high"), F.col("lowest").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("n") > 1)).isEmpty()


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Return one ``(high, low)`` edge to each component's minimum node from every other member.

    Input edges must have high > low. This is the alternating star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014); the edge count never increases.
    """
    edges = materialize(edges.select("high", "low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component, size)`` for every node in ``(high, low)`` edges with high > low.

    Each component is identified by its minimum node.
    """
    leaves = contract_to_stars(edges).toDF("node", "component")
    sizes = leaves.groupBy("component").agg((F.count("*") + 1).alias("size"))
    roots = sizes.select(F.col("component").alias("node"), "component", "size")
    return roots.unionByName(lookup_join(leaves, sizes, ["component"]))


def resolve_links(links: DataFrame) -> DataFrame:
    """Resolve ``(node, target)`` links, one per node, to their terminal targets.

    Returns ``(node, target, hops, ends)``. If a path leads into a cycle, ``ends`` is false and the
    target and hops are null.

    Uses pointer jumping: each iteration doubles the length of the unresolved paths. An unresolved
    path that terminates contains a node that resolves in the next iteration, so once an iteration
    resolves nothing, all remaining paths lead into cycles.
    """
    non_terminals = links.select(
        F.col("node").alias("target"), F.lit(False).alias("ends")
    )
    paths = materialize(
        lookup_join(links, non_terminals, ["target"], "left").select(
            "node",
            "target",
            F.lit(1).cast("long").alias("hops"),
            F.isnull("ends").alias("ends"),
        )
    )
    is_resolved = F.col("ends")
    prev_n_unresolved = None
    while (n_unresolved := paths.filter(~is_resolved).count()) not in (
        0,
        prev_n_unresolved,
    ):
        successors = paths.select(
            F.col("node").alias("target"),
            F.struct("target", "hops", "ends").alias("onward"),
        )
        extended = lookup_join(
            paths.filter(~is_resolved), successors, ["target"]
        ).select(
            "node",
            "onward.target",
            (F.col("hops") + F.col("onward.hops")).alias("hops"),
            "onward.ends",
        )
        paths = materialize(
            paths.filter(is_resolved).unionByName(extended).hint("rebalance")
        )
        prev_n_unresolved = n_unresolved
    return paths.withColumns(
        {name: F.when(is_resolved, F.col(name)) for name in ("target", "hops")}
    )
