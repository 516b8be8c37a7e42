"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each step
shrinks the graph by a constant factor on average, so the number of steps is logarithmic in the
graph's size, regardless of its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.frames import checkpoint
from skyledger.operators.joins import lookup_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node linked to another by an ``a``-``b`` edge.

    A component's ID is one of its node IDs. Contraction runs on the cluster, regardless of graph
    size, until no edges remain.
    """
    mappings: list[DataFrame] = []
    edges = checkpoint(_normalize_edges(edges))
    while not mappings or not edges.isEmpty():
        # Use each seed for two steps: a hub first takes the min-hash label in its neighbourhood,
        # then propagates it to all its neighbours.
        mapping = checkpoint(_map_to_min_hash_neighbour(edges, seed=len(mappings) // 2))
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            edges = with_component(edges, endpoint, mapping, endpoint)
        edges = checkpoint(_normalize_edges(edges))

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = with_component(mapping, "component", components)
    return checkpoint(components) if mappings else components


def with_component(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str = "component"
) -> DataFrame:
    """Set ``output_col`` to the component ID of ``node_col``; an isolated node keeps its own ID."""
    lookup = components.select(
        F.col("node").alias(node_col), F.col("component").alias("_found")
    )
    joined = lookup_join(df, lookup, [node_col])
    return joined.withColumn(output_col, F.coalesce("_found", node_col)).drop("_found")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _map_to_min_hash_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    a, b = (
        F.struct(F.xxhash64(F.lit(seed), endpoint), F.col(endpoint).alias("node"))
        for endpoint in "ab"
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(a, b).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))
