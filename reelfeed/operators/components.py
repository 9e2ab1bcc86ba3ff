"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfeed.operators.joins import JoinSide
from reelfeed.scratch import as_table, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` linked to another node by an (``a``, ``b``) edge.

    Each iteration merges every node into its neighbour with the lowest hash. This removes a constant
    fraction of the nodes, so even a long chain converges in O(log n) iterations, and fully
    contracted components drop out. Each component is labelled with one of its node IDs.
    """
    merge_history = []
    edges = _normalize_edges(edges)
    while edge_count := edges.count():
        node_mapping = materialize(_merges(edges, seed=len(merge_history)))
        merge_history.append((node_mapping, 2 * edge_count))
        for endpoint in ("a", "b"):
            edges = _relabel_nodes(edges, endpoint, node_mapping, edge_count)
        edges = _normalize_edges(edges)

    if not merge_history:
        return _merges(edges, seed=0)
    components, _ = merge_history.pop()
    for node_mapping, max_node_count in reversed(merge_history):
        components = materialize(
            _relabel_nodes(node_mapping, "component", components, max_node_count)
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    canonical_edges = non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return as_table(canonical_edges.distinct())


def _merges(edges: DataFrame, seed: int) -> DataFrame:
    def rank_by_hash(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )

    min_endpoint = F.least(rank_by_hash("a"), rank_by_hash("b")).alias("lower_end")
    return (
        edges.select(F.explode(F.array("a", "b")).alias("node"), min_endpoint)
        .groupBy("node")
        .agg(F.min("lower_end")["node"].alias("component"))
    )


def _relabel_nodes(
    df: DataFrame, column: str, node_mapping: DataFrame, row_count: int
) -> DataFrame:
    """Replace the nodes in ``column`` with their merge targets. High-degree nodes are hot join keys."""
    new_labels = node_mapping.select(
        F.col("node").alias(column), F.col("component").alias("_new")
    )
    joined = JoinSide(df, column, largest=row_count).join(
        JoinSide(new_labels, column), "left"
    )
    return joined.rows.withColumn(column, F.coalesce("_new", column)).drop("_new")
