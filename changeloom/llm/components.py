"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.llm.frames import with_group_min
from changeloom.sources.scratch import materialize


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its component, given edges with ``node > root``.

    The minimum nodes themselves have no output row. The number of iterations is logarithmic in the component size,
    and each iteration is materialized to the shared scratch directory.
    """
    edges = materialize(input_edges.select("node", "root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (centre, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    edges_with_min = with_group_min(
        _symmetrize_edges(edges), "centre", "neighbour", "lowest"
    )
    return edges_with_min.where("neighbour > centre").selectExpr(
        "neighbour AS node", "least(lowest, centre) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges_with_min = with_group_min(edges, "node", "root", "lowest")
    return edges_with_min.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(F.count("*").alias("edges"), F.min("neighbour").alias("lowest"))
    )
    return node_stats.where("edges > 1 AND lowest < centre").count() == 0
