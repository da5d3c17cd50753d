"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from creditloom.runtime.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each ``node`` and its ``component``, the minimum id it is connected to.

    The minimum node of each component is omitted. Instead of collecting a node's neighbours, each step aggregates their
    minimum and joins it back. Both sides of the join are materialized so Spark can handle skew from high-degree nodes.
    """
    src_col, dst_col = edges.columns
    edges = _deduplicate_edges(
        edges.select(greatest(src_col, dst_col), least(src_col, dst_col))
    )
    while not _is_star_forest(edges):
        edges = _large_star(edges)
        if _is_star_forest(edges):
            break
        edges = _small_star(edges)
    return edges.toDF("node", "component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.toDF("high", "low").filter(col("high") != col("low")).distinct()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "other").union(edges.select("low", "high"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node has either a smaller id than all its neighbours or exactly one neighbour."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), count("*").alias("degree"))
    )
    return nodes.filter((col("least") < col("node")) & (col("degree") > 1)).count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(least(F.min("other"), "node"))
        .toDF("low", "least")
    )
    return _deduplicate_edges(
        edges.join(materialize(nodes), "low").select("high", "least")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    nodes = materialize(edges.groupBy("high").agg(F.min("low").alias("least")))
    return _deduplicate_edges(
        edges.join(nodes, "high").select("low", "least").union(nodes)
    )
