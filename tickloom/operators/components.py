"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tickloom.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node of its component, given edges between ``node`` and ``other``.

    Root nodes have no output row. The number of iterations is logarithmic in the component size.
    """
    links = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS root"
    ).filter("node != root")
    links = materialize(links.distinct(), "components")
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)), "components")
    return links


def _is_star_forest(links: DataFrame) -> bool:
    """Check for convergence: no node has multiple roots or is both a root and a leaf."""
    endpoints = links.selectExpr("node", "true AS is_leaf").union(
        links.selectExpr("root", "false")
    )
    conflict_flags = endpoints.groupBy("node").agg(
        expr("bool_or(is_leaf) AND count(*) > 1").alias("is_tangled")
    )
    return conflict_flags.filter("is_tangled").isEmpty()


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(links).withColumnRenamed("node", "root")
    return (
        links.join(min_neighbours, "root", "left")
        .selectExpr("node", "coalesce(least, root) AS root")
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    joined = links.join(_find_min_neighbours(links), "node")
    return joined.selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    ).distinct()
