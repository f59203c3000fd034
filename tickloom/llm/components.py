"""Connected components of the graph of verified near duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, greatest, least

from tickloom.llm.frames import (
    explode_salts,
    compute_salt,
    salt_bitmask,
    prepare_stored_lookup,
    checkpoint_and_cleanup,
)


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (`node`, `root`), map each non-root node to the smallest node in its component.

    Each iteration replaces both endpoints of every edge with their smallest neighbours, except
    that a node keeps its own endpoint of the edge to that neighbour (Liu and Tarjan, "Simple
    concurrent labeling algorithms for connected components"). The edge count never grows and path
    lengths roughly halve. Joins are salted, so one component can safely hold most of the edges.
    """
    edges = checkpoint_and_cleanup(_orient_edges(edges))
    while not (
        updates := checkpoint_and_cleanup(_find_parent_updates(edges))
    ).isEmpty():
        edges = checkpoint_and_cleanup(
            _orient_edges(
                _apply_parent_updates(edges, prepare_stored_lookup(updates))
            ).distinct()
        )
    return edges.drop("salt")


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, make the smaller endpoint the `root` and add a salt."""
    endpoints = greatest("node", "root").alias("node"), least("node", "root").alias(
        "root"
    )
    return (
        edges.filter("node != root")
        .select(*endpoints)
        .select("*", compute_salt("node", "root"))
    )


def _find_parent_updates(edges: DataFrame) -> DataFrame:
    """Return the smallest neighbour of each node that is neither a star's centre nor a leaf."""
    endpoints = edges.select(
        explode(array("node", "root")).alias("end"), "root", "salt"
    )
    nodes = endpoints.groupBy("end").agg(
        F.min("root").alias("parent"), count("*").alias("links"), salt_bitmask()
    )
    return explode_salts(nodes.filter("parent < end AND links > 1")).select(
        "end", "salt", "parent"
    )


def _apply_parent_updates(edges: DataFrame, updates: DataFrame) -> DataFrame:
    for endpoint in ("node", "root"):
        edges = edges.join(
            updates.toDF(endpoint, "salt", f"{endpoint}_parent"),
            [endpoint, "salt"],
            "left",
        )
    return edges.selectExpr(
        "if(node_parent < root, node_parent, node) AS node",
        "coalesce(root_parent, root) AS root",
    )
