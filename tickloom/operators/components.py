"""Connected components of an undirected graph, computed by iterative contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode

from tickloom.execution import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with its component's smallest node as `root`.

    Each iteration makes every node's smallest neighbour its parent and contracts the resulting
    trees into their roots. Two iterations at least halve the number of nodes that still have edges.
    """
    edges = _canonicalise_edges(edges)
    nodes = edges.select(explode(array("a", "b")).alias("node")).distinct()
    components = nodes.withColumn("root", col("node"))
    while not edges.isEmpty():
        parents = edges.groupBy(col("b").alias("child")).agg(F.min("a").alias("parent"))
        roots = _compress_paths(parents)
        components = _replace_with_parents(components, "root", roots)
        edges = _canonicalise_edges(
            _replace_with_parents(_replace_with_parents(edges, "a", roots), "b", roots)
        )
    return components


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, put the smaller node in `a` and deduplicate the edges."""
    oriented_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(oriented_edges.distinct())


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Map each child to its root by pointer jumping, doubling the distance each iteration."""
    while True:
        parents = materialize(_replace_with_parents(parents, "parent", parents))
        if parents.join(
            parents.selectExpr("child AS parent"), "parent", "left_semi"
        ).isEmpty():
            return parents


def _replace_with_parents(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each node in `column` with its parent, if it has one."""
    lookup = parents.select(
        col("child").alias(column), col("parent").alias("next_node")
    )
    remapped = df.join(lookup, column, "left").withColumn(
        column, coalesce("next_node", column)
    )
    return remapped.drop("next_node")
