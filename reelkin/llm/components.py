"""Connected components by hooking and shortcutting (Liu and Tarjan, 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.joins import lookup_join
from reelkin.storage.scratch import IterationCheckpointer


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest reachable id, given ``edges`` with ``low < high``.

    The smallest node of a component has no output row. In each iteration, a node's parent is its smallest neighbour.
    The edge to the parent is redirected to the grandparent, and every other edge to the parents of its endpoints.
    The edge count never grows, path lengths halve, and high-degree nodes are only ever aggregated or looked up.
    """
    checkpointer = IterationCheckpointer()
    while True:
        parents = edges.groupBy("high").agg(F.min("low"))
        endpoints = lookup_join(edges, parents.toDF("high", "high_parent"), "high")
        endpoints = lookup_join(
            endpoints, parents.toDF("low", "low_parent"), "low"
        ).selectExpr(
            "IF(low = high_parent, high, high_parent) AS a",
            "coalesce(low_parent, low) AS b",
            "low <> high_parent OR low_parent IS NOT NULL AS moved",
        )
        ordered = endpoints.filter("a <> b").selectExpr(
            "least(a, b) AS low", "greatest(a, b) AS high", "moved"
        )
        edges = checkpointer.save(
            ordered.groupBy("low", "high").agg(F.expr("any(moved) AS moved"))
        )
        if edges.filter("moved").isEmpty():
            return edges.selectExpr("high AS node", "low AS component")


def with_component(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the component id of the node in ``node_col``."""
    return lookup_join(df, components.toDF(node_col, output_col), node_col).withColumn(
        output_col, F.coalesce(output_col, node_col)
    )
