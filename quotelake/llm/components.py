"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, when

from quotelake.llm.frames import skew_safe_left_join
from quotelake.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the minimum node in its connected component.

    `edges` has the columns `node` and `neighbour`. Nodes with only self-loops are omitted. The
    number of iterations is logarithmic in component size rather than dependent on its diameter, and
    no task has to hold a node's full adjacency list.
    """
    edge_columns = ("node", "neighbour")
    edges = edges.filter("node != neighbour")
    while True:
        edges = checkpointed(edges.select(*edge_columns).distinct())
        symmetric_edges = edges.union(edges.select(*reversed(edge_columns)))
        min_neighbours = _find_min_neighbours(symmetric_edges)
        if min_neighbours.filter("root < node AND n_rows > 1").isEmpty():
            return min_neighbours.select("node", "root")
        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        large_star_edges = checkpointed(
            skew_safe_left_join(
                symmetric_edges.filter("neighbour > node"),
                min_neighbours,
                "node",
                "neighbour",
            )
            .select("neighbour", "root")
            .toDF(*edge_columns)
        )
        # Small-star: do the same for the node itself and its smaller neighbours.
        relinked_node = when(col("neighbour") == col("root"), col("node"))
        edges = (
            skew_safe_left_join(
                large_star_edges,
                _find_min_neighbours(large_star_edges),
                "node",
                "neighbour",
            )
            .select(relinked_node.otherwise(col("neighbour")), "root")
            .toDF(*edge_columns)
        )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    min_node = least("node", F.min("neighbour")).alias("root")
    return checkpointed(edges.groupBy("node").agg(min_node, count("*").alias("n_rows")))
