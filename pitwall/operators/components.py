"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows with the
logarithm of a component's size rather than with its diameter, the number of edges never grows, and a node's
neighbours are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.joins import join_summary
from pitwall.session import IterationState


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``node, component`` rows. Each component's smallest node is its id and is omitted from ``node``."""
    low, high, lowest, moved = map(F.col, ["low", "high", "lowest", "moved"])
    current_edges = edges.select(
        F.least(src_col, dst_col).alias("low"),
        F.greatest(src_col, dst_col).alias("high"),
    )
    current_edges = current_edges.filter(low != high)
    state = IterationState(edges.sparkSession, "components")
    while True:
        # Large star: replace each edge's lower endpoint with that endpoint's minimum neighbour, if it is smaller.
        current_edges = join_summary(
            current_edges,
            _get_min_neighbours(current_edges).withColumnRenamed("high", "low"),
            ["low"],
            "left",
        ).select(
            high,
            F.coalesce(lowest, low).alias("low"),
            lowest.isNotNull().alias("moved"),
        )
        # Small star: connect each node and its other smaller neighbours to its minimum neighbour.
        current_edges = join_summary(
            current_edges, _get_min_neighbours(current_edges), ["high"]
        ).select(
            F.when(low == lowest, high).otherwise(low).alias("high"),
            lowest.alias("low"),
            (moved | (low != lowest)).alias("moved"),
        )
        current_edges = state.store(
            current_edges.groupBy("high", "low").agg(F.bool_or(moved).alias("moved"))
        )
        if current_edges.filter(moved).isEmpty():
            return current_edges.select(high.alias("node"), low.alias("component"))


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))
