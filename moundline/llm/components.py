"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of steps is logarithmic in the component size, even for path graphs. Each step is a
pre-aggregated minimum followed by a join, so no task collects a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundline.llm.frames import aggregate_for_skew_join
from moundline.sources.scratch import ScratchTables


def _with_min_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    """Add ``smallest``, the minimum lower-id neighbour of ``node_col``, or null if it has none."""
    return edges.join(
        aggregate_for_skew_join(edges, "high", F.min("low")).toDF(node_col, "smallest"),
        node_col,
        "left",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, "low").select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to the minimum of those neighbours."""
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = _with_min_neighbour(edges, "high")
    return joined_df.select(
        new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a lower-id neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter("is_high = 1 AND n > 1").isEmpty()


def connected_components(input_edges: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Map each ``id`` to ``component_id``, the smallest id in its connected component.

    ``input_edges`` has columns ``id`` and ``root``. The smallest id in a component gets no output
    row. The result is materialized in ``scratch``, which holds at most two edge tables at a time.
    """
    endpoints = F.greatest("id", "root").alias("high"), F.least("id", "root").alias(
        "low"
    )
    edges = scratch.store(
        input_edges.filter(F.col("id") != F.col("root")).select(*endpoints).distinct()
    )
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = scratch.store(_small_star(_large_star(edges)))
        scratch.release(previous_edges)
    return edges.toDF("id", "component_id")
