"""Chain traversal by pointer jumping, with an iteration count logarithmic in the length of the longest chain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.sources.scratch import materialize


def find_reachable_nodes(nodes: DataFrame) -> DataFrame:
    """Return the `node` of every row reachable from a start node.

    Each row has a unique `node`, a nullable `next` pointer, and `is_start`. Each iteration marks the successors of
    reached nodes, doubles the distance each pointer spans, and drops unreached nodes with no incoming pointer.
    """
    nodes = materialize(
        nodes.select("node", "next", F.col("is_start").alias("reached"))
    )
    while True:
        nodes = materialize(_double_pointers(nodes))
        if nodes.filter("is_new").isEmpty():
            return nodes.filter("reached").select("node")


def _double_pointers(nodes: DataFrame) -> DataFrame:
    targets = nodes.groupBy(F.col("next").alias("node")).agg(
        F.max("reached").alias("from_reached")
    )
    next_hops = nodes.select(
        F.col("node").alias("next"), F.col("next").alias("after_next")
    )
    is_newly_reached = ~F.col("reached") & F.col("from_reached")
    return (
        nodes.join(targets, "node", "left")
        .filter(F.col("reached") | F.col("from_reached").isNotNull())
        .join(next_hops, "next", "left")
        .select(
            "node",
            F.col("after_next").alias("next"),
            (F.col("reached") | is_newly_reached).alias("reached"),
            is_newly_reached.alias("is_new"),
        )
    )
