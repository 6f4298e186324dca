"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alignkit.session import shared_dir


def _links(pairs: DataFrame) -> DataFrame:
    """Distinct links as (node, least) with least < node."""
    return pairs.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("least")) \
        .where("node > least").distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node that a link names, the component being its smallest
    node.  Nodes may be of any type that sorts; links with a null end are no links.

    Each round first ties every larger neighbour of a node to the node's smallest neighbour,
    then does the same for the smaller ones.  Chains shrink by a constant factor a round, so
    the number of rounds grows with the logarithm of the longest one.  Rounds are written to
    the checkpoint folder, and none brings the neighbours of a node together in one task.
    """
    shared_dir(links.sparkSession)
    links = _links(links.select(F.col(left).alias("node"), F.col(right).alias("other"))).checkpoint()
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "least").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select("node", F.col("least").alias("component")).union(
                links.select(F.col("least").alias("node"), F.col("least").alias("component")).distinct())
        seen = state
        both = links.select("node", F.col("least").alias("other")).union(
            links.select(F.col("least").alias("node"), F.col("node").alias("other")))
        nearest = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("root"))
        links = _links(both.where("other > node").join(nearest, "node").select(
            F.col("other").alias("node"), F.col("root").alias("other")))
        nearest = links.groupBy("node").agg(F.min("least").alias("root"))
        tied = links.join(nearest, "node").select(F.col("least").alias("node"), F.col("root").alias("other"))
        links = _links(tied.union(nearest.select("node", F.col("root").alias("other")))).checkpoint()
