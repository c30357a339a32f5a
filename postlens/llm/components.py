"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """node, component for every node that is not the smallest of its component.

    ``links`` has two integer columns in any direction, repeats allowed.  Each
    step ties the larger neighbours of every node to its smallest neighbour,
    then the smaller ones; the links of a component soon form a star around
    its smallest node.  The number of links never grows, and every step is
    stored, so a lost executor costs at most one step.
    """
    a, b = links.columns
    edges = checkpointed(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
        .distinct()
    )
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if mark == before or mark[0] == 0:
            return edges
        before = mark
        both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        centre = both.groupBy("node").agg(F.least("node", F.min("component")).alias("centre"))
        larger = (
            both.join(centre, "node")
            .where(F.col("component") > F.col("node"))
            .select(F.col("component").alias("node"), F.col("centre").alias("component"))
        )
        centre = larger.groupBy("node").agg(F.min("component").alias("centre"))
        smaller = larger.join(centre, "node").select(
            F.inline(
                F.array(
                    F.struct(F.col("component").alias("node"), F.col("centre").alias("component")),
                    F.struct(F.col("node"), F.col("centre").alias("component")),
                )
            )
        )
        edges = checkpointed(smaller.where(F.col("node") != F.col("component")).distinct())
