"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.session import checkpoint_dir


def _flat(edges: DataFrame) -> bool:
    """Whether each ``high`` has one ``low`` and none is another's ``low``: then every component is a finished star."""
    ends = edges.select(F.col("high").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")).union(
        edges.select("low", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return nodes.where("hangs > 1 or (hangs = 1 and holds = 1)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node with a link to another.

    ``links`` has two columns of ids of one type; direction, repeats, loops and
    nulls don't matter. Each round hangs all larger neighbours of a node on its
    smallest neighbour, then all smaller ones, until every link ends in a
    component's smallest node. A round only sums up neighbours and joins the
    result back, so a node with very many links needs no more memory than others.
    """
    checkpoint_dir(links.sparkSession)
    a, b = links.columns
    both = links.where(F.col(a) != F.col(b))
    edges = both.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    while not _flat(edges):
        around = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = around.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("root"))
        large = (around.join(smallest, "high").where("low > high")
                 .select(F.col("low").alias("high"), F.col("root").alias("low")))
        kept = smallest.where("root < high").select("high", F.col("root").alias("low"))
        large = large.unionByName(kept).distinct()
        lowest = large.groupBy("high").agg(F.min("low").alias("root"))
        small = (large.join(lowest, "high").where("low > root").select(F.col("low").alias("high"), F.col("root").alias("low"))
                 .unionByName(lowest.select("high", F.col("root").alias("low"))))
        edges = small.distinct().checkpoint()
    roots = edges.select(F.col("low").alias("node")).distinct()
    return (edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))
