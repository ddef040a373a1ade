"""Connected components of a graph given as pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vindkast.session import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """``node, root`` for every node of the pairs ``a, b``; the root is the smallest node
    that can be reached.

    Large-star and small-star rounds turn each component into a star around its smallest
    node in about log(n) rounds. Each round is written to the shared folder, so a lost
    executor repeats one round at most. Nodes with very many neighbours are joined from
    written tables, whose partitions Spark can split.
    """
    edges = materialize(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = materialize(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")))
        large = materialize(
            both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        )
        # Every edge now points from the larger node to the smaller one.
        least = materialize(large.groupBy("a").agg(F.min("b").alias("m")))
        joined = large.join(least, "a")
        small = materialize(
            joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(least.select("a", F.col("m").alias("b")))
            .distinct()
        )
        if small.exceptAll(edges).isEmpty() and edges.exceptAll(small).isEmpty():
            return small.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                small.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        edges = small
