"""Connected components of a link table, by alternating star contractions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.llm.tables import remove, stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has two long columns, ``a`` and ``b``; links of a node with itself and null ends
    say nothing.  Returns ``node`` and ``component`` for every node that has a link to another;
    a component's smallest node is left out, as it stands for itself.

    Each round points every node's larger neighbours, then its smaller ones, at the smallest
    neighbour it knows.  That keeps components together and ends, after a number of rounds that
    grows with the logarithm of the longest chain, in one star for each component.
    """
    spark = links.sparkSession
    edges, path = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .distinct(), "links")
    before = None
    while (now := _state(edges)) != before:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .where("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionAll(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct())
        after, new_path = stored(small, "links")
        remove(spark, path)
        before, edges, path = now, after, new_path
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
