"""Connected components of a link table, without bringing links together in one place.

Alternates two star contractions until nothing changes: every node's larger neighbours are tied to its
smallest neighbour, then its smaller ones. Rounds grow with the logarithm of the longest chain. Each
round is a table in the shared folder, so a lost executor costs one round, not the whole lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _tie_larger(links: DataFrame) -> DataFrame:
    """(node, smaller) links; each node's larger neighbours move to the smallest node around it."""
    both = links.union(links.select("smaller", "node"))
    least = both.groupBy("node").agg(F.least(F.min("smaller"), F.col("node")).alias("root"))
    return both.join(least, "node").where("smaller > node").select(F.col("smaller").alias("node"), F.col("root").alias("smaller"))


def _tie_smaller(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours move to the smallest of them."""
    least = links.groupBy("node").agg(F.min("smaller").alias("root"))
    moved = links.join(least, "node").where("smaller > root").select(F.col("smaller").alias("node"), "root")
    return moved.union(least).toDF("node", "smaller")


def smallest_reachable(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root``: the smallest node reachable from it, for every node that has one smaller.

    ``links`` has two columns of long ids in any order; self-links, repeats and null ends are ignored.
    Nodes that are absent from the result are their own root. Rounds are written below ``folder``.
    """
    spark = links.sparkSession
    a, b = links.columns
    start = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("smaller"))
    current, before, number = start.distinct(), None, 0
    while True:
        current.write.parquet(f"{folder}/round-{number}")
        current = spark.read.parquet(f"{folder}/round-{number}")
        state = current.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, smaller))")).first()
        if state == before or state[0] == 0:
            return current.withColumnRenamed("smaller", "root")
        before, number = state, number + 1
        current = _tie_smaller(_tie_larger(current).distinct()).distinct()
