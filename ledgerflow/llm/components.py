"""Connected components of a large graph, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import fresh_dir


def written(table: DataFrame) -> DataFrame:
    """``table`` written to the shared folder and read back, for loops that join a table with itself.

    Spark estimates a join as the product of both sides and keeps the estimate
    through a checkpoint, so it squares in each round until planning stands
    still.  A written table has its true size.
    """
    path = fresh_dir(table.sparkSession, "steps")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, root)`` for every node of ``links``: root is the smallest node it is connected to.

    Every round gives each node the smallest root among its neighbours', then
    its root's root, so paths shorten by at least half a round.  Each round
    is written down; neighbour minima combine before the shuffle, so a node
    with very many links is no hot spot.  An empty table gives an empty result.
    """
    one_way = links.select(F.col(left).alias("node"), F.col(right).alias("other"))
    both = written(one_way.union(one_way.select("other", "node")).distinct())
    roots = written(both.groupBy("node").agg(F.min("other").alias("root")).select("node", F.least("node", "root").alias("root")))
    while True:
        near = (both.join(roots.withColumnRenamed("node", "other"), "other")
                .groupBy("node").agg(F.min("root").alias("near")))
        nearer = roots.join(near, "node").select(
            "node", F.col("root").alias("was"), F.least("root", "near").alias("root"))
        parents = roots.select(F.col("node").alias("root"), F.col("root").alias("parent"))
        step = written(nearer.join(parents, "root", "left").select("node", "was", F.least("root", "parent").alias("root")))
        roots = step.select("node", "root")
        if step.where(F.col("was") != F.col("root")).isEmpty():
            return roots
