"""Connected components of an edge table, without collecting it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.session import work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for all nodes of ``edges(a, b)``; a component is named by its smallest node.

    Alternates two steps until nothing changes: every larger neighbour of a
    node is linked to the node's smallest neighbour, then every smaller one.
    The number of steps grows with the logarithm of the longest chain. Each
    step is stored in the shared folder, so a lost executor repeats one step.
    """
    spark = edges.sparkSession
    path = work_dir(spark, "components")

    def store(table: DataFrame, step: int) -> DataFrame:
        table.write.parquet(f"{path}/{step}")
        return spark.read.parquet(f"{path}/{step}")

    def summary(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    links = store(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), 0)
    before, step = summary(links), 0
    while before[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        large = store(large, step + 1)
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(least.select("a", "low")).where("a != b").distinct())
        links = store(small, step + 2)
        now, step = summary(links), step + 2
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
