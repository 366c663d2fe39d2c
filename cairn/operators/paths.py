"""Distances over a link graph, found level by level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.operators import skew
from cairn.operators.graph import LinkGraph, node_table

LEVEL_SCHEMA = "node string, clicks int"


def most_linked_page(g: LinkGraph) -> str | None:
    """The page that most edges lead to, the smallest name on a tie; None without pages."""
    top = node_table(g).where("is_page").orderBy(F.desc("in_degree"), "node").first()
    return top and top["node"]


def click_depth(g: LinkGraph, path: str, start: str | None = None,
                min_rows: int = skew.HOT_KEY_MIN_ROWS) -> DataFrame:
    """``(node, clicks)`` for every node: the fewest links to follow from ``start``, null where none lead.

    ``start`` defaults to the most linked page. Each level is stored below
    ``path`` before the next begins: the targets of the last level's links
    that no earlier level holds. The edges are stored once, without repeats,
    and pages with very many links are split over tasks.
    """
    spark = g.edges.sparkSession
    nodes = node_table(g)
    start = most_linked_page(g) if start is None else start
    g.edges.where("src != dst").select("src", "dst").distinct().write.parquet(f"{path}/edges")
    edges = spark.read.schema("src string, dst string").parquet(f"{path}/edges")
    skew.hot_keys(edges.groupBy("src").count(), "src", "count", min_rows).write.parquet(f"{path}/hot")
    hot = spark.read.schema("src string, salts int").parquet(f"{path}/hot")

    def stored(level: DataFrame, clicks: int) -> DataFrame:
        level.select("node").write.parquet(f"{path}/levels/clicks={clicks}")
        return spark.read.schema("node string").parquet(f"{path}/levels/clicks={clicks}")

    clicks = 0
    last = stored(nodes.where(F.col("node") == F.lit(start)), clicks)
    while not last.isEmpty():
        clicks += 1
        known = spark.read.schema(LEVEL_SCHEMA).parquet(f"{path}/levels")
        reached = skew.lookup(edges, last.withColumnRenamed("node", "src"), "src", hot)
        last = stored(reached.select(F.col("dst").alias("node")).distinct().join(known, "node", "left_anti"), clicks)
    levels = spark.read.schema(LEVEL_SCHEMA).parquet(f"{path}/levels")
    return nodes.select("node").join(levels, "node", "left").select("node", "clicks")
