"""Link-graph tables: pages, edges, node universe, adjacency and weights.

Notation: P is the set of article names (comma-stripped names of kept
records), the edges are ``(src, dst)`` pairs with repeats and self-links, and
V is P plus every link target. A node is *dangling* when no edge leaves it:
a page without links, or any dead link (a target that is not a page).

The node table ``(node, is_page, out_degree, in_degree)`` is the one aggregate from
which counts, dangling flags and start vectors all derive. It is a single
grouped aggregation over pages and edge endpoints; partial aggregation keeps
heavily linked targets from concentrating rows in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.operators import skew
from cairn.operators.links import normalize_links, strip_commas

# Sketch size for distinct estimates: 2^17 buckets, about 0.3% standard error.
HLL_LG_K = 17


@dataclass
class LinkGraph:
    """Pages ``(page)`` (distinct) and edges ``(line_no, pos, src, dst)``."""

    pages: DataFrame
    edges: DataFrame

    @classmethod
    def from_links(cls, links: DataFrame) -> "LinkGraph":
        """Build from ``(line_no, page, hrefs)`` rows of well-formed pages."""
        pages = links.select(strip_commas("page").alias("page")).distinct()
        return cls(pages, normalize_links(links))

    @classmethod
    def from_adjacency(cls, adjacency: DataFrame) -> "LinkGraph":
        """Build from ``(page, outlinks)`` rows; positions follow list order."""
        pages = adjacency.select("page").distinct()
        edges = adjacency.select(
            F.lit(0).cast("long").alias("line_no"),
            F.col("page").alias("src"),
            F.posexplode("outlinks").alias("pos", "dst"),
        ).select("line_no", F.col("pos").cast("int").alias("pos"), "src", "dst")
        return cls(pages, edges)

    def stored(self, path: str) -> "LinkGraph":
        """The same graph read from tables below ``path``, for jobs that use its edges several times."""
        for name, table in (("pages", self.pages), ("edges", self.edges)):
            table.write.mode("overwrite").parquet(f"{path}/{name}")
        read = self.edges.sparkSession.read
        return LinkGraph(read.schema(self.pages.schema).parquet(f"{path}/pages"),
                         read.schema(self.edges.schema).parquet(f"{path}/edges"))


def node_table(g: LinkGraph) -> DataFrame:
    """``(node, is_page boolean, out_degree long, in_degree long)`` for every node of V."""
    rows = (g.pages.select(F.col("page").alias("node"), F.lit(True).alias("is_page"),
                           F.lit(0).alias("out"), F.lit(0).alias("in"))
            .unionByName(g.edges.select(F.col("src").alias("node"), F.lit(False).alias("is_page"),
                                        F.lit(1).alias("out"), F.lit(0).alias("in")))
            .unionByName(g.edges.select(F.col("dst").alias("node"), F.lit(False).alias("is_page"),
                                        F.lit(0).alias("out"), F.lit(1).alias("in"))))
    return rows.groupBy("node").agg(F.bool_or("is_page").alias("is_page"),
                                    F.sum("out").cast("long").alias("out_degree"),
                                    F.sum("in").cast("long").alias("in_degree"))


def endpoint_degrees(edges: DataFrame) -> DataFrame:
    """``(node, out_degree, in_degree)`` for every edge endpoint, repeats counted."""
    rows = (edges.select(F.col("src").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("in"))
            .unionByName(edges.select(F.col("dst").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("in"))))
    return rows.groupBy("node").agg(F.sum("out").cast("long").alias("out_degree"),
                                    F.sum("in").cast("long").alias("in_degree"))


def node_universe(g: LinkGraph) -> DataFrame:
    """Every node name of the graph once: ``(node)``."""
    return (g.pages.select(F.col("page").alias("node"))
            .unionByName(g.edges.select(F.col("dst").alias("node")))
            .distinct())


def dead_links(g: LinkGraph) -> DataFrame:
    """Link targets that are not pages: ``(node)``."""
    targets = g.edges.select(F.col("dst").alias("node")).distinct()
    return targets.join(g.pages.withColumnRenamed("page", "node"), "node", "left_anti")


def graph_counts(g: LinkGraph) -> DataFrame:
    """One row: pages, nodes, edges, link-less pages and dead links."""
    nodes = node_table(g)
    return nodes.agg(
        F.count_if("is_page").cast("long").alias("n_pages"),
        F.count(F.lit(1)).cast("long").alias("n_nodes"),
        F.coalesce(F.sum("out_degree"), F.lit(0)).cast("long").alias("n_edges"),
        F.count_if(F.col("is_page") & (F.col("out_degree") == 0)).cast("long").alias("n_dangling_pages"),
        F.count_if(~F.col("is_page")).cast("long").alias("n_dead_links"),
    )


def approx_graph_counts(g: LinkGraph, lg_k: int = HLL_LG_K) -> DataFrame:
    """HyperLogLog estimates of |P| and |V| in one pass, without shuffling names.

    Each task builds fixed-size sketches (2^lg_k buckets, relative standard
    error about 1.04 / 2^(lg_k/2)) that merge into one estimate.
    """
    names = (g.pages.select(F.col("page").alias("node"), F.lit(True).alias("is_page"))
             .unionByName(g.edges.select(F.col("dst").alias("node"), F.lit(False).alias("is_page"))))
    return names.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col("is_page"), F.col("node")), lg_k))
        .cast("double").alias("n_pages_approx"),
        F.hll_sketch_estimate(F.hll_sketch_agg("node", lg_k)).cast("double").alias("n_nodes_approx"),
    )


def hub_pages(g: LinkGraph, k: int = 100) -> DataFrame:
    """The ``k`` most linked-to nodes: ``(position, node, in_degree, n_sources, share)``.

    ``in_degree`` counts incoming edges with repeats, ``n_sources`` the
    distinct pages linking in, and ``share`` is ``in_degree`` over all edges.
    Edges are first combined per (target, source) pair and then per target,
    both with partial aggregation, so a hub linked from everywhere reaches
    its final task as one partial row per input task. Ties go to the lower
    node name.
    """
    pairs = g.edges.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("links"))
    per_node = pairs.groupBy(F.col("dst").alias("node")).agg(
        F.sum("links").cast("long").alias("in_degree"),
        F.count(F.lit(1)).cast("long").alias("n_sources"))
    n_edges = g.edges.agg(F.count(F.lit(1))).first()[0]
    order = [F.desc("in_degree"), F.asc("node")]
    top = per_node.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "node", "in_degree", "n_sources",
        F.try_divide(F.col("in_degree").cast("double"), F.lit(float(n_edges))).alias("share"))


def adjacency(g: LinkGraph) -> DataFrame:
    """``(page, outlinks, dangling)`` for every page, links ordered by record and position.

    Records sharing a name form one page with all their links.
    """
    lists = (g.edges.groupBy("src")
             .agg(F.sort_array(F.collect_list(F.struct("line_no", "pos", "dst"))).alias("links"))
             .select(F.col("src").alias("page"), F.transform("links", lambda e: e["dst"]).alias("outlinks")))
    out = g.pages.join(lists, "page", "left").select(
        "page", F.coalesce("outlinks", F.array().cast("array<string>")).alias("outlinks"))
    return out.withColumn("dangling", F.size("outlinks") == 0)


def transition_weights(edges: DataFrame, min_rows: int = skew.HOT_KEY_MIN_ROWS,
                       hot: DataFrame | None = None, degree: DataFrame | None = None) -> DataFrame:
    """``(src, dst, weight)``: the share of ``src``'s links that point to ``dst``.

    Repeated links raise the weight; each source's weights sum to 1. The
    out-degree is joined back per source; sources with ``min_rows`` or more
    links are salted (see :mod:`cairn.operators.skew`), so one huge out-list
    never lands in one task. ``hot`` and ``degree`` pass hot sources ``(src,
    salts)`` and out-degrees ``(src, out_degree)`` known from the node table.
    """
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("links"))
    if degree is None:
        degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    if hot is None:
        hot = skew.hot_keys(degree, "src", "out_degree", min_rows)
    return (skew.lookup(pairs, degree, "src", hot)
            .select("src", "dst", (F.col("links") / F.col("out_degree")).alias("weight")))


def dangling_vector(g: LinkGraph, n: int | None = None) -> DataFrame:
    """``(node, kind, weight)`` for link-less pages ('page') and dead links ('dead'), weight 1/N."""
    nodes = node_table(g)
    n = max(n if n is not None else nodes.count(), 1)
    return (nodes.where(F.col("out_degree") == 0)
            .select("node",
                    F.when(F.col("is_page"), F.lit("page")).otherwise(F.lit("dead")).alias("kind"),
                    (F.lit(1.0) / F.lit(n)).alias("weight")))
