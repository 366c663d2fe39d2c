"""Matrix ranking jobs: id-keyed cells from a dump, and products over stored cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import graph as gr
from cairn.operators import ranking as rk
from cairn.operators import reports, skew
from cairn.operators import sparse as sp
from cairn.plans.links import load_graph, stored_graph
from cairn.session import table_path, work_dir
from cairn.sources import exchange
from cairn.sources.text import write_lines

CELLS = "matrix_cells"


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(exchange.CELL_SCHEMA).parquet(table_path(data_dir, CELLS))


def _written_index(spark: SparkSession, g: gr.LinkGraph, out: str) -> DataFrame:
    sp.node_index(gr.node_universe(g)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def node_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ids 0..|V|-1 for all node names, written as a table."""
    return _written_index(spark, load_graph(spark, data_dir), work_dir(spark, "node-index"))


def encode_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges with both endpoints replaced by ids of an index built in the same run."""
    g = stored_graph(spark, data_dir)
    index = _written_index(spark, g, work_dir(spark, "node-index"))
    return sp.encode_edges(g.edges, index)


def numbered_nodes(g: gr.LinkGraph, index: DataFrame) -> DataFrame:
    """The graph's node table with each node's id."""
    return gr.node_table(g).join(index, "node")


def cells_from_graph(g: gr.LinkGraph, index: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """``(row, col, value, tag)`` M, D and R cells of the standard ranking.

    Link weights get their ids with hub endpoints salted (see
    :mod:`cairn.operators.skew`), so a page linked from everywhere is not
    gathered into one task. ``nodes`` passes stored :func:`numbered_nodes`.
    """
    nodes = numbered_nodes(g, index) if nodes is None else nodes
    n = max(nodes.count(), 1)
    hot_src, hot_dst = sp.hot_endpoints(nodes)
    pairs = g.edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("links"))
    # A source's id and number of links are looked up together.
    sources = nodes.where("out_degree > 0").select(F.col("node").alias("src"), F.col("id").alias("col"), "out_degree")
    targets = nodes.where("in_degree > 0").select(F.col("node").alias("dst"), F.col("id").alias("row"))
    m = (skew.lookup(skew.lookup(pairs, sources, "src", hot_src), targets, "dst", hot_dst)
         .select("row", "col", (F.col("links") / F.col("out_degree")).alias("value"), F.lit("M").alias("tag")))
    d = (nodes.where(F.col("out_degree") == 0)
         .select(F.lit(0).cast("long").alias("row"), F.col("id").alias("col"),
                 F.lit(1.0 / n).alias("value"), F.lit("D").alias("tag")))
    r = nodes.select(F.col("id").alias("row"), F.lit(0).cast("long").alias("col"),
                     F.lit(1.0 / n).alias("value"), F.lit("R").alias("tag"))
    return m.unionByName(d).unionByName(r)


def _written_cells(spark: SparkSession, data_dir: str, base: str) -> tuple[DataFrame, DataFrame]:
    """``(index, cells)`` of the dump's graph, both written below ``base``."""
    g = load_graph(spark, data_dir).stored(f"{base}/graph")
    index = _written_index(spark, g, f"{base}/index")
    numbered_nodes(g, index).write.mode("overwrite").parquet(f"{base}/nodes")
    cells = cells_from_graph(g, index, spark.read.parquet(f"{base}/nodes"))
    exchange.write_matrix_cells(cells, f"{base}/cells")
    return index, exchange.read_matrix_cells(spark, f"{base}/cells")


def matrix_cells_from_dump(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the node index and the M, D and R cells of the dump's graph; return the cells."""
    return _written_cells(spark, data_dir, out or work_dir(spark, "matrix-cells"))[1]


def matvec_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """M x R with every cell paired with its vector entry by column id."""
    cells = _cells(spark, data_dir)
    return sp.matvec(cells.where("tag = 'M'"), sp.vector(cells))


def matvec_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """M x R with blocks of R copied to the parts of the matrix that need them."""
    cells = _cells(spark, data_dir)
    return sp.matvec_replicated(cells.where("tag = 'M'"), sp.vector(cells))


def dangling_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """D x R: the rank share held by dangling ids."""
    cells = _cells(spark, data_dir)
    return sp.dangling_product(sp.dangling_weights(cells), sp.vector(cells))


def pagerank_matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten ranking steps on the stored cells: ``(id, rank)``."""
    state = sp.pagerank_cells(_cells(spark, data_dir))
    return state.ranks.select(F.col("node").alias("id"), "rank")


def top_matrix_ids(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Top 100 ids after ten steps, written as ``id<TAB>rank`` lines."""
    ranks = sp.pagerank_cells(_cells(spark, data_dir)).ranks.select(F.col("node").alias("id"), "rank")
    top = rk.top_k(ranks, "rank", "id").cache()
    write_lines(reports.tab_lines(top.orderBy("position"), "id", "rank"),
                out or work_dir(spark, "top-matrix-ids"), single_file=True)
    return top


def top_pages(spark: SparkSession, data_dir: str, out: str | None = None, k: int = 100) -> DataFrame:
    """Whole matrix ranking job from the raw dump to the top pages.

    Writes the node index, the M/D/R cells and every iteration's ranks,
    restores names on the top ids only, and writes ``node<TAB>rank`` lines.
    """
    base = out or work_dir(spark, "top-pages")
    index, cells = _written_cells(spark, data_dir, base)
    state = sp.pagerank_cells(cells, store=rk.RankStore(spark, f"{base}/ranks"))
    top_ids = rk.top_k(state.ranks.select(F.col("node").alias("id"), "rank"), "rank", "id", k)
    # At most k rows, so the broadcast side has a fixed bound.
    named = (index.join(F.broadcast(top_ids), "id")
             .select("position", "node", "rank").cache())
    write_lines(reports.tab_lines(named.orderBy("position"), "node", "rank"), f"{base}/top", single_file=True)
    return named


# SQL statements of the stored-cell jobs, for checking them against another engine.
_CELLS_CTE = """
WITH r AS (SELECT "row" AS id, sum(value) AS v FROM matrix_cells WHERE tag = 'R' GROUP BY "row"),
m AS (SELECT "row", col, sum(value) AS w FROM matrix_cells WHERE tag = 'M' GROUP BY "row", col),
d AS (SELECT col, sum(value) AS w FROM matrix_cells WHERE tag = 'D' GROUP BY col)
"""

MATVEC_SQL = _CELLS_CTE + """
SELECT m."row" AS id, sum(m.w * r.v) AS value FROM m JOIN r ON m.col = r.id GROUP BY m."row"
"""

DANGLING_PRODUCT_SQL = _CELLS_CTE + """
SELECT coalesce(sum(d.w * r.v), 0.0) AS value FROM d JOIN r ON d.col = r.id
"""


def _unrolled_ranks(steps: int) -> str:
    parts = [_CELLS_CTE.rstrip(), ", n AS (SELECT count(*) AS n FROM r)", ", r0 AS (SELECT id, v FROM r)"]
    for t in range(1, steps + 1):
        parts.append(f"""
, r{t} AS MATERIALIZED (
  SELECT r.id,
         0.15 / (SELECT n FROM n)
         + 0.85 * (coalesce(s.inflow, 0.0)
                   + (SELECT coalesce(sum(d.w * p.v), 0.0) FROM d JOIN r{t - 1} p ON d.col = p.id)) AS v
  FROM r LEFT JOIN (SELECT m."row" AS id, sum(m.w * p.v) AS inflow
                    FROM m JOIN r{t - 1} p ON m.col = p.id GROUP BY m."row") s ON s.id = r.id
)""")
    return "".join(parts) + "\n"


PAGERANK_CELLS_SQL = _unrolled_ranks(10) + "SELECT id, v AS rank FROM r10"
