"""Id-keyed sparse matrices: node index, M/D/R cells, matrix-vector products.

The matrix form of the standard ranking stores the link weights as cells
``M[dst, src]``, the dangling vector as ``D[0, j]`` and the rank vector as
``R[i, 0]``, all keyed by dense integer ids. Dangling columns are factored
out as D, so no dangling-column x V cells are ever built.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.hashing import bucket_hash
from cairn.operators import skew
from cairn.operators.graph import LinkGraph, endpoint_degrees, node_universe
from cairn.operators.ranking import DAMPING, RankState, RankStore, contributions, iterate

INDEX_BUCKETS = 1024
# Entries of a vector that travel together: half a megabyte.
VECTOR_BLOCK = 1 << 16


def node_index(names: DataFrame, col: str = "node", buckets: int = INDEX_BUCKETS) -> DataFrame:
    """Dense ids 0..V-1 for distinct names: ``(node, id)``.

    Names are hashed into ``buckets`` buckets; an id is the bucket's offset
    (running total of the sizes of earlier buckets) plus the name's rank
    inside its bucket. One exchange by bucket yields both the rank and the
    bucket size; only the ``buckets`` sizes meet in one place, never the
    names, and the ids do not depend on partitioning.
    """
    distinct = names.select(F.col(col).alias("node")).distinct()
    # The bucket is never null; saying so keeps Spark from adding a null filter
    # to one use of ``ranked`` only, so both uses share one exchange.
    bucket = F.coalesce(bucket_hash("node-index", F.col("node"), buckets), F.lit(0))
    keyed = distinct.withColumn("bucket", bucket)
    in_bucket = Window.partitionBy("bucket")
    ranked = keyed.select(
        "node", "bucket",
        (F.row_number().over(in_bucket.orderBy("node")) - 1).alias("pos"),
        F.count(F.lit(1)).over(in_bucket).alias("size"),
    )
    sizes = ranked.where(F.col("pos") == 0).select("bucket", "size")
    offsets = sizes.select(
        "bucket",
        F.coalesce(F.sum("size").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).cast("long").alias("offset"))
    # ``offsets`` has at most ``buckets`` rows, a fixed bound, so it is safe to broadcast.
    return (ranked.join(F.broadcast(offsets), "bucket")
            .select("node", (F.col("offset") + F.col("pos")).cast("long").alias("id")))


def hot_endpoints(degrees: DataFrame, min_rows: int = skew.HOT_KEY_MIN_ROWS) -> tuple[DataFrame, DataFrame]:
    """Hot sources and hot targets ``(src)``, ``(dst)`` from ``(node, out_degree, in_degree)``."""
    hot_src = skew.hot_keys(degrees.select(F.col("node").alias("src"), "out_degree"),
                            "src", "out_degree", min_rows)
    hot_dst = skew.hot_keys(degrees.select(F.col("node").alias("dst"), "in_degree"),
                            "dst", "in_degree", min_rows)
    return hot_src, hot_dst


def encode_pairs(df: DataFrame, index: DataFrame, hot_src: DataFrame | None = None,
                 hot_dst: DataFrame | None = None) -> DataFrame:
    """``df`` (with ``src`` and ``dst``) plus ``src_id`` and ``dst_id``; hot endpoints are salted."""
    src_ids = index.select(F.col("node").alias("src"), F.col("id").alias("src_id"))
    dst_ids = index.select(F.col("node").alias("dst"), F.col("id").alias("dst_id"))
    return skew.lookup(skew.lookup(df, src_ids, "src", hot_src), dst_ids, "dst", hot_dst)


def encode_edges(edges: DataFrame, index: DataFrame, min_rows: int = skew.HOT_KEY_MIN_ROWS) -> DataFrame:
    """``(src, dst, src_id, dst_id)`` for every edge, repeats kept.

    Hub targets (and sources) with ``min_rows`` or more edges are spread over
    salts, so no task receives all edges of one hub.
    """
    hot_src, hot_dst = hot_endpoints(endpoint_degrees(edges), min_rows)
    return encode_pairs(edges.select("src", "dst"), index, hot_src, hot_dst).select(
        "src", "dst", "src_id", "dst_id")


def numbered(g: LinkGraph, path: str) -> tuple[LinkGraph, DataFrame]:
    """The graph with ids in place of names, and the ``(node, id)`` index; both are stored below ``path``.

    Ids are shorter than names, which tells where the same links are shuffled
    many times.
    """
    spark = g.edges.sparkSession
    node_index(node_universe(g)).write.parquet(f"{path}/index")
    index = spark.read.schema("node string, id long").parquet(f"{path}/index")
    pages = g.pages.join(index.withColumnRenamed("node", "page"), "page").select(F.col("id").alias("page"))
    edges = encode_pairs(g.edges, index, *hot_endpoints(endpoint_degrees(g.edges))).select(
        "line_no", "pos", F.col("src_id").alias("src"), F.col("dst_id").alias("dst"))
    return LinkGraph(pages, edges).stored(f"{path}/graph"), index


def decode_ids(df: DataFrame, index: DataFrame, id_col: str = "id") -> DataFrame:
    """Attach ``node`` names to a small id-keyed result (for example a top-k list)."""
    return df.join(index.select(F.col("id").alias(id_col), "node"), id_col)


def vector(cells: DataFrame) -> DataFrame:
    """``(id, value)``: R cells summed per row id."""
    return (cells.where(F.col("tag") == "R")
            .groupBy(F.col("row").alias("id"))
            .agg(F.sum("value").alias("value")))


def matrix(cells: DataFrame) -> DataFrame:
    """``(row, col, value)``: M cells, repeated cells added."""
    return (cells.where(F.col("tag") == "M")
            .groupBy("row", "col").agg(F.sum("value").alias("value")))


def dangling_weights(cells: DataFrame) -> DataFrame:
    """``(col, value)``: D cells summed per column id."""
    return (cells.where(F.col("tag") == "D")
            .groupBy("col").agg(F.sum("value").alias("value")))


def matvec(m: DataFrame, v: DataFrame) -> DataFrame:
    """``M x v`` as ``(id, value)`` for rows with at least one matched cell.

    ``m`` may hold repeated cells, which add. Each cell is paired with its
    vector entry, one row each.
    """
    vec = v.select(F.col("id").alias("col"), F.col("value").alias("v"))
    return (m.join(vec, "col")
            .groupBy(F.col("row").alias("id"))
            .agg(F.sum(F.col("value") * F.col("v")).alias("value")))


def vector_blocks(v: DataFrame, size: int = VECTOR_BLOCK) -> DataFrame:
    """``(block, values)``: the entries ``block * size`` and following of ``v`` as one array, null where it has none."""
    entries = v.select(F.floor(F.col("id") / size).alias("block"), F.pmod("id", F.lit(size)).cast("int").alias("place"), "value")
    # Every place of a touched block gets a row, so that an entry's place is its index.
    places = entries.select("block").distinct().select(
        "block", F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("place"), F.lit(None).cast("double").alias("value"))
    return (entries.unionByName(places).repartition("block")
            .groupBy("block", "place").agg(F.sum("value").alias("value"))
            .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("entries"))
            .select("block", F.transform("entries", lambda e: e["value"]).alias("values")))


def matvec_replicated(m: DataFrame, v: DataFrame, size: int = VECTOR_BLOCK,
                      min_rows: int = skew.HOT_KEY_MIN_ROWS) -> DataFrame:
    """``M x v`` like :func:`matvec`, with copies of the vector sent to the matrix.

    The vector is cut into blocks of ``size`` entries and the matrix into
    stripes of as many columns. Each task of a stripe gets a copy of its
    block, and stripes with more than ``min_rows`` cells have several tasks.
    However long the vector is, a task works with one block at a time.
    """
    cells = m.select("row", F.floor(F.col("col") / size).alias("block"), F.pmod("col", F.lit(size)).cast("int").alias("place"), "value")
    hot = skew.hot_keys(cells.groupBy("block").count(), "block", "count", min_rows)
    product = F.col("value") * F.get("values", F.col("place"))
    return (skew.lookup(cells, vector_blocks(v, size), "block", hot)
            .select(F.col("row").alias("id"), product.alias("value")).where("value is not null")
            .groupBy("id").agg(F.sum("value").alias("value")))


def dangling_product(d: DataFrame, v: DataFrame) -> DataFrame:
    """One row ``value``: sum over D cells of weight x v(col); 0.0 without D cells."""
    vec = v.select(F.col("id").alias("col"), F.col("value").alias("v"))
    return (d.join(vec, "col")
            .agg(F.coalesce(F.sum(F.col("value") * F.col("v")), F.lit(0.0)).alias("value")))


def pagerank_cells(cells: DataFrame, steps: int = 10, damping: float = DAMPING,
                   store: RankStore | None = None) -> RankState:
    """``steps`` ranking steps on id-keyed cells; ranks ``(node=id, rank, flag, prev)``.

    ``r'(i) = (1-d)/n + d*(sum_j M[i,j] r(j) + sum_j D[j] r(j))`` for every id
    of R, with n the number of ids and r starting as R. The matrix stays
    partitioned by column id, very long columns in parts, and the ranks move to it.
    """
    m = matrix(cells).select(F.col("col").alias("src"), F.col("row").alias("dst"), F.col("value").alias("weight"))
    m = skew.KeptRows(m, "src", skew.hot_keys(m.groupBy("src").count(), "src", "count"))
    dw = dangling_weights(cells).select(F.col("col").alias("node"), F.col("value").alias("dw"))
    start = (vector(cells).select(F.col("id").alias("node"), F.col("value").alias("rank"))
             .join(dw, "node", "left")
             .select("node", "rank", F.coalesce("dw", F.lit(0.0)).alias("dw"),
                     F.lit(None).cast("double").alias("prev")))
    start = start.persist(StorageLevel.MEMORY_AND_DISK)
    n = max(start.count(), 1)
    holder = {}

    def step(ranks: DataFrame, t: int) -> DataFrame:
        # The dangling product D.r of the input ranks is the mass the loop measured.
        base = (1.0 - damping) / n + damping * holder["state"].flag_mass
        rows = ranks.select("node", F.lit(0.0).alias("c"), F.col("rank").alias("prev"), "dw")
        shares = (contributions(m, ranks)
                  .select("node", "c",
                          F.lit(None).cast("double").alias("prev"), F.lit(None).cast("double").alias("dw")))
        summed = (rows.unionByName(shares).groupBy("node")
                  .agg(F.sum("c").alias("inflow"), F.max("prev").alias("prev"), F.max("dw").alias("dw"))
                  .where(F.col("dw").isNotNull()))
        return summed.select("node", (F.lit(base) + F.lit(damping) * F.col("inflow")).alias("rank"),
                             F.lit(False).alias("flag"), "prev", "dw")

    def remember(state: RankState) -> None:
        holder["state"] = state

    start = start.withColumn("flag", F.lit(False))
    state = iterate(start, step, steps, store, on_step=remember, on_start=remember)
    m.unpersist()
    start.unpersist()
    return state
