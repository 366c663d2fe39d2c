"""Ranking jobs over a data folder holding ``page_dump``.

All of them start from the link graph of the dump (parsed once per job) and
run the recurrences in :mod:`cairn.operators.ranking`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import graph as gr
from cairn.operators import ranking as rk
from cairn.operators import reports, sparse
from cairn.plans.links import graph_of_dump, load_graph, stored_graph, wiki_link_extraction
from cairn.session import work_dir
from cairn.sources.text import write_lines

CONVERGENCE_TOLERANCE = 1e-10
MAX_STEPS = 200


def _model(spark: SparkSession, data_dir: str) -> rk.StandardModel:
    return rk.StandardModel.from_graph(stored_graph(spark, data_dir))


def _ranked(model: rk.StandardModel, **options) -> rk.RankState:
    """Run ``model`` and release its cached graph tables.

    The final ranks are read from the rank store, so they no longer need
    the cached weights; releasing them frees executor memory for later jobs.
    """
    try:
        return model.run(**options)
    finally:
        model.release()


def uniform_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start vector: 1/N on every node of V."""
    m = _model(spark, data_dir)
    return m.uniform().select("node", "rank")


def dangling_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link-less pages and dead links, each weighted 1/N."""
    return gr.dangling_vector(load_graph(spark, data_dir))


def transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column-stochastic link weights ``(src, dst, weight)``."""
    return gr.transition_weights(load_graph(spark, data_dir).edges)


def rank_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank flowing into each linked-to node from the uniform start."""
    m = _model(spark, data_dir)
    start = m.uniform()
    return (rk.contributions(m.weights, start)
            .groupBy("node").agg(F.sum("c").alias("inflow")))


def dangling_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank held by dangling nodes at the uniform start, and its per-node share."""
    m = _model(spark, data_dir)
    return (m.uniform()
            .agg(F.coalesce(F.sum(F.when(F.col("flag"), F.col("rank"))), F.lit(0.0)).alias("mass"))
            .select("mass", (F.col("mass") / F.lit(m.n)).alias("share")))


def pagerank_one_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks after one standard step from the uniform start."""
    return _ranked(_model(spark, data_dir), steps=1).ranks.select("node", "rank")


def pagerank_standard(spark: SparkSession, data_dir: str, steps: int = 10) -> DataFrame:
    """Ranks after ten mass-conserving steps over articles and dead links."""
    return _ranked(_model(spark, data_dir), steps=steps).ranks.select("node", "rank")


def rank_from_stored_links(spark: SparkSession, data_dir: str, links: str | None = None) -> DataFrame:
    """The standard ranking from stored adjacency tables alone.

    ``links`` names the folder that an earlier job wrote its ``(page,
    outlinks)`` rows to. Without one, the dump is parsed once and stored.
    """
    if links is None:
        links = work_dir(spark, "links")
        wiki_link_extraction(spark, data_dir, links)
    graph = gr.LinkGraph.from_adjacency(spark.read.parquet(links))
    return _ranked(rk.StandardModel.from_graph(graph), steps=10).ranks.select("node", "rank")


def rank_history(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Ranks after each of the ten standard steps, stored by iteration."""
    rank_store = rk.RankStore(spark, store or work_dir(spark, "rank-history"))
    _ranked(_model(spark, data_dir), steps=10, store=rank_store)
    return rank_store.history()


def run_standard_resumable(spark: SparkSession, data_dir: str, store: str, steps: int = 10,
                           stop_after: int | None = None) -> DataFrame:
    """Standard ranking that stores every step and resumes after the last stored one.

    ``stop_after`` ends the run after that iteration (an interrupted job).
    """
    model = _model(spark, data_dir)
    rank_store = rk.RankStore(spark, store)
    done = rank_store.last_iteration()
    if done is None:
        start, first = model.uniform(), 0
    else:
        start, first = rank_store.load(done), done
    last = steps if stop_after is None else min(steps, stop_after)
    return _ranked(model, steps=last, start=start, store=rank_store, first_iteration=first).ranks


def pagerank_resume(spark: SparkSession, data_dir: str, stop_after: int = 4) -> DataFrame:
    """Ten standard steps run as a job stopped after ``stop_after`` steps and then resumed."""
    store = work_dir(spark, "resumable-ranks")
    run_standard_resumable(spark, data_dir, store, stop_after=stop_after)
    return run_standard_resumable(spark, data_dir, store).select("node", "rank")


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard ranking repeated until the L1 change is below 1e-10 (at most 200 steps)."""
    graph, index = sparse.numbered(stored_graph(spark, data_dir), work_dir(spark, "numbered-graph"))
    state = _ranked(rk.StandardModel.from_graph(graph), steps=MAX_STEPS, tolerance=CONVERGENCE_TOLERANCE)
    return _named(state.ranks, index).select("node", "rank", F.lit(state.iteration).cast("int").alias("steps"))


def _named(ranks: DataFrame, index: DataFrame) -> DataFrame:
    """``(node, rank)`` by name, for ranks of a numbered graph."""
    return sparse.decode_ids(ranks.select(F.col("node").alias("id"), "rank"), index).select("node", "rank")


def converged_from(model: rk.StandardModel, previous: DataFrame | None = None) -> rk.RankState:
    """Converge ``model``, warm-starting from ``previous`` ranks when given."""
    start = None if previous is None else model.from_ranks(previous)
    return model.run(steps=MAX_STEPS, start=start, tolerance=CONVERGENCE_TOLERANCE)


def refresh_ranks(dump: DataFrame, out: str, previous: str | None = None) -> DataFrame:
    """Converged standard ranks of ``dump``'s graph, stored at ``out``.

    With ``previous`` (the folder of an earlier run's stored ranks) the
    iteration starts from those ranks: nodes new to the graph start at 1/N
    and the start vector is scaled to sum to 1. Returns ``(node, rank)``.
    """
    spark = dump.sparkSession
    links = graph_of_dump(dump).stored(work_dir(spark, "graph"))
    graph, index = sparse.numbered(links, work_dir(spark, "numbered-graph"))
    model = rk.StandardModel.from_graph(graph)
    old = None
    if previous:
        old = spark.read.parquet(previous).join(index, "node").select(F.col("id").alias("node"), "rank")
    state = converged_from(model, old)
    _named(state.ranks, index).write.mode("overwrite").parquet(out)
    model.release()
    return spark.read.parquet(out)


def pagerank_absorbing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eleven absorbing steps: N = |P|, dead links keep their rank."""
    return rk.pagerank_absorbing(stored_graph(spark, data_dir))


def pagerank_linked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten linked steps: only nodes receiving rank survive, dangling mass lags."""
    return rk.pagerank_linked(stored_graph(spark, data_dir))


def top_pages_absorbing(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Top 100 under the absorbing variant, written as ``node<TAB>rank`` lines.

    The adjacency table is written first, below ``adjacency``, and ranked from there.
    """
    out = out or work_dir(spark, "top-pages-absorbing")
    graph = gr.LinkGraph.from_adjacency(wiki_link_extraction(spark, data_dir, f"{out}/adjacency"))
    top = rk.top_k(rk.pagerank_absorbing(graph), "rank", "node").cache()
    write_lines(reports.tab_lines(top.orderBy("position"), "node", "rank"), f"{out}/lines", single_file=True)
    return top


def top_pages_linked(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Top 100 under the linked variant, written as ``(node,rank)`` lines."""
    top = rk.top_k(rk.pagerank_linked(stored_graph(spark, data_dir)), "rank", "node").cache()
    write_lines(reports.tuple_lines(top.orderBy("position"), "node", "rank"),
                out or work_dir(spark, "top-pages-linked"), single_file=True)
    return top
