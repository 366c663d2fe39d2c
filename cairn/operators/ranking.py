"""PageRank over a link graph, in three recurrences, plus top-k.

Every step is one join and one grouped aggregation:

* contributions: transition weights ``(src, dst, weight)`` joined to the
  current ranks on ``src``, giving ``weight * rank`` per target;
* the current ranks themselves, as zero contributions that keep every node
  (and its previous rank and dangling flag) in the result;
* both unioned and summed per node. Partial aggregation combines the shares
  sent to a heavily linked target inside each task before the shuffle.

The weights are computed once and kept partitioned by ``src``, with heavily
linking sources split (:class:`cairn.operators.skew.KeptRows`). The
scalars a step needs (dangling mass, change since the last step) are
observed while the new ranks are written and travel back as literals. Each
step's ranks are written to a rank store below the shared checkpoint root
and read back, so plans never grow with the step count and a lost executor
only costs the current step.
"""

from __future__ import annotations

from collections.abc import Callable
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from cairn.operators import skew
from cairn.operators.graph import LinkGraph, node_table, transition_weights
from cairn.session import work_dir
from cairn.sources.commits import commit, last_committed

DAMPING = 0.85
# Links that one task of a step works on.
LINKS_PER_PARTITION = 250_000


@dataclass
class RankState:
    """Ranks ``(node, rank, flag, prev)`` after ``iteration`` steps, with the step's scalars."""

    ranks: DataFrame
    iteration: int
    flag_mass: float
    change: float


def contributions(weights: skew.KeptRows, ranks: DataFrame) -> DataFrame:
    """``(node, c)``: the share of its source's rank that each link passes on."""
    return (weights.lookup(ranks.select(F.col("node").alias("src"), "rank"))
            .select(F.col("dst").alias("node"), (F.col("weight") * F.col("rank")).alias("c")))


def _inflow_table(weights: skew.KeptRows, ranks: DataFrame) -> DataFrame:
    """``(node, inflow, prev, flag)`` for every node of ``ranks``."""
    base = ranks.select("node", F.lit(0.0).alias("c"), F.col("rank").alias("prev"), "flag")
    shares = contributions(weights, ranks).select(
        "node", "c", F.lit(None).cast("double").alias("prev"), F.lit(None).cast("boolean").alias("flag"))
    return (base.unionByName(shares)
            .groupBy("node")
            .agg(F.sum("c").alias("inflow"), F.max("prev").alias("prev"), F.bool_or("flag").alias("flag")))


def _scalar_columns(ranks: DataFrame) -> list:
    """Aggregates for ``(mass, change)``: rank on flagged nodes (or rank x ``dw``
    when ranks carry per-node dangling weights) and the L1 change since the
    previous step."""
    held = F.col("rank") * F.col("dw") if "dw" in ranks.columns else F.when(F.col("flag"), F.col("rank"))
    return [
        F.coalesce(F.sum(held), F.lit(0.0)).alias("mass"),
        F.coalesce(F.sum(F.abs(F.col("rank") - F.col("prev"))), F.lit(0.0)).alias("change"),
    ]


def _scalars(ranks: DataFrame) -> tuple[float, float]:
    """``(mass, change)`` of a rank table, computed by one small aggregate."""
    row = ranks.agg(*_scalar_columns(ranks)).first()
    return float(row["mass"]), float(row["change"])


class RankStore:
    """Ranks of each completed step, stored as ``<path>/iteration=<i>``.

    With ``log`` (the default) each saved step is also recorded in a commit
    log, so a restarted job can find the last complete iteration.
    """

    def __init__(self, spark: SparkSession, path: str, log: bool = True):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log = log

    def save(self, ranks: DataFrame, iteration: int) -> DataFrame:
        target = f"{self.path}/iteration={iteration}"
        ranks.write.mode("overwrite").parquet(target)
        if self.log:
            commit(self.spark, f"{self.path}/_commits", iteration)
        # With its schema, the table is read without a job that looks for one.
        return self.spark.read.schema(ranks.schema).parquet(target)

    def save_measured(self, ranks: DataFrame, iteration: int) -> tuple[DataFrame, float, float]:
        """Save a step and return it with its ``(mass, change)``.

        The scalars are observed while the step is written, so they cost no
        extra pass over the ranks. Observed metrics of the final stage count
        each partition once, also when a task is retried.
        """
        observation = Observation(f"rank-step-{iteration}-{uuid.uuid4().hex[:8]}")
        saved = self.save(ranks.observe(observation, *_scalar_columns(ranks)), iteration)
        metrics = observation.get
        return saved, float(metrics["mass"]), float(metrics["change"])

    def load(self, iteration: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/iteration={iteration}")

    def last_iteration(self) -> int | None:
        return last_committed(self.spark, f"{self.path}/_commits")

    def history(self) -> DataFrame:
        """All stored iterations as ``(iteration, node, rank)``."""
        done = self.last_iteration() or 0
        try:
            table = self.spark.read.parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], "iteration int, node string, rank double")
        return (table.where(F.col("iteration") <= done)
                .select(F.col("iteration").cast("int").alias("iteration"), "node", "rank"))


def _cut(ranks: DataFrame, iteration: int, store: RankStore) -> tuple[DataFrame, float, float]:
    # A written table computes the step once; a reliable checkpoint of an
    # uncached plan would compute it twice (once to count, once to save).
    return store.save_measured(ranks, iteration)


def link_weights(g: LinkGraph, nodes: DataFrame, partitions: int | None = None) -> skew.KeptRows:
    """Transition weights ``(src, dst, weight)`` kept by source for the whole iteration.

    ``nodes`` is the graph's node table. A source with very many links stays
    split over several partitions in every step.
    """
    degree = nodes.select(F.col("node").alias("src"), "out_degree").where("out_degree > 0")
    hot = skew.hot_keys(degree, "src", "out_degree")
    return skew.KeptRows(transition_weights(g.edges, hot=hot, degree=degree), "src", hot, partitions)


def iterate(
    start: DataFrame,
    step: Callable[[DataFrame, int], DataFrame],
    steps: int,
    store: RankStore | None = None,
    tolerance: float | None = None,
    first_iteration: int = 0,
    on_step: Callable[[RankState], None] | None = None,
    on_start: Callable[[RankState], None] | None = None,
) -> RankState:
    """Apply ``step`` up to ``steps`` times from ``start`` (ranks after ``first_iteration``).

    ``step(ranks, t)`` maps the ranks after step t-1 to those after step t.
    With ``tolerance`` the loop also stops once the L1 change of a step is
    below it. Ranks carry ``(node, rank, flag, prev)``.
    """
    if store is None:
        store = RankStore(start.sparkSession, work_dir(start.sparkSession, "rank-steps"), log=False)
    ranks = start
    mass, change = _scalars(ranks)
    state = RankState(ranks, first_iteration, mass, change)
    if on_start is not None:
        on_start(state)
    for t in range(first_iteration + 1, steps + 1):
        ranks, mass, change = _cut(step(state.ranks, t), t, store)
        state = RankState(ranks, t, mass, change)
        if on_step is not None:
            on_step(state)
        if tolerance is not None and change < tolerance:
            break
    return state


# --------------------------------------------------------------------------
# Standard recurrence: N = |V|, dangling mass spread evenly, ranks sum to 1.
# --------------------------------------------------------------------------

@dataclass
class StandardModel:
    """Inputs of the mass-conserving recurrence over V."""

    nodes: DataFrame          # (node, out_degree, flag = dangling)
    weights: skew.KeptRows    # (src, dst, weight)
    n: int
    damping: float = DAMPING

    @classmethod
    def from_graph(cls, g: LinkGraph, damping: float = DAMPING) -> "StandardModel":
        nodes = node_table(g).select("node", "out_degree", (F.col("out_degree") == 0).alias("flag"))
        nodes = nodes.persist(StorageLevel.MEMORY_AND_DISK)
        size = nodes.agg(F.count("*").alias("nodes"), F.coalesce(F.sum("out_degree"), F.lit(0)).alias("links")).first()
        # Without nodes no row is ever divided by their number.
        return cls(nodes, link_weights(g, nodes, size["links"] // LINKS_PER_PARTITION + 1), max(size["nodes"], 1), damping)

    def uniform(self) -> DataFrame:
        return self.nodes.select("node", F.lit(1.0 / self.n).alias("rank"), "flag",
                                 F.lit(None).cast("double").alias("prev"))

    def from_ranks(self, ranks: DataFrame, fill: float | None = None, normalize: bool = True) -> DataFrame:
        """A start vector from earlier ranks; nodes without one get ``fill`` (default 1/N)."""
        fill = 1.0 / self.n if fill is None else fill
        joined = self.nodes.join(ranks.select("node", F.col("rank").alias("r0")), "node", "left")
        start = joined.select("node", F.coalesce("r0", F.lit(fill)).alias("rank"), "flag")
        if normalize:
            total = start.agg(F.sum("rank")).first()[0]
            start = start.withColumn("rank", F.col("rank") / F.lit(total))
        return start.withColumn("prev", F.lit(None).cast("double"))

    def step_fn(self, mass_of: Callable[[], float]) -> Callable[[DataFrame, int], DataFrame]:
        d, n = self.damping, self.n

        def step(ranks: DataFrame, t: int) -> DataFrame:
            base = (1.0 - d) / n + d * mass_of() / n
            return _inflow_table(self.weights, ranks).select(
                "node", (F.lit(base) + F.lit(d) * F.col("inflow")).alias("rank"), "flag", "prev")
        return step

    def run(self, steps: int = 10, start: DataFrame | None = None, store: RankStore | None = None,
            tolerance: float | None = None, first_iteration: int = 0) -> RankState:
        holder: dict[str, RankState] = {}

        def remember(state: RankState) -> None:
            holder["state"] = state

        start = start if start is not None else self.uniform()
        step = self.step_fn(lambda: holder["state"].flag_mass)
        return iterate(start, step, steps, store, tolerance, first_iteration,
                       on_step=remember, on_start=remember)

    def release(self) -> None:
        self.weights.unpersist()
        self.nodes.unpersist()


# --------------------------------------------------------------------------
# Absorbing recurrence: N = |P|; dead links keep their rank; link-less pages lose theirs.
# --------------------------------------------------------------------------

def pagerank_absorbing(g: LinkGraph, steps: int = 11, damping: float = DAMPING,
                       store: RankStore | None = None) -> DataFrame:
    """Ranks ``(node, rank)`` after ``steps`` absorbing steps.

    Pages start at 1/N and dead links at 0, with N = |P|. A page gets
    ``(1-d)/N + d*in(v)``; a dead link gets ``(1-d)/N + d*(in(v) + r(v))``.
    """
    nodes = node_table(g).select("node", "out_degree", (~F.col("is_page")).alias("flag")).persist(StorageLevel.MEMORY_AND_DISK)
    n = max(nodes.where(~F.col("flag")).count(), 1)
    weights = link_weights(g, nodes)
    start = nodes.select("node", F.when(F.col("flag"), F.lit(0.0)).otherwise(F.lit(1.0 / n)).alias("rank"),
                         "flag", F.lit(None).cast("double").alias("prev"))
    base = (1.0 - damping) / n

    def step(ranks: DataFrame, t: int) -> DataFrame:
        kept = F.when(F.col("flag"), F.col("prev")).otherwise(F.lit(0.0))
        return _inflow_table(weights, ranks).select(
            "node", (F.lit(base) + F.lit(damping) * (F.col("inflow") + kept)).alias("rank"), "flag", "prev")

    state = iterate(start, step, steps, store)
    weights.unpersist()
    nodes.unpersist()
    return state.ranks.select("node", "rank")


# --------------------------------------------------------------------------
# Linked recurrence: only nodes that receive rank survive; dangling mass lags.
# --------------------------------------------------------------------------

def pagerank_linked(g: LinkGraph, steps: int = 10, damping: float = DAMPING,
                    store: RankStore | None = None) -> DataFrame:
    """Ranks ``(node, rank)`` of the nodes that survive ``steps`` linked steps.

    N = |P| and S0 = P at 1/N. In step t only nodes of S(t-1) with out-links
    send; S(t) is the set of nodes receiving a share, and
    ``r_t(v) = (1-d)/N + d*(in(v) + m_t/N)`` where ``m_1 = 0`` and ``m_t`` is
    the rank held by link-less pages of S(t-2) after step t-2.
    """
    nodes = node_table(g).persist(StorageLevel.MEMORY_AND_DISK)
    flags = nodes.select("node", (F.col("is_page") & (F.col("out_degree") == 0)).alias("flag"))
    n = max(nodes.where("is_page").count(), 1)
    weights = link_weights(g, nodes)
    start = (nodes.where("is_page")
             .select("node", F.lit(1.0 / n).alias("rank"),
                     (F.col("out_degree") == 0).alias("flag"), F.lit(None).cast("double").alias("prev")))
    masses: dict[int, float] = {}

    def step(ranks: DataFrame, t: int) -> DataFrame:
        m = 0.0 if t == 1 else masses[t - 2]
        base = (1.0 - damping) / n + damping * m / n
        shares = (contributions(weights, ranks).groupBy("node").agg(F.sum("c").alias("inflow"))
                  # After the sum a hub page is one row.
                  .join(flags, "node"))
        return shares.select("node", (F.lit(base) + F.lit(damping) * F.col("inflow")).alias("rank"),
                             "flag", F.lit(None).cast("double").alias("prev"))

    def remember(state: RankState) -> None:
        masses[state.iteration] = state.flag_mass

    state = iterate(start, step, steps, store, on_step=remember, on_start=remember)
    weights.unpersist()
    nodes.unpersist()
    return state.ranks.select("node", "rank")


def top_k(df: DataFrame, score: str, key: str, k: int = 100) -> DataFrame:
    """The ``k`` highest scores: ``(position, key, score)``, ties by key ascending.

    Planned as a bounded per-task top-k merged into one result
    (``TakeOrderedAndProject``); positions are numbered over those k rows only.
    """
    top = df.select(key, score).orderBy(F.desc(score), F.asc(key)).limit(k)
    order = Window.orderBy(F.desc(score), F.asc(key))
    return top.select(F.row_number().over(order).cast("int").alias("position"), key, score)
