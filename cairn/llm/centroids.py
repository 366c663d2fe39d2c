"""K-means clusters of embeddings, with most distance computations ruled out by geometry.

Vectors and centroids are whole numbers, so clusters never depend on the order
in which rows are added up. Each vector carries an upper bound on the distance
to its own centroid and a lower bound on that to any other. When centroids
move, the vectors of a cluster lie in a sphere around its old centroid. In the
plane through the sphere's middle and the two places of a moved centroid, the
points that came nearer to it by a given length lie inside a hyperbola, and so
inside its asymptotes. The angle under which the sphere is seen therefore
bounds how much the lower bounds must loosen, mostly by much less than the
full drift. Vectors whose bounds still overlap are compared with every centroid.

Each pass is stored in the shared folder, so a lost executor repeats part of
one pass. Only centroids and sums per cluster reach Spark's driver.

Defined results: vectors that are null, have another length, or hold a null or
non-finite component are left out; ties go to the smaller cluster number;
repeated rows count as often as they stand; a null key is hashed as no text;
with fewer vectors than clusters, each vector starts one; an empty table gives
no rows; only the key and the vector are read, so other columns may have any
name. Components beyond 2^21 after scaling end the job with an error, as
distances would no longer be exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.session import work_dir

# Below this size, sums of some hundred squares are exact in double precision.
LARGEST = 1 << 21

_STATE = "key long, vector array<int>, cluster int, upper double, lower double, distance long"


def whole_numbers(vector: Column, components: int, scale: int) -> Column:
    """Components as ``floor(scale * x)``; null for vectors that can't be clustered."""
    values = vector.cast("array<double>")
    usable = (F.size(values) == components) & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    small = F.forall(values, lambda x: F.abs(x) * scale < LARGEST)
    scaled = F.transform(values, lambda x: F.floor(x * scale).cast("int"))
    return F.when(usable, F.when(small, scaled).otherwise(F.raise_error(F.lit("a component is too large")).cast("array<int>")))


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """How much nearer any other moved centroid can have come to a vector of each cluster."""
    move = new - old
    drift = np.linalg.norm(move, axis=1)
    # From halfway along each centroid's move (columns) to the middle of each cluster's sphere (rows).
    away = old[:, None, :] - (old + new)[None, :, :] / 2
    distance = np.linalg.norm(away, axis=2)
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip(np.einsum("ijk,jk->ij", away, move) / (distance * drift), -1, 1))
        seen = np.arcsin(np.clip(radius[:, None] / distance, 0, 1))
    # Around a sphere that holds the halfway point, every direction is open.
    nearest = np.where(radius[:, None] < distance, np.maximum(angle - seen, 0), 0)
    nearer = np.where(drift > 0, drift * np.maximum(np.cos(nearest), 0), 0)
    np.fill_diagonal(nearer, 0)
    return nearer.max(axis=1)


def assign(vectors: np.ndarray, centroids: np.ndarray, cluster: np.ndarray, upper: np.ndarray,
           lower: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
    """``(cluster, upper, lower, squared distance, vectors compared with all centroids)``.

    The bounds must hold for ``centroids``. Own distances are exact afterwards.
    """
    away = vectors - centroids[cluster]
    squared = np.einsum("ij,ij->i", away, away)
    upper = np.minimum(upper, np.sqrt(squared))
    # The margin covers the rounding of all bounds; a possible tie is always compared.
    open_ = np.flatnonzero(upper * (1 + 1e-9) + 1e-6 >= lower)
    if len(open_):
        some = vectors[open_]
        to_all = (some * some).sum(axis=1)[:, None] - 2 * (some @ centroids.T) + (centroids * centroids).sum(axis=1)
        cluster, lower = cluster.copy(), lower.copy()
        best = to_all.argmin(axis=1)
        rows = np.arange(len(open_))
        cluster[open_], squared[open_] = best, to_all[rows, best]
        to_all[rows, best] = np.inf
        lower[open_] = np.sqrt(to_all.min(axis=1))
    return cluster, np.sqrt(squared), lower, squared, len(open_)


def _pass(centroids: np.ndarray, drift: np.ndarray, loosen: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One assignment of all vectors, after centroids moved by ``drift``."""
    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.float64)
            cluster, upper, lower = (batch.column(name).to_numpy() for name in ("cluster", "upper", "lower"))
            cluster, upper, lower, squared, _ = assign(vectors, centroids, cluster, upper + drift[cluster], lower - loosen[cluster])
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("vector"), pa.array(cluster, pa.int32()), pa.array(upper), pa.array(lower),
                 pa.array(squared.astype(np.int64))], names=["key", "vector", "cluster", "upper", "lower", "distance"])
    return assigned


def k_means(df: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 64, clusters: int = 40,
            rounds: int = 5, scale: int = 256, seed: int = 2) -> DataFrame:
    """``(key, cluster, distance, cluster_inertia, inertia, centroid)`` for every usable vector.

    Starts from the vectors whose key has the smallest SHA-256 digest with
    ``seed``. Each round assigns every vector to its nearest centroid and
    moves each centroid to the mean of its vectors, rounded down; a last
    assignment follows. ``distance`` is squared and in scaled units.
    """
    spark = df.sparkSession
    path = work_dir(spark, "centroids")
    state = (df.select(F.col(key).cast("long").alias("key"), whole_numbers(F.col(vector), components, scale).alias("vector"))
             .where("vector is not null"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    first = state.orderBy(order, "vector").limit(clusters).collect()
    centroids = np.array([row["vector"] for row in first], np.float64).reshape(-1, components)
    # Nothing is known before the first pass.
    state = state.selectExpr("*", "0 as cluster", "double('inf') as upper", "double('-inf') as lower")
    drift = loosen = np.zeros(max(len(first), 1))

    for number in range(rounds + 1):
        state.mapInArrow(_pass(centroids, drift, loosen), _STATE).write.parquet(f"{path}/{number}")
        state = spark.read.schema(_STATE).parquet(f"{path}/{number}")
        if number == rounds:
            break
        # One row for each cluster and component.
        sums = (state.select("cluster", "upper", F.posexplode("vector").alias("component", "x"))
                .groupBy("cluster", "component").agg(F.max("upper"), F.count("*"), F.sum("x")))
        new, radius = centroids.copy(), np.zeros(len(centroids))
        for cluster, component, reach, count, total in sums.collect():
            new[cluster, component] = total // count
            radius[cluster] = reach
        if len(new):
            drift, loosen = np.linalg.norm(new - centroids, axis=1), loosening(centroids, new, radius)
        centroids = new

    table = spark.createDataFrame([(i, [int(x) for x in c]) for i, c in enumerate(centroids)], "cluster int, centroid array<long>")
    inertia = state.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    whole = inertia.agg(F.sum("cluster_inertia")).first()[0]
    # One row per cluster, so small enough for every task.
    about = F.broadcast(inertia.join(table, "cluster"))
    return state.join(about, "cluster").select(F.col("key").alias(key), "cluster", "distance", "cluster_inertia",
                                               F.lit(whole).cast("long").alias("inertia"), "centroid")
