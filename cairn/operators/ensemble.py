"""A voting ensemble of logistic models over survey checklists.

Training data never leaves the executors: each member is fitted by Spark
ML's distributed logistic regression on its own shard, and only the 17
coefficients per member come back to the driver. Scoring turns the members'
coefficients into literal expressions, so every row is scored inside the
scan stage without a shuffle, a join or Python.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.hashing import bucket_hash, unit_hash

# Marker cells and the numbers they stand for: unknown and seen-but-not-counted.
SENTINELS = {"?": "0", "X": "1"}
SPLIT_SEED = 11
SHARD_SEED = 23
MEMBERS = 10
# Target shard rows per partition while fitting: every optimizer iteration is
# one pass over the shard, so small shards should not fan out into idle tasks.
ROWS_PER_FIT_PARTITION = 200_000


def clean_cell(cell: Column, sentinels: Mapping[str, str] = SENTINELS) -> Column:
    """A whole-cell marker replaced by its number, then read as a double (NULL if not a number)."""
    replaced = cell
    for token, number in sentinels.items():
        replaced = F.when(cell == token, F.lit(number)).otherwise(replaced)
    return replaced.try_cast("double")


def clean_cells(fields: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed ``(line_no, sample_id, target double, features array<double>)`` and a quarantine.

    A row whose target or any feature is not a number after cleaning goes to
    the quarantine (with its raw cells) instead of the typed output.
    """
    typed = fields.select(
        "line_no", "sample_id",
        clean_cell(F.col("target")).alias("target"),
        F.transform("features", lambda c: clean_cell(c)).alias("features"),
        F.col("target").alias("raw_target"), F.col("features").alias("raw_features"),
    )
    ok = F.col("target").isNotNull() & F.forall("features", lambda x: x.isNotNull())
    clean = typed.where(ok).select("line_no", "sample_id", "target", "features")
    quarantine = typed.where(~ok).select("line_no", "sample_id",
                                         F.col("raw_target").alias("target"),
                                         F.col("raw_features").alias("features"))
    return clean, quarantine


def clean_features(fields: DataFrame) -> DataFrame:
    """``(line_no, sample_id, features, scorable)`` of every row, whatever its target holds.

    A row with a feature that is not a number after cleaning is not scorable.
    """
    return (fields.select("line_no", "sample_id", F.transform("features", lambda c: clean_cell(c)).alias("features"))
            .withColumn("scorable", F.forall("features", lambda x: x.isNotNull())))


def presence_label(target: Column) -> Column:
    """1.0 when the cleaned count is non-zero, 0.0 when it is zero, null when it can't be read."""
    return (target != 0).cast("double")


def examples(clean: DataFrame) -> DataFrame:
    """``(line_no, sample_id, label, features)`` training examples."""
    return clean.select("line_no", "sample_id", presence_label(F.col("target")).alias("label"), "features")


def split_side(key: Column, fraction: float = 0.7, seed: int = SPLIT_SEED) -> Column:
    """'train' or 'test' from a hash of the seed and the key (repeatable, partition-free)."""
    return F.when(unit_hash(f"split:{seed}", key) < F.lit(fraction), F.lit("train")).otherwise(F.lit("test"))


def train_test_split(df: DataFrame, key: str = "sample_id", fraction: float = 0.7,
                     seed: int = SPLIT_SEED) -> DataFrame:
    """Adds ``split``; rows sharing a key always land on the same side."""
    return df.withColumn("split", split_side(F.col(key), fraction, seed))


def assign_shards(df: DataFrame, key: str = "sample_id", k: int = MEMBERS, seed: int = SHARD_SEED) -> DataFrame:
    """Adds ``member`` in 0..k-1: disjoint shards from a hash salted apart from the split."""
    return df.withColumn("member", bucket_hash(f"shard:{seed}", F.col(key), k))


def _fit_member(shard: DataFrame, member: int, max_iter: int, reg_param: float):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    data = shard.select(F.col("label"), array_to_vector("features").alias("vec"))
    model = LogisticRegression(featuresCol="vec", labelCol="label", fitIntercept=False,
                               regParam=reg_param, maxIter=max_iter, tol=1e-6,
                               standardization=True, family="binomial").fit(data)
    return member, [float(x) for x in model.coefficients.toArray()], float(model.intercept)


def train_ensemble(train: DataFrame, k: int = MEMBERS, max_iter: int = 100, reg_param: float = 0.0,
                   parallelism: int | None = None) -> DataFrame:
    """Fit one logistic model per shard: ``(member, weights, intercept)``.

    ``train`` carries ``member``, ``label`` and ``features``. Each fit is a
    distributed Spark ML job over its shard, spread over partitions in
    proportion to the shard's size; up to ``parallelism`` fits (default: all
    members) run at once. Raises when a shard has no rows.
    """
    sizes = {r["member"]: r["n"] for r in train.groupBy("member").agg(F.count(F.lit(1)).alias("n")).collect()}
    empty = [m for m in range(k) if sizes.get(m, 0) == 0]
    if empty:
        raise ValueError(f"ensemble shards {empty} have no training rows; "
                         f"use fewer members or more data ({sum(sizes.values())} rows in total)")

    def fit(m: int):
        parts = max(1, -(-sizes[m] // ROWS_PER_FIT_PARTITION))
        shard = train.where(F.col("member") == m).repartition(parts)
        return _fit_member(shard, m, max_iter, reg_param)

    with ThreadPoolExecutor(max_workers=max(1, parallelism or k)) as pool:
        fits = list(pool.map(fit, range(k)))
    spark = train.sparkSession
    return spark.createDataFrame(sorted(fits), "member int, weights array<double>, intercept double")


def _coefficients(ensemble: DataFrame) -> list[tuple[int, list[float], float]]:
    # An ensemble is a handful of models, one row each.
    rows = ensemble.select("member", "weights", "intercept").collect()
    return sorted((r["member"], list(r["weights"]), r["intercept"]) for r in rows)


def member_vote(features: Column, weights: list[float], intercept: float) -> Column:
    """1 when ``weights . features + intercept > 0`` (probability above one half), else 0."""
    margin = F.lit(0.0)
    for i, w in enumerate(weights):
        margin = margin + F.lit(float(w)) * features[i]
    return F.when(margin + F.lit(float(intercept)) > 0, F.lit(1)).otherwise(F.lit(0))


def score_members(df: DataFrame, ensemble: DataFrame, features: str = "features") -> DataFrame:
    """Adds ``votes`` (members predicting presence) and ``n_members``."""
    coefs = _coefficients(ensemble)
    votes = F.lit(0)
    for _, weights, intercept in coefs:
        votes = votes + member_vote(F.col(features), weights, intercept)
    return df.withColumn("votes", votes.cast("int")).withColumn("n_members", F.lit(len(coefs)).cast("int"))


def majority_vote(votes: Column, n_members: Column, tie: float = 1.0) -> Column:
    """1.0 above half the members, 0.0 below, ``tie`` on an even split."""
    return (F.when(votes * 2 > n_members, F.lit(1.0))
            .when(votes * 2 < n_members, F.lit(0.0))
            .otherwise(F.lit(float(tie))))


def predict(df: DataFrame, ensemble: DataFrame, tie: float = 1.0) -> DataFrame:
    """Adds ``votes``, ``n_members`` and ``prediction``."""
    scored = score_members(df, ensemble)
    return scored.withColumn("prediction", majority_vote(F.col("votes"), F.col("n_members"), tie))


def predict_all(cleaned: DataFrame, ensemble: DataFrame, tie: float = 1.0) -> DataFrame:
    """``(line_no, sample_id, prediction)`` of every cleaned row; null where it cannot be scored."""
    return predict(cleaned, ensemble, tie).select(
        "line_no", "sample_id", F.when(F.col("scorable"), F.col("prediction")).alias("prediction"))


def located(fields: DataFrame, latitude: int, longitude: int, month: int) -> DataFrame:
    """``(line_no, sample_id, lat_cell, lon_cell, month, features)`` of the rows with a place and a month.

    The three numbers say which features hold them. Cells are whole degrees,
    rounded down. Unlike in a feature, ``?`` is no place.
    """
    def number(feature: int, pattern: str) -> Column:
        text = F.col("features")[feature]
        return F.when(text.rlike(pattern), F.floor(text.try_cast("double"))).try_cast("int")

    degrees, whole = r"^[+-]?([0-9]+[.]?|[0-9]*[.][0-9]+)$", r"^[+-]?[0-9]+$"
    return (fields.select("line_no", "sample_id", number(latitude, degrees).alias("lat_cell"), number(longitude, degrees).alias("lon_cell"),
                          number(month, whole).alias("month"), F.transform("features", lambda c: clean_cell(c)).alias("features"))
            .where("lat_cell is not null and lon_cell is not null and month is not null"))


def presence_by_cell(predictions: DataFrame) -> DataFrame:
    """``(lat_cell, lon_cell, month, n_checklists, n_present, share)`` of located predictions."""
    return (predictions.groupBy("lat_cell", "lon_cell", "month")
            .agg(F.count("*").alias("n_checklists"), F.count_if(F.col("prediction") == 1.0).alias("n_present"))
            .withColumn("share", F.col("n_present") / F.col("n_checklists")))


def accuracy(predictions: DataFrame) -> DataFrame:
    """One row ``(n, correct, accuracy)`` comparing ``prediction`` with ``label``."""
    return predictions.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
    ).select("n", "correct", F.try_divide(F.col("correct"), F.col("n")).alias("accuracy"))
