"""Survey cleaning, voting and training."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.operators import ensemble as ens
from cairn.sources.survey import FEATURE_FIELDS, TARGET_FIELD, survey_fields


def line(sample_id, target, feature="1.5", width=980):
    cells = ["0"] * width
    cells[0] = sample_id
    cells[TARGET_FIELD] = target
    for p in FEATURE_FIELDS:
        cells[p] = feature
    return ",".join(cells)


def test_fields_cleaning_and_quarantine(spark):
    rows = [(0, line("SAMPLING_EVENT_ID", "Agelaius_phoeniceus")),   # header line
            (1, line("SX1", "X")), (2, line("S2", "?", "?")), (3, line("S3", "12", "X")),
            (4, line("S4", "0", "abc")), (5, line("S5", "3", ""))]
    lines = spark.createDataFrame(rows, "line_no long, line string")
    fields = survey_fields(lines)
    assert sorted(r["line_no"] for r in fields.collect()) == [1, 2, 3, 4, 5]
    clean, bad = ens.clean_cells(fields)
    got = {r["line_no"]: (r["sample_id"], r["target"], r["features"][0]) for r in clean.collect()}
    assert got == {1: ("SX1", 1.0, 1.5), 2: ("S2", 0.0, 0.0), 3: ("S3", 12.0, 1.0)}
    assert sorted(r["line_no"] for r in bad.collect()) == [4, 5]
    labels = {r["line_no"]: r["label"] for r in ens.examples(clean).collect()}
    assert labels == {1: 1.0, 2: 0.0, 3: 1.0}


@pytest.mark.parametrize("tie", [0.0, 1.0])
def test_majority_vote_tie(spark, tie):
    df = spark.createDataFrame([(4, 10), (5, 10), (6, 10)], "votes int, n int")
    got = [r[0] for r in df.select(ens.majority_vote(F.col("votes"), F.col("n"), tie)).collect()]
    assert got == [0.0, tie, 1.0]


def test_scoring_with_literal_coefficients(spark):
    model = spark.createDataFrame([(0, [1.0] + [0.0] * 16, 0.0), (1, [-1.0] + [0.0] * 16, 0.5)],
                                  "member int, weights array<double>, intercept double")
    df = spark.createDataFrame([([2.0] + [0.0] * 16,), ([0.2] + [0.0] * 16,), ([-1.0] + [0.0] * 16,)],
                               "features array<double>")
    got = [r["votes"] for r in ens.score_members(df, model).collect()]
    assert got == [1, 2, 1]


def test_split_and_shards_are_repeatable_and_balanced(spark):
    ids = spark.range(20000).select(F.concat(F.lit("S"), F.col("id").cast("string")).alias("sample_id"))
    split = ens.train_test_split(ids)
    share = split.where(F.col("split") == "train").count() / 20000
    assert abs(share - 0.70) < 0.02
    again = ens.train_test_split(ids.repartition(7))
    assert split.exceptAll(again).count() == 0
    shards = ens.assign_shards(split.where(F.col("split") == "train"))
    counts = [r["count"] for r in shards.groupBy("member").count().collect()]
    total = sum(counts)
    assert len(counts) == 10 and all(abs(c / total - 0.1) < 0.015 for c in counts)


def test_empty_shard_raises(spark):
    df = spark.createDataFrame([(0, 1.0, [1.0] * 17)], "member int, label double, features array<double>")
    with pytest.raises(ValueError, match="no training rows"):
        ens.train_ensemble(df, k=2)


def newton_logistic(x, y, iters=50):
    w = np.zeros(x.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-x @ w))
        grad = x.T @ (p - y)
        hess = x.T @ (x * (p * (1 - p))[:, None])
        w -= np.linalg.solve(hess, grad)
    return w


def test_member_fit_matches_numpy_on_overlapping_classes(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(600, 17))
    true_w = np.linspace(-1, 1, 17)
    y = (rng.random(600) < 1 / (1 + np.exp(-x @ true_w))).astype(float)
    rows = [(0, float(y[i]), [float(v) for v in x[i]]) for i in range(600)]
    df = spark.createDataFrame(rows, "member int, label double, features array<double>")
    model = ens.train_ensemble(df, k=1).first()
    assert model["intercept"] == 0.0
    np.testing.assert_allclose(model["weights"], newton_logistic(x, y), atol=1e-3)


def test_heldout_accuracy_beats_majority_rate(spark, data_root):
    from cairn.plans import survey
    folder = os.path.join(data_root, "sf0.1")
    model, ex = survey.fit_and_save(spark, folder, os.path.join(spark.sparkContext.getCheckpointDir(), "ens"))
    test = ex.where(F.col("split") == "test")
    acc = ens.accuracy(ens.predict(test, model, tie=1.0)).first()
    positives = test.where(F.col("label") == 1.0).count()
    majority = max(positives, acc["n"] - positives) / acc["n"]
    assert model.count() == 10
    assert acc["accuracy"] >= majority


def test_bad_cells_cost_neither_labels_nor_lines(spark, tmp_path):
    from cairn.plans import survey
    # Made-up checklists: a bad feature, a bad target, a good one and a header.
    rows = [(1, line("S1", "2", "abc")), (2, line("S2", "n/a")), (3, line("S3", "?")), (4, line("ID", "Agelaius_phoeniceus"))]
    lines = spark.createDataFrame(rows, "line_no long, line string")
    lines.write.parquet(str(tmp_path / "survey_labeled.parquet"))
    labels = {r["line_no"]: r["label"] for r in survey.presence_labels(spark, str(tmp_path)).collect()}
    # An unreadable count is no absence.
    assert labels == {1: 1.0, 2: None, 3: 0.0}
    model = spark.createDataFrame([(0, [1.0] * 17, 0.0)], "member int, weights array<double>, intercept double")
    out = str(tmp_path / "out")
    got = {r["line_no"]: r["prediction"] for r in survey.predict_lines(spark, lines, model, out).collect()}
    assert got == {1: None, 2: 1.0, 3: 1.0}
    assert [r["sample_id"] for r in spark.read.parquet(f"{out}/unscorable").collect()] == ["S1"]
    assert sorted(r[0] for r in spark.read.text(f"{out}/lines").collect()) == ["S2,1.0", "S3,1.0"]


def test_presence_is_mapped_by_whole_degrees(spark, tmp_path):
    from cairn.plans import survey

    def placed(number, latitude, longitude, month, year="1"):
        cells = line(f"S{number}", "?").split(",")
        cells[2:6] = [latitude, longitude, year, month]
        return number, ",".join(cells)

    # Made-up checklists; the model predicts presence where the latitude is positive.
    rows = [placed(1, "42.9", "-93.4", "5"), placed(2, "42", "-93.01", "5"), placed(3, "-0.5", "0", "12"), placed(3, "-0.5", "0", "12"),
            placed(4, "?", "1", "5"), placed(5, "1", "1", "?"), placed(6, "1", "1", "5.5"), placed(7, "1", "1", "5", "abc"),
            (8, line("ID", "Agelaius_phoeniceus"))]
    spark.createDataFrame(rows, "line_no long, line string").write.parquet(str(tmp_path / "survey_unlabeled.parquet"))
    (spark.createDataFrame([(0, [1.0] + [0.0] * 16, 0.0)], "member int, weights array<double>, intercept double")
     .write.parquet(str(tmp_path / "ensemble_members.parquet")))
    found = survey.presence_map(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert {tuple(r) for r in found} == {(42, -94, 5, 2, 2, 1.0), (-1, 0, 12, 2, 0, 0.0)}
    assert [r["sample_id"] for r in spark.read.parquet(str(tmp_path / "out" / "unscorable")).collect()] == ["S7"]
