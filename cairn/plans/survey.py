"""Survey classification jobs over a data folder holding ``survey_labeled``,
``survey_unlabeled`` and ``ensemble_members``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import ensemble as ens
from cairn.operators import reports, taxa
from cairn.session import table_path, work_dir
from cairn.sources import exchange
from cairn.sources.survey import FEATURE_FIELDS, read_survey_lines, read_survey_text, survey_fields
from cairn.sources.text import write_lines

LABELED = "survey_labeled"
UNLABELED = "survey_unlabeled"
MEMBERS_TABLE = "ensemble_members"


def _lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_survey_lines(spark, table_path(data_dir, table))


def _saved_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    return exchange.load_ensemble(spark, table_path(data_dir, MEMBERS_TABLE))


def _clean(spark: SparkSession, data_dir: str, table: str, quarantine: str | None = None) -> DataFrame:
    clean, bad = ens.clean_cells(survey_fields(_lines(spark, data_dir, table)))
    if quarantine:
        bad.write.mode("overwrite").parquet(quarantine)
    return clean


def read_survey_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id, target and feature cells of every non-header checklist line, as raw text."""
    return survey_fields(_lines(spark, data_dir, LABELED))


def clean_survey_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marker cells replaced and typed; rows with unparseable cells are quarantined."""
    return _clean(spark, data_dir, LABELED, work_dir(spark, "survey-quarantine"))


def presence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary presence label per checklist."""
    fields = survey_fields(_lines(spark, data_dir, LABELED))
    target = ens.clean_cell(F.col("target"))
    return fields.select("line_no", "sample_id", ens.presence_label(target).alias("label"))


def survey_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training examples: id, label and the 17 features."""
    return ens.examples(_clean(spark, data_dir, LABELED))


def survey_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 70/30 split by sample id."""
    ex = ens.examples(_clean(spark, data_dir, LABELED))
    return ens.train_test_split(ex).select("line_no", "sample_id", "split")


def assign_ensemble_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member shard of every training row."""
    ex = ens.train_test_split(ens.examples(_clean(spark, data_dir, LABELED)))
    return ens.assign_shards(ex.where(F.col("split") == "train")).select("line_no", "sample_id", "member")


def _split_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = ens.train_test_split(ens.examples(_clean(spark, data_dir, LABELED)))
    return ens.assign_shards(ex).persist(StorageLevel.MEMORY_AND_DISK)


def fit_and_save(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Train on the 'train' rows, save the ensemble to ``out``; returns (ensemble, examples)."""
    ex = _split_examples(spark, data_dir)
    model = ens.train_ensemble(ex.where(F.col("split") == "train"))
    exchange.save_ensemble(model, out)
    return exchange.load_ensemble(spark, out), ex


def train_ensemble(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Whole training job: clean, split, shard, fit ten members, save, report held-out accuracy."""
    base = out or work_dir(spark, "ensemble")
    model, ex = fit_and_save(spark, data_dir, f"{base}/members")
    heldout = ens.accuracy(ens.predict(ex.where(F.col("split") == "test"), model, tie=1.0))
    heldout.write.mode("overwrite").parquet(f"{base}/heldout_accuracy")
    ex.unpersist()
    return model


def heldout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of a freshly trained ensemble on the held-out rows (5-5 gives 1.0)."""
    model, ex = fit_and_save(spark, data_dir, work_dir(spark, "ensemble"))
    result = ens.accuracy(ens.predict(ex.where(F.col("split") == "test"), model, tie=1.0))
    return result


def score_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes of the saved ensemble's members per labeled checklist."""
    ex = ens.examples(_clean(spark, data_dir, LABELED))
    return ens.score_members(ex, _saved_ensemble(spark, data_dir)).select(
        "line_no", "sample_id", "votes", "n_members")


def majority_vote(spark: SparkSession, data_dir: str, tie: float = 1.0) -> DataFrame:
    """Class per labeled checklist from the saved ensemble's votes."""
    ex = ens.examples(_clean(spark, data_dir, LABELED))
    return ens.predict(ex, _saved_ensemble(spark, data_dir), tie).select(
        "line_no", "sample_id", "votes", "prediction")


def ensemble_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the saved ensemble over all labeled rows (5-5 gives 0.0)."""
    ex = ens.examples(_clean(spark, data_dir, LABELED))
    return ens.accuracy(ens.predict(ex, _saved_ensemble(spark, data_dir), tie=0.0))


def predict_lines(spark: SparkSession, lines: DataFrame, model: DataFrame, out: str) -> DataFrame:
    """Score unlabeled lines and write ``sample_id,prediction``; returns one prediction per line.

    A line whose features are not all numbers has a null prediction. It is
    left out of the text and stored under ``unscorable`` with the reason.
    """
    predicted = ens.predict_all(ens.clean_features(survey_fields(lines)), model)
    predicted.write.mode("overwrite").parquet(f"{out}/predictions")
    result = spark.read.parquet(f"{out}/predictions")
    unscorable = F.col("prediction").isNull()
    (result.where(unscorable).select("line_no", "sample_id", F.lit("a feature is not a number").alias("reason"))
     .write.mode("overwrite").parquet(f"{out}/unscorable"))
    write_lines(reports.csv_pair_lines(result.where(~unscorable), "sample_id", "prediction"), f"{out}/lines")
    return result


def predict_bird_presence(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load the saved ensemble, score unlabeled checklists and write ``id,prediction`` lines."""
    model = _saved_ensemble(spark, data_dir)
    return predict_lines(spark, _lines(spark, data_dir, UNLABELED), model, out or work_dir(spark, "predictions"))


def presence_map(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Predicted presence per map cell of one degree and month, from the saved ensemble.

    Checklists that have a place but can't be scored are stored under ``unscorable``.
    """
    out = out or work_dir(spark, "presence-map")
    latitude, longitude, month = (FEATURE_FIELDS.index(field) for field in (2, 3, 5))
    placed = ens.located(survey_fields(_lines(spark, data_dir, UNLABELED)), latitude, longitude, month)
    scorable = F.forall("features", lambda x: x.isNotNull())
    placed.where(~scorable).withColumn("reason", F.lit("a feature is not a number")).write.parquet(f"{out}/unscorable")
    return ens.presence_by_cell(ens.predict(placed.where(scorable), _saved_ensemble(spark, data_dir)))


def ensemble_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the ensemble and load it back as another job would."""
    out = work_dir(spark, "ensemble-copy")
    exchange.save_ensemble(_saved_ensemble(spark, data_dir), out)
    return exchange.load_ensemble(spark, out)


def survey_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headers, repeated lines and label markers of the labeled file.

    Lines are grouped once; every figure is a sum of group sizes, so the file
    is scanned once and each distinct line is split only once.
    """
    grouped = _lines(spark, data_dir, LABELED).groupBy("line").agg(F.count(F.lit(1)).alias("c"))
    target = F.try_element_at(F.split(F.col("line"), ",", -1), F.lit(27))
    header = F.coalesce(target == "Agelaius_phoeniceus", F.lit(False))
    flagged = grouped.select("c", header.alias("header"), target.alias("target"))
    row_line = ~F.col("header")

    def lines_where(cond, size=F.col("c")):
        return F.coalesce(F.sum(F.when(cond, size)), F.lit(0)).cast("long")

    counts = flagged.agg(
        lines_where(F.lit(True)).alias("n_lines"),
        lines_where(F.col("header")).alias("n_header"),
        lines_where(row_line).alias("n_rows"),
        lines_where(row_line, F.col("c") - 1).alias("n_repeated"),
        lines_where(row_line & (F.col("target") == "?")).alias("n_target_unknown"),
        lines_where(row_line & (F.col("target") == "X")).alias("n_target_seen"),
        lines_where(row_line & (ens.clean_cell(F.col("target")) != 0)).alias("n_positive"),
    )
    row = counts.first().asDict()
    cols = ["n_lines", "n_header", "n_rows", "n_repeated", "n_target_unknown", "n_target_seen", "n_positive"]
    return spark.createDataFrame([tuple(int(row[c]) for c in cols)], ", ".join(f"{c} bigint" for c in cols))


def taxon_month_frequency(spark: SparkSession, files: Sequence[str], out: str | None = None) -> DataFrame:
    """Share of checklists that report each taxon in each month, from plain or compressed text files.

    Checklists without a usable month are stored apart, with the reason.
    """
    out = out or work_dir(spark, "taxon-frequencies")
    checklists, headers, _ = taxa.land_checklists(read_survey_text(spark, *files), f"{out}/landed")
    taxa.month_frequencies(checklists, headers).write.parquet(f"{out}/frequencies")
    return spark.read.parquet(f"{out}/frequencies")


def train_and_predict(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Train a fresh ensemble on labeled checklists, then predict the unlabeled ones with it."""
    base = out or work_dir(spark, "train-and-predict")
    model, ex = fit_and_save(spark, data_dir, f"{base}/members")
    ex.unpersist()
    return predict_lines(spark, _lines(spark, data_dir, UNLABELED), model, f"{base}/run")


# SQL statements of the survey jobs, for checking them against another engine.
_FIELDS_CTE = """
WITH f AS (
  SELECT line_no, string_split(line, ',') AS c FROM {table}
), raw AS (
  SELECT line_no, c[1] AS sample_id, c[27] AS target,
         [c[3], c[4], c[5], c[6], c[7], c[8], c[961], c[964], c[967], c[968], c[957], c[956], c[958],
          c[959], c[838], c[494], c[960]] AS features
  FROM f WHERE c[27] IS DISTINCT FROM 'Agelaius_phoeniceus'
), clean AS (
  SELECT line_no, sample_id,
         TRY_CAST(CASE target WHEN '?' THEN '0' WHEN 'X' THEN '1' ELSE target END AS DOUBLE) AS target,
         list_transform(features, lambda x: TRY_CAST(CASE x WHEN '?' THEN '0' WHEN 'X' THEN '1' ELSE x END AS DOUBLE))
           AS features
  FROM raw
), ok AS (
  SELECT * FROM clean WHERE target IS NOT NULL AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL))
), examples AS (
  SELECT line_no, sample_id, CASE WHEN target <> 0 THEN 1.0 ELSE 0.0 END AS label, features FROM ok
), votes AS (
  SELECT e.line_no, e.sample_id, e.label,
         CAST(sum(CASE WHEN list_inner_product(e.features, m.weights) + m.intercept > 0 THEN 1 ELSE 0 END)
              AS INTEGER) AS votes,
         CAST(count(*) AS INTEGER) AS n_members
  FROM examples e, ensemble_members m GROUP BY e.line_no, e.sample_id, e.label
)
"""

READ_FIELDS_SQL = _FIELDS_CTE.format(table="survey_labeled") + "SELECT * FROM raw"
CLEAN_CELLS_SQL = _FIELDS_CTE.format(table="survey_labeled") + "SELECT * FROM ok"
PRESENCE_LABELS_SQL = _FIELDS_CTE.format(table="survey_labeled") + \
    "SELECT line_no, sample_id, CASE WHEN target <> 0 THEN 1.0 ELSE 0.0 END AS label FROM ok"
FEATURE_VECTORS_SQL = _FIELDS_CTE.format(table="survey_labeled") + "SELECT * FROM examples"
SCORE_MEMBERS_SQL = _FIELDS_CTE.format(table="survey_labeled") + \
    "SELECT line_no, sample_id, votes, n_members FROM votes"
MAJORITY_VOTE_SQL = _FIELDS_CTE.format(table="survey_labeled") + """
SELECT line_no, sample_id, votes,
       CASE WHEN 2 * votes > n_members THEN 1.0 WHEN 2 * votes < n_members THEN 0.0 ELSE 1.0 END AS prediction
FROM votes"""
ENSEMBLE_ACCURACY_SQL = _FIELDS_CTE.format(table="survey_labeled") + """
SELECT count(*) AS n,
       count(*) FILTER (WHERE (CASE WHEN 2 * votes > n_members THEN 1.0 ELSE 0.0 END) = label) AS correct,
       count(*) FILTER (WHERE (CASE WHEN 2 * votes > n_members THEN 1.0 ELSE 0.0 END) = label) / count(*)
         AS accuracy
FROM votes"""
PREDICTIONS_SQL = _FIELDS_CTE.format(table="survey_unlabeled") + """
SELECT line_no, sample_id, CASE WHEN 2 * votes < n_members THEN 0.0 ELSE 1.0 END AS prediction FROM votes"""
ENSEMBLE_ROUNDTRIP_SQL = "SELECT member, weights, intercept FROM ensemble_members"
SURVEY_AUDIT_SQL = """
WITH f AS (SELECT line, string_split(line, ',')[27] AS t FROM survey_labeled),
rows AS (SELECT * FROM f WHERE t IS DISTINCT FROM 'Agelaius_phoeniceus')
SELECT (SELECT count(*) FROM f) AS n_lines,
       (SELECT count(*) FROM f WHERE t = 'Agelaius_phoeniceus') AS n_header,
       (SELECT count(*) FROM rows) AS n_rows,
       (SELECT CAST(coalesce(sum(c - 1), 0) AS BIGINT) FROM (SELECT count(*) AS c FROM rows GROUP BY line))
         AS n_repeated,
       (SELECT count(*) FROM rows WHERE t = '?') AS n_target_unknown,
       (SELECT count(*) FROM rows WHERE t = 'X') AS n_target_seen,
       (SELECT count(*) FROM rows
         WHERE TRY_CAST(CASE t WHEN '?' THEN '0' WHEN 'X' THEN '1' ELSE t END AS DOUBLE) <> 0) AS n_positive
"""

TAXON_FREQUENCY_SQL = """
WITH f AS (SELECT string_split(line, ',') AS c FROM survey_labeled),
p AS (SELECT CAST(unnest(range(19, 955)) AS INTEGER) AS position),
names AS (SELECT position, min(c[position + 1]) AS taxon FROM f, p WHERE c[27] = 'Agelaius_phoeniceus' GROUP BY position),
cells AS (
  SELECT CAST(c[6] AS INTEGER) AS month, position,
         TRY_CAST(CASE c[position + 1] WHEN '?' THEN '0' WHEN 'X' THEN '1' ELSE c[position + 1] END AS DOUBLE) AS n
  FROM f, p WHERE c[27] IS DISTINCT FROM 'Agelaius_phoeniceus' AND regexp_full_match(c[6], '[+-]?[0-9]+'))
SELECT month, position, taxon, count(n) AS n_checklists, count(*) FILTER (WHERE n <> 0) AS n_present,
       count(*) FILTER (WHERE n <> 0) / count(n) AS frequency
FROM cells LEFT JOIN names USING (position) GROUP BY month, position, taxon HAVING count(n) > 0
"""

PRESENCE_MAP_SQL = _FIELDS_CTE.format(table="survey_unlabeled") + """
, places AS (
  SELECT line_no, CAST(floor(TRY_CAST(c[3] AS DOUBLE)) AS INTEGER) AS lat_cell,
         CAST(floor(TRY_CAST(c[4] AS DOUBLE)) AS INTEGER) AS lon_cell,
         CASE WHEN regexp_full_match(c[6], '[+-]?[0-9]+') THEN CAST(c[6] AS INTEGER) END AS month
  FROM f)
SELECT lat_cell, lon_cell, month, count(*) AS n_checklists, count(*) FILTER (WHERE 2 * votes >= n_members) AS n_present,
       count(*) FILTER (WHERE 2 * votes >= n_members) / count(*) AS share
FROM votes JOIN places USING (line_no)
WHERE lat_cell IS NOT NULL AND lon_cell IS NOT NULL AND month IS NOT NULL
GROUP BY lat_cell, lon_cell, month
"""
