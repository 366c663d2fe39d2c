"""Reading wide, unquoted checklist lines and picking cells by position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

ID_FIELD = 0
TARGET_FIELD = 26
# Field 26 holds this taxon name on header lines.
HEADER_TOKEN = "Agelaius_phoeniceus"
# Counts of all taxa, one field each.
TAXON_FIELDS = range(19, 955)
MONTH_FIELD = 5
# Feature cells, in model order: position, longitude-latitude-time fields and cover values.
FEATURE_FIELDS = (2, 3, 4, 5, 6, 7, 960, 963, 966, 967, 956, 955, 957, 958, 837, 493, 959)


def read_survey_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read ``(line_no, line)`` rows of a stored checklist file."""
    return spark.read.schema(LINES_SCHEMA).parquet(*paths)


def read_survey_text(spark: SparkSession, *paths: str) -> DataFrame:
    """``(line)`` of checklist files in plain or compressed text; large bz2 files are read by many tasks."""
    return spark.read.text(list(paths)).withColumnRenamed("value", "line")


def _field(fields, position: int):
    # Lines shorter than the position give NULL rather than failing the job.
    return F.try_element_at(fields, F.lit(position + 1))


def is_header(line_col: str = "line", target: int = TARGET_FIELD, token: str = HEADER_TOKEN):
    """Whether the line holds column names."""
    fields = F.split(F.col(line_col), ",", -1)
    return F.coalesce(_field(fields, target) == token, F.lit(False))


def survey_fields(lines: DataFrame, features: Sequence[int] = FEATURE_FIELDS,
                  target: int = TARGET_FIELD, header_token: str = HEADER_TOKEN) -> DataFrame:
    """``(line_no, sample_id, target, features array<string>)`` of non-header lines, cells raw."""
    fields = F.split(F.col("line"), ",", -1)
    picked = lines.select(
        "line_no",
        _field(fields, ID_FIELD).alias("sample_id"),
        _field(fields, target).alias("target"),
        F.array(*[_field(fields, p) for p in features]).alias("features"),
    )
    return picked.where(~F.coalesce(F.col("target") == header_token, F.lit(False)))
