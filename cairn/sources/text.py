"""Plain text sinks and sources for line-oriented exchange files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def write_lines(lines: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a one-column ``line`` DataFrame as text files, one record per line.

    ``single_file`` folds the output into one file; use it only for results
    of bounded size such as a top-k list.
    """
    out = lines.select("line")
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").text(path)


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read text files back as ``line`` rows."""
    return spark.read.schema(LINE_SCHEMA).text(list(paths)).withColumnRenamed("value", "line")
