"""Reading a raw page dump: one ``name:html`` record per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DUMP_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def read_dump_table(spark: SparkSession, *paths: str) -> DataFrame:
    """Read dump records stored as a ``(line_no, line)`` Parquet table."""
    return spark.read.schema(DUMP_SCHEMA).parquet(*paths)


def read_dump_text(spark: SparkSession, *paths: str) -> DataFrame:
    """Read a text (optionally bz2) dump with a number per line.

    Numbers come from the input split and the line's position in it: unique
    and rising in input order, but not consecutive, and they change when the
    input is split differently. Store them with the records when later jobs
    must refer to the same numbers.
    """
    return (spark.read.text(list(paths))
            .select(F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")))


def split_records(dump: DataFrame) -> DataFrame:
    """``(line_no, page, html)``: the text before and after the first colon.

    Records without a colon are dropped; nothing is trimmed or decoded.
    """
    parts = F.split(F.col("line"), ":", 2)
    return (dump.where(F.col("line").contains(":"))
            .select("line_no", parts[0].alias("page"), parts[1].alias("html")))
