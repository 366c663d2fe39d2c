"""A tiny append-only commit log stored as a Parquet table.

Multi-step jobs (ordered merges, iterative ranking) write each step's output
first and append its number here last. A step whose number is not in the log
never happened as far as a restart is concerned, so it is redone once.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([T.StructField("step", T.IntegerType())])


def last_committed(spark: SparkSession, log_path: str) -> int | None:
    """Greatest committed step number, or None when nothing was committed.

    A log that does not exist yet is first created empty, so a new store
    reads as "nothing committed" without issuing a query that fails.
    """
    spark.createDataFrame([], COMMIT_SCHEMA).write.mode("ignore").parquet(log_path)
    return spark.read.schema(COMMIT_SCHEMA).parquet(log_path).agg(F.max("step")).first()[0]


def commit(spark: SparkSession, log_path: str, step: int) -> None:
    """Record ``step`` as complete."""
    spark.range(1).select(F.lit(int(step)).alias("step")).coalesce(1).write.mode("append").parquet(log_path)
