"""A keyed summary table maintained by merging deliveries in order.

The table lives in a folder of immutable versions plus a commit log::

    <store>/versions/batch=<b>/   the full table after merging batch b
    <store>/commits/              one row per committed batch

A merge writes the new version first and appends the commit row last, so a
stop between the two leaves an uncommitted version that the next run simply
rewrites. On restart the job reads the greatest committed batch and merges
only later batches: no batch is ever counted twice. The table holds one row
per key, so each version is small next to the deliveries it summarises.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.sources.commits import commit, last_committed


def last_committed_batch(spark: SparkSession, store: str) -> int | None:
    """Greatest batch recorded in the commit log, or None for a new table."""
    return last_committed(spark, f"{store}/commits")


def read_version(spark: SparkSession, store: str, batch_id: int) -> DataFrame:
    return spark.read.parquet(f"{store}/versions/batch={batch_id}")


def merge_batches(
    spark: SparkSession,
    store: str,
    summaries: DataFrame,
    keys: Sequence[str],
    batch_col: str = "batch_id",
    stop_after: int | None = None,
) -> DataFrame:
    """Merge per-batch ``(keys..., batch, total, n)`` summaries into the stored table.

    Batches at or below the last committed one are skipped. The pending
    batches are summarised in one pass and staged partitioned by batch, so
    each merge reads only its own small partition and the previous version.
    ``stop_after`` ends the run after that many merges (an interrupted job).
    Returns the table after the last committed batch.
    """
    last = last_committed_batch(spark, store)
    pending = summaries if last is None else summaries.where(F.col(batch_col) > last)
    staged = f"{store}/staged-after-{last if last is not None else 'start'}"
    pending = pending.select(*keys, batch_col, "total", "n")
    pending.write.mode("overwrite").partitionBy(batch_col).parquet(staged)
    staged_df = spark.read.schema(pending.schema).parquet(staged)
    batch_ids = sorted(r[0] for r in staged_df.select(batch_col).distinct().collect())
    merged = 0
    for b in batch_ids:
        if stop_after is not None and merged >= stop_after:
            break
        delta = (staged_df.where(F.col(batch_col) == b)
                 .select(*keys, "total", "n", F.lit(b).cast("int").alias("last_batch_id")))
        if last is None:
            table = delta
        else:
            table = (read_version(spark, store, last)
                     .select(*keys, "total", "n", "last_batch_id")
                     .unionByName(delta)
                     .groupBy(*keys)
                     .agg(F.sum("total").alias("total"),
                          F.sum("n").cast("bigint").alias("n"),
                          F.max("last_batch_id").alias("last_batch_id")))
        table.write.mode("overwrite").parquet(f"{store}/versions/batch={b}")
        commit(spark, f"{store}/commits", b)
        last = b
        merged += 1
    if last is None:
        raise ValueError("no batch has been merged into the summary table")
    return read_version(spark, store, last)
