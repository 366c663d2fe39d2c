"""Contiguous, byte-balanced shards from global prefix sums.

Rows are put in order of their key, the sizes of each range partition are
summed, and the running total of those few sums gives every row its place
on one global byte axis. Cutting that axis at equal distances gives shards
that follow the key order and differ by about one row's size.

Defined results: null keys come first; equal keys keep the order in which
they are read; null sizes count as 0; an empty table gives an empty result.
With one row larger than a shard's share, later shards may stay empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.session import work_dir


def balanced_shards(df: DataFrame, key: str, size: Column, shards: int,
                    carry: dict[str, Column] | None = None) -> DataFrame:
    """``(key, size, shard, slot)`` and the ``carry`` columns for every row of ``df``.

    ``size`` is the weight in bytes. ``slot`` counts from 0 without gaps in
    each shard. Only these columns are shuffled, never the rows' texts.
    """
    spark = df.sparkSession
    carry = carry or {}
    # The reading position splits a key that holds very many rows.
    rows = (df.select(F.col(key).alias("key"), F.coalesce(size, F.lit(0)).cast("long").alias("size"),
                      *[c.alias(f"carry_{name}") for name, c in carry.items()])
            .withColumn("place", F.monotonically_increasing_id())
            .repartitionByRange("key", "place")
            .withColumn("part", F.spark_partition_id()))
    # Stored once, so that the sums and the rows see the same partitions
    # whatever is recomputed later.
    path = work_dir(spark, "shard-sizes")
    rows.write.parquet(path)
    rows = spark.read.parquet(path)

    # One row per partition: small enough for a single window.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    parts = (rows.groupBy("part").agg(F.sum("size").alias("part_bytes"), F.count("*").alias("part_rows"))
             .select("part",
                     F.coalesce(F.sum("part_bytes").over(before), F.lit(0)).alias("bytes_before"),
                     F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("rows_before"),
                     F.sum("part_bytes").over(everything).alias("all_bytes")))
    inside = Window.partitionBy("part").orderBy("key", "place")
    middle = F.col("bytes_before") + F.sum("size").over(inside) - F.col("size") / 2
    target = F.greatest(F.col("all_bytes"), F.lit(1)) / F.lit(shards)
    placed = (rows.join(parts, "part")
              .withColumn("shard", F.least(F.floor(middle / target), F.lit(shards - 1)).cast("int"))
              .withColumn("row", F.col("rows_before") + F.row_number().over(inside) - 1))
    first = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return (placed.join(first, "shard")
            .select(F.col("key").alias(key), "size", "shard", (F.col("row") - F.col("first_row")).alias("slot"),
                    *[F.col(f"carry_{name}").alias(name) for name in carry]))
