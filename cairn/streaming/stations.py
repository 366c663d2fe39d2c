"""Station means kept current while readings arrive as a stream.

The stream keeps running sums and counts per key in Spark's state store
(no watermark: a reading that arrives years late still updates its own
station-year). Each micro-batch emits the keys it changed (``update`` mode)
and appends them to a keyed table as one folder per batch id. Rewriting a
batch id's folder is idempotent, so a micro-batch replayed after a restart
never counts twice; readers take each key's row from its latest batch.

Each complete batch folder is recorded in ``<table>/_batch_commits``.
Compaction writes the latest row of every key over the committed batches to
``<table>/_snapshots/through=<b>`` and records ``b`` in
``<table>/_snapshot_commits``; readers then take the latest row per key from
that snapshot and the batches after ``b`` only. Batch folders stay in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cairn.operators.stations import kept_readings
from cairn.sources.commits import commit, last_committed
from cairn.sources.readings import RAW_READINGS_SCHEMA, observation_year

STATION_KEYS = ("station_id",)
STATION_YEAR_KEYS = ("station_id", "year")
BATCH_COMMITS = "_batch_commits"
SNAPSHOTS = "_snapshots"
SNAPSHOT_COMMITS = "_snapshot_commits"
_KEY_TYPES = {"station_id": "string", "year": "int"}
_SUMS = ("tmin_total", "tmin_n", "tmax_total", "tmax_n")


def _sums(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    value = F.col("value").cast("double")
    tmin, tmax = F.col("element") == "TMIN", F.col("element") == "TMAX"
    frame = kept_readings(readings)
    if "year" in keys:
        frame = frame.withColumn("year", observation_year())
    return frame.groupBy(*keys).agg(
        F.sum(F.when(tmin, value)).alias("tmin_total"), F.count(F.when(tmin, 1)).alias("tmin_n"),
        F.sum(F.when(tmax, value)).alias("tmax_total"), F.count(F.when(tmax, 1)).alias("tmax_n"),
    )


def start_means_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                       keys: Sequence[str] = STATION_KEYS, files_per_batch: int = 1,
                       available_now: bool = True) -> StreamingQuery:
    """Start the stream from reading files landing in ``source`` into the keyed ``table``.

    ``available_now`` processes what has landed and stops; otherwise the
    query keeps running. Progress and state live under ``checkpoint``.
    """
    readings = (spark.readStream.schema(RAW_READINGS_SCHEMA)
                .option("maxFilesPerTrigger", files_per_batch)
                .parquet(source))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
        commit(batch.sparkSession, f"{table}/{BATCH_COMMITS}", batch_id)

    writer = (_sums(readings, keys).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(upsert))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _latest_rows(spark: SparkSession, table: str, keys: Sequence[str], through: int | None = None) -> DataFrame:
    """Each key's sums from its latest committed batch (up to ``through``), with that ``batch_id``."""
    done = last_committed(spark, f"{table}/{BATCH_COMMITS}")
    if through is not None and done is not None:
        done = min(done, through)
    if done is None:
        cols = [f"{k} {_KEY_TYPES[k]}" for k in keys]
        return spark.createDataFrame([], ", ".join(cols + ["tmin_total double", "tmin_n bigint", "tmax_total double",
                                                           "tmax_n bigint", "batch_id int"]))
    compacted = last_committed(spark, f"{table}/{SNAPSHOT_COMMITS}")
    rows = spark.read.parquet(table).where(F.col("batch_id") <= done)
    if compacted is not None:
        rows = rows.where(F.col("batch_id") > compacted)
    rows = rows.select(*keys, *_SUMS, F.col("batch_id").cast("int").alias("batch_id"))
    if compacted is not None:
        snapshot = spark.read.parquet(f"{table}/{SNAPSHOTS}/through={compacted}")
        rows = snapshot.select(*keys, *_SUMS, "batch_id").unionByName(rows)
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*_SUMS), F.col("batch_id")).alias("s"),
                                     F.max("batch_id").alias("batch_id"))
    return latest.select(*keys, *[F.col(f"s.{c}").alias(c) for c in _SUMS], "batch_id")


def compact_means(spark: SparkSession, table: str, keys: Sequence[str] = STATION_KEYS) -> int | None:
    """Fold the committed batches into a new snapshot; returns the last batch id it covers."""
    through = last_committed(spark, f"{table}/{BATCH_COMMITS}")
    if through is None or through == last_committed(spark, f"{table}/{SNAPSHOT_COMMITS}"):
        return through
    _latest_rows(spark, table, keys, through).write.mode("overwrite").parquet(f"{table}/{SNAPSHOTS}/through={through}")
    commit(spark, f"{table}/{SNAPSHOT_COMMITS}", through)
    return through


def read_means(spark: SparkSession, table: str, keys: Sequence[str] = STATION_KEYS) -> DataFrame:
    """Current means per key: each key's row from the latest batch that changed it."""
    latest = _latest_rows(spark, table, keys)
    return latest.select(
        *keys,
        F.try_divide(F.col("tmin_total"), F.col("tmin_n")).alias("mean_tmin"),
        F.try_divide(F.col("tmax_total"), F.col("tmax_n")).alias("mean_tmax"),
    )
