"""Building the adjacency table while dump records arrive as a stream.

Each micro-batch is parsed like a batch load (name filter, XHTML parse,
link normalisation) and merged into the adjacency table by page: the batch
contributes one fragment per page it touched, holding that page's new links
with their record numbers and positions. Fragments are stored per batch id,
so a replayed batch overwrites its own fragment instead of adding links
twice; reading the table concatenates a page's fragments in record order,
which appends links of a page seen again after its earlier ones.

Layout of the table folder::

    <table>/batch_id=<b>/              fragment of micro-batch b
    <table>/_fragment_commits/         batch ids whose fragment is complete
    <table>/_snapshots/through=<b>/    compacted table covering batches <= b
    <table>/_snapshot_commits/         ``b`` of every complete snapshot

Compaction folds the latest snapshot and every later committed fragment
into a new snapshot, so readers merge one snapshot with only the fragments
that arrived since. It can run while the stream keeps writing: it covers
only fragments committed before it started. Old fragments stay in place;
readers skip those a snapshot covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cairn.operators import links
from cairn.sources.commits import commit, last_committed
from cairn.sources.dump import DUMP_SCHEMA, split_records

FRAGMENT_COMMITS = "_fragment_commits"
SNAPSHOTS = "_snapshots"
SNAPSHOT_COMMITS = "_snapshot_commits"


def fragments(parsed: DataFrame) -> DataFrame:
    """One ``(page, links array<struct<line_no,pos,dst>>)`` row per page of a batch."""
    edges = links.normalize_links(parsed)
    pages = parsed.select(links.strip_commas("page").alias("page")).distinct()
    lists = (edges.groupBy(F.col("src").alias("page"))
             .agg(F.collect_list(F.struct("line_no", "pos", "dst")).alias("links")))
    return pages.join(lists, "page", "left").select(
        "page", F.coalesce("links", F.array().cast("array<struct<line_no:bigint,pos:int,dst:string>>"))
        .alias("links"))


def start_adjacency_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                           files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start merging ``(line_no, line)`` dump files landing in ``source`` into ``table``."""
    records = (spark.readStream.schema(DUMP_SCHEMA)
               .option("maxFilesPerTrigger", files_per_batch)
               .parquet(source))
    parsed = links.extract_links(links.filter_pages(split_records(records)))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # Parsed once per micro-batch; the fragment plan reads it twice.
        batch.persist()
        fragments(batch).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
        commit(batch.sparkSession, f"{table}/{FRAGMENT_COMMITS}", batch_id)
        batch.unpersist()

    writer = (parsed.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(upsert))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _current_links(spark: SparkSession, table: str, through: int | None = None) -> DataFrame:
    """``(page, links)`` of the latest snapshot plus later committed fragments (up to ``through``)."""
    done = last_committed(spark, f"{table}/{FRAGMENT_COMMITS}")
    if through is not None:
        done = through if done is None else min(done, through)
    if done is None:
        return spark.createDataFrame([], "page string, links array<struct<line_no:bigint,pos:int,dst:string>>")
    compacted = last_committed(spark, f"{table}/{SNAPSHOT_COMMITS}")
    fresh = spark.read.parquet(table).where(F.col("batch_id") <= done)
    if compacted is not None:
        fresh = fresh.where(F.col("batch_id") > compacted)
    parts = fresh.select("page", "links")
    if compacted is not None:
        parts = spark.read.parquet(f"{table}/{SNAPSHOTS}/through={compacted}").select("page", "links").unionByName(parts)
    return (parts.groupBy("page")
            .agg(F.sort_array(F.flatten(F.collect_list("links"))).alias("links")))


def compact_adjacency(spark: SparkSession, table: str) -> int | None:
    """Fold the table into a new snapshot; returns the last batch id it covers (None if empty)."""
    through = last_committed(spark, f"{table}/{FRAGMENT_COMMITS}")
    if through is None or through == last_committed(spark, f"{table}/{SNAPSHOT_COMMITS}"):
        return through
    _current_links(spark, table, through).write.mode("overwrite").parquet(
        f"{table}/{SNAPSHOTS}/through={through}")
    commit(spark, f"{table}/{SNAPSHOT_COMMITS}", through)
    return through


def read_adjacency_table(spark: SparkSession, table: str) -> DataFrame:
    """``(page, outlinks, dangling)`` with each page's links in record, then position, order."""
    merged = _current_links(spark, table)
    return merged.select("page", F.transform("links", lambda e: e["dst"]).alias("outlinks"),
                         (F.size("links") == 0).alias("dangling"))
