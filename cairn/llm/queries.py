"""Whole jobs over a folder of Parquet tables, one function per operator."""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import (
    centroids,
    chat,
    contamination,
    fill_in_middle,
    line_chunks,
    near_duplicates,
    packing,
    quality,
    records,
    repeated_passages,
    shards,
    url_filter,
    warc,
)
from cairn.session import table_path, work_dir

TOKENIZER = "byte_bpe_50k.json"

URL_RULES = (
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
)


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def _tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its repeated multi-line chunks removed."""
    cleaned = line_chunks.remove_repeated_chunks(_read(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", F.col("line_dedup.lines").alias("n_lines"),
                          F.col("line_dedup.removed").alias("n_removed_lines"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts, divergence from the language's usual text, and the verdict per document."""
    docs = _read(spark, data_dir, "documents")
    references = quality.language_references(docs)
    judged = quality.verdict(references, F.col("text"), F.col("lang"))
    return docs.select("doc_id", judged.alias("v")).select("doc_id", "v.*")


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 contiguous shards of nearly equal bytes."""
    docs = _read(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    placed = shards.balanced_shards(docs, "doc_id", F.octet_length(text) + 8, 24, {"text_crc32": F.crc32(text)})
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, with the items found and where."""
    return contamination.overlaps(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near duplicates and number of links for every document."""
    return near_duplicates.near_duplicates(_read(spark, data_dir, "documents"))


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as binary token records, read back through the offset index."""
    folder = work_dir(spark, "token-records")
    index = records.write_records(_read(spark, data_dir, "documents"), "doc_id", "text", _tokenizer_file(), folder)
    return (records.read_records(index, folder)
            .select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of up to 2048 tokens, related ones together."""
    pieces = packing.pack(_read(spark, data_dir, "documents"), _tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages as WARC records, read back through the index."""
    folder = work_dir(spark, "archives")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    index = warc.write_archives(_read(spark, data_dir, "pages"), folder, date)
    return (warc.read_archives(index, folder)
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"))


def chat_examples(conversations: DataFrame) -> DataFrame:
    """Format conversations as training examples, store them, and check what was stored."""
    spark = conversations.sparkSession
    path = work_dir(spark, "chat-examples")
    chat.expand(chat.format_turns(conversations), rest=True).write.parquet(path)
    return chat.example_digests(spark.read.parquet(path))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that a document with a smaller id holds."""
    return repeated_passages.remove_repeated_passages(_read(spark, data_dir, "documents")).drop("kept")


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as fill-in-the-middle texts, and digests of the documents rebuilt from them."""
    arranged = fill_in_middle.fill_in_middle(_read(spark, data_dir, "documents"))
    return (fill_in_middle.restore(arranged)
            .select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in 40 clusters, with the distance to their centroid."""
    clustered = centroids.k_means(_read(spark, data_dir, "embeddings"))
    return clustered.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                            F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def url_verdicts(pages: DataFrame, blocked: DataFrame) -> DataFrame:
    """Allow or block every page by the host rules and a list of blocked URLs."""
    return url_filter.judge(pages, blocked, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "listed")
