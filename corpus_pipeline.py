"""From raw documents to packed token sequences, in five stored stages.

Each stage works on everything that the one before it kept; all but the last
return the columns of ``documents``. ``run`` stores every stage as Parquet in
the shared folder and reads it back as the next one's input, so a stopped
run loses one stage at most.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import contamination, line_chunks, near_duplicates, packing, quality
from cairn.session import table_path, work_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or diverge from their language."""
    references = quality.language_references(docs)
    return docs.where(quality.verdict(references, F.col("text"), F.col("lang")).getField("kept"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut multi-line chunks that stand earlier in the corpus; every document stays."""
    cleaned = line_chunks.remove_repeated_chunks(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return contamination.without_contamination(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and pack related ones into training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_texts),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the packed pieces."""
    path = work_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
