"""Corpus token statistics over a data folder holding ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cairn.operators import reports, text
from cairn.session import table_path, work_dir
from cairn.sources.text import write_lines

DOCUMENTS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
])


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents")).select("text")


def word_count(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Word frequencies, also written as ``word<TAB>count`` lines.

    The corpus is tokenised and counted once: the counts are stored as a
    table, and both the text report and the returned result read that table.
    """
    base = out or work_dir(spark, "word-count")
    text.word_count(_documents(spark, data_dir)).write.mode("overwrite").parquet(f"{base}/counts")
    counts = spark.read.parquet(f"{base}/counts")
    write_lines(reports.count_lines(counts, "word", "n"), f"{base}/lines")
    return counts


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated vocabulary size and token count of the corpus."""
    return text.approx_vocabulary(_documents(spark, data_dir))


WORD_COUNT_SQL = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(text, '[ \t\n\r\f\x0B]+')) AS word
      FROM documents WHERE text IS NOT NULL)
WHERE word <> ''
GROUP BY word
"""
