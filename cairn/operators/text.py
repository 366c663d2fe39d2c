"""Token statistics over large text corpora.

Tokens are maximal runs of characters that are not ASCII white space
(space, tab, newline, carriage return, form feed, vertical tab). Case,
punctuation and every other character, including Unicode spaces, stay part
of the token. Splitting runs as a JVM regular expression inside the scan
stage; counting is a partial aggregate, so frequent words are combined in
each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# ASCII white space: space, tab, newline, carriage return, form feed, vertical tab.
WHITESPACE_PATTERN = "[ \\t\\n\\r\\f\\x0B]+"


def tokens(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per token occurrence: ``word``."""
    parts = F.split(F.col(text_col), WHITESPACE_PATTERN)
    return (docs.where(F.col(text_col).isNotNull())
            .select(F.explode(parts).alias("word"))
            .where(F.col("word") != ""))


def word_count(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Exact token frequencies ``(word, n)``."""
    return tokens(docs, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


# Sketch size for the vocabulary estimate: 2^17 buckets, about 0.3% standard error.
HLL_LG_K = 17


def approx_vocabulary(docs: DataFrame, text_col: str = "text", lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct words (HyperLogLog sketch) and the token count, in one row.

    Every task builds a fixed-size sketch; sketches merge, so no word list is
    shuffled and memory does not grow with the vocabulary.
    """
    return tokens(docs, text_col).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)).cast("double").alias("n_words_approx"),
        F.count(F.lit(1)).cast("double").alias("n_tokens_approx"),
    )
