"""Benchmark passages in a corpus, found by spaced seeds.

A spaced seed is a fixed mask over a window of words: the masked-out places
are ignored, so one changed word in a copied passage still leaves seeds that
match. Seeds of the benchmark and of the corpus are joined on their hash.
Around every hit the two texts are laid side by side, and the overlap counts
when enough words agree in a window around the hit.

A filter of fixed size, built from the benchmark's seeds, lets the scan of
the corpus pass on only the seeds that may match; the join then decides.

Defined results: null, empty and very short texts contain nothing; a
benchmark item shorter than a seed window cannot be found, and one of up to ten
words only when copied word for word; repeated rows are
reported once per id; an empty benchmark gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.word_hashes import blocks, utf8_buffer, windows, word_hashes
from cairn.session import work_dir

# Places of an eight-word window that each mask compares.
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 3, 4, 5, 7), (0, 2, 3, 5, 6, 7))
SPAN = 8
# Words on either side of a seed's start that are compared around a hit.
REACH = 16
# A hit counts when this many words of one aligned window agree.
VERIFY_WORDS = 13
MIN_EQUAL = 11
FILTER_BITS = 26

_SEEDS = "id long, place long, seed long, around array<long>"


def _seeds(batches: Iterator[pa.RecordBatch], allowed: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8_buffer(batch.column("text"))
        ids = batch.column("id")
        for first, last in blocks(offsets):
            part = offsets[first:last + 1]
            words, firsts = word_hashes(data[part[0]:part[-1]], part - part[0], plain=True)
            if len(words) < SPAN:
                continue
            text = np.repeat(np.arange(last - first), np.diff(firsts))
            whole = text[:len(words) - SPAN + 1] == text[SPAN - 1:]
            padded = np.concatenate([np.zeros(REACH, np.uint64), words, np.zeros(REACH, np.uint64)])
            for number, mask in enumerate(MASKS):
                # The last place of every mask is the window's last word.
                seeds = windows(words, mask) + np.uint64(number)
                use = whole
                if allowed is not None:
                    low = (seeds & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
                    use = use & ((allowed[low >> 3] >> (low & 7).astype(np.uint8)) & 1).astype(bool)
                at = np.flatnonzero(use)
                for some in np.array_split(at, len(at) // 50_000 + 1):
                    if not len(some):
                        continue
                    place = some[:, None] + np.arange(-REACH, REACH)
                    around = padded[place + REACH]
                    own = text[some]
                    around[(place < firsts[own][:, None]) | (place >= firsts[own + 1][:, None])] = 0
                    yield pa.RecordBatch.from_arrays([
                        ids.take(pa.array(first + own)), pa.array(some - firsts[own]),
                        pa.array(seeds[some].view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * 2 * REACH),
                                                 pa.array(around.view(np.int64).ravel()))],
                        names=["id", "place", "seed", "around"])


def seeds(df: DataFrame, key: str, text: str, allowed: np.ndarray | None = None) -> DataFrame:
    """``(id, place, seed, around)`` for every seed of every text, or those the filter lets pass."""
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(lambda batches: _seeds(batches, allowed), _SEEDS)


def seed_filter(benchmark_seeds: DataFrame) -> np.ndarray:
    """Bits of all seeds that occur in the benchmark: 8 MiB whatever the number of seeds."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(1 << FILTER_BITS, bool)
        for batch in batches:
            bits[batch.column("seed").to_numpy().view(np.uint64) & np.uint64((1 << FILTER_BITS) - 1)] = True
        used = np.packbits(bits, bitorder="little").view(np.int64)
        at = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(used[at])], names=["at", "bits"])
    words = (benchmark_seeds.select("seed").mapInArrow(collect, "at long, bits long")
             .groupBy("at").agg(F.bit_or("bits").alias("bits")).toPandas())
    allowed = np.zeros((1 << FILTER_BITS) // 64, np.int64)
    allowed[words["at"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return allowed.view(np.uint8)


def overlaps(docs: DataFrame, benchmark: DataFrame, doc_key: str = "doc_id", item_key: str = "item_id",
             text: str = "text") -> DataFrame:
    """``(doc_key, items, places)``: documents that hold benchmark passages.

    ``items`` lists the benchmark items found and ``places`` the word numbers
    where verified hits start. Documents without any are left out.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "benchmark-seeds")
    seeds(benchmark, item_key, text).write.parquet(path)
    known = spark.read.parquet(path)
    allowed = seed_filter(known)
    # A hit needs only one of the items' equal surroundings.
    items = known.groupBy("seed", "around").agg(F.collect_set("id").alias("items")).withColumnRenamed("around", "there")
    equal = F.transform(F.arrays_zip("around", "there"),
                        lambda w: ((w.around == w.there) & (w.around != 0)).cast("int"))
    best = F.transform(F.array(equal), lambda e: F.array_max(F.transform(
        F.sequence(F.lit(REACH + SPAN - VERIFY_WORDS + 1), F.lit(REACH + 1)),
        lambda i: F.aggregate(F.slice(e, i, VERIFY_WORDS), F.lit(0), lambda total, x: total + x))))[0]
    # Of an item with fewer words than that, all must agree; its surroundings hold it whole.
    needed = F.least(F.lit(MIN_EQUAL), F.size(F.filter("there", lambda word: word != 0)))
    hits = seeds(docs, doc_key, text, allowed).join(items, "seed").where(best >= needed)
    return (hits.select("id", F.explode("items").alias("item"), "place").distinct()
            .groupBy(F.col("id").alias(doc_key))
            .agg(F.sort_array(F.collect_set("item")).alias("items"), F.sort_array(F.collect_set("place")).alias("places")))


def without_contamination(docs: DataFrame, benchmark: DataFrame, doc_key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage."""
    found = overlaps(docs, benchmark, doc_key).select(F.col(doc_key).alias("_found"))
    return docs.join(found, docs[doc_key] == found["_found"], "left_anti")
