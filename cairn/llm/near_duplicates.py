"""Near-duplicate documents by n-gram Jaccard similarity, over a MinHash LSH forest.

Each text becomes its set of five-word shingles. Documents with equal sets
form one class and are represented by one of them. Every representative gets
several labels of MinHash values, one per tree of the forest. Two documents
meet where their labels share a prefix; the prefix is shortened from the full
label until every pair at the wanted similarity meets in at least one tree
with the target recall, so its length is the same for all documents.

Documents that meet are gathered into groups, and groups are cut into cells of
bounded size that keep documents with equal prefixes together. The exact
similarity is computed within cells, and between two cells for the documents
that met one of the other cell, so a long chain of near copies takes work in
proportion to its length. A task returns only each document's number of links
and a spanning set of them, never a table of pairs.

Defined results: a text of one to four words has a single shingle of all of
its words; null and empty texts, and null ids, have no shingles and stand
alone; repeated rows of one id and text count once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.components import connected_components
from cairn.llm.word_hashes import blocks, mix, utf8_buffer, windows, word_hashes
from cairn.session import work_dir

WORDS = 5
SIMILARITY = 0.8
TREES = 16
DEPTH = 8
RECALL = 0.99
# Shingles of one cell; a task compares the documents of two cells at most.
CELL_SHINGLES = 1_500_000
# What a document adds to its cell besides its shingles, so that short texts do not crowd one.
DOCUMENT_SHINGLES = 100
# Shared shingles that are looked up at once.
LOOKUP = 4_000_000

_SEEDS = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)


def prefix_depth(similarity: float = SIMILARITY, recall: float = RECALL, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest label prefix at which pairs of this similarity still meet with the target recall."""
    while depth > 1 and 1 - (1 - similarity ** depth) ** trees < recall:
        depth -= 1
    return depth


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for first, last in blocks(offsets):
        part = offsets[first:last + 1]
        words, firsts = word_hashes(data[part[0]:part[-1]], part - part[0])
        shingles = windows(words, tuple(range(WORDS)))
        for start, end in zip(firsts[:-1], firsts[1:], strict=True):
            if end - start >= WORDS:
                yield np.unique(shingles[start:end - WORDS + 1])
            else:
                yield windows(words[start:end], tuple(range(end - start))) if end > start else words[:0]


def _labels(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8_buffer(batch.column("text"))
        digests, keys, sizes = [], [], []
        for shingles in shingle_sets(data, offsets):
            sizes.append(len(shingles))
            digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
            least = np.full(TREES * DEPTH, np.iinfo(np.uint64).max, np.uint64)
            for start in range(0, len(shingles), 4096):
                values = shingles[start:start + 4096, None] * _SEEDS
                np.minimum(least, (values ^ (values >> np.uint64(32))).min(axis=0), out=least)
            label = least.reshape(TREES, DEPTH)[:, :depth]
            tree = np.zeros(TREES, np.uint64)
            for value in label.T:
                tree = mix(tree * np.uint64(3) + value)
            keys.append(tree + np.arange(TREES, dtype=np.uint64))
        if keys:
            flat = pa.array(np.concatenate(keys).view(np.int64))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * TREES), flat)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(digests, pa.binary()), pa.array(sizes), lists],
                                             names=["id", "digest", "size", "prefixes"])


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8_buffer(batch.column("text"))
        sets = [s.view(np.int64) for s in shingle_sets(data, offsets)]
        names = ["id", "copies", "cell", "others"]
        yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(sets, pa.list_(pa.int64()))], names=[*names, "shingles"])


class SharedShingles:
    """Counts the shingles that one document shares with each document of a task.

    A shingle leads to the documents that hold it or, if most hold it, to those
    that lack it. So near copies cost as much as they differ.
    """

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.n = len(sets)
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(self.n), sizes)
        _, term = np.unique(np.concatenate(sets), return_inverse=True)
        self.terms = np.split(term, np.cumsum(sizes)[:-1])
        self.common = np.bincount(term) * 2 > self.n
        often = self.common[term]
        held = np.zeros((self.common.sum(), self.n), bool)
        held[(np.cumsum(self.common) - 1)[term[often]], owner[often]] = True
        lacked, lacking = np.nonzero(~held)
        listed = np.concatenate([term[~often], np.flatnonzero(self.common)[lacked]])
        self.documents = np.concatenate([owner[~often], lacking])[np.argsort(listed, kind="stable")]
        self.bounds = np.concatenate([[0], np.cumsum(np.bincount(listed, minlength=len(self.common)))])

    def _listed(self, terms: np.ndarray) -> np.ndarray:
        found = np.zeros(self.n, np.int64)
        begins, counts = self.bounds[terms], self.bounds[terms + 1] - self.bounds[terms]
        total = np.cumsum(counts)
        for some in np.split(np.arange(len(terms)), np.searchsorted(total, np.arange(LOOKUP, total[-1], LOOKUP)) if len(terms) else []):
            n = counts[some]
            at = np.repeat(begins[some] - np.cumsum(n) + n, n) + np.arange(n.sum())
            found += np.bincount(self.documents[at], minlength=self.n)
        return found

    def with_each(self, i: int) -> np.ndarray:
        """How many shingles of document ``i`` each document holds."""
        often = self.common[self.terms[i]]
        return self._listed(self.terms[i][~often]) + often.sum() - self._listed(self.terms[i][often])


def _compare(group: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links within a cell or between two cells: counts per document, and edges that span them."""
    group = group.drop_duplicates("id").reset_index(drop=True)
    sizes = group["shingles"].map(len).to_numpy()
    index = SharedShingles(group["shingles"].to_list())
    cell, copies, ids = group["cell"].to_numpy(), group["copies"].to_numpy(), group["id"].to_numpy()
    across = group["pair_low"].iat[0] != group["pair_high"].iat[0]
    links, root = np.zeros(len(group), np.int64), np.arange(len(group))
    edges = set()
    for i in range(len(group)):
        shared = index.with_each(i)
        near = shared >= similarity * (sizes + sizes[i] - shared) - 1e-9
        near[i] = False
        if across:
            near &= cell != cell[i]
        found = np.flatnonzero(near)
        links[i] = copies[found].sum()
        # Joining labels as links are found leaves fewer edges than documents.
        for other in np.unique(root[found]):
            if other != root[i]:
                member = found[root[found] == other][0]
                edges.add((i, member))
                root[root == other] = root[i]
    target = np.full(len(group), -1, np.int64)
    rows = [pd.DataFrame({"id": ids, "links": links, "other": target})]
    if edges:
        a, b = np.array(sorted(edges)).T
        rows.append(pd.DataFrame({"id": ids[a], "links": 0, "other": ids[b]}))
    out = pd.concat(rows)
    return out.assign(linked=out["other"].to_numpy() != -1)


def comparison_cells(meetings: DataFrame, members: DataFrame, cell_shingles: int = CELL_SHINGLES) -> DataFrame:
    """``(id, copies, cell, others)``: each document's cell, and the other cells that hold documents it met.

    ``meetings(id, prefix)`` has the prefixes that documents share, and
    ``members(id, component, size, copies)`` the group of each document.
    """
    # Documents with many common prefixes mostly agree in the least of them.
    members = members.join(meetings.groupBy("id").agg(F.min("prefix").alias("home")), "id")
    homes = members.groupBy("component", "home").agg(F.sum(F.col("size") + DOCUMENT_SHINGLES).alias("home_size"))
    sizes = homes.groupBy("component").agg(F.sum("home_size").alias("group_size"))
    parts, cells = F.ceil(F.col("home_size") / cell_shingles), F.ceil(F.col("group_size") / cell_shingles)
    cell = (F.when(parts > 1, F.xxhash64("home", F.pmod(F.xxhash64("id"), parts)))
            .otherwise(F.xxhash64("component", F.pmod(F.xxhash64("home"), cells))))
    placed = (members.join(homes.join(sizes, "component"), ["component", "home"])
              .select("id", "copies", cell.alias("cell"), (cells > 1).alias("divided")))
    path = work_dir(members.sparkSession, "comparison-cells")
    placed.write.parquet(path)
    placed = members.sparkSession.read.parquet(path)

    apart = meetings.join(placed.where("divided").select("id", "cell"), "id")
    others = (apart.join(apart.select("prefix", F.col("cell").alias("other")).distinct(), "prefix").where("cell != other")
              .groupBy("id").agg(F.collect_set("other").alias("others")))
    return placed.drop("divided").join(others, "id", "left").withColumn("others", F.coalesce("others", F.array().cast("array<long>")))


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
                    cell_shingles: int = CELL_SHINGLES) -> DataFrame:
    """``(key, class_id, n_links)`` for each document.

    ``class_id`` is the smallest id that a chain of links leads to, and
    ``n_links`` the number of other documents at or above ``similarity``.
    """
    spark = df.sparkSession
    path = work_dir(spark, "near-duplicates")
    docs = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    depth = prefix_depth(similarity)
    docs.mapInArrow(lambda b: _labels(b, depth), "id long, digest binary, size long, prefixes array<long>").write.parquet(f"{path}/labels")
    labels = spark.read.parquet(f"{path}/labels")
    # Equal prefixes come with equal digests, so any row may stand for its class.
    classes = (labels.where("digest is not null and id is not null").groupBy("digest")
               .agg(F.min("id").alias("id"), F.max("size").alias("size"), F.count_distinct("id").alias("copies")))
    classes.write.parquet(f"{path}/classes")
    classes = spark.read.parquet(f"{path}/classes")

    met = labels.join(classes, ["digest", "id"], "left_semi").select("id", F.explode("prefixes").alias("prefix"))
    first = met.groupBy("prefix").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last")
    met.join(first, "prefix").write.parquet(f"{path}/meetings")
    meetings = spark.read.parquet(f"{path}/meetings")
    groups = connected_components(meetings.select(F.col("id").alias("a"), F.col("first").alias("b")))

    members = groups.join(classes, F.col("node") == F.col("id")).select("id", "component", "size", "copies")
    cells = comparison_cells(meetings.select("id", "prefix"), members, cell_shingles)
    shingled = (docs.join(cells, "id")
                .mapInArrow(_shingled, "id long, copies long, cell long, others array<long>, shingles array<long>")
                .withColumn("with", F.explode(F.array_append("others", F.col("cell")))).drop("others")
                .withColumn("pair_low", F.least("cell", "with")).withColumn("pair_high", F.greatest("cell", "with")))
    (shingled.groupBy("pair_low", "pair_high")
     .applyInPandas(lambda g: _compare(g, similarity), "id long, links long, other long, linked boolean")
     .write.parquet(f"{path}/links"))
    found = spark.read.parquet(f"{path}/links")

    joined = connected_components(found.where("linked").select(F.col("id").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    per_class = (classes.join(links, "id", "left").join(joined, F.col("id") == F.col("node"), "left")
                 .select("digest", F.coalesce("component", "id").alias("class_id"),
                         (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return (labels.select("id", "digest").distinct().join(per_class, "digest", "left")
            .select(F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def without_near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each class of near duplicates: the one with the smallest id."""
    found = near_duplicates(df, key, text)
    others = found.where(F.col("class_id") != F.col(key)).select(F.col(key).alias("_copy")).distinct()
    return df.join(others, df[key] == others["_copy"], "left_anti")
