"""Sequences of related documents, packed by lexical retrieval.

Texts are encoded and dealt into index shards of bounded size, texts that
share many words often side by side. A shard's task builds a BM25 index of
its documents. Each sequence starts with an unused seed document; its best
unused neighbours fill the window, and the last one is cut where the window
ends, its rest staying available. Documents longer than a window first give
whole sequences of their own.

Every id of every document lies in exactly one piece, and each shard leaves
at most one sequence short.

Defined results: null and empty texts consist of the end id; repeated rows
and equal keys are packed each; an empty table gives no sequences.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.token_ids import ID, encoder

WINDOW = 2048
# Bounds of one index shard.
SHARD_DOCS, SHARD_BYTES = 2000, 16 << 20
K1, B = 1.2, 0.75


class LexicalIndex:
    """BM25 scores between the documents of one shard, from an inverted index of their token ids."""

    def __init__(self, tokens: np.ndarray, firsts: np.ndarray) -> None:
        self.n = len(firsts) - 1
        sizes = np.diff(firsts)
        # Vocabulary and shard are small enough for one short number per pair, which sorts fast.
        small = int(tokens.max(initial=0) + 1) * self.n < 1 << 32
        pairs = tokens.astype(np.uint32 if small else np.uint64)
        pairs *= pairs.dtype.type(self.n)
        pairs += np.repeat(np.arange(self.n, dtype=pairs.dtype), sizes)
        pairs.sort()
        first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)])
        often = np.diff(np.append(first, len(pairs)))
        term, doc = (x.astype(np.int64) for x in np.divmod(pairs[first], pairs.dtype.type(max(self.n, 1))))
        frequency = np.bincount(term) if len(term) else np.zeros(0, np.int64)
        idf = np.log((self.n - frequency + 0.5) / (frequency + 0.5))
        # Tokens in half of the documents or more do not tell them apart; those in one find no neighbour.
        useful = ((idf > 0) & (frequency > 1))[term]
        term, doc, often = term[useful], doc[useful], often[useful]
        length = sizes / max(sizes.mean(), 1) if self.n else sizes
        self.weight = idf[term] * often * (K1 + 1) / (often + K1 * (1 - B + B * length[doc]))
        self.doc = doc
        self.bounds = np.searchsorted(term, np.arange(len(frequency) + 1))
        order = np.argsort(doc, kind="stable")
        self.terms, self.term_bounds = term[order], np.searchsorted(doc[order], np.arange(self.n + 1))

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """The unused documents that share useful tokens with ``seed``, best first, ties by position."""
        terms = self.terms[self.term_bounds[seed]:self.term_bounds[seed + 1]]
        if not len(terms):
            return terms
        postings = list(map(slice, self.bounds[terms].tolist(), self.bounds[terms + 1].tolist()))
        scores = np.bincount(np.concatenate([self.doc[p] for p in postings]), np.concatenate([self.weight[p] for p in postings]), self.n)
        found = np.flatnonzero((scores > 0) & unused)
        return found[np.argsort(-scores[found], kind="stable")]


def fill_windows(lengths: np.ndarray, index: LexicalIndex, window: int = WINDOW) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of ``(document, start, length)``; together they cover every document once."""
    start = np.zeros(len(lengths), np.int64)
    for doc in np.flatnonzero(lengths >= window):
        while lengths[doc] - start[doc] >= window:
            yield [(int(doc), int(start[doc]), window)]
            start[doc] += window
    left = lengths - start
    waiting = list(np.flatnonzero(left > 0))
    heapq.heapify(waiting)
    row: list[tuple[int, int, int]] = []
    free = window

    def take(doc: int) -> None:
        nonlocal free
        n = int(min(left[doc], free))
        row.append((int(doc), int(start[doc]), n))
        start[doc] += n
        left[doc] -= n
        free -= n
    while waiting:
        seed = heapq.heappop(waiting)
        if not left[seed]:
            continue
        take(seed)
        if free and len(index.doc):
            for doc in index.neighbours(seed, left > 0):
                take(doc)
                if not free:
                    break
        # Without further neighbours, the next seed goes on in this window.
        if not free:
            yield row
            row, free = [], window
        if left[seed]:
            heapq.heappush(waiting, seed)
    if row:
        yield row


_PIECES = ("key long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def pack(df: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", end_id: int = 1,
         window: int = WINDOW) -> DataFrame:
    """``(key, start, length, doc_tokens, sequence_id, offset, ids)`` for every piece.

    ``start`` counts the document's ids before the piece, ``offset`` the ids
    before it in its sequence, and ``ids`` holds them as little-endian bytes.
    """
    end = np.array([end_id], ID).tobytes()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                some = batch.slice(first, 200)
                held.append(some)
                size += some.nbytes
                if sum(b.num_rows for b in held) >= SHARD_DOCS or size >= SHARD_BYTES:
                    yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                    held, size = [], 0
        if held:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        for shard in shards(batches):
            ids = [x + end for x in encoder(tokenizer_file).encode(shard.column("text").to_pylist())]
            lengths = np.array([len(x) // ID.itemsize for x in ids])
            index = LexicalIndex(np.frombuffer(b"".join(ids), ID), np.concatenate([[0], np.cumsum(lengths)]))
            keys = shard.column("key").to_pylist()
            rows = []
            for row in fill_windows(lengths, index, window):
                offset = 0
                for doc, start, n in row:
                    rows.append((keys[doc], start, n, int(lengths[doc]), sequence, offset,
                                 ids[doc][start * ID.itemsize:(start + n) * ID.itemsize]))
                    offset += n
                sequence += 1
            names = ["key", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            types = [pa.int64()] * 6 + [pa.binary()]
            for first in range(0, len(rows), 2000):
                columns = zip(*rows[first:first + 2000], strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    # The last word of a text in sorting order: texts that share many words often share it too.
    near = F.xxhash64(F.array_max(F.split(F.coalesce(F.col(text), F.lit("")), " ")))
    return (df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), near.alias("near"),
                      F.xxhash64(key).alias("spread"))
            .repartitionByRange("near", "spread").sortWithinPartitions("near", "spread").select("key", "text")
            .mapInArrow(packed, _PIECES).withColumnRenamed("key", key))
