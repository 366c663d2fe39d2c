"""Exact removal of passages that an earlier document already holds.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts in
a document with a smaller id. The strings are found by ordering suffixes
only as far as that length, most significant digit first:

1. The leading digit of a suffix is taken from its content: the smallest
   hash among the short grams inside its first ``LENGTH`` bytes. Neighbouring
   suffixes mostly agree in it, so whole runs of them are ordered as one row.
2. Inside a digit's group, the runs are told apart by a hash of all their
   bytes. A digit seen in one document only is finished, and so is a run that
   a smaller document has as well.
3. Only where a group still holds different runs, one of each is compared
   suffix by suffix through the last digit. Suffixes that are then equal are
   exactly the repeated strings.

Rows that one task can already settle (an equal run in a smaller document of
the same block of texts) are not sent to the group, so a passage that very
many documents share does not gather in one task. At its edges the runs also
hold each document's own text and all differ. A digit with many different runs
is therefore wide: its suffixes are dealt out one by one by a hash of their
``LENGTH`` bytes, and a block sends one row for its runs and one document's
row for each of these strings.

Defined results: texts are UTF-8 bytes and null ones empty; matches never
cross documents; repeats inside one document stay, as do rows that repeat an
id; a text with a null id is kept whole and is nobody's source.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.word_hashes import blocks, gram_hashes, mix, span_hashes, utf8_buffer

LENGTH = 50
GRAM = 16
# Bits of the leading digit that decide a group; runs are told apart by more.
DIGIT = np.uint64((1 << 40) - 1)
# Rows that are sorted and compared together, besides the rest of the last group.
GROUP_BYTES = 2 << 20
# A digit is wide with so many open runs in one block of texts, or in its whole group.
BLOCK_RUNS, GROUP_RUNS = 32, 10_000
WIDE = np.uint64(1 << 40)
# Kinds of rows sent for the runs: to the group, to the document, to the document as wide, and to the group as a sign that it is wide.
OPEN, SETTLED, SPREAD, SIGN = range(4)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:done - width], values[width - done:]) if width > done else values


def runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(digits, texts, firsts, ends)`` of the runs of suffixes with one leading digit.

    A run covers ``data[first:end]``; the last of its suffixes starts
    ``LENGTH`` bytes before ``end``.
    """
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none.astype(np.uint64), none, none, none
    digits = _sliding_least(gram_hashes(data, GRAM), LENGTH - GRAM + 1)
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = texts[:len(digits)] == texts[LENGTH - 1:]
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (digits[1:] != digits[:-1]) | (texts[1:len(digits)] != texts[:len(digits) - 1])
    last = inside.copy()
    last[:-1] &= ~inside[1:] | new[1:]
    firsts = np.flatnonzero(new)
    return digits[firsts], texts[firsts], firsts, np.flatnonzero(last) + LENGTH


def _least_owner(values: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each place, the smallest owner of an equal value."""
    order = np.lexsort((owners, values))
    start = np.ones(len(values), bool)
    start[1:] = values[order[1:]] != values[order[:-1]]
    least = np.empty(len(values), owners.dtype)
    least[order] = owners[order][np.flatnonzero(start)][np.cumsum(start) - 1]
    return least


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        batch = batch.filter(pc.is_valid(batch.column("id")))
        data, offsets = utf8_buffer(batch.column("text"))
        for first, last in blocks(offsets):
            part = offsets[first:last + 1]
            some = batch.slice(first, last - first)
            yield some, some.column("id").to_numpy(), data[part[0]:part[-1]], part - part[0]


def _mark(values: np.ndarray, texts: np.ndarray) -> np.ndarray:
    return mix(values + mix(texts.astype(np.uint64) + np.uint64(1)))


def _ordered_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each run's group, its hash and document, and what is known about it already."""
    for _, ids, data, offsets in _texts(batches):
        digits, texts, firsts, ends = runs(data, offsets)
        owners, hashes = ids[texts], span_hashes(data, firsts, ends)
        order = np.lexsort((owners, hashes))
        by_hash, by_owner = hashes[order], owners[order]
        start = np.ones(len(order), bool)
        start[1:] = by_hash[1:] != by_hash[:-1]
        settled = np.zeros(len(order), bool)
        settled[order] = by_owner[start][np.cumsum(start) - 1] < by_owner
        new = start.copy()
        new[1:] |= by_owner[1:] != by_owner[:-1]
        # One row per run and document, in the order of the texts.
        keep = np.sort(order[new])
        digits, owners, hashes, settled = digits[keep], owners[keep], hashes[keep], settled[keep]
        digits &= DIGIT
        kind = np.where(settled, SETTLED, OPEN).astype(np.int8)
        values, which, often = np.unique(digits[~settled], return_inverse=True, return_counts=True)
        kind[~settled] = np.where(often[which] >= BLOCK_RUNS, SPREAD, OPEN)
        signs = values[often >= BLOCK_RUNS]
        # Only open runs gather by digit. Columns that repeat stand side by side, so shuffled rows compress well.
        group = np.concatenate([np.where(kind == OPEN, digits, mix(owners.view(np.uint64))), signs])
        run = np.concatenate([np.where(kind == SPREAD, digits | WIDE, hashes), np.zeros(len(signs), np.uint64)])
        owners = np.concatenate([owners, np.full(len(signs), np.iinfo(np.int64).max)])
        kind = np.concatenate([kind, np.full(len(signs), SIGN, np.int8)])
        yield pa.RecordBatch.from_arrays([pa.array(run.view(np.int64)), pa.array(group.view(np.int64)), pa.array(owners), pa.array(kind)],
                                         names=["run", "group", "id", "kind"])


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in pieces that hold whole groups."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        for first in range(0, batch.num_rows, 50_000):
            part = batch.slice(first, 50_000)
            held.append(part)
            size += part.get_total_buffer_size() * part.num_rows // max(batch.num_rows, 1)
            if size < GROUP_BYTES:
                continue
            group = part.column("group")
            cut = int(np.searchsorted(group.to_numpy(), group[-1].as_py()))
            if cut:
                yield pa.Table.from_batches([*held[:-1], part.slice(0, cut)]).combine_chunks()
                held, size = [part.slice(cut)], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _compared_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The settled runs of each document, and the groups in which it has a run that is still open."""
    for table in _whole_groups(batches):
        group, run, owners, kind = (table[name].to_numpy() for name in ("group", "run", "id", "kind"))
        settled, is_open = kind == SETTLED, kind == SPREAD
        found = np.where(is_open, run, group)
        rest = np.flatnonzero((kind == OPEN) | (kind == SIGN))
        if len(rest):
            least = _least_owner(_mark(run[rest].view(np.uint64), group[rest]), owners[rest])
            start = np.flatnonzero(np.append(True, group[rest][1:] != group[rest][:-1]))
            sizes = np.diff(np.append(start, len(rest)))
            mixed = np.minimum.reduceat(run[rest], start) != np.maximum.reduceat(run[rest], start)
            wide = np.logical_or.reduceat(kind[rest] == SIGN, start) | (sizes > GROUP_RUNS)
            settled[rest] = (least < owners[rest]) & (kind[rest] == OPEN)
            is_open[rest] = np.repeat(mixed | wide, sizes) & ~settled[rest] & (kind[rest] == OPEN)
            found[rest] |= np.where(np.repeat(wide, sizes), WIDE.astype(np.int64), 0)
        use = settled | is_open
        yield pa.RecordBatch.from_arrays([pa.array(owners[use]), pa.array(run[use], mask=is_open[use]), pa.array(found[use], mask=settled[use])],
                                         names=["id", "run", "group"])


def _listed(column: pa.Array, values: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Which ``(value, text)`` pairs stand in the list of their text."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
    own = np.repeat(np.arange(len(sizes)), sizes)
    return np.isin(_mark(values, texts), _mark(column.flatten().to_numpy().view(np.uint64), own))


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of open runs, the merged places of settled ones with no bytes, and the strings of wide digits with null."""
    for some, ids, data, offsets in _texts(batches):
        digits, texts, firsts, ends = runs(data, offsets)
        settled = _listed(some.column("runs"), span_hashes(data, firsts, ends), texts)
        digits &= DIGIT
        wide = _listed(some.column("groups"), digits | WIDE, texts) & ~settled
        counts = (ends - firsts)[wide] - LENGTH + 1
        strings = np.repeat(firsts[wide] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        holders = np.repeat(texts[wide], counts)
        hashes = gram_hashes(data, LENGTH)[strings] if len(strings) else np.zeros(0, np.uint64)
        known = _least_owner(hashes, ids[holders]) < ids[holders]
        # One free place between texts keeps their spans apart.
        places = np.concatenate([(firsts + texts)[settled], (strings + holders)[known]])
        spans = merged(np.stack([places, np.concatenate([(ends + texts)[settled], places[settled.sum():] + LENGTH])], axis=1))
        strings, holders, hashes = strings[~known], holders[~known], hashes[~known]
        own = np.searchsorted(offsets[:-1] + np.arange(len(ids)), spans[:, 0], "right") - 1
        spans = spans - (offsets[own] + own)[:, None]
        use = _listed(some.column("groups"), digits, texts) & ~settled
        digits, texts, firsts, ends = digits[use], texts[use], firsts[use], ends[use]
        sizes = np.concatenate([ends - firsts, np.zeros(len(spans), np.int64)])
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(firsts - bounds[:len(firsts)], ends - firsts) + np.arange(bounds[-1])
        passages = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data[at])])
        group = np.concatenate([digits, mix(ids[own].view(np.uint64)), hashes])
        at = strings - offsets[holders]
        yield pa.RecordBatch.from_arrays(
            [pa.array(group.view(np.int64)), pa.array(np.concatenate([ids[texts], ids[own], ids[holders]])),
             pa.array(np.concatenate([firsts - offsets[texts], spans[:, 0], at])),
             pa.array(np.concatenate([ends - offsets[texts], spans[:, 1], at + LENGTH])),
             pa.concat_arrays([passages, pa.nulls(len(at), pa.binary())])],
            names=["group", "id", "first", "end", "passage"])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _whole_groups(batches):
        owners, place, end = (table[name].to_numpy() for name in ("id", "first", "end"))
        data, offsets = utf8_buffer(table["passage"])
        single = table["passage"].is_null().to_numpy()
        gone = (np.diff(offsets) == 0) & ~single
        gone[single] = _least_owner(table["group"].to_numpy()[single], owners[single]) < owners[single]
        found = [(owners[gone], place[gone], end[gone])]
        if len(data) >= LENGTH:
            texts = np.repeat(np.arange(len(owners)), np.diff(offsets))
            starts = np.flatnonzero(texts[:len(data) - LENGTH + 1] == texts[LENGTH - 1:])
            texts = texts[starts]
            least = _least_owner(gram_hashes(data, LENGTH)[starts], owners[texts])
            use = np.flatnonzero(least < owners[texts])
            starts, texts = starts[use], texts[use]
            # Neighbouring repeated strings of one run make one span.
            new = np.ones(len(starts), bool)
            new[1:] = (starts[1:] != starts[:-1] + 1) | (texts[1:] != texts[:-1])
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(starts))[:len(first)] - 1
            shift = place[texts[first]] - offsets[texts[first]]
            found.append((owners[texts[first]], starts[first] + shift, starts[last] + shift + LENGTH))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], names=["id", "first", "end"])


def merged(spans: np.ndarray) -> np.ndarray:
    """Sorted, disjoint and separate ``(first, end)`` rows that cover the same bytes."""
    if not len(spans):
        return spans
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.ones(len(spans), bool)
    new[1:] = spans[1:, 0] > reach[:-1]
    first = np.flatnonzero(new)
    return np.stack([spans[first, 0], reach[np.append(first[1:], len(spans))[:len(first)] - 1]], axis=1)


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for place in range(batch.num_rows):
            data = (batch.column("text")[place].as_py() or "").encode()
            first, end = batch.column("firsts")[place].values, batch.column("ends")[place].values
            spans = merged(np.stack([first.to_numpy(), end.to_numpy()], axis=1)) if first is not None and len(first) else np.zeros((0, 2), np.int64)
            edges = [0, *spans.ravel().tolist(), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            rows.append((len(data), len(data) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), kept))
        if rows:
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *[pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]],
                                             names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_passages(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_bytes, n_removed, n_spans, kept_sha256, kept)`` for every document.

    ``kept`` holds the remaining bytes; a cut may fall inside a character.
    """
    # Joined each time on the same key in the same way, so one shuffle of the texts serves all.
    docs = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    compared = (docs.mapInArrow(_ordered_runs, "run long, group long, id long, kind byte")
                .repartition("group").sortWithinPartitions("group")
                .mapInArrow(_compared_runs, "id long, run long, group long")
                .groupBy("id").agg(F.collect_list("run").alias("runs"), F.collect_list("group").alias("groups")))
    spans = (docs.join(compared, "id", "left")
             .mapInArrow(_passages, "group long, id long, first long, end long, passage binary")
             .repartition("group").sortWithinPartitions("group")
             .mapInArrow(_repeats, "id long, first long, end long")
             .groupBy("id").agg(F.collect_list("first").alias("firsts"), F.collect_list("end").alias("ends")))
    return (docs.join(spans, "id", "left")
            .mapInArrow(_without, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
            .withColumnRenamed("id", key))
