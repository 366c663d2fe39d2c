"""Fill-in-the-middle training texts, rearranged with a piece table.

A document becomes a list of descriptors ``(buffer, start, end)`` over
buffers that never change: the text's bytes as they arrived, and the marks.
Cutting splits a descriptor, arranging permutes them, and the inverse
permutation restores the document. A digest reads through the descriptors;
bytes are copied once, when the finished text is handed on.

Texts are cut between tokens: white space and the word after it, or the white
space at the end. Whether and where a text is cut depends only on its key and
the seed, so a repeated or moved task gives the same result.

Defined results: null texts count as empty; empty texts and those that hold a
mark stay as they are (form ``plain``); a null key is hashed as no digits;
repeated rows are treated alike; an empty table gives no rows; only the key
and the text are read, so other columns may have any name.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = MARKS = (b"<P>", b"<S>", b"<M>")
_MARK = re.compile(b"|".join(MARKS))
# The order of the parts (0 prefix, 1 middle, 2 suffix) in each form, and the mark before each.
ORDERS = {
    "psm": ((0, PREFIX), (2, SUFFIX), (1, MIDDLE)),
    "spm": ((2, SUFFIX), (0, PREFIX), (1, MIDDLE)),
}

# Characters of the pattern's white space, by byte value.
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True

# Rows handled and returned together.
_ROWS = 500

Piece = tuple[int, int, int]


@dataclass(frozen=True)
class PieceTable:
    """A text as ``(buffer, start, end)`` descriptors, in reading order."""

    buffers: tuple[memoryview, ...]
    pieces: tuple[Piece, ...]

    @classmethod
    def of(cls, text: memoryview) -> PieceTable:
        return cls((text, *map(memoryview, MARKS)), ((0, 0, len(text)),))

    def cut(self, *places: int) -> PieceTable:
        """Split a table of one piece at rising byte positions; equal ones leave an empty piece."""
        (buffer, start, end), = self.pieces
        bounds = [start, *(start + place for place in places), end]
        return PieceTable(self.buffers, tuple((buffer, a, b) for a, b in zip(bounds, bounds[1:], strict=False)))

    def arranged(self, form: str) -> PieceTable:
        """Prefix, middle and suffix in the order of ``form``, each behind its mark."""
        pieces: list[Piece] = []
        for part, mark in ORDERS[form]:
            pieces += [(1 + MARKS.index(mark), 0, len(mark)), self.pieces[part]]
        return PieceTable(self.buffers, tuple(pieces))

    def restored(self, form: str) -> PieceTable:
        """The inverse of :meth:`arranged`: marks dropped, parts back in place."""
        parts = dict(zip((part for part, _ in ORDERS[form]), self.pieces[1::2], strict=True))
        return PieceTable(self.buffers, tuple(parts[i] for i in range(3)))

    def views(self) -> Iterator[memoryview]:
        return (self.buffers[buffer][start:end] for buffer, start, end in self.pieces)

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for view in self.views():
            digest.update(view)
        return digest.hexdigest()

    def __bytes__(self) -> bytes:
        return b"".join(self.views())


def read_arranged(output: memoryview, form: str) -> PieceTable:
    """The document inside a finished text, which is cut again at its marks."""
    whole = PieceTable.of(output)
    if form == "plain":
        return whole
    return whole.cut(*[place for mark in _MARK.finditer(output) for place in mark.span()][1:]).restored(form)


def token_ends(text: np.ndarray) -> np.ndarray:
    """Byte positions behind each token of UTF-8 ``text``."""
    blank = _BLANK[text]
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    return np.append(ends, len(text)) if len(text) else ends


def _characters(text: np.ndarray) -> int:
    return int(np.count_nonzero((text & 0xC0) != 0x80))


def _draws(seed: int, key: int | None) -> tuple[int, ...]:
    """Four independent numbers below 2^32 from a document's key."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return tuple(int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4))


def rearrange(text: memoryview, key: int | None, seed: int, rate: int, spm_rate: int) -> tuple[int, str, int | None, int | None, PieceTable]:
    """``(tokens, form, prefix characters, middle characters, table)`` of one document."""
    codes = np.frombuffer(text, np.uint8)
    ends = token_ends(codes)
    n = len(ends)
    first, second, chosen, order = _draws(seed, key)
    whole = PieceTable.of(text)
    if not n or chosen % 100 >= rate or _MARK.search(text):
        return n, "plain", None, None, whole
    low, high = (int(ends[i - 1]) if i else 0 for i in sorted((first % (n + 1), second % (n + 1))))
    form = "spm" if order % 100 < spm_rate else "psm"
    return n, form, _characters(codes[:low]), _characters(codes[low:high]), whole.cut(low, high).arranged(form)


def _views(column: pa.Array) -> Iterator[memoryview]:
    """Each value's bytes inside the column's own buffer; none for null."""
    return (memoryview(value.as_buffer() or b"") if value.is_valid else memoryview(b"") for value in column)


def _text(values: Iterable[bytes]) -> pa.Array:
    return pa.array(values, pa.binary()).view(pa.string())


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, _ROWS):
            yield batch.slice(first, _ROWS)


def fill_in_middle(df: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 42, rate: int = 50,
                   spm_rate: int = 80) -> DataFrame:
    """``(key, n, form, prefix_chars, middle_chars, output, output_sha256)`` for every row.

    ``rate`` per cent of the texts are rearranged, ``spm_rate`` per cent of
    those with the suffix first. ``n`` counts the text's tokens; the two
    lengths are in characters and null for plain texts.
    """
    def arranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            keys = batch.column("key")
            rows = [rearrange(view, k, seed, rate, spm_rate) for k, view in zip(keys.to_pylist(), _views(batch.column("text")), strict=True)]
            n, form, prefix, middle, tables = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()),
                 _text(map(bytes, tables)), pa.array([table.sha256() for table in tables])],
                names=["key", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])

    return (df.select(df[key].cast("long").alias("key"), df[text].alias("text"))
            .mapInArrow(arranged, "key long, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string")
            .withColumnRenamed("key", key))


def restore(arranged: DataFrame) -> DataFrame:
    """The rows of :func:`fill_in_middle` with ``restored`` and ``restored_sha256`` in place of ``output``.

    The documents are rebuilt from ``output`` and ``form`` alone.
    """
    kept = [name for name in arranged.columns if name != "output"]

    def restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            tables = [read_arranged(view, form) for view, form in
                      zip(_views(batch.column("output")), batch.column("form").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), _text(map(bytes, tables)), pa.array([table.sha256() for table in tables])],
                names=[*kept, "restored", "restored_sha256"])

    schema = T.StructType([arranged.schema[name] for name in kept]).add("restored", "string").add("restored_sha256", "string")
    return arranged.mapInArrow(restored, schema)
