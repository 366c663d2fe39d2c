"""Token ids of whole texts with a tokenizer file of the ``tokenizers`` library.

Corpora repeat their words, so texts are cut where a byte-level tokenizer
never merges across, and each distinct piece is encoded once per worker.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa

ID = np.dtype("<u4")
MAX_PIECES = 800_000
# Characters of the texts that are cut and looked up in one go.
TOGETHER = 1 << 22

# A blank, newline, comma or full stop starts a piece of its own unless white
# space or punctuation stands next to it; such texts are encoded whole.
# (The looked-for character comes first, so the search skips all letters.)
_RUNS = re.compile(r"[\s.,](?<=\s\s|[\W_][.,])")
_NEWLINE = ord("\n")
_STARTS = np.zeros(256, bool)
_STARTS[[*b" \n,."]] = True
_encoders: dict[str, PieceEncoder] = {}


class PieceEncoder:
    """Encodes texts to little-endian 32-bit ids, remembering the pieces seen."""

    def __init__(self, tokenizer_file: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        # Strings of special tokens inside a text are ordinary text.
        self._tokenizer.encode_special_tokens = True
        self._forget()
        # A byte-level vocabulary writes each byte of a token as one character.
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self._bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self._bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def stored_type(self) -> np.dtype:
        """The narrowest type that holds every id of the vocabulary."""
        return np.dtype("<u2") if self._tokenizer.get_vocab_size() <= 1 << 16 else ID

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, ID).tobytes() for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        # Piece number i has the ids from bounds[i] to bounds[i + 1].
        self._numbers: dict[bytes, int] = {}
        self._ids, self._bounds = np.zeros(0, ID), np.zeros(1, np.int32)

    def _remember(self, pieces: list[bytes]) -> None:
        """Encode new pieces, most of them as one text whose ids are cut again by their bytes."""
        joinable, rest = [], []
        for piece in pieces:
            text = piece.decode()
            (joinable if len(text) > 1 and text[0] == " " and not text[-1].isspace() else rest).append(piece)
        # A blank in front and none at the end keep neighbours from merging.
        ids = np.frombuffer(self._encode([b"".join(joinable).decode()])[0], ID)
        ends = np.cumsum([len(piece) for piece in joinable], dtype=np.int64)
        reached = np.cumsum(self._bytes[ids])
        after = np.searchsorted(reached, ends) + 1
        if len(ends) and (reached[-1] != ends[-1] or (reached[after - 1] != ends).any()):
            joinable, rest, ids, after = [], joinable + rest, ids[:0], after[:0]
        single = self._encode([piece.decode() for piece in rest])
        after = np.append(after, len(ids) + np.cumsum([len(x) // ID.itemsize for x in single], dtype=np.int64))
        self._numbers.update(zip(joinable + rest, range(len(self._numbers), len(self._numbers) + len(pieces)), strict=True))
        self._bounds = np.append(self._bounds, (self._bounds[-1] + after).astype(np.int32))
        self._ids = np.concatenate([self._ids, ids, np.frombuffer(b"".join(single), ID)])

    def _encode_pieces(self, texts: list[str]) -> list[bytes]:
        """The ids of texts without runs, put together from those of their pieces."""
        column = pa.array(texts, pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[:len(texts) + 1]
        if not offsets[-1]:
            return [b""] * len(texts)
        codes = np.frombuffer(data, np.uint8)[:offsets[-1]]
        starts = _STARTS[codes]
        starts[1:] |= codes[:-1] == _NEWLINE
        starts[offsets[offsets < len(codes)]] = True
        cuts = np.append(np.flatnonzero(starts), len(codes)).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), data]).dictionary_encode()
        different = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        numbers = list(map(self._numbers.get, different))
        new = [i for i, number in enumerate(numbers) if number is None]
        if len(self._numbers) + len(new) > MAX_PIECES:
            self._forget()
            new = list(range(len(different)))
        if new:
            self._remember([different[i] for i in new])
            for i in new:
                numbers[i] = self._numbers[different[i]]
        numbers = np.array(numbers, np.int32)
        first = self._bounds[numbers]
        lengths = self._bounds[numbers + 1] - first
        order = pieces.indices.to_numpy()
        first, lengths = first[order], lengths[order]
        ends = np.append(np.int32(0), np.cumsum(lengths, dtype=np.int32))
        at = np.repeat(first - ends[:-1], lengths)
        at += np.arange(len(at), dtype=np.int32)
        ids = self._ids[at].tobytes()
        places = (ends[np.searchsorted(cuts, offsets)].astype(np.int64) * ID.itemsize).tolist()
        return [ids[a:b] for a, b in pairwise(places)]

    def _encode_together(self, texts: list[str]) -> list[bytes]:
        runs = [bool(_RUNS.search(text)) for text in texts]
        whole = iter(self._encode([text for text, has in zip(texts, runs, strict=True) if has]))
        cut = iter(self._encode_pieces([text for text, has in zip(texts, runs, strict=True) if not has]))
        return [next(whole if has else cut) for has in runs]

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text as bytes; none for null."""
        out, held, size = [], [], 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size >= TOGETHER:
                out += self._encode_together(held)
                held, size = [], 0
        return out + self._encode_together(held)


def encoder(tokenizer_file: str) -> PieceEncoder:
    """This worker's encoder for a tokenizer file."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = PieceEncoder(tokenizer_file)
    return _encoders[tokenizer_file]
