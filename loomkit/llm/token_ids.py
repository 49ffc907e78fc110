"""Token ids of many texts, with each distinct piece of text encoded once."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from loomkit.llm.batches import spans
from loomkit.llm.word_hashes import byte_hashes
from loomkit.workspace import join_path

# Kept pieces; when there are more, they are forgotten and encoded again, which costs time only.
KNOWN_PIECES = 750_000

# Kinds of bytes: white space, ASCII letters, apostrophe, other ASCII punctuation, anything else.
_SPACE, _LETTER, _APOSTROPHE, _MARK, _OTHER = range(5)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _OTHER, dtype=np.uint8)
    for code in range(33, 127):
        kinds[code] = _LETTER if chr(code).isalpha() else _OTHER if chr(code).isdigit() else _MARK
    kinds[ord("'")] = _APOSTROPHE
    kinds[[9, 10, 11, 12, 13, 32]] = _SPACE
    return kinds


_KINDS = _byte_kinds()


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return join_path(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The encoder of a tokenizer file; a Python worker keeps it from task to task."""
    return PieceEncoder(path)


class PieceEncoder:
    """Encodes texts with a word-level BPE tokenizer that lower-cases and drops white space.

    Such a tokenizer never joins text across white space, or between a letter
    and an ASCII mark, so a text is cut there and every distinct piece is
    encoded once.  A text that may hold a special token's string is encoded
    whole.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        """Known pieces are two hashes of their bytes, sorted by the first, and a range of ``_ids``."""
        self._first = self._second = np.zeros(0, dtype=np.uint64)
        self._starts = self._sizes = np.zeros(0, dtype=np.int64)
        self._ids = np.zeros(0, dtype=np.uint32)

    def encode(self, texts: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, one text after the other, and the number of ids of each text."""
        whole = [i for i, t in enumerate(texts) if t and b"<|" in t]
        plain = [b"" if t is None or b"<|" in t else t.lower() for t in texts]
        sizes = np.fromiter(map(len, plain), np.int64, len(plain))
        ids, lengths, piece_at = self._encode_pieces(b" ".join(plain))
        ends = np.searchsorted(piece_at, np.cumsum(sizes + 1) - 1, side="left")
        totals = np.concatenate(([0], np.cumsum(lengths)))
        until = totals[ends]
        counts = np.diff(until, prepend=0)
        if whole:
            parts = np.split(ids, until[:-1])
            for i in whole:
                parts[i] = self._fresh(texts[i])
                counts[i] = len(parts[i])
            ids = np.concatenate(parts)
        return ids, counts

    def _fresh(self, text: bytes) -> np.ndarray:
        return np.array(self._tokenizer.encode(text.decode(), add_special_tokens=False).ids, dtype=np.uint32)

    def _encode_batch(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, encoded as one text with spaces in between, and the number of ids of each."""
        texts = [p.decode() for p in pieces]
        found = self._tokenizer.encode(" ".join(texts), add_special_tokens=False)
        ids = np.array(found.ids, dtype=np.uint32)
        starts = np.fromiter((start for start, _ in found.offsets), np.int64, len(ids))
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
        return ids, np.diff(np.searchsorted(starts, ends), prepend=0)

    def _encode_pieces(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, number of ids of each piece and first byte of each piece."""
        if not data:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        kinds = _KINDS[np.frombuffer(data, dtype=np.uint8)]
        before, after = kinds[:-1], kinds[1:]
        cut = (before == _SPACE) != (after == _SPACE)
        cut |= (before == _LETTER) & ((after == _MARK) | (after == _APOSTROPHE))
        cut |= (before == _MARK) & (after == _LETTER)
        at = np.concatenate(([0], np.flatnonzero(cut) + 1))
        edges = pa.py_buffer(np.append(at, len(data)).astype(np.int32))
        pieces = pa.Array.from_buffers(pa.binary(), len(at), [None, edges, pa.py_buffer(data)]).dictionary_encode()
        starts, sizes = self._look_up(pieces.dictionary)
        places = pieces.indices.to_numpy()
        lengths = sizes[places]
        return self._ids[spans(starts[places], lengths)], lengths, at

    def _look_up(self, pieces: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``_ids`` the ids of each piece start, and how many there are."""
        values = pieces.to_numpy(zero_copy_only=False)
        first, second = byte_hashes(values.tolist()).T
        if len(self._first) > KNOWN_PIECES:
            self._forget()
        at = np.searchsorted(self._first, first)
        known = np.append(self._first, np.uint64(0))[at] == first
        known &= np.append(self._second, np.uint64(0))[at] == second
        new = np.flatnonzero(~known)
        if len(new):
            # The library's own results are large, so only those of some pieces are held.
            parts = [self._encode_batch(values[new[s : s + 1000]].tolist()) for s in range(0, len(new), 1000)]
            encoded, sizes = zip(*parts, strict=True)
            sizes = np.concatenate(sizes)
            order = np.argsort(np.concatenate([self._first, first[new]]), kind="stable")
            self._first = np.concatenate([self._first, first[new]])[order]
            self._second = np.concatenate([self._second, second[new]])[order]
            self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(sizes) - sizes])[order]
            self._sizes = np.concatenate([self._sizes, sizes])[order]
            self._ids = np.concatenate([self._ids, *encoded])
            at = np.searchsorted(self._first, first)
        return self._starts[at], self._sizes[at]
