"""Vectorised word hashing over Arrow string columns, for use inside tasks.

Splitting text into Python strings costs more than most of what is done with
the words, so the operators that compare word sequences work on 64-bit hashes
computed straight from the UTF-8 bytes of a whole batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; the arrays beside them take about forty times as much.
CHUNK_BYTES = 1 << 20

#: Longer words get a cryptographic hash, as the quick one is the same for some words of over a thousand letters.
LONG_WORD = 255

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that order and low bits are as good as random."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def _byte_values(fold: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if fold:
        values[65:91] = values[97:123]
    return values


_PLAIN, _FOLDED = _byte_values(False), _byte_values(True)


def _grow(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        _powers = np.full(n, _BASE, np.uint64)
        _inverses = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
        _powers[0] = _inverses[0] = 1
        np.multiply.accumulate(_powers, out=_powers)
        np.multiply.accumulate(_inverses, out=_inverses)


@dataclass
class Words:
    """The words of a batch of texts, in order."""

    hash: np.ndarray  #: 64-bit hash of each word
    row: np.ndarray  #: the text it belongs to
    start: np.ndarray  #: its first byte in ``data``
    end: np.ndarray  #: the byte after its last one
    first: np.ndarray  #: for each text, and one past the last, the index of its first word
    data: np.ndarray  #: the bytes of all texts
    offsets: np.ndarray  #: for each text, and one past the last, where its bytes begin

    def windows(self, length: int) -> np.ndarray:
        """Hash of the ``length`` words from each word on; the last ``length - 1`` words have none."""
        out, done = None, 0
        block, size = self.hash, 1  # hashes of `size` words, doubled each round
        while True:
            if length & size:
                if out is None:
                    out = block
                else:
                    n = max(0, len(self.hash) - done - size + 1)
                    out = out[:n] * np.uint64(pow(_BASE, size, 1 << 64)) + block[done : done + n]
                done += size
            size *= 2
            if size > length:
                return mix(out[: max(0, len(self.hash) - length + 1)])
            half = size // 2
            n = max(0, len(self.hash) - size + 1)
            block = block[:n] * np.uint64(pow(_BASE, half, 1 << 64)) + block[half : half + n]

    def whole(self, length: int) -> np.ndarray:
        """Whether the ``length`` words from each word on are all of one text."""
        n = max(0, len(self.row) - length + 1)
        return self.row[:n] == self.row[length - 1 :][:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text begins; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def words_of(texts: pa.Array, fold: bool = False, separators: np.ndarray = SPACE, cuts=None) -> Words:
    """Words are the longest runs of bytes that aren't separators; ``fold`` lower-cases A to Z.

    ``cuts`` may be a function that marks the bytes at which a new word begins in any case.
    """
    data, offsets = text_bytes(texts)
    n = len(data)
    _grow(n + 1)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~separators[data]
    begins = np.zeros(n + 1, bool)
    begins[offsets] = True
    if cuts:
        begins[:-1] |= cuts(data)
    edge = (inside[1:] != inside[:-1]) | begins
    start = np.flatnonzero(inside[1:-1] & edge[:-1])
    end = np.flatnonzero(inside[1:-1] & edge[1:]) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _PLAIN)[data] * _powers[:n], out=total[1:])
    hashes = mix((total[end] - total[start]) * _inverses[start])
    for i in np.flatnonzero(end - start > LONG_WORD):
        word = data[start[i] : end[i]].tobytes()
        hashes[i] = int.from_bytes(blake2b(word.lower() if fold else word, digest_size=8).digest(), "little")
    first = np.searchsorted(start, offsets)
    return Words(hashes, np.repeat(np.arange(len(offsets) - 1), np.diff(first)), start, end, first, data, offsets)


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of the batches with at most ``CHUNK_BYTES`` of text, or one row."""
    for batch in batches:
        sizes = np.diff(text_bytes(batch.column(column))[1])
        at = 0
        while at < len(sizes):
            n = max(1, int(np.searchsorted(np.cumsum(sizes[at:]), CHUNK_BYTES, "right")))
            yield batch.slice(at, n)
            at += n


def signed(h: np.ndarray) -> pa.Array:
    """Hashes as Spark's bigint."""
    return pa.array(h.view(np.int64))
