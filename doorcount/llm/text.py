"""Words of Arrow string columns, found and hashed a whole batch at a time.

A word is a run of bytes other than the six ASCII blanks (tab to carriage
return, and space).  Words get 64-bit hashes; runs of consecutive words get
hashes made from those.  Both are polynomials in an odd base modulo 2^64
followed by a bit mixer, so that any run of a prefix sum gives its hash with
one subtraction and one multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer single text is handled alone.
CHUNK_BYTES = 1 << 20

BLANK = np.zeros(256, dtype=bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True

_BLANKS = bytes(int(x) for x in BLANK)
_LOWER = bytes(i + 32 if 65 <= i <= 90 else i for i in range(256))
_LETTERS = bytes(int(65 <= i <= 90 or 97 <= i <= 122) for i in range(256))
_STOPS = bytes(int(i in b".,") for i in range(256))
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C1B, 0xD1342543DE82EF93


class _Powers:
    """Powers of an odd base and of its inverse modulo 2^64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse, self.n = base, pow(base, -1, 1 << 64), 0

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > self.n:
            self.n = max(n, 1 << 16)
            self.up, self.down = (self._row(b, self.n) for b in (self.base, self.inverse))
        return self.up[:n], self.down[:n]

    @staticmethod
    def _row(base: int, n: int) -> np.ndarray:
        out = np.full(n, base, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)


_BYTE_POWERS, _WORD_POWERS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values.  Sorting is much faster than ``np.unique`` for hashes."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def _run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    """Hashes of the runs ``values[start:end]``; ``values`` is overwritten."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    up, down = powers.upto(len(values))
    values *= up
    np.cumsum(values, out=values)
    runs = values[ends - 1]
    runs -= np.where(starts > 0, values[starts - 1], np.uint64(0))
    runs *= down[starts]
    return mix(runs)


@dataclass
class Words:
    """The words of a column of texts.

    ``hashes[i]`` belongs to the bytes ``data[starts[i]:ends[i]]``; text ``t``
    holds the words ``first[t]`` up to ``first[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def runs(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of ``k`` words inside one text."""
        left = np.repeat(self.first[1:], self.counts) - np.arange(len(self.hashes))
        at = np.flatnonzero(left >= k)
        return at, _run_hashes(self.hashes.copy(), at, at + k, _WORD_POWERS)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the runs of words from ``starts`` up to ``ends``, of any length."""
        return _run_hashes(self.hashes.copy(), starts, ends, _WORD_POWERS)

    def strings(self, which: np.ndarray) -> pa.Array:
        """The chosen words as Arrow binary values."""
        lengths = self.ends[which] - self.starts[which]
        offsets = np.zeros(len(which) + 1, dtype=np.int32)
        np.cumsum(lengths, out=offsets[1:])
        data = self.data[gather(self.starts[which], lengths)]
        return pa.Array.from_buffers(pa.binary(), len(which), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and where each text starts; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def _flags(raw: bytes, table: bytes) -> np.ndarray:
    return np.frombuffer(raw.translate(table), dtype=bool)


def words(texts: pa.Array, lower: bool = False, split_stops: bool = False) -> Words:
    """Find and hash the words of ``texts``; ``lower`` hashes A-Z as a-z.

    ``split_stops`` makes a full stop or comma between a letter and a blank
    (or the end of the text) a word of its own.
    """
    data, offsets = text_bytes(texts)
    raw = data.tobytes()
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(_flags(raw, _BLANKS), out=inside[1:-1])
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[edges] = inside[1:-1][edges]
    stops[edges - 1] = inside[1:-1][edges - 1]
    if split_stops and len(data):
        alone = np.flatnonzero(_flags(raw, _STOPS)[1:] & stops[1:] & ~begins[1:] & _flags(raw, _LETTERS)[:-1]) + 1
        begins[alone] = True
        stops[alone - 1] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    # A byte of value 0 must count too, or a word would equal itself with NULs behind it.
    values = np.frombuffer(raw.translate(_LOWER) if lower else raw, dtype=np.uint8).astype(np.uint64) + np.uint64(1)
    hashes = _run_hashes(values, starts, ends, _BYTE_POWERS)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def numbered(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each distinct hash at every place, and a place of each number."""
    coded = pa.array(hashes).dictionary_encode()
    numbers = coded.indices.to_numpy()
    places = np.empty(len(coded.dictionary), dtype=np.int64)
    places[numbers] = np.arange(len(hashes))
    return numbers, places


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of consecutive runs given by their starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def chunks(batches: Iterator[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of ``column``, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes) // limit
        cuts = np.flatnonzero(np.diff(group)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(a, b - a)
