"""Marginal probabilities of words over all their segmentations into pieces."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of a word that are looked at together.  Longer words are scored in stretches that hand on
#: where their segmentations have got to; fitting takes each stretch for a word.
LONGEST = 4096
_WIDTHS = tuple(8 << i for i in range(10))
#: Arcs that are handled at once.
ARCS = 1 << 20
#: Added to every piece's expected count, so that none becomes impossible.
SMOOTHING = 0.01
_BASE = 0xD1342543DE82EF95
#: High bits of a key that tell at once that most byte strings are no piece.
_SIEVE = 20


def piece_key(piece: bytes) -> int:
    """A 64-bit hash of a piece; byte by byte, so that all prefixes of a string are hashed in one pass."""
    key = 0
    for byte in piece:
        key = (key + byte + 1) * _BASE % (1 << 64)
    return key


def _bytes_of(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all words, one more, and where each word starts."""
    words = words.cast(pa.large_binary())
    offsets = np.frombuffer(words.buffers()[1], dtype=np.int64)[words.offset:words.offset + len(words) + 1]
    return np.append(np.frombuffer(words.buffers()[2] or b"", dtype=np.uint8), np.zeros(1, np.uint8)), offsets


@dataclass
class Lattice:
    """Log probabilities of pieces at the start of a word, of later pieces, and of the word's end.

    Every single byte is a piece, so every word has a segmentation.
    """

    keys: np.ndarray
    begin: np.ndarray
    later: np.ndarray
    end: float
    #: Which lengths in bytes pieces have.
    lengths: np.ndarray

    @classmethod
    def from_pieces(cls, pieces: dict[bytes, float]) -> Lattice:
        """Start from the relative weights of known pieces, of any length."""
        known = {bytes([i]): min(pieces.values(), default=1.0) for i in range(256)} | {p: w for p, w in pieces.items() if p}
        weights = {piece_key(p): w for p, w in known.items()}
        keys = np.array(sorted(weights), dtype=np.uint64)
        logs = np.log([weights[k] for k in keys.tolist()])
        logs -= np.log(np.exp(logs).sum())
        lengths = np.bincount([len(p) for p in known]) > 0
        return cls(keys, logs, logs + np.log(0.75), float(np.log(0.25)), lengths)

    def updated(self, begin: np.ndarray, later: np.ndarray, words: float) -> Lattice:
        """New weights from expected counts."""
        begin, later = begin + SMOOTHING, later + SMOOTHING
        total = later.sum() + words + SMOOTHING
        return Lattice(self.keys, np.log(begin / begin.sum()), np.log(later / total), float(np.log((words + SMOOTHING) / total)),
                       self.lengths)

    def _arcs(self, text: np.ndarray, left: np.ndarray, first: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Log weights and pieces of all arcs (last axis: bytes of the arc, less 1).

        A row of ``text`` holds ``left`` bytes of a word, from its begin on if ``first``.
        """
        rows, width = text.shape
        longest = min(width, len(self.lengths) - 1)
        text = np.pad(text.astype(np.uint64) + np.uint64(1), ((0, 0), (0, longest)))
        key = np.zeros((rows, width), dtype=np.uint64)
        arcs = np.full((rows, width, longest), -np.inf)
        pieces = np.zeros((rows, width, longest), dtype=np.int32)
        sieve = np.zeros(1 << _SIEVE, dtype=bool)
        sieve[self.keys >> np.uint64(64 - _SIEVE)] = True
        for n in range(longest):
            key = (key + text[:, n:n + width]) * np.uint64(_BASE)
            if self.lengths[n + 1]:
                row, column = np.nonzero(sieve[key >> np.uint64(64 - _SIEVE)] & (np.arange(width) + n < left[:, None]))
                wanted = key[row, column]
                found = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
                hit = self.keys[found] == wanted
                row, column, found = row[hit], column[hit], found[hit]
                arcs[row, column, n] = np.where((column > 0) | (not first), self.later[found], self.begin[found])
                pieces[row, column, n] = found
        return arcs, pieces

    def _blocks(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple]:
        """Numbers, sizes, arcs and pieces of words of up to ``LONGEST`` bytes, those of similar size together."""
        width_of = np.searchsorted(_WIDTHS, sizes)
        for number, width in enumerate(_WIDTHS):
            chosen = np.flatnonzero(width_of == number)
            step = max(1, ARCS // (width * min(width, len(self.lengths))))
            for i in range(0, len(chosen), step):
                part = chosen[i:i + step]
                at = starts[part][:, None] + np.arange(width)
                yield part, sizes[part], *self._arcs(data[np.minimum(at, len(data) - 1)], sizes[part])

    @staticmethod
    def _forward(arcs: np.ndarray, known: np.ndarray | None = None) -> np.ndarray:
        """Log probability of reaching each byte's start; ``known`` holds the first of these (0 at a word's begin)."""
        rows, width, longest = arcs.shape
        known = np.zeros((rows, 1)) if known is None else known
        reached = np.full((rows, width + 1), -np.inf)
        reached[:, :known.shape[1]] = known
        for j in range(known.shape[1], width + 1):
            n = min(j, longest)
            ways = np.stack([reached[:, j - k] + arcs[:, j - k, k - 1] for k in range(1, n + 1)])
            top = ways.max(axis=0)
            top[np.isneginf(top)] = 0
            with np.errstate(divide="ignore"):
                reached[:, j] = np.log(np.exp(ways - top).sum(axis=0)) + top
        return reached

    def _long_word(self, text: np.ndarray) -> float:
        """Log probability of a word of any length, a stretch at a time."""
        reached, done, overlap = np.zeros((1, 1)), 0, len(self.lengths)
        while done < len(text):
            # Arcs that begin before this stretch can end in it.
            start = max(0, done - overlap)
            part = text[start:done + LONGEST]
            arcs, _ = self._arcs(part[None, :], np.array([len(part)]), first=start == 0)
            reached = self._forward(arcs, reached[:, -(done - start + 1):])
            done = start + len(part)
        return float(reached[0, -1])

    def log_probabilities(self, words: pa.Array) -> np.ndarray:
        """Natural log of each word's probability, summed over all its segmentations."""
        data, offsets = _bytes_of(words)
        starts, sizes, total = offsets[:-1], np.diff(offsets), np.full(len(words), self.end)
        usual = np.flatnonzero(sizes <= LONGEST)
        for part, size, arcs, _ in self._blocks(data, starts[usual], sizes[usual]):
            total[usual[part]] += self._forward(arcs)[np.arange(len(size)), size]
        for i in np.flatnonzero(sizes > LONGEST):
            total[i] += self._long_word(data[starts[i]:starts[i] + sizes[i]])
        return total

    def expected_counts(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """How often each piece is expected at the start of these words, and later in them."""
        begin, later = np.zeros(len(self.keys)), np.zeros(len(self.keys))
        data, offsets = _bytes_of(words)
        parts = np.maximum(1, -(-np.diff(offsets) // LONGEST))
        owner = np.repeat(np.arange(len(words)), parts)
        starts = offsets[owner] + LONGEST * (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts))
        for _, size, arcs, pieces in self._blocks(data, starts, np.minimum(LONGEST, offsets[owner + 1] - starts)):
            reached, rows = self._forward(arcs), np.arange(len(size))
            _, width, longest = arcs.shape
            left = np.full((len(size), width + longest + 1), -np.inf)
            left[rows, size] = 0
            for i in range(width - 1, -1, -1):
                ways = arcs[:, i, :] + left[:, i + 1:i + 1 + longest]
                top = ways.max(axis=1)
                inside = i < size
                with np.errstate(invalid="ignore", divide="ignore"):
                    value = np.log(np.exp(ways - top[:, None]).sum(axis=1)) + top
                left[inside, i] = value[inside]
            whole = reached[rows, size]
            after = np.stack([left[:, k + 1:k + 1 + width] for k in range(longest)], axis=2)
            share = np.exp(reached[:, :width, None] + arcs + after - whole[:, None, None])
            begin += np.bincount(pieces[:, 0].ravel(), weights=share[:, 0].ravel(), minlength=len(begin))
            later += np.bincount(pieces[:, 1:].ravel(), weights=share[:, 1:].ravel(), minlength=len(later))
        return begin, later
