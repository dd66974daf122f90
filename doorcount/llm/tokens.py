"""Token ids of whole texts, encoded word by word through a cache.

The encoder serves tokenizer files whose normaliser lower-cases and whose
pre-tokenizer drops white space, so that no token spans two words.  Each
distinct word goes through the tokenizers library once per worker and is then
found by its 64-bit hash.
"""

from __future__ import annotations

import functools
import os
from itertools import chain

import numpy as np
import pyarrow as pa

from doorcount.llm.text import gather, numbered, text_bytes, words

#: Words kept in each of the two generations of a worker's cache of counts.
CACHE_WORDS = 400_000
#: Slots of a worker's table of encoded words, 16 bytes each; it starts anew when half of them are taken.
#: Workers keep it for as long as they live, also while they do other work.
TABLE_SLOTS = 1 << 20
#: Bytes of text encoded at once.
ENCODED_BYTES = 1 << 18


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of tokenizer file ``name`` in ``folder`` (default: ``TOKENIZER_DIR``).

    Read once on the driver and sent along with the tasks, so that executors
    need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def load_tokenizer(definition: str):
    """A tokenizer that neither cuts nor pads, running in the calling thread only."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Cache(dict):
    """Values by word; when full, the older half goes unless it is used again."""

    def __init__(self, make, limit: int = CACHE_WORDS):
        self.make, self.limit, self.old = make, limit, {}

    def __missing__(self, word: bytes):
        value = self.old.get(word)
        if value is None:
            value = self.make(word)
        if len(self) >= self.limit:
            self.old = dict(self)
            self.clear()
        self[word] = value
        return value


class WordTable:
    """Ids of words by their 64-bit hashes: open addressing, whole arrays at a time."""

    def __init__(self, dtype: np.dtype, slots: int = TABLE_SLOTS):
        self.keys = np.zeros(slots, dtype=np.uint64)
        self.starts, self.lengths = np.zeros(slots, dtype=np.int32), np.zeros(slots, dtype=np.int32)
        self.ids, self.used, self.taken = np.zeros(1 << 16, dtype=dtype), 0, 0

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each hash, or of the empty place where it would go."""
        mask = np.int64(len(self.keys) - 1)
        slots = hashes.view(np.int64) & mask
        left = np.arange(len(hashes))
        while len(left):
            held = self.keys[slots[left]]
            left = left[(held != hashes[left]) & (held != 0)]
            slots[left] = slots[left] + 1 & mask
        return slots

    def add(self, hashes: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Add distinct hashes that are not in the table yet."""
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used:self.used + len(ids)] = ids
        starts = self.used + np.cumsum(lengths) - lengths
        self.used, self.taken = self.used + len(ids), self.taken + len(hashes)
        left = np.arange(len(hashes))
        while len(left):
            slots = self.find(hashes[left])
            self.keys[slots] = hashes[left]  # of several for one slot the last stays, the others look on
            won = self.keys[slots] == hashes[left]
            self.starts[slots[won]], self.lengths[slots[won]] = starts[left[won]], lengths[left[won]]
            left = left[~won]


class WordEncoder:
    """Encodes texts; ``dtype`` is the unsigned type that holds every id."""

    def __init__(self, definition: str):
        self.tokenizer = load_tokenizer(definition)
        self.model = self.tokenizer.model
        self.dtype = np.dtype("H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I")
        whole, parts = (self._ids(x) for x in ("A b", "a"))
        if whole != parts + self._ids("B"):
            raise ValueError("the tokenizer keeps white space or upper case, so words can't be encoded alone")
        self.table = WordTable(self.dtype)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode(self, word: bytes) -> list[int]:
        # Plain lower-case letters pass the normaliser and pre-tokenizer as they are.
        return [t.id for t in self.model.tokenize(word.decode())] if word.isalpha() and word.islower() else self._ids(word.decode())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text begins; null gives none."""
        special = b"<|" in text_bytes(texts)[0].tobytes()  # these are told apart by case
        found = words(texts, lower=not special, split_stops=not special)
        numbers, places = numbered(np.maximum(found.hashes, np.uint64(1)))
        own = np.maximum(found.hashes[places], np.uint64(1))
        if self.table.taken + len(own) > len(self.table.keys) // 2:
            self.table = WordTable(self.dtype, max(TABLE_SLOTS, 4 << len(own).bit_length()))
        slots = self.table.find(own)
        new = np.flatnonzero(self.table.keys[slots] == 0)
        if len(new):
            raw = found.data.tobytes() if special else found.data.tobytes().lower()
            at = places[new]
            coded = [self._encode(raw[a:b]) for a, b in zip(found.starts[at].tolist(), found.ends[at].tolist())]
            self.table.add(own[new], np.fromiter(chain.from_iterable(coded), dtype=self.dtype), np.array([len(x) for x in coded]))
            slots = self.table.find(own)
        sizes = self.table.lengths[slots][numbers]
        ids = self.table.ids[gather(self.table.starts[slots][numbers], sizes)]
        return ids, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])[found.first]


@functools.lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """The worker's encoder, kept from task to task."""
    return WordEncoder(definition)
