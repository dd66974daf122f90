"""Token counts of texts by a two-tier lookup that never shuffles pre-tokens.

The lengths of the most frequent words of all texts go to all workers as one
table.  Other pre-tokens are encoded where they occur and
kept in the worker's cache.  A pre-token here is a stretch of text at whose
ends the tokenizer always cuts, whatever stands beyond.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorcount.llm.shared import read
from doorcount.llm.text import chunks, numbered, text_bytes, words
from doorcount.llm.tokens import Cache, load_tokenizer, tokenizer_file

#: Pre-tokens in the table that goes to all workers.
TABLE_ROWS = 1 << 15

#: Plain words with their space, a full stop or comma alone after a letter, or blanks with all that follows them.
PRE_TOKEN = re.compile(rb" ?[A-Za-z]+(?=[.,]?(?:[ \n]|\Z))|(?<=[A-Za-z])[.,](?=[ \n]|\Z)|\s*\S+|\s+")
#: White space beyond ASCII next to a blank, where a cut between the two would change the tokens.
MIXED_SPACE = re.compile(rb"(?:\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80)[\x09-\x0d ]")


def pre_tokens(text: bytes) -> list[bytes]:
    """Cut ``text`` into pre-tokens; a text with mixed white space stays whole."""
    return [text] if MIXED_SPACE.search(text) else PRE_TOKEN.findall(text)


class Counts:
    """Lengths of pre-tokens in tokens: a fixed table first, then a cache of encoded ones."""

    def __init__(self, definition: str):
        self.tokenizer = load_tokenizer(definition)
        self.cache = Cache(self._encode)

    def _encode(self, word: bytes) -> int:
        return len(self.tokenizer.encode(word.decode(), add_special_tokens=False))

    def count(self, text: bytes, table: dict[bytes, int]) -> int:
        parts = pre_tokens(text)
        found = list(map(table.get, parts))
        missed = [p for p, n in zip(parts, found) if n is None] if None in found else []
        return sum(filter(None, found)) + sum(map(self.cache.__getitem__, missed))


@functools.lru_cache(maxsize=2)
def counts(definition: str) -> Counts:
    """The worker's lengths, kept from task to task."""
    return Counts(definition)


def frequent_lengths(docs: DataFrame, definition: str, text: str = "text") -> dict[bytes, int]:
    """Token counts of the words that are most frequent in all texts, with the space before them.

    Each task hands on its own most frequent words.  Words that occur once in
    a stretch of text are not counted there.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()
        for batch in chunks(batches, "text"):
            found = words(batch.column("text"), split_stops=True)
            if len(found.hashes):
                numbers, places = numbered(found.hashes)
                times = np.bincount(numbers)
                often = np.flatnonzero(times > 1)
                total.update(dict(zip(found.strings(places[often]).to_pylist(), times[often].tolist())))
            if len(total) > 8 * TABLE_ROWS:
                total = Counter(dict(total.most_common(4 * TABLE_ROWS)))
        top = total.most_common(TABLE_ROWS)
        yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in top], pa.binary()), pa.array([n for _, n in top], pa.int64())],
                                         ["part", "n"])

    top = (docs.select(F.col(text).alias("text")).mapInArrow(tally, "part binary, n long").groupBy("part").agg(F.sum("n").alias("n"))
           .filter("octet_length(part) < 64").orderBy(F.desc("n"), "part").limit(TABLE_ROWS).collect())
    encode = Counts(definition)._encode
    return {part: encode(part) for part in [b".", b",", *(b" " + bytes(r["part"]) for r in top)]}


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every row.

    A null or empty text has no bytes and no tokens.  Special strings inside
    texts count as the library counts them by default.
    """
    table = docs.sparkSession.sparkContext.broadcast(frequent_lengths(docs, tokenizer, text))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = counts(tokenizer)
        for batch in chunks(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            raw = data.tobytes()
            found = [lengths.count(raw[a:b], table.value) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(offsets)), pa.array(found, pa.int64())],
                                             ["id", "n_bytes", "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
            .mapInArrow(measure, f"id {kind}, n_bytes long, n_tokens long")
            .select(F.col("id").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of all documents, and which exceed a context of 1024 tokens."""
    return count_tokens(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
