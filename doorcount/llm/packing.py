"""Packing of tokenised documents into sequences by the sum-of-squares rule.

Documents longer than a sequence are cut into full pieces and a rest.  Every
piece goes where it leaves the open sequences' free spaces most varied: of
all sequences with room, the one whose choice makes the sum of the squared
numbers of open sequences per free space smallest.  A varied set of free
spaces has a fitting place for whatever length comes next.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorcount.llm.shared import read
from doorcount.llm.text import chunks
from doorcount.llm.tokens import ENCODED_BYTES, tokenizer_file, word_encoder
from doorcount.session import reliable_checkpoint

CAPACITY = 2048
#: Pieces that one task packs, about: enough that its last, partly filled sequences hardly count.
GROUP_PIECES = 100_000


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each piece, the longest pieces placed first.

    A new sequence is opened only when no open one has room.  Of equally good
    sequences the one with the least room is taken.
    """
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    spaces = np.zeros(capacity + 1, dtype=np.int64)
    open_by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    opened = 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[piece])
        before, after = spaces[size:], spaces[:capacity + 1 - size]
        change = np.where(before > 0, after - before, np.iinfo(np.int64).max)
        change[0] -= before[0] > 0  # a full sequence is no longer open
        space = int(change.argmin()) + size
        if spaces[space]:
            number = open_by_space[space].pop()
            spaces[space] -= 1
        else:
            number, space, opened = opened, capacity, opened + 1
        sequence[piece], offset[piece] = number, capacity - space
        if space > size:
            open_by_space[space - size].append(number)
            spaces[space - size] += 1
    return sequence, offset


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, key: str, text: str) -> DataFrame:
    """One row per piece: ``id``, ``piece``, ``start``, ``length`` and ``ids_crc32``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in chunks(batches, "text", ENCODED_BYTES):
            ids, first = encoder.encode(batch.column("text"))
            row, starts, lengths, sums = [], [], [], []
            for i in range(batch.num_rows):
                own = np.append(ids[first[i]:first[i + 1]], end_id).astype("<u4")
                for start in range(0, len(own), capacity):
                    part = own[start:start + capacity]
                    row.append(i)
                    starts.append(start)
                    lengths.append(len(part))
                    sums.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), pa.array(np.array(starts) // capacity, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                ["id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(
        cut, f"id {kind}, piece int, start long, length long, ids_crc32 long")


def pack(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = CAPACITY,
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """Give every piece of every document a place: ``sequence_id`` and ``offset``.

    Returns ``key``, ``piece``, ``start`` (the document's ids before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit integers),
    ``sequence_id`` and ``offset``.  A null or empty text is the end id alone.
    Repeated rows, and rows without a key, are packed like any others.

    Pieces are dealt at random to groups of about ``GROUP_PIECES``, each
    packed by one task; only their numbers travel, not their ids.
    """
    # Their number, not that of documents, tells how many groups there must be.
    pieces = reliable_checkpoint(token_pieces(docs, tokenizer, end_id, capacity, key, text))
    groups = max(1, round(pieces.count() / GROUP_PIECES))

    def place(table: pa.Table) -> pa.Table:
        sequence, offset = sum_of_squares(table.column("length").to_numpy(), capacity)
        number = (table.column("group")[0].as_py() << 40) + sequence
        return table.drop_columns(["group"]).append_column("sequence_id", pa.array(number)).append_column(
            "offset", pa.array(offset))

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(groups)))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("group").applyInArrow(
        place, f"{schema}, sequence_id long, offset long").withColumnRenamed("id", key)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, each document closed by id 0."""
    return pack(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
