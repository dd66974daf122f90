"""Exact duplicates of texts by an exchange of compressed fingerprints.

Each source partition sends the sorted 64-bit fingerprints of its texts,
Golomb-coded, to the owners of their ranges.  An owner sees which
fingerprints occur twice and answers every source with one bit for each.
A source sends a fingerprint once, however many of its texts have it.
Only texts so marked are shuffled and compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorcount.llm.shared import read, single_spaced, with_ids, without_ids
from doorcount.session import reliable_checkpoint

#: Fingerprints that one owner holds at once, about.
OWNER_ROWS = 2_000_000
#: Groups that hold more than one in so many of all rows are joined by broadcast; there are fewer than this of them.
LARGE_SHARE = 10_000


def golomb_encode(values: np.ndarray) -> bytes:
    """Code sorted unsigned 64-bit values as the first one and the gaps after it.

    The divisor is a power of two near the mean gap.  Remainders lie in
    fields of fixed width; quotients follow in unary, closed by a one bit.
    """
    n = len(values)
    if not n:
        return b""
    gaps = np.diff(values, prepend=values[:1])
    width = max(0, int(np.log2(max(1.0, float(values[-1] - values[0]) / n))))
    low = gaps & np.uint64((1 << width) - 1)
    fields = np.unpackbits(low.astype(">u8").view(np.uint8).reshape(n, 8), axis=1)[:, 64 - width:]
    ends = np.cumsum((gaps >> np.uint64(width)).astype(np.int64) + 1)
    unary = np.zeros(ends[-1], dtype=np.uint8)
    unary[ends - 1] = 1
    return (np.array([n, width], dtype="<u4").tobytes() + values[:1].astype("<u8").tobytes()
            + np.packbits(fields.reshape(-1)).tobytes() + np.packbits(unary).tobytes())


def golomb_decode(data: bytes) -> np.ndarray:
    """The sorted values that :func:`golomb_encode` has coded."""
    if not data:
        return np.zeros(0, dtype=np.uint64)
    n, width = (int(x) for x in np.frombuffer(data, dtype="<u4", count=2))
    first = np.frombuffer(data, dtype="<u8", offset=8, count=1)
    size = (n * width + 7) // 8
    bits = np.unpackbits(np.frombuffer(data, dtype=np.uint8, offset=16, count=size), count=n * width)
    fields = np.zeros((n, 64), dtype=np.uint8)
    fields[:, 64 - width:] = bits.reshape(n, width)
    low = np.packbits(fields, axis=1).view(">u8").reshape(n).astype(np.uint64)
    unary = np.unpackbits(np.frombuffer(data, dtype=np.uint8, offset=16 + size))
    high = np.diff(np.flatnonzero(unary)[:n], prepend=-1) - 1
    return first + np.cumsum((high.astype(np.uint64) << np.uint64(width)) + low, dtype=np.uint64)


def _owner_cuts(fingerprints: np.ndarray, owners: int) -> np.ndarray:
    """Where the ranges of the owners begin and end among sorted fingerprints."""
    limits = np.array([(i << 64) // owners for i in range(1, owners)], dtype=np.uint64)
    return np.concatenate([[0], np.searchsorted(fingerprints, limits), [len(fingerprints)]])


def repeated_fingerprints(rows: DataFrame, owners: int) -> DataFrame:
    """Rows of ``(source, fingerprint, ...)`` whose fingerprint occurs more than once.

    ``source`` numbers the partition that holds the row.  Two small shuffles
    carry codes to the owners and bitmaps back.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            sources = batch.column(0).to_numpy(zero_copy_only=False)
            values = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
            for source in np.unique(sources):
                found.setdefault(int(source), []).append(values[sources == source])
        for source, parts in found.items():
            values, counts = np.unique(np.concatenate(parts), return_counts=True)
            cuts = _owner_cuts(values, owners)
            at = [i for i in range(owners) if cuts[i] < cuts[i + 1]]
            yield pa.RecordBatch.from_pydict({
                "source": pa.array([source] * len(at), pa.int32()), "owner": pa.array(at, pa.int32()),
                "codes": pa.array([golomb_encode(values[cuts[i]:cuts[i + 1]]) for i in at], pa.binary()),
                "repeated": pa.array([np.packbits(counts[cuts[i]:cuts[i + 1]] > 1).tobytes() for i in at], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        lists = [golomb_decode(x) for x in table.column("codes").to_pylist()]
        own = [np.unpackbits(np.frombuffer(bits, dtype=np.uint8), count=len(x)).astype(bool)
               for x, bits in zip(lists, table.column("repeated").to_pylist())]
        values, counts = np.unique(np.concatenate(lists), return_counts=True)
        twice = values[counts > 1]
        found = [np.isin(x, twice, assume_unique=True) | again for x, again in zip(lists, own)]
        return pa.table({"source": table.column("source"), "owner": table.column("owner"),
                         "bits": pa.array([np.packbits(x).tobytes() for x in found], pa.binary())})

    def mark(own: pa.Table, bitmaps: pa.Table) -> pa.Table:
        values, row_values = np.unique(own.column("fingerprint").to_numpy().view(np.uint64), return_inverse=True)
        cuts = _owner_cuts(values, owners)
        marked = np.zeros(len(values), dtype=bool)
        for owner, bits in zip(bitmaps.column("owner").to_pylist(), bitmaps.column("bits").to_pylist()):
            a, b = cuts[owner], cuts[owner + 1]
            marked[a:b] = np.unpackbits(np.frombuffer(bits, dtype=np.uint8), count=b - a)
        return own.filter(pa.array(marked[row_values]))

    codes = rows.select("source", "fingerprint").mapInArrow(send, "source int, owner int, codes binary, repeated binary")
    bitmaps = codes.groupBy("owner").applyInArrow(answer, "source int, owner int, bits binary")
    return rows.groupBy("source").cogroup(bitmaps.groupBy("source")).applyInArrow(mark, rows.schema)


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group the documents whose texts are equal once runs of blanks are one space.

    Returns one row for each input row: ``key``, ``keep_id`` (the smallest key
    of the group), ``group_size``, ``kept`` and ``text_sha256`` of the
    normalised text.  Null and empty texts are equal to each other.  A row
    without a key is never grouped: it stays, with a null ``keep_id``.
    Repeated rows of one key count as copies of each other, and all carry
    ``kept`` when their key is the one that stays.
    """
    plain = docs.select(F.col(key).alias("id"), single_spaced(F.col(text)).alias("t"))
    digests = reliable_checkpoint(plain.select(
        "id", F.spark_partition_id().alias("source"), F.xxhash64("t").alias("fingerprint"),
        F.sha2("t", 256).alias("text_sha256")))
    shuffles, n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), digests.count()
    owners = max(shuffles, n // OWNER_ROWS)
    suspects = reliable_checkpoint(repeated_fingerprints(
        digests.filter("id IS NOT NULL").select("source", "fingerprint", "id"), owners).select("id", "fingerprint"))
    texts = with_ids(plain, suspects, "id").withColumn("fingerprint", F.xxhash64("t"))
    # Grouping compares the texts themselves; each task first counts its own, so a common text is no large group.
    groups = reliable_checkpoint(
        texts.groupBy("fingerprint", "t").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1").select("fingerprint", F.sha2("t", 256).alias("text_sha256"), "keep_id", "group_size"))
    # Only the few groups that hold a large share of all rows could make one task's share of a join large.
    large, same = F.col("group_size") * LARGE_SHARE > n, ["fingerprint", "text_sha256"]
    common, known = F.broadcast(groups.filter(large)), digests.filter("id IS NOT NULL")
    columns = ["id", "text_sha256", "keep_id", "group_size"]
    found = (known.join(common, same).select(columns)
             .unionByName(known.join(common, same, "left_anti").join(groups.filter(~large), same, "left").select(columns))
             .unionByName(digests.filter("id IS NULL").select("id", "text_sha256"), allowMissingColumns=True))
    return found.select(
        F.col("id").alias(key), F.coalesce("keep_id", "id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col("id"), F.lit(True)).alias("kept"), "text_sha256")


def first_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the copies that :func:`exact_duplicates` would drop, repeated rows included.

    Rows without a key all stay, and so do different texts of one key.
    """
    # Used several times below.
    groups = reliable_checkpoint(exact_duplicates(docs, key, text).filter("group_size > 1")
                                 .select(key, F.col("text_sha256").alias("__sha"), "kept"))
    copied = with_ids(docs, groups, key).withColumn("__sha", F.sha2(single_spaced(F.col(text)), 256))
    dropped = groups.filter("NOT kept").select(key, "__sha").distinct()
    first = copied.join(dropped, [key, "__sha"], "left_anti").dropDuplicates([key, "__sha"])
    return without_ids(docs, groups, key).unionByName(first.select(*docs.columns))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, and which copy of each group stays."""
    return exact_duplicates(read(spark, folder, "documents"))
