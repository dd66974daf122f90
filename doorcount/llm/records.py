"""Tokenised documents as length-delimited binary records with an offset index.

A file is a row of records, each framed as

* the payload's length, unsigned 64-bit, and the masked checksum of these 8 bytes,
* the payload: token ids as unsigned little-endian integers,
* the masked checksum of the payload.

Integers are little-endian; a checksum is the CRC-32 of the bytes, rotated
right by 15 bits plus a constant, so that a checksum stored inside checked
data doesn't weaken the check.  The index, a Parquet table beside the files,
tells where each document's record lies, so that readers can fetch documents
in any order.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorcount.llm.shared import read, scratch_folder
from doorcount.llm.text import chunks
from doorcount.llm.tokens import tokenizer_file, word_encoder

MASK_DELTA = 0xA282EAD8
_HEAD, _SUM = struct.Struct("<QI"), struct.Struct("<I")
#: Bytes around a payload.
FRAME_BYTES = _HEAD.size + _SUM.size


def file_system(address: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path on it behind a folder's address, as Spark writes it."""
    for scheme, known in (("s3a://", "s3://"), ("s3n://", "s3://"), ("dbfs:/", "file:///dbfs/")):
        if address.startswith(scheme):
            address = known + address.removeprefix(scheme).lstrip("/")
    return fs.FileSystem.from_uri(address)


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record."""
    size = len(payload).to_bytes(8, "little")
    return size + _SUM.pack(masked_checksum(size)) + payload + _SUM.pack(masked_checksum(payload))


def unframe(record: bytes) -> bytes:
    """The payload of one record; raises ``ValueError`` when a length or checksum is wrong."""
    size, check = _HEAD.unpack_from(record)
    if check != masked_checksum(record[:8]) or len(record) != size + FRAME_BYTES:
        raise ValueError("a record's length is damaged")
    payload = record[_HEAD.size:-_SUM.size]
    if _SUM.unpack_from(record, _HEAD.size + size)[0] != masked_checksum(payload):
        raise ValueError("a record's content is damaged")
    return payload


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                  key: str = "doc_id", text: str = "text") -> None:
    """Write the ids of every text, then ``end_id``, to record files in ascending order of ``key``.

    A null or empty text has the end id alone; rows without a key come first
    and repeated keys lie side by side.  Each task writes one file under a
    name of its own and lists its records in ``folder/index``, which Spark
    commits; a file left by a lost or repeated task is in no index and never
    read.  ``folder`` must be reachable by all executors.
    """

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        end = np.array([end_id], dtype=encoder.dtype)
        order = TaskContext.get().partitionId()
        name = f"part-{order:06d}-{uuid.uuid4().hex}.records"
        store, root = file_system(folder)
        store.create_dir(root, recursive=True)
        at = before = 0
        with store.open_output_stream(f"{root}/{name}") as out:
            for batch in chunks(batches, "text"):
                ids, first = encoder.encode(batch.column("text"))
                places, starts, sizes = [], [], np.diff(first) + 1
                for a, b in zip(first[:-1], first[1:]):
                    record = frame(np.concatenate([ids[a:b], end]).astype(encoder.dtype.newbyteorder("<")).tobytes())
                    out.write(record)
                    places.append(at)
                    starts.append(before)
                    at += len(record)
                    before += b - a + 1
                n = batch.num_rows
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array([order] * n, pa.int32()), pa.array([name] * n), pa.array(places, pa.int64()),
                     pa.array(sizes * encoder.dtype.itemsize + FRAME_BYTES), pa.array(starts, pa.int64()), pa.array(sizes),
                     pa.array([encoder.dtype.itemsize] * n, pa.int32())],
                    ["id", "file_number", "file", "place", "bytes", "start_in_file", "n_tokens", "id_bytes"])

    kind = docs.schema[key].dataType.simpleString()
    ordered = (docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    ordered.mapInArrow(save, f"id {kind}, file_number int, file string, place long, bytes long, start_in_file long, "
                             "n_tokens long, id_bytes int").write.parquet(f"{folder}/index")


def read_records(spark: SparkSession, folder: str, index: DataFrame | None = None) -> DataFrame:
    """Read the records that ``index`` lists (default: all of them), each found by its offset.

    Returns ``id``, ``start`` (ids of all documents before it) and ``ids``,
    the payload's ids as little-endian unsigned 32-bit integers in a binary
    column.  Damaged records raise an error.
    """
    whole = spark.read.parquet(f"{folder}/index")
    files = whole.groupBy("file", "file_number").agg(F.sum("n_tokens").alias("n"))
    # One row per file, so this ordering over all of them is small.
    before = Window.orderBy("file_number").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start"))
    wanted = (whole if index is None else index).join(starts, "file").select(
        "id", "file", "place", "bytes", "id_bytes", (F.col("file_start") + F.col("start_in_file")).alias("start"))

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)
        name, source = None, None
        for batch in batches:
            out: list[bytes] = []
            held = first = 0
            rows = zip(*(batch.column(x).to_pylist() for x in ("file", "place", "bytes", "id_bytes")))
            for i, (file, place, size, id_bytes) in enumerate(rows):
                if file != name:
                    name, source = file, store.open_input_file(f"{root}/{file}")
                payload = unframe(source.read_at(size, place))
                out.append(np.frombuffer(payload, dtype=f"<u{id_bytes}").astype("<u4").tobytes())
                held += len(out[-1])
                if held > 16 << 20 or i == batch.num_rows - 1:
                    part = batch.slice(first, len(out))
                    yield pa.RecordBatch.from_arrays([part.column("id"), part.column("start"), pa.array(out, pa.binary())],
                                                     ["id", "start", "ids"])
                    out, held, first = [], 0, i + 1

    kind = whole.schema["id"].dataType.simpleString()
    return wanted.mapInArrow(load, f"id {kind}, start long, ids binary")


def document_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as records, each closed by id 1, and describe what the files hold."""
    out = scratch_folder(spark, "records")
    write_records(read(spark, folder, "documents"), out, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_records(spark, out).select(
        F.col("id").alias("doc_id"), "start", F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
