"""Removal of long passages that occur more than once, by compaction of a de Bruijn graph.

The edges of the graph are the windows of words; each document is a walk over
them.  Neighbouring windows that share their smallest k-mer (``K`` words) are
joined to a path without asking other documents.  Paths that occur twice and
never branch, because one always follows the other, are then joined through
Spark, so that a passage of any length, or a copied document, is one stretch
with the coordinates of its occurrences.  Only where paths with the same k-mer
differ are single windows compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorcount.llm.shared import read, scratch_folder, with_ids, without_ids
from doorcount.llm.text import Words, chunks, words
from doorcount.session import reliable_checkpoint

#: Words of a k-mer.  A window must be longer.
K = 12
#: Low bits of a packed k-mer hold its place, so that of equal k-mers the first counts.
PLACE_BITS = 24
#: Bits of the filter for nodes that occur more than once: 16 MB, whatever the corpus.
FILTER_BITS = 27


def _paths(found: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Node, first word, and range of windows for each path; and the hashes of all windows."""
    at, kmers = found.runs(K)
    starts, hashes = found.runs(window)
    packed = np.full(len(found.hashes) + window, np.iinfo(np.uint64).max)
    low = np.uint64((1 << PLACE_BITS) - 1)
    packed[at] = kmers & ~low | at.astype(np.uint64) & low
    span, done = window - K + 1, 1
    while done < span:
        step = min(done, span - done)
        packed = np.minimum(packed[:-step], packed[step:])
        done += step
    least = packed[starts]
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]])) if len(least) else starts
    return (least[first] >> np.uint64(PLACE_BITS)).view(np.int64), starts[first], np.append(first, len(starts)), hashes


def _repeated_nodes(docs: DataFrame, window: int) -> np.ndarray:
    """A fixed number of bits, set for all nodes that occur twice (and for some others by chance)."""

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            values, counts = np.unique(_paths(words(batch.column("text")), window)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts)], ["node", "n"])

    place = F.col("node").bitwiseAND((1 << FILTER_BITS) - 1)
    bits = (docs.select("text").mapInArrow(nodes, "node long, n long").groupBy("node").agg(F.sum("n").alias("n")).filter("n > 1")
            .select(place.alias("p")).groupBy(F.shiftright("p", 6).alias("slot"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(p & 63 AS int)))").alias("bits")).toArrow())
    table = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    table[bits.column("slot").to_numpy()] = bits.column("bits").to_numpy()
    return table


def _traced(docs: DataFrame, window: int, nodes, whole: bool) -> DataFrame:
    """The paths whose k-mer occurs twice: ``path`` (a hash of its words), ``id``, ``start`` and the document's ``length``.

    ``whole`` replaces the length by what the graph needs: the k-mer (``node``), the path that
    follows in the document, a ``place`` that orders paths as documents have
    them, and 32 bits of each window's hash.
    """

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            found = words(batch.column("text"))
            node, start, ranges, hashes = _paths(found, window)
            path = found.spans(start, start + np.diff(ranges) + window - 1).view(np.int64)
            owner = np.searchsorted(found.first, start, side="right") - 1
            place = node & ((1 << FILTER_BITS) - 1)
            kept = np.flatnonzero(nodes.value[place >> 6] >> (place & 63) & 1)
            inside = start - found.first[owner]
            columns = [pa.array(path[kept]), batch.column("id").take(pa.array(owner[kept])), pa.array(inside[kept])]
            if not whole:
                columns.append(pa.array(found.counts[owner[kept]]))
            else:
                same = np.append(owner[1:] == owner[:-1], False) if len(owner) else owner.astype(bool)
                following = np.where(same, np.append(path[1:], 0), 0) if len(path) else path
                document = batch.column("document").to_numpy()[owner]
                raw = (hashes >> np.uint64(32)).astype("<u4").tobytes()
                columns += [pa.array(node[kept]), pa.array(following[kept]),
                            pa.array((document << PLACE_BITS | inside & ((1 << PLACE_BITS) - 1))[kept]),
                            pa.array([raw[4 * a:4 * b] for a, b in zip(ranges[kept].tolist(), ranges[kept + 1].tolist())], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["path", "id", "start"] + (["node", "following", "place", "windows"] if whole else ["length"])
    more = "node long, following long, place long, windows binary" if whole else "length long"
    kind = docs.schema["id"].dataType.simpleString()
    return docs.withColumn("document", F.xxhash64("id")).mapInArrow(trace, f"path long, id {kind}, start long, {more}")


def _compacted(paths: DataFrame) -> DataFrame:
    """Repeated paths that never branch, joined: the first ``path`` and the number ``n`` of windows of all together.

    If one path always follows another and both occur equally often, each
    occurrence of the one lies behind one of the other.  The first occurrences
    of both then lie next to each other too, so stretches are runs in the
    order of first occurrences, and no path needs to be walked.
    """
    repeated = paths.filter("times > 1").select("path", "following", "times", "place", F.expr("octet_length(windows) div 4").alias("n"))
    behind = repeated.select(F.col("path").alias("following"), F.col("times").alias("times"), F.lit(True).alias("joined"))
    # The words of one document.
    order = Window.partitionBy(F.shiftright("place", PLACE_BITS)).orderBy("place")
    linked = repeated.join(behind, ["following", "times"], "left")
    leads_on = F.lag(F.when(F.col("joined"), F.col("following"))).over(order)
    runs = linked.withColumn("new", F.when(leads_on == F.col("path"), 0).otherwise(1)).withColumn("run", F.sum("new").over(order))
    return runs.groupBy(F.shiftright("place", PLACE_BITS).alias("document"), "run").agg(
        F.max(F.when(F.col("new") == 1, F.col("path"))).alias("path"), F.sum("n").alias("n")).select("path", "n")


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """``(id, start, n)``: ``n`` windows from word ``start`` on whose words also begin elsewhere.

    ``length``, the number of the document's words, is null in some rows.
    """
    spark = docs.sparkSession
    nodes = spark.sparkContext.broadcast(_repeated_nodes(docs, window))
    kind = docs.schema["id"].dataType.simpleString()
    # Equal paths meet here as one row; a single path keeps its coordinates.
    table = scratch_folder(spark, "repeated-paths")
    only = F.when(F.min("following") == F.max("following"), F.min("following"))
    _traced(docs, window, nodes, whole=True).groupBy("node", "path", "windows").agg(
        F.count("*").alias("times"), F.min("id").alias("id"), F.min("start").alias("start"), F.min("place").alias("place"),
        only.alias("following")).write.parquet(table)
    paths = spark.read.parquet(table)
    stretches = _traced(docs, window, nodes, whole=False).join(_compacted(paths), "path").select("id", "start", "n", "length")
    branching = paths.groupBy("node").agg(F.count("*").alias("ways")).filter("ways > 1").select("node")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.frombuffer(x.as_buffer(), dtype="<u4") for x in batch.column("windows")]
            if parts:
                sizes = np.array([len(x) for x in parts])
                row = np.repeat(np.arange(len(parts)), sizes)
                inside = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                # Only windows with the same k-mer can be equal, so its bits count as well.
                whole = batch.column("node").to_numpy()[row] << PLACE_BITS ^ np.concatenate(parts).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(whole), batch.column("times").take(pa.array(row)), batch.column("id").take(pa.array(row)),
                     pa.array(batch.column("start").to_numpy()[row] + inside)], ["window", "times", "id", "start"])

    single = paths.select("node", "windows", "times", "id", "start").join(branching, "node", "left_semi").mapInArrow(
        split, f"window long, times long, id {kind}, start long")
    twice = single.groupBy("window").agg(F.sum("times").alias("n")).filter("n > 1").select("window")
    parts = single.filter("times = 1").join(twice, "window", "left_semi").select("id", "start", F.lit(1).cast("long").alias("n"),
                                                                                     F.lit(None).cast("long").alias("length"))
    return stretches.unionByName(parts)


def _kept_words(text: str | None, starts: list[int], sizes: list[int], window: int) -> tuple[int, int, str]:
    own = (text or "").encode().split()
    edges = np.zeros(len(own) + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.add(starts, sizes).astype(np.int64) + window - 1, -1)
    kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
    return len(own), len(own) - len(kept), b" ".join([own[i] for i in kept.tolist()]).decode()


def without_repeats(docs: DataFrame, window: int = 35, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word that lies in a run of ``window`` words found more than once.

    All occurrences go, also those inside one document, and all are judged on
    the texts as given.  Returns for each row ``key``, ``n_words``,
    ``n_removed`` and ``kept_text``, the remaining words joined by single
    spaces.  Null and empty texts have no words.  Keys must be unique and not
    null for removal: rows without a key keep all words, and rows that repeat a
    key lose the words at the places found in any of them.
    """
    plain = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    # Where repeats cover a whole document nothing is left of it, so its text need not be moved.
    reach = F.aggregate("spans", F.lit(0).cast("long"), lambda end, s: F.when(
        s["start"] <= end, F.greatest(end, s["start"] + s["n"] + window - 1)).otherwise(end))
    several = plain.groupBy("id").agg(F.count("*").alias("rows")).filter("rows > 1")
    spans = reliable_checkpoint(
        repeated_windows(plain.filter("id IS NOT NULL"), window).groupBy("id").agg(
            F.sort_array(F.collect_list(F.struct("start", "n"))).alias("spans"), F.max("length").alias("length"))
        .join(several, "id", "left").withColumn("gone", F.col("rows").isNull() & F.coalesce(reach == F.col("length"), F.lit(False))))
    gone = spans.filter("gone").select("id", F.col("length").alias("n_words"), F.col("length").alias("n_removed"), F.lit("").alias("kept_text"))
    partly = spans.filter("NOT gone").select("id", F.col("spans.start").alias("starts"), F.col("spans.n").alias("sizes"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            rows = [_kept_words(t, s or [], n or [], window)
                    for t, s, n in zip(*(batch.column(x).to_pylist() for x in ("text", "starts", "sizes")))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(x) for x in zip(*rows))],
                                             ["id", "n_words", "n_removed", "kept_text"])

    none = F.lit(None).cast("array<bigint>")
    touched = with_ids(plain, partly, "id").join(partly, "id")
    untouched = without_ids(plain, spans, "id").select("id", "text", none.alias("starts"), none.alias("sizes"))
    kind = plain.schema["id"].dataType.simpleString()
    return untouched.unionByName(touched).mapInArrow(
        cut, f"id {kind}, n_words long, n_removed long, kept_text string").unionByName(gone).withColumnRenamed("id", key)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages of 35 or more repeated words are gone."""
    return without_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
