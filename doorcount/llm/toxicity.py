"""Toxicity scores from character n-grams weighted by naive Bayes ratios.

The features of a text are the character n-grams that occur in it, hashed to
a fixed number of buckets.  A labelled sample gives each bucket the log ratio
of its rates in toxic and in other texts; a logistic regression on features
scaled by these ratios gives the final weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorcount.llm.shared import crc_fold, read
from doorcount.llm.text import chunks, distinct, text_bytes
from doorcount.session import reliable_checkpoint

#: Bytes per n-gram; A-Z count as a-z and every blank as a space.
SIZES = (4, 6)
BUCKET_BITS = 20
#: Labelled texts that the classifier learns from, at most.
SAMPLE_ROWS = 20_000
#: Buckets that keep a weight: those whose ratio stands out most from chance.
FEATURES = 4096
SMOOTHING = 1.0
PENALTY = 1.0
#: Rows share few features, so steps this much longer than the safe bound still settle.
SPEED = 8.0
#: Bytes of text whose n-grams are looked at together; each needs about 50 bytes of memory meanwhile.
CHUNK_BYTES = 1 << 18
#: Features of labelled texts that the fit looks at together.
FIT_BLOCK = 1 << 18

_FOLDED = np.arange(256, dtype=np.uint64)
_FOLDED[65:91] += 32
_FOLDED[[9, 10, 11, 12, 13]] = 32


def ngrams(data: np.ndarray) -> Iterator[tuple[np.ndarray, int, int]]:
    """Buckets of the n-grams at consecutive bytes, the first byte's position and the size n."""
    longest = max(SIZES)
    for start in range(0, len(data), CHUNK_BYTES):
        values = _FOLDED[data[start:start + CHUNK_BYTES + longest - 1]]
        for size in SIZES:
            n = min(CHUNK_BYTES, len(values) - size + 1)
            if n > 0:
                packed = values[:n].copy()
                for i in range(1, size):
                    packed |= values[i:n + i] << np.uint64(8 * i)
                packed *= np.uint64(0x9E3779B97F4A7C15 + 2 * size)
                packed >>= np.uint64(64 - BUCKET_BITS)
                yield packed.view(np.int64), start, size


def present(texts: pa.Array, features: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text number, feature) pairs of ``texts``, ordered.

    ``features`` maps buckets to feature numbers, -1 to none; without it the
    buckets themselves are the features.
    """
    data, offsets = text_bytes(texts)
    found = [np.zeros(0, dtype=np.int64)]
    for buckets, start, size in ngrams(data):
        at = np.arange(len(buckets)) if features is None else np.flatnonzero(features[buckets] >= 0)
        owner = np.searchsorted(offsets, at + start, side="right") - 1
        inside = at + start + size <= offsets[owner + 1]
        chosen = buckets[at[inside]]
        found.append(distinct(owner[inside] << BUCKET_BITS | (chosen if features is None else features[chosen])))
    pairs = distinct(np.concatenate(found))
    return pairs >> BUCKET_BITS, pairs & ((1 << BUCKET_BITS) - 1)


@dataclass
class Classifier:
    """``features`` maps buckets to positions in ``weights``, -1 to none."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of toxicity for each text; an empty text gets the bias alone."""
        owner, feature = present(texts, self.features)
        total = np.bincount(owner, weights=self.weights[feature], minlength=len(texts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _fit_weights(ends: np.ndarray, columns: np.ndarray, values: np.ndarray, labels: np.ndarray,
                 bias: float) -> tuple[np.ndarray, float]:
    """Logistic regression with a squared penalty, by accelerated gradient steps.

    Row ``i`` has the features ``columns[ends[i]:ends[i + 1]]``.  Rows are
    taken a block at a time, which keeps the driver's memory small.
    """
    n, width = len(labels), len(values)
    cuts = np.unique(np.append(np.searchsorted(ends, np.arange(0, len(columns), FIT_BLOCK)), [0, n]))
    blocks = [(a, b) for a, b in zip(cuts.tolist(), cuts[1:].tolist())]
    rows_of = lambda a, b: np.repeat(np.arange(b - a), np.diff(ends[a:b + 1]))
    longest = max((np.bincount(rows_of(a, b), weights=values[columns[ends[a]:ends[b]]] ** 2, minlength=1).max() for a, b in blocks), default=0)
    step = 1 / (0.25 * (longest + 1) * n + PENALTY)
    weights = np.zeros(width + 1)
    weights[-1] = bias
    ahead = weights.copy()
    for i in range(400):
        gradient = np.append(PENALTY * ahead[:-1], 0.0)
        scaled = values * ahead[:-1]
        for a, b in blocks:
            own, rows = columns[ends[a]:ends[b]], rows_of(a, b)
            total = np.bincount(rows, weights=scaled[own], minlength=b - a) + ahead[-1]
            error = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - labels[a:b]
            gradient[:-1] += values * np.bincount(own, weights=error[rows], minlength=width)
            gradient[-1] += error.sum()
        new = ahead - step * SPEED * gradient
        ahead = new + i / (i + 3) * (new - weights)
        weights = new
    return weights[:-1] * values, float(weights[-1])


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
        sample_rows: int = SAMPLE_ROWS) -> Classifier:
    """Learn from at most ``sample_rows`` labelled documents, chosen by a hash of their keys.

    Rows without a key or label teach nothing.  With no labels of either kind
    every text gets the same low score.
    """
    chosen = (labels.filter(F.col(label).isNotNull() & F.col(key).isNotNull())
              .select(F.col(key).alias("id"), (F.col(label) > 0).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(sample_rows))
    sample = reliable_checkpoint(docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
                                 .join(F.broadcast(chosen), "id").select("text", "label"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int64)
        for batch in chunks(batches, "text", CHUNK_BYTES):
            owner, bucket = present(batch.column("text"))
            kind = batch.column("label").to_numpy(zero_copy_only=False)[owner]
            for k in (0, 1):
                np.add.at(totals[k], bucket[kind == k], 1)
        at = np.flatnonzero(totals.sum(axis=0))
        yield pa.RecordBatch.from_pydict({"bucket": at.astype(np.int32), "clean": totals[0, at], "toxic": totals[1, at]})

    counted = (sample.mapInArrow(count, "bucket int, clean long, toxic long").groupBy("bucket")
               .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
               .filter("clean + toxic > 2").toArrow())
    kinds = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    clean, toxic = kinds.get(0, 0), kinds.get(1, 0)
    p, q = (counted.column(x).to_numpy() + SMOOTHING for x in ("toxic", "clean"))
    ratio = np.log(p / (toxic + 2 * SMOOTHING)) - np.log(q / (clean + 2 * SMOOTHING))
    best = np.argsort(-np.abs(ratio) / np.sqrt(1 / p + 1 / q), kind="stable")[:FEATURES]
    features = np.full(1 << BUCKET_BITS, -1, dtype=np.int16)
    features[counted.column("bucket").to_numpy()[best]] = np.arange(len(best))
    bias = float(np.log((toxic + 0.5) / (clean + 4.5)))
    if not clean or not toxic:
        return Classifier(np.full_like(features, -1), np.zeros(1), bias if clean else np.log(0.5 / 4.5))

    def active(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", CHUNK_BYTES):
            owner, feature = present(batch.column("text"), features)
            ends = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.ListArray.from_arrays(ends, feature.astype(np.int32))], ["label", "features"])

    rows = sample.mapInArrow(active, "label int, features array<int>").toArrow()
    sizes = pc.list_value_length(rows.column("features")).to_numpy()
    columns = np.concatenate([part.flatten().to_numpy() for part in rows.column("features").chunks])
    weights, bias = _fit_weights(np.append(0, np.cumsum(sizes)), columns, ratio[best], rows.column("label").to_numpy().astype(float), bias)
    return Classifier(features, weights, bias)


def toxicity_scores(docs: DataFrame, model: Classifier, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1) of every row; null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", CHUNK_BYTES):
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(shared.value.scores(batch.column("text")))], ["id", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
            .mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", key))


def civil_documents(docs: DataFrame, labelled: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                    threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, all columns kept.

    The classifier learns from the texts of ``labelled`` that have ``labels``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit(labelled, labels, key, text))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text, CHUNK_BYTES):
            yield batch.filter(pa.array(shared.value.scores(batch.column(text)) < threshold))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; a fifth of them, chosen by their ids, never serve to learn from."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = fit(docs, labels.filter(crc_fold(F.col("doc_id")) != 0))
    return toxicity_scores(docs, model).select(
        "doc_id", (crc_fold(F.col("doc_id")) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
