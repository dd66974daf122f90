"""Log probabilities of documents from word counts and a lattice of subwords.

Words of the training documents keep most of their observed share.  What
absolute discounting takes from them goes to a subword model, which gives any
word the probability of all its segmentations into pieces of an existing
vocabulary.  Piece weights start from the vocabulary's own order and are fitted
to the distinct training words by expectation maximisation.

Documents differ in language and subject, so each is taken to have a word
distribution of its own, drawn around the common one (a Dirichlet prior).  The
score is the text's probability over all such distributions.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorcount.llm.lattice import Lattice
from doorcount.llm.shared import crc_fold, read
from doorcount.llm.text import chunks, numbered, words
from doorcount.session import reliable_checkpoint

#: Passes of expectation maximisation over the distinct words.
FITTING_PASSES = 2
#: Most frequent words whose counts go to all workers, at most; counts of the others are joined.
TABLE_WORDS = 1 << 19
#: Weight of the common distribution against a document's own words, in tokens.
PRIOR_TOKENS = 2000.0
#: Distinct words that a task holds before it hands their counts on.
HELD_WORDS = 1_000_000
#: Share of the end of a text in the model for tokens never seen.
UNSEEN_END = 0.01


def vocabulary_pieces(path: str) -> dict[bytes, float]:
    """Pieces of a sentencepiece file with starting weights.

    The file's scores put its pieces in order; by Zipf's law a piece's weight
    is taken as the inverse of its rank.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces: dict[bytes, float] = {}
    for rank, i in enumerate(sorted(plain, key=model.get_score, reverse=True)):
        pieces.setdefault(model.id_to_piece(i).replace("▁", "").encode(), 1 / (rank + 10))
    pieces.pop(b"", None)
    return pieces


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, n)`` over all of ``texts``, A-Z in lower case; each task adds up its own words first."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, pa.Array]] = []

        def merged() -> pa.RecordBatch:
            hashes, counts = (np.concatenate([x[i] for x in held]) for i in (0, 1))
            numbers, places = numbered(hashes)
            strings = pa.concat_arrays([x[2] for x in held]).take(pa.array(places))
            total = np.bincount(numbers, weights=counts).astype(np.int64)
            held.clear()
            return pa.RecordBatch.from_arrays([strings, pa.array(total)], ["word", "n"])

        for batch in chunks(batches, "text"):
            found = words(batch.column("text"), lower=True)
            if len(found.hashes):
                numbers, places = numbered(found.hashes)
                strings = pc.ascii_lower(found.strings(places).cast(pa.string())).cast(pa.binary())
                held.append((found.hashes[places], np.bincount(numbers), strings))
            if sum(len(x[0]) for x in held) > HELD_WORDS:
                yield merged()
        if held:
            yield merged()

    return texts.mapInArrow(tally, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Totals:
    """Training tokens (words and ends), distinct ones, documents, and the discount per distinct word."""

    tokens: int
    distinct: int
    ends: int
    discount: float

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))

    @property
    def free(self) -> float:
        """Share of probability that discounting leaves to the subword model."""
        return self.discount * self.distinct / self.tokens if self.tokens else 1.0

    def share(self, counts: np.ndarray, unseen: np.ndarray) -> np.ndarray:
        """Probability of tokens in the common distribution; ``unseen`` is the subword model's natural log."""
        return np.maximum(counts - self.discount, 0) / max(1, self.tokens) + self.free * np.exp(unseen)


def rising_log(start: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Natural log of ``start * (start + 1) * ...`` with ``steps`` factors."""
    near, total = 12, np.zeros(len(start))
    for j in range(min(near, int(steps.max(initial=0)))):
        total += np.where(steps > j, np.log(start + j), 0)
    stirling = lambda x: (x - 0.5) * np.log(x) - x + 1 / (12 * x) - 1 / (360 * x ** 3)
    return total + np.where(steps > near, stirling(start + np.maximum(steps, near)) - stirling(start + near), 0)


def fit_lattice(counted: DataFrame, lattice: Lattice) -> Lattice:
    """Fit piece weights to the distinct words of ``counted``, each counting once."""

    for _ in range(FITTING_PASSES):
        def expect(batches: Iterator[pa.RecordBatch], model: Lattice = lattice) -> Iterator[pa.RecordBatch]:
            begin, later, n = np.zeros(len(model.keys)), np.zeros(len(model.keys)), 0
            for batch in batches:
                if batch.num_rows:
                    found = model.expected_counts(batch.column("word"))
                    begin, later, n = begin + found[0], later + found[1], n + batch.num_rows
            used = np.flatnonzero(begin + later)
            yield pa.RecordBatch.from_pydict({"piece": np.append(used, -1).astype(np.int32), "begin": np.append(begin[used], n),
                                              "later": np.append(later[used], 0.0)})

        found = (counted.select("word").mapInArrow(expect, "piece int, begin double, later double").groupBy("piece")
                 .agg(F.sum("begin").alias("begin"), F.sum("later").alias("later")).toArrow())
        totals = np.zeros((2, len(lattice.keys) + 1))
        for i, side in enumerate(("begin", "later")):
            totals[i, found.column("piece").to_numpy()] = found.column(side).to_numpy()
        lattice = lattice.updated(totals[0, :-1], totals[1, :-1], totals[0, -1])
    return lattice


def score_documents(docs: DataFrame, training: Column, pieces: dict[bytes, float], key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Score every text with a model of the rows that ``training`` selects.

    Tokens are a text's words, A-Z in lower case, and one end.  Returns for each
    row ``key``, ``n_tokens``, ``n_known`` (tokens that occur in training),
    ``train_tokens``, ``base_score`` (log10 probability under smoothed word
    counts) and ``score`` (under the full model).  Null and empty texts are
    their end alone; repeated rows count and are scored each on its own.
    """
    counted = reliable_checkpoint(word_counts(docs.filter(training).select(F.col(text).alias("text"))))
    ends = docs.filter(training).count()
    found = counted.agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    once, twice = found[2], found[3]
    totals = Totals((found[0] or 0) + ends, found[1] + (ends > 0), ends, once / (once + 2 * twice) if once and twice else 0.5)
    lattice = fit_lattice(counted, Lattice.from_pieces(pieces))

    # Counts above 10,000 are taken together between doublings, so there are few steps on any corpus.
    step = F.when(F.col("n") < 10_000, F.col("n")).otherwise(F.expr("shiftleft(10000L, length(bin(n div 10000)) - 1)"))
    steps = sorted(counted.groupBy(step.alias("n")).count().collect(), reverse=True)
    held = np.cumsum([r["count"] for r in steps])
    least = min((r["n"] for r, total in zip(steps, held) if total <= TABLE_WORDS), default=1 << 62)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                hashes = words(batch.column("word").cast(pa.string())).hashes.view(np.int64)
                unseen = lattice.log_probabilities(batch.column("word")) if batch.column("n")[0].as_py() >= least else np.zeros(len(hashes))
                yield pa.RecordBatch.from_arrays([pa.array(hashes), batch.column("n"), pa.array(unseen)], ["word", "n", "unseen"])

    known = lambda rows: rows.mapInArrow(weigh, "word long, n long, unseen double")
    table = known(counted.filter(F.col("n") >= least)).toArrow().sort_by("word")
    frequent = docs.sparkSession.sparkContext.broadcast(
        (table.column("word").to_numpy(), table.column("n").to_numpy(), table.column("unseen").to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts, unseen = frequent.value
        bases, shares = totals.base(counts), totals.share(counts, unseen + np.log1p(-UNSEEN_END))
        end = np.array([totals.ends])
        end_score = np.log(PRIOR_TOKENS * totals.share(end, np.log([UNSEEN_END]))[0])
        for batch in chunks(batches, "text"):
            found, n = words(batch.column("text"), lower=True), batch.num_rows
            numbers, places = numbered(found.hashes)
            own = found.hashes[places].view(np.int64)
            at = np.minimum(np.searchsorted(hashes, own), max(0, len(hashes) - 1))
            hit = hashes[at] == own if len(hashes) else np.zeros(len(own), dtype=bool)
            # Distinct words of each text with their numbers of occurrences.
            pairs, first = numbered((np.repeat(np.arange(n), found.counts) << 32 | numbers).view(np.uint64))
            times = np.bincount(pairs, minlength=len(first))
            row, word = np.searchsorted(found.first, first, side="right") - 1, numbers[first]
            sure, rare = np.flatnonzero(hit[word]), np.flatnonzero(~hit[word])
            summed = lambda values: np.bincount(row[sure], weights=values, minlength=n)
            known_at = at[word[sure]]
            base = summed(times[sure] * bases[known_at]) + totals.base(end)[0]
            whole = summed(rising_log(PRIOR_TOKENS * shares[known_at], times[sure])) + end_score
            whole -= rising_log(np.full(n, PRIOR_TOKENS), found.counts + 1)
            rows = batch.column("row").to_numpy(zero_copy_only=False)
            # One row for each text; its place in the shuffle is arbitrary.
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("id"), pa.array(rows * -7_046_029_254_386_353_131), pa.nulls(n, pa.int64()),
                 pa.nulls(n, pa.float64()), pa.array(found.counts + 1),
                 pa.array(summed(times[sure]).astype(np.int64) + (totals.ends > 0)), pa.array(base), pa.array(whole / np.log(10))], _PARTS)
            if len(rare):
                new = np.flatnonzero(~hit)
                strings = pc.ascii_lower(found.strings(places[new]).cast(pa.string())).cast(pa.binary())
                unknown = np.zeros(len(hit))
                unknown[new] = lattice.log_probabilities(strings) + np.log1p(-UNSEEN_END)
                none, zero = pa.array(np.zeros(len(rare), np.int64)), pa.array(np.zeros(len(rare)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[row[rare]]), batch.column("id").take(pa.array(row[rare])), pa.array(own[word[rare]]),
                     pa.array(times[rare]), pa.array(unknown[word[rare]]), none, none, zero, zero], _PARTS)

    kind = docs.schema[key].dataType.simpleString()
    parts = (docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), F.col(text).alias("text"))
             .mapInArrow(score, f"row long, id {kind}, word long, times long, unseen double, n_tokens long, n_known long, "
                                "base double, score double"))
    joined = parts.join(known(counted.filter(F.col("n") < least)).select("word", F.col("n").alias("count")), "word", "left")
    count, is_word = F.coalesce("count", F.lit(0)), F.col("times").isNotNull()
    base = F.col("times") * F.log10((count + 0.5) / (totals.tokens + 0.5 * (totals.distinct + 1)))
    seen = F.greatest(count - totals.discount, F.lit(0.0)) / max(1, totals.tokens)
    weight = F.log(PRIOR_TOKENS * (seen + totals.free * F.exp("unseen")))
    # A very long word may have no probability that a double can hold, but its log is known.
    first = F.when(seen > 0, weight).otherwise(F.col("unseen") + float(np.log(PRIOR_TOKENS * totals.free)))
    later = F.aggregate(F.sequence(F.lit(1), F.greatest("times", F.lit(1))), F.lit(0.0),
                        lambda total, j: total + F.when(j < F.col("times"), F.log(F.exp(first) + j)).otherwise(0.0))
    full = (first + F.when(F.col("times") > 1, later).otherwise(0.0)) / float(np.log(10))
    return (joined.groupBy("row").agg(
        F.max("id").alias(key), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(is_word & (count > 0), F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + F.when(is_word, base).otherwise(0.0)).alias("base_score"),
        F.sum(F.col("score") + F.when(is_word, full).otherwise(0.0)).alias("score"))
        .select(key, "n_tokens", "n_known", F.lit(totals.tokens).cast("long").alias("train_tokens"), "base_score", "score"))


_PARTS = ["row", "id", "word", "times", "unseen", "n_tokens", "n_known", "base", "score"]


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; a fifth of them, chosen by their ids, never serve to learn from."""
    fold = crc_fold(F.col("doc_id"))
    pieces = vocabulary_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    scored = score_documents(read(spark, folder, "documents"), fold != 1, pieces)
    return scored.select("doc_id", (fold == 1).alias("held_out"), *scored.columns[1:])
