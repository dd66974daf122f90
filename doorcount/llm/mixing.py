"""Mixing a corpus to target weights by iterative proportional fitting.

Documents fall into cells by source, language and topic, where topics are
found from the words of all documents.  The cells' token
weights are scaled to the target share of each source, then of each language,
then of each topic, and again until nothing changes.  Documents are then
sampled with the probability that their cell's weight calls for.  Everything
here is DataFrame work; the only rows that iterate are the cells.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorcount.llm.shared import read, scratch_folder, without_ids
from doorcount.session import reliable_checkpoint

SWEEPS = 50
#: Fitting ends when no cell's weight moves by more than this factor in a sweep.
TOLERANCE = 1e-6
#: A sample gets smaller until no label value misses its target by more than this share of it.
MISS = 0.01
#: Below this share of all tokens a sample gets no smaller: the targets contradict each other.
LEAST_SHARE = 0.05
#: Exponent that flattens observed shares into targets: 1 keeps them, 0 makes all equal.
FLATTEN = 0.7
LABELS = ("source", "lang", "topic")
#: Up to so many cells are fitted in one task.  Every sweep would otherwise shuffle the few rows once per label.
FEW_CELLS = 100_000

#: Topics of one language at most.
TOPICS = 12
#: Frequent words of a language among which the names of its topics are sought.
CANDIDATES = 100
#: Words in fewer or more of a language's documents than these shares say little of a topic.
RARE, COMMON = 0.01, 0.1
#: Numbers of 64 bits in the table that picks out a language's words: 32 KB.
WORD_SLOTS = 4096
#: Documents that a topic's word counts are mixed with, at the word's overall rate.
PRIOR = 50
#: What follows the language in the topic of documents that hold no word of any topic.
OTHER = " -"


def word_topics(docs: DataFrame, key: str = "id", text: str = "text", lang: str = "lang") -> DataFrame:
    """``key`` and ``topic`` (language and name) of the documents that have one; ``key`` must not be null.

    The most frequent words of a language that are not common in it name its
    topics, except words that go together with a more frequent one.  How often each other word stands in one document with a topic's
    name tells how much that word speaks for the topic.  A document belongs
    to the topic that its words together speak for most.
    """
    tongue = F.coalesce(F.col(lang), F.lit(""))
    texts = docs.select(F.col(key).alias("id"), tongue.alias("tongue"),
                        F.array_distinct(F.split(F.lower(F.col(text)), r"[^\p{L}]+")).alias("words"))
    sizes = texts.groupBy("tongue").agg(F.count("*").alias("n_docs"))
    code_of = lambda word: F.shiftrightunsigned(F.xxhash64("tongue", word), 1)
    counted = (texts.select("tongue", F.explode_outer("words").alias("word")).filter("length(word) > 2")
               .groupBy("tongue", "word").agg(F.count("*").alias("n")).filter("n > 2"))
    known = reliable_checkpoint(counted.join(F.broadcast(sizes), "tongue")
                                .filter(F.col("n").between(F.col("n_docs") * RARE, F.col("n_docs") * COMMON)).withColumn("code", code_of("word")))
    # A document holds few of these words, so everything below works from their codes and not from texts.  A table of
    # bits for each language picks them out, and a few others by chance, which find no partner in the joins below.
    slot, bit = (lambda c: F.shiftright(c, 6).bitwiseAND(WORD_SLOTS - 1).cast("int")), (lambda c: c.bitwiseAND(63).cast("int"))
    marks = (known.groupBy("tongue", slot(F.col("code")).alias("slot")).agg(F.expr("bit_or(shiftleft(1L, cast(code & 63 AS int)))").alias("bits"))
             .groupBy("tongue").agg(F.map_from_entries(F.collect_list(F.struct("slot", "bits"))).alias("bits")))
    marks = reliable_checkpoint(marks.select("tongue", F.transform(
        F.sequence(F.lit(0), F.lit(WORD_SLOTS - 1)), lambda i: F.coalesce(F.try_element_at("bits", i), F.lit(0).cast("long"))).alias("bits")))
    marked = lambda c: F.call_function("shiftright", F.get("bits", slot(c)), bit(c)).bitwiseAND(1) == 1
    path = scratch_folder(docs.sparkSession, "topic-words")
    (texts.join(F.broadcast(marks), "tongue").select("id", "tongue", "bits", F.transform("words", code_of).alias("codes"))
     .select("id", "tongue", F.filter("codes", marked).alias("codes")).filter("size(codes) > 0").write.parquet(path))
    held = docs.sparkSession.read.parquet(path)

    order = F.row_number().over(Window.partitionBy("tongue").orderBy(F.desc("n"), "word"))
    first = reliable_checkpoint(known.withColumn("place", order).filter(F.col("place") <= CANDIDATES))
    listed = first.groupBy("tongue").agg(F.collect_list("code").alias("listed"))
    pairs = (held.join(F.broadcast(listed), "tongue").select(F.array_intersect("codes", "listed").alias("held"))
             .select("held", F.explode("held").alias("code")).select("code", F.explode("held").alias("other"))
             .groupBy("code", "other").agg(F.count("*").alias("both")))
    other = first.select(F.col("code").alias("other"), F.col("n").alias("n_other"), F.col("place").alias("before"))
    follow = (pairs.join(first, "code").join(other, "other")
              .filter("before < place AND both * n_docs > 2D * n * n_other").select("code"))
    names = reliable_checkpoint(
        first.join(follow, "code", "left_anti").withColumn("place", order).filter(F.col("place") <= TOPICS)
        .groupBy("tongue").agg(F.sort_array(F.collect_list(F.struct("place", "word", "n", "code"))).alias("names")))

    places = range(TOPICS)
    named = held.join(F.broadcast(names), "tongue").select("codes", *[
        F.coalesce(F.array_contains("codes", F.get("names.code", F.lit(i))), F.lit(False)).cast("int").alias(f"t{i}") for i in places])
    together = (named.select(F.explode("codes").alias("code"), *[f"t{i}" for i in places])
                .groupBy("code").agg(*[F.sum(f"t{i}").alias(f"t{i}") for i in places]))
    rate = F.col("n") / F.col("n_docs")
    speaks = reliable_checkpoint(
        known.join(together, "code").join(F.broadcast(names), "tongue")
        .select("code", *[F.log((F.col(f"t{i}") + PRIOR * rate) / ((F.get("names.n", F.lit(i)) + PRIOR) * rate)).alias(f"t{i}")
                          for i in places]))
    sums = (held.select("id", "tongue", F.explode("codes").alias("code")).join(F.broadcast(speaks), "code")
            .groupBy("id", "tongue").agg(*[F.sum(f"t{i}").alias(f"t{i}") for i in places]))
    best = F.array_max(F.array(*[F.struct(F.col(f"t{i}").alias("score"), F.get("names.word", F.lit(i)).alias("word")) for i in places]))
    return sums.join(F.broadcast(names), "tongue").select(
        F.col("id").alias(key), F.concat_ws(" ", "tongue", best["word"]).alias("topic"))


def flattened_targets(cells: DataFrame, labels: tuple[str, ...], power: float = FLATTEN) -> dict[str, DataFrame]:
    """For each label a table ``(label, share)``: observed token shares raised to ``power``.

    The shares need not add up to 1; fitting divides by their sum.
    """
    return {x: cells.groupBy(x).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("share")) for x in labels}


def topic_targets(cells: DataFrame, langs: DataFrame, power: float = FLATTEN) -> DataFrame:
    """A table ``(topic, share)`` that flattens topics within each language and agrees with the targets ``langs``.

    Most topics belong to one language, so shares flattened over all languages
    could not be met together with those of the languages.  Documents without
    a topic keep their share of the language: there is no topic to favour.
    """
    own = Window.partitionBy("lang")
    other = F.coalesce(F.col("topic").endswith(OTHER), F.lit(False))
    flat = F.when(other, 0.0).otherwise(F.pow(F.col("tokens").cast("double"), F.lit(power)))
    named = F.sum(F.when(other, 0).otherwise(F.col("tokens"))).over(own)
    parts = (cells.groupBy("lang", "topic").agg(F.sum("tokens").alias("tokens")).withColumn("flat", flat)
             .withColumn("part", F.when(other | (named == 0), F.col("tokens").cast("double"))
                         .otherwise(F.col("flat") * named / F.sum("flat").over(own))))
    whole = F.sum("part").over(own)
    langs = langs.select(F.col("lang").alias("__lang"), "share")
    return (parts.withColumn("part", F.when(whole > 0, F.col("part") / whole).otherwise(0.0))
            .join(langs, F.col("lang").eqNullSafe(F.col("__lang")))
            .groupBy("topic").agg(F.sum(F.col("part") * F.col("share")).alias("share")))


def largest_share(cells: DataFrame, targets: dict[str, DataFrame]) -> float:
    """The largest share of all tokens at which every label value still has the tokens its target calls for."""
    found = 1.0
    for name, target in targets.items():
        total = target.agg(F.sum("share")).first()[0]
        tokens = cells.agg(F.sum("tokens")).first()[0]
        if not total or not tokens:
            continue
        held = cells.groupBy(F.col(name).alias("__value")).agg((F.sum("tokens") / tokens).alias("held")).filter("held > 0")
        least = (held.join(target.filter("share > 0"), F.col(name).eqNullSafe(F.col("__value")))
                 .agg(F.min(F.col("held") * total / F.col("share"))).first()[0])
        found = min(found, least or 1.0)
    return found


def _together(cells: DataFrame, number: int) -> DataFrame:
    """``cells`` in one partition, unless their ``number`` is large."""
    return cells.coalesce(1) if number <= FEW_CELLS else cells


def rake(cells: DataFrame, targets: dict[str, DataFrame], keep_share: float = 0.0) -> DataFrame:
    """Add ``weight`` to ``cells`` (labels and ``tokens``) so that each label's shares match its targets.

    Weights add up to about 1.  Null is a label like any other.  A label value that
    the targets do not name, or name with no share, gets no weight.

    For a sample of ``keep_share`` of all tokens no cell gets more weight than
    it has tokens for.  Such cells are taken whole, and the other cells of
    their labels are scaled to what is then missing.
    """
    total, number = cells.agg(F.sum("tokens"), F.count("*")).first()
    total = float(total or 1)
    most = F.col("tokens") / F.lit(keep_share * total) if keep_share else F.lit(float("inf"))
    fitted = cells.withColumn("weight", F.col("tokens") / F.lit(total)).withColumn("__most", most)
    for name, target in targets.items():
        total = target.agg(F.sum("share")).first()[0] or 1.0
        target = target.select(F.col(name).alias("__value"), (F.col("share") / total).alias(f"__{name}"))
        fitted = fitted.join(target, F.col(name).eqNullSafe(F.col("__value")), "left").drop("__value").fillna(0.0, [f"__{name}"])
    fitted = reliable_checkpoint(_together(fitted, number))
    for _ in range(SWEEPS):
        scaled = _together(fitted, number).withColumn("__before", F.least("weight", "__most"))
        for name in targets:
            own, whole, goal = Window.partitionBy(name), F.col("weight") >= F.col("__most"), F.col(f"__{name}")
            scaled = (scaled.withColumn("__whole", F.sum(F.when(whole, F.col("__most")).otherwise(0.0)).over(own))
                      .withColumn("__free", F.sum(F.when(whole, 0.0).otherwise(F.col("weight"))).over(own)))
            held = F.col("__whole") + F.col("__free")
            factor = (F.when((F.col("__free") > 0) & (goal > F.col("__whole")), (goal - F.col("__whole")) / F.col("__free"))
                      .when(held > 0, F.least(goal / held, F.lit(1.0))).otherwise(0.0))
            scaled = scaled.withColumn("weight", F.col("weight") * factor).drop("__whole", "__free")
        fitted = reliable_checkpoint(scaled)
        now = F.least("weight", "__most")
        moved = fitted.filter(now > 0).agg(F.max(F.abs(F.col("__before") / now - 1))).first()[0]
        fitted = fitted.drop("__before")
        if moved is None or moved < TOLERANCE:
            break
    return fitted.withColumn("weight", F.least("weight", "__most")).drop("__most", *[f"__{x}" for x in targets])


def largest_miss(weighted: DataFrame, targets: dict[str, DataFrame]) -> float:
    """How far the weight of a label value is from its target at most, as a share of the target."""
    found = 0.0
    for name, target in targets.items():
        total = target.agg(F.sum("share")).first()[0]
        held = weighted.groupBy(F.col(name).alias("__value")).agg(F.sum("weight").alias("held"))
        miss = held.join(target.filter("share > 0"), F.col(name).eqNullSafe(F.col("__value"))).agg(
            F.max(F.abs(F.col("held") * F.lit(total) / F.col("share") - 1))).first()[0]
        found = max(found, miss or 0.0)
    return found


def sampling_rates(weighted: DataFrame, keep_share: float) -> DataFrame:
    """Add ``probability`` to weighted cells so that a sample holds ``keep_share`` of all tokens.

    Probabilities are in proportion to weight per token.  A cell that would
    need its documents more than once is taken whole, and the others make up
    for it.
    """
    budget = keep_share * (weighted.agg(F.sum("tokens")).first()[0] or 0)
    scale, whole = 0.0, -1
    rate = lambda x: F.when(F.col("tokens") > 0, F.lit(x) * F.col("weight") / F.col("tokens")).otherwise(F.col("weight") * 0 + 1)
    while True:
        full = rate(scale) >= 1
        found = weighted.agg(F.count_if(full).alias("n"), F.sum(F.when(full, F.col("tokens"))).alias("taken"),
                             F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if found["n"] <= whole or not found["weight"]:
            break
        whole, scale = found["n"], max(scale, (budget - (found["taken"] or 0)) / found["weight"])
    return weighted.withColumn("probability", F.least(rate(scale), F.lit(1.0)))


def mixed_documents(docs: DataFrame, topic: Column | None = None, keep_share: float | None = None,
                    targets: dict[str, DataFrame] | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Choose documents so that token shares of source, language and topic approach their targets.

    Returns a row for each document: ``key``, its labels, ``n_tokens`` (words),
    ``probability`` and ``chosen``.  The choice depends on key and text alone,
    so repeated rows share it.  Null texts have no tokens; documents without
    tokens change no share and are always chosen.  ``targets`` gives a
    ``(label, share)`` table for some or all labels; the default flattens the
    observed shares.  Without ``keep_share`` the sample is as large as the
    targets allow.  ``topic`` replaces the topics found by :func:`word_topics`.
    """
    words = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    draw = F.shiftrightunsigned(F.xxhash64(F.col(key), F.col(text), F.lit("mix")), 11) / F.lit(float(1 << 53))
    row = F.xxhash64(F.col(key), F.col(text), F.col("lang"))
    labelled = docs.select(F.col(key).alias("__key"), F.col("source"), F.col("lang"),
                           (F.lit(None).cast("string") if topic is None else topic).alias("topic"),
                           words.cast("long").alias("n_tokens"), draw.alias("__draw"), row.alias("__row"))
    if topic is None:
        found = word_topics(docs.select(row.alias("__row"), F.col(text).alias("text"), "lang"), "__row")
        labelled = labelled.drop("topic").join(found, "__row", "left")
    labelled = reliable_checkpoint(labelled.withColumn(
        "topic", F.coalesce("topic", F.concat(F.coalesce("lang", F.lit("")), F.lit(OTHER)))).drop("__row"))
    cells = reliable_checkpoint(labelled.groupBy(*LABELS).agg(F.sum("n_tokens").alias("tokens")))
    cells = _together(cells, cells.count())
    goals = flattened_targets(cells, ("source", "lang")) | (targets or {})
    goals = {"topic": topic_targets(cells, goals["lang"])} | goals
    share = largest_share(cells, goals) if keep_share is None else keep_share
    weighted = rake(cells, goals, share)
    while keep_share is None and share > LEAST_SHARE and largest_miss(weighted, goals) > MISS:
        share *= 0.9
        weighted = rake(cells, goals, share)
    rates = sampling_rates(weighted, share).select(
        *[F.col(x).alias(f"__{x}") for x in LABELS], "probability")
    same = reduce(Column.__and__, [F.col(x).eqNullSafe(F.col(f"__{x}")) for x in LABELS])
    rate = F.when(F.col("n_tokens") == 0, 1.0).otherwise(F.col("probability"))
    return labelled.join(rates, same).select(
        F.col("__key").alias(key), *LABELS, "n_tokens", rate.alias("probability"), (F.col("__draw") < rate).alias("chosen"))


def chosen_documents(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The sampled rows of ``docs``; ``options`` are those of :func:`mixed_documents`.  Rows without a key stay."""
    dropped = mixed_documents(docs, key=key, **options).filter("NOT chosen").select(key)
    return without_ids(docs, dropped, key)


def corpus_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability and choice of every document, for flatter source, language and topic shares."""
    return mixed_documents(read(spark, folder, "documents"))
