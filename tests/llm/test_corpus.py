"""Corpus operators against brute force and exact round trips, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from doorcount.llm import (exact_dedup, lm_scores, mixing, packing, records, substring_dedup, token_counts,
                           toxicity, vector_search)
from doorcount.llm.lattice import Lattice, piece_key
from doorcount.llm.shared import id_filter, scratch_folder, with_ids, without_ids
from doorcount.llm.text import words
from doorcount.llm.tokens import WordEncoder, load_tokenizer, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, id long, label int"


def sentence(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(1, 4))) for _ in range(n))


def odd_texts() -> dict[int, str | None]:
    """Made-up texts: ordinary ones, copies, near copies, shared passages, and odd ones."""
    base, passage = sentence(1, 300), sentence(2, 60)
    changed = base.split()
    changed[150] = "changed"
    return {
        1: base, 2: base.replace(" ", "\n\t "), 3: " ".join(changed), 4: base.upper(), 5: None, 6: "", 7: " \n", 8: "one", 9: "One two",
        10: f"start {passage} end", 11: f"{sentence(3, 50)} {passage}", 12: f"{passage} {passage}", 13: "word " * 200,
        14: "é  ü. It's <|endoftext|> done.", 15: sentence(4, 30_000), 16: "x" * 5000, 17: "a.b, c., d .. e", 18: "<|ENDOFTEXT|> A,",
    } | {i: sentence(i, 40) for i in range(100, 130)}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}" if i % 7 else None, None, "clash", -i, i % 2) for i, t in odd_texts().items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, key="doc_id"):
    rows = {r[key]: r for r in df.collect()}
    return rows


def split(text: str | None) -> list[bytes]:
    return [w for w in re.split(rb"[\x20\x09-\x0d]+", (text or "").encode()) if w]


def test_words_are_found_and_hashed_like_single_texts():
    texts = [t for t in odd_texts().values()]
    found = words(pa.array(texts))
    seen: dict[bytes, int] = {}
    for i, text in enumerate(texts):
        own = split(text)
        assert found.strings(np.arange(found.first[i], found.first[i + 1])).to_pylist() == own
        for word, value in zip(own, found.hashes[found.first[i]:found.first[i + 1]].tolist()):
            assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)


def test_id_joins(docs):
    some = docs.filter("doc_id < 10").select("doc_id")
    assert set(by_id(with_ids(docs, some, "doc_id"))) == {i for i in odd_texts() if i < 10}
    left = without_ids(docs, some, "doc_id")
    assert set(by_id(left)) == {i for i in odd_texts() if i >= 10} and left.columns == docs.columns


def test_many_ids_make_a_filter_of_few_rows(spark):
    rows, some = spark.range(60_000), spark.range(0, 60_000, 3)
    assert id_filter(some, "id").count() <= 8192
    assert {r["id"] for r in with_ids(rows, some, "id").collect()} == set(range(0, 60_000, 3))
    assert {r["id"] for r in without_ids(rows, some, "id").collect()} == set(range(60_000)) - set(range(0, 60_000, 3))


def test_workers_keep_a_small_table_of_words():
    encoder = WordEncoder(tokenizer_file("word_bpe_49k.json"))
    text = " ".join(f"word{i}" for i in range(20_000))
    assert encoder.encode(pa.array([text]))[0].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert sum(x.nbytes for x in vars(encoder.table).values() if isinstance(x, np.ndarray)) <= 20 << 20


def test_records_round_trip(spark, docs, empty):
    definition = tokenizer_file("word_bpe_49k.json")
    folder = scratch_folder(spark, "test-records")
    records.write_records(docs, folder, definition, end_id=1)
    found, start, tokenizer = by_id(records.read_records(spark, folder), "id"), 0, load_tokenizer(definition)
    for i, text in sorted(odd_texts().items()):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], dtype="<u4")
        assert (found[i]["start"], bytes(found[i]["ids"])) == (start, ids.tobytes()), i
        start += len(ids)
    part = records.read_records(spark, folder, spark.read.parquet(f"{folder}/index").filter("id IN (3, 101)"))
    assert {r["id"]: r["start"] for r in part.collect()} == {i: found[i]["start"] for i in (3, 101)}
    records.write_records(empty, nothing := scratch_folder(spark, "test-records"), definition, end_id=1)
    assert records.read_records(spark, nothing).count() == 0


def test_addresses_of_object_stores_are_known():
    assert records.file_system("dbfs:/some/folder")[1] == "/dbfs/some/folder"
    assert records.file_system("s3a://bucket/folder?region=eu-west-1")[1] == "bucket/folder"


def test_damaged_records_are_refused():
    record = bytearray(records.frame(b"some payload"))
    assert records.unframe(bytes(record)) == b"some payload"
    for place in (0, 9, 15, len(record) - 1):
        damaged = bytearray(record)
        damaged[place] ^= 1
        with pytest.raises(ValueError):
            records.unframe(bytes(damaged))


def test_token_counts_match_the_library(docs, empty):
    definition = tokenizer_file("byte_bpe_50k.json")
    tokenizer = load_tokenizer(definition)
    for i, row in by_id(token_counts.count_tokens(docs, definition)).items():
        text = odd_texts()[i] or ""
        assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False).ids)), i
    assert token_counts.count_tokens(empty, definition).count() == 0


def test_packing_is_gapless_and_tight(docs, empty):
    definition = tokenizer_file("word_bpe_49k.json")
    rows = packing.pack(docs, definition).collect()
    held = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == held[r["sequence_id"]]
        held[r["sequence_id"]] += r["length"]
    assert max(held.values()) <= 2048 and len(held) == -(-sum(held.values()) // 2048)
    ids = load_tokenizer(definition).encode(odd_texts()[15], add_special_tokens=False).ids + [0]
    assert {r["piece"]: r["ids_crc32"] for r in rows if r["doc_id"] == 15} == {
        i // 2048: zlib.crc32(np.array(ids[i:i + 2048], dtype="<u4")) for i in range(0, len(ids), 2048)}
    assert packing.pack(empty, definition).count() == 0


def test_golomb_round_trip():
    for n in (0, 1, 2, 1000):
        values = np.sort(np.random.default_rng(n).integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2))
        assert (exact_dedup.golomb_decode(exact_dedup.golomb_encode(values)) == values).all()
    same = np.full(5, 7, dtype=np.uint64)
    assert (exact_dedup.golomb_decode(exact_dedup.golomb_encode(same)) == same).all()


@pytest.mark.parametrize("share", [1, 10_000])
def test_exact_duplicates(docs, empty, monkeypatch, share):
    monkeypatch.setattr(exact_dedup, "LARGE_SHARE", share)
    plain = {i: re.sub(r"[\x20\x09-\x0d]+", " ", t or "") for i, t in odd_texts().items()}
    for i, row in by_id(exact_dedup.exact_duplicates(docs)).items():
        group = [j for j, t in plain.items() if t == plain[i]]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (min(group), len(group), min(group) == i)
        assert row["text_sha256"] == hashlib.sha256(plain[i].encode()).hexdigest()
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_a_common_text_is_sent_once(spark):
    rows = spark.range(1000).select(F.lit(0).alias("source"), F.when(F.col("id") < 900, -5).otherwise(F.col("id")).alias("fingerprint"), "id")
    other = spark.createDataFrame([(1, 950, 7000), (1, 3, 7001)], "source int, fingerprint long, id long")
    found = exact_dedup.repeated_fingerprints(rows.unionByName(other).repartition("source"), owners=3)
    assert sorted(r["id"] for r in found.collect()) == [*range(900), 950, 7000]


def test_repeated_rows_and_missing_ids(spark, docs):
    """A repeated row leaves one; rows without an id all stay."""
    extra = docs.filter("doc_id = 101").unionByName(docs.filter("doc_id = 102").withColumn("doc_id", F.lit(None).cast("long")))
    left = exact_dedup.first_copies(docs.unionByName(extra))
    ids = Counter(r["doc_id"] for r in left.collect())
    assert ids[101] == 1 and ids[None] == 1 and ids[1] == 1 and 2 not in ids and left.columns == docs.columns


def test_different_texts_of_one_id_stay(spark):
    for rows, kept in [([(3, "a"), (5, "a"), (5, "b")], [(3, "a"), (5, "b")]), ([(3, "a"), (5, "a"), (3, "b")], [(3, "a"), (3, "b")])]:
        left = exact_dedup.first_copies(spark.createDataFrame(rows, "doc_id long, text string"))
        assert sorted(tuple(r) for r in left.collect()) == kept


def brute_components(texts: dict[int, str | None], size: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        own = split((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(own[j:j + size]) for j in range(max(1, len(own) - size + 1))} if own else set()
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    return {i: (len(sets[i]), group[i]) for i in texts}


def test_repeated_passages(docs, empty):
    texts, window = {i: split(t) for i, t in odd_texts().items()}, 35
    seen = Counter(tuple(w[j:j + window]) for w in texts.values() for j in range(len(w) - window + 1))
    for i, row in by_id(substring_dedup.without_repeats(docs, window)).items():
        gone = {k for j in range(len(texts[i]) - window + 1) if seen[tuple(texts[i][j:j + window])] > 1 for k in range(j, j + window)}
        kept = b" ".join(w for k, w in enumerate(texts[i]) if k not in gone).decode()
        assert (row["n_words"], row["n_removed"], row["kept_text"]) == (len(texts[i]), len(gone), kept), i
    assert substring_dedup.without_repeats(empty).count() == 0


def test_vector_search(spark):
    draw = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in draw.normal(size=8).round(1)]) for i in range(400)] + [(i, [0.5] * 8) for i in range(400, 440)]
    odd = [(500, None), (550, [None] * 8), (600, [float("nan")] * 8), (650, [float("inf")] + [0.0] * 7), (700, []), (750, [1.0] * 3)]
    rows = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").repartition(4)
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v in vectors}
    expected = [(q, n + 1, i, -s) for q in whole if q % 50 == 0
                for n, (s, i) in enumerate(sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5])]
    found = vector_search.top_inner_products(rows, F.col("vec_id") % 50 == 0)
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)
    assert vector_search.top_inner_products(rows.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_vectors_in_many_blocks_are_all_found(spark, monkeypatch):
    for name, value in {"BLOCK": 30, "QUERY_BLOCK": 3, "SHARE": 150}.items():
        monkeypatch.setattr(vector_search, name, value)
    whole = np.random.default_rng(4).integers(-99, 99, (500, 6))
    rows = spark.createDataFrame([(i, [x / 256 for x in v]) for i, v in enumerate(whole.tolist())], "vec_id long, embedding array<double>")
    expected = [(q, n + 1, i, -s) for q in range(0, 500, 10)
                for n, (s, i) in enumerate(sorted((-int(whole[q] @ whole[i]), i) for i in range(500) if i != q)[:5])]
    assert sorted(map(tuple, vector_search.top_inner_products(rows, F.col("vec_id") % 10 == 0).collect())) == expected


def test_no_row_holds_both_a_block_and_its_queries(spark):
    """Joined, each block would be copied for every group of queries."""
    vectors = spark.createDataFrame([(i, [i, 1]) for i in range(9)], "id long, v array<long>")
    bounds = vector_search._bounds(vectors, vector_search.approximation_file(vectors, 5, 2), 5, 2, "long")
    assert "Join" not in bounds._jdf.queryExecution().executedPlan().toString()


def test_large_components_are_not_cut(spark):
    vectors = {0: [1.0, 2e6], 1: [1.0, 3e6], 2: [1.0, 2e6 + 1], 3: [4e9, 1.0], 4: [-5e6, -5e6], 5: [1e14, 1.0]}
    whole = {i: [int(256 * x) for x in v] for i, v in vectors.items()}
    found = vector_search.top_inner_products(spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>"), F.lit(True), k=3)
    expected = []
    for q, a in whole.items():
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole.items() if i != q)[:3]
        expected += [(q, n + 1, i, -s if abs(s) < 1 << 63 else None) for n, (s, i) in enumerate(scores)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_raking_reaches_its_targets(spark, empty):
    cells = spark.createDataFrame([("a", "x", "p", 900), ("a", "y", "p", 50), ("b", "x", "q", 30), ("b", "y", None, 20), (None, "x", "p", 10)],
                                  "source string, lang string, topic string, tokens long")
    weighted = mixing.rake(cells, mixing.flattened_targets(cells, ("source", "lang"), power=0.5)).toPandas()
    for label in ("source", "lang"):
        observed = cells.toPandas().groupby(label, dropna=False)["tokens"].sum() ** 0.5
        got = weighted.groupby(label, dropna=False)["weight"].sum()
        assert np.allclose(got, observed / observed.sum(), atol=1e-4)
    assert mixing.mixed_documents(empty).count() == 0


def test_few_cells_are_fitted_in_one_partition(spark):
    """Spread over partitions, each sweep would leave as many small files as there are partitions, times several shuffles."""
    cells = spark.createDataFrame([("a", "x", 3), ("a", "y", 2), ("b", "x", 1)], "source string, lang string, tokens long").repartition(3)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        assert mixing.rake(cells, mixing.flattened_targets(cells, ("source", "lang"))).rdd.getNumPartitions() == 1
    finally:
        spark.conf.set(setting, before)


def test_samples_reach_their_targets_with_cells_taken_whole(spark):
    """Source b holds most of the rare language, so one cell has too few tokens for plain raking."""
    sizes = {("a", "x"): 700, ("a", "y"): 10, ("b", "x"): 200, ("b", "y"): 90}
    cells = spark.createDataFrame([(*k, n) for k, n in sizes.items()], "source string, lang string, tokens long")
    goals = {"source": spark.createDataFrame([("a", 0.5), ("b", 0.5)], "source string, share double"),
             "lang": spark.createDataFrame([("x", 0.8), ("y", 0.2)], "lang string, share double")}
    rates = mixing.sampling_rates(mixing.rake(cells, goals, 0.48), 0.48).toPandas()
    rates["kept"] = rates.tokens * rates.probability / 480
    assert rates.probability.max() > 0.9999
    assert np.allclose(rates.groupby("source").kept.sum(), [0.5, 0.5], atol=1e-3)
    assert np.allclose(rates.groupby("lang").kept.sum(), [0.8, 0.2], atol=1e-3)


def test_topics_follow_the_words(spark):
    """Made-up texts on ten subjects of six words each, among words that all subjects share."""
    draw = random.Random(5)
    rows = []
    for i in range(600):
        own = [f"{'abcdefghij'[i % 10] * 3}{x}" for x in "klmnop"]
        rows.append((i, " ".join(draw.choices(own, k=8) + draw.choices(["the", "and", "mail@example", "wow!!"], k=20)), "en", "s"))
    mixed = mixing.mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).toPandas()
    assert mixed.groupby(mixed.doc_id % 10).topic.nunique().max() == 1 and mixed.topic.nunique() == 10
    assert (mixed.probability * mixed.n_tokens).sum() > 0.95 * mixed.n_tokens.sum()


def test_mixing_keeps_the_asked_share(docs):
    rows = mixing.mixed_documents(docs, keep_share=0.5).toPandas()
    assert abs((rows.probability * rows.n_tokens).sum() / rows.n_tokens.sum() - 0.5) < 0.01 and len(rows) == len(odd_texts())


def test_toxicity_finds_held_out_texts(spark, empty):
    """Made-up texts, a third of them with a made-up insult."""
    texts = [(i, sentence(i, 60) + (" you zorgwit " if i % 3 == 0 else " ") + sentence(-i, 60), int(i % 3 == 0)) for i in range(600)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.fit(rows.select("doc_id", "text"), rows.filter("doc_id < 400").select("doc_id", "toxic"))
    scored = by_id(toxicity.toxicity_scores(rows.select("doc_id", "text"), model))
    right = [(scored[i]["score"] >= 0.5) == bool(label) for i, _, label in texts if i >= 400]
    assert np.mean(right) > 0.97
    unlabelled = toxicity.fit(rows.select("doc_id", "text"), rows.limit(0).select("doc_id", "toxic"))
    assert {r["score"] < 0.5 for r in toxicity.toxicity_scores(rows.select("doc_id", "text"), unlabelled).collect()} == {True}
    assert toxicity.toxicity_scores(empty, model).count() == 0


def test_lattice_sums_all_segmentations():
    lattice = Lattice.from_pieces({b"a": 3.0, b"b": 2.0, b"ab": 4.0, b"ba": 1.0, b"abab": 1.0, b"abababababab": 5.0})
    weight = dict(zip(lattice.keys.tolist(), range(len(lattice.keys))))

    def total(word: bytes, start: int = 0) -> float:
        if start == len(word):
            return float(np.exp(lattice.end))
        table = lattice.later if start else lattice.begin
        keys = [(n, piece_key(word[start:start + n])) for n in range(1, len(word) - start + 1)]
        return sum(np.exp(table[weight[k]]) * total(word, start + n) for n, k in keys if k in weight)

    some = [b"a", b"ab", b"ababab", b"c", b"abababababab", b"\0b"]
    assert np.allclose(lattice.log_probabilities(pa.array(some)), [np.log(total(w)) for w in some])


def test_long_words_are_scored_whole():
    lattice = Lattice.from_pieces({b"a": 3.0, b"ab": 4.0, b"abababababab": 5.0, b"bab": 2.0})
    weight = dict(zip(lattice.keys.tolist(), range(len(lattice.keys))))
    for word in (b"ab" * 150, b"ab" * 2048, b"ab" * 2048 + b"a", b"abb" * 4000):
        # Log probability of all that follows each place, from the end.
        after = [0.0] * (len(word) + 1)
        for i in range(len(word) - 1, -1, -1):
            table = lattice.later if i else lattice.begin
            ways = [table[weight[k]] + after[i + n] for n in range(1, min(12, len(word) - i) + 1) if (k := piece_key(word[i:i + n])) in weight]
            after[i] = float(np.logaddexp.reduce(ways))
        assert np.isclose(lattice.log_probabilities(pa.array([word]))[0], after[0] + lattice.end, rtol=1e-9)


def test_scores_of_documents(docs, empty):
    pieces = lm_scores.vocabulary_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = {i: [w.lower() for w in split(t)] + [None] for i, t in odd_texts().items()}
    seen = Counter(w for i, t in texts.items() if i % 2 for w in t)
    n, v = sum(seen.values()), len(seen)
    for i, row in by_id(lm_scores.score_documents(docs, F.col("doc_id") % 2 == 1, pieces)).items():
        base = sum(np.log10((seen[w] + 0.5) / (n + 0.5 * (v + 1))) for w in texts[i])
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(texts[i]), sum(w in seen for w in texts[i]), n)
        assert np.isclose(row["base_score"], base) and np.isfinite(row["score"]) and row["score"] < 0
    assert lm_scores.score_documents(empty, F.col("doc_id") % 2 == 1, pieces).count() == 0


def test_words_that_end_in_nul_are_words_of_their_own(spark):
    texts = ["a", "a\0", "a\0\0", "\0", "b"]
    assert len(set(words(pa.array(texts)).hashes.tolist())) == 5
    rows = spark.createDataFrame([(i, " ".join(x + end for x in "abcdefgh" * 5)) for i, end in enumerate(["", "\0"])], "doc_id long, text string")
    assert {r.n_removed for r in substring_dedup.without_repeats(rows).collect()} == {0}


def test_repeats_that_branch_and_run_on_are_removed_exactly(spark):
    """Passages that share stretches in many combinations, against all windows counted one by one."""
    draw = random.Random(3)
    blocks = [sentence(1000 + i, draw.choice([5, 20, 34, 35, 36, 50, 200])) for i in range(12)]
    texts = {i: " ".join(draw.choices(blocks, k=draw.randint(1, 6))) for i in range(150)}
    texts |= {200 + i: texts[3] for i in range(5)} | {300: "x y " * 100, 301: "x y " * 40, 302: " ".join(blocks)}
    own = {i: t.split() for i, t in texts.items()}
    seen = Counter(tuple(w[a:a + 35]) for w in own.values() for a in range(len(w) - 34))
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    found = {r.doc_id: r.kept_text for r in substring_dedup.without_repeats(df).collect()}
    for i, w in own.items():
        gone = {b for a in range(len(w) - 34) if seen[tuple(w[a:a + 35])] > 1 for b in range(a, a + 35)}
        assert found[i] == " ".join(x for b, x in enumerate(w) if b not in gone), i
