"""Corpus operators against brute-force versions, round trips and held-out labels.

All texts, labels and vectors are made up for these tests."""

import os
import random
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from caudal.llm import (byte_contexts, byte_pairs, languages, licenses, line_quality, mixing, near_duplicates, sharding,
                        sketches, vector_search)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, value string, id string, simhash string"
ODD = ["", None, " \t\n", "word", "Two Words", "naïve café — ok", "x" * 50_000, "a b c d e f " * 2000, "<|endoftext|> \0 tail",
       "same text here again", "same text here again"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(300)]
    made = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(150)]
    near = [made[0] + " " + w for w in words[:60]] + [made[1].replace(" ", "  ", 1).upper()]
    return ODD + made + near


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns with names that the operators use themselves, nulls, repeated texts and a repeated row."""
    rows = [(k, t, (None, "en", "de")[k % 3], None if k % 7 == 0 else f"s{k % 4}", None, "v", "i", "s") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [w for w in folded.replace("\t", " ").replace("\n", " ").split(" ") if w]


def _simhash(text):
    words = _words(text)
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    bits = Counter(k for s in shingles for k in range(64) if xxhash.xxh64_intdigest(s.encode(), 42) >> k & 1)
    return sum(1 << k for k, n in bits.items() if 2 * n > len(shingles))


@pytest.mark.parametrize("crowded", [2, 24])
def test_near_duplicate_groups_match_all_pairs(docs, texts, monkeypatch, crowded):
    monkeypatch.setattr(near_duplicates, "CROWDED", crowded)
    prints = [_simhash(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:  # labels spread until none changes
        new = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
        if new == group:
            break
        group = new
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(found) == len(texts) + 1
    assert {(r[0], r[1] % (1 << 64), r[2]) for r in found} == {(k, prints[k], group[k]) for k in range(len(texts))}
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r[0] for r in kept.collect()) == sorted(set(group))


def test_links_of_crowded_fingerprints_keep_all_groups(spark):
    rng = random.Random(1)
    near = {rng.getrandbits(64) & ~0xFF | k for k in range(256)} | {0x1234 ^ (1 << a) ^ (1 << b) for a in range(64) for b in range(a)}
    signed = [x - (1 << 64) if x >> 63 else x for x in near]
    found = near_duplicates.links(spark.createDataFrame([(x,) for x in signed], "simhash long")).collect()
    assert all(((u ^ v) % (1 << 64)).bit_count() <= 2 for u, v in found)
    parent = {x: x for x in signed}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for u, v in found:
        parent[root(u)] = root(v)
    wide = np.array(signed).view(np.uint64)
    for x in wide:
        for y in wide[np.bitwise_count(wide ^ x) <= 2]:
            assert root(int(x.view(np.int64))) == root(int(y.view(np.int64)))


def test_sketches_estimate_what_texts_share(spark, docs, texts):
    found = {r["doc_id"]: r for r in sketches.compare_with_edits(docs.dropDuplicates(["doc_id"])).collect()}
    for k, text in enumerate(texts):
        text, following = text or "", texts[(k + 1) % len(texts)] or ""
        moved = len(text) // 4
        assert found[k]["edited"] == text[:len(text) - moved] + following[:moved]
    assert found[9]["held"] == found[10]["held"] != []
    assert found[0]["held"] == found[2]["held"] == []
    long = [" ".join(str(k) for k in range(a, b)) for a, b in ((0, 4000), (2000, 3000))]
    pair = spark.createDataFrame([tuple(long)], "a string, b string").select(sketches.sketch(F.col("a")).alias("a"), sketches.sketch(F.col("b")).alias("b"))
    assert pair.select(sketches.containment(F.col("a"), F.col("b"))).first()[0] == 1.0
    assert abs(len(pair.first()["a"]) - 1000) < 150


def test_short_texts_are_found_in_long_ones(spark):
    short = [" ".join(f"w{k}x{i}" for i in range(6)) for k in range(40)]
    rows = [row for k, t in enumerate(short) for row in ((2 * k, t), (2 * k + 1, " ".join(map(str, range(k, k + 50))) + " " + t))]
    found = sketches.compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["text_near_next"] for r in found if r["doc_id"] % 2 == 0} == {1.0}


def test_byte_pairs_equal_the_library(docs, texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, vocabulary = Tokenizer.from_file(path), byte_pairs.read_vocabulary(path)
    for r in byte_pairs.decode(byte_pairs.encode(docs, vocabulary), vocabulary).collect():
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == library.encode(text, add_special_tokens=False).ids
        assert r["decoded"] == text
    rng = random.Random(5)
    odd = ["".join(rng.choices(["the", "a", "th", " ", "\n", "é", "'s", "12", "　", "!?"], k=60)) for _ in range(300)]
    assert vocabulary.encoder.encode(odd) == [e.ids for e in library.encode_batch(odd, add_special_tokens=False)]


def test_tokenizing_runs_one_python_process_in_a_task(spark, docs, texts):
    found = corpus_pipeline.tokenize(spark, docs, "")
    assert found._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    rows = found.collect()
    assert sorted(r["doc_id"] for r in rows) == sorted([*range(len(texts)), len(texts) - 1])
    assert all(r["exact"] and r["n_tokens"] == len(r["ids"]) for r in rows)


def test_licence_notices_survive_small_changes(spark):
    whole = licenses.NOTICES["GPL-3.0"][1]
    rows = [(1, "some words before\n" + whole.upper() + " and after"), (2, whole.replace("redistribute it", "copy it")), (3, whole[:80]), (4, None), (5, ""),
            (6, "x y z. Released under the MIT License. " * 3), (7, "released under the"), (7, "Licensed under CC BY-NC 4.0.")]
    found = {(r[0], r[1]): r for r in licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(found) == {(1, "GPL-3.0"), (2, "GPL-3.0"), (6, "MIT"), (7, "CC-BY-NC-4.0")}
    assert found[1, "GPL-3.0"]["contained"] == 1 > found[2, "GPL-3.0"]["contained"] >= 0.8
    assert found[1, "GPL-3.0"]["matched"] == whole.upper()


def _licences(text, notices=licenses.NOTICES):
    return {name for _, name in licenses.notices_in(pa.array([text]), licenses.sizes_of(notices))}


def test_short_and_further_licence_notices_are_found():
    assert _licences("Some Company 2020.\nALL RIGHTS RESERVED") == {"All rights reserved"}
    assert _licences("all rights were reserved") == _licences("all rights") == set()
    assert _licences("a b c d", {"one": ["c"], "two": ["b, c"], "four": ["a b c e"]}) >= {"two"}
    assert _licences("a b c d", {"one": ["d"], "two": ["b, c"], "four": ["a b c e"]}) == {"one", "two"}
    for text, name in {"This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
                       "This file is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL-2.0",
                       "Dedicated to the public under CC0 1.0 Universal": "CC0-1.0",
                       "This is free and unencumbered software released into the public domain.": "Unlicense"}.items():
        assert _licences("Read this first. " + text + " Then go on.") == {name}


def test_related_licences_are_told_apart():
    header = ("This program is free software{} you can redistribute it and/or modify it under the terms of the GNU {} Public License as published"
              " by the Free Software Foundation{} either version {} of the License, or (at your option) any later version.\n")
    texts = {"GPL-2.0": header.format(";", "General", ";", 2), "GPL-3.0": header.format(":", "General", ",", 3),
             "AGPL-3.0": header.format(":", "Affero General", ",", 3), "LGPL-3.0": header.format(":", "Lesser General", ",", 3)}
    for name, text in texts.items():
        assert _licences(text) == _licences(text.replace("redistribute it", "copy it")) == {name}
        for other, following in texts.items():
            assert _licences(text + following) == {name, other}
    assert _licences("This work is licensed under the GNU General Public License, version 2.") == {"GPL-2.0"}
    assert _licences("".join(texts.values()) + "Released under the MIT License.") == {*texts, "MIT"}


@pytest.mark.parametrize("rows", [1, 2, 3, 24, 1000])
def test_shards_are_a_permutation(spark, rows):
    df = spark.range(rows).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    found = sharding.shard_documents(df, 7, seed=rows).collect()
    slots = sorted((r["shard"], r["slot"]) for r in found)
    assert slots == sorted((k % 7, k // 7) for k in range(rows))
    assert sorted(sharding.shard_documents(df.repartition(3), 7, seed=rows).collect()) == sorted(found)


# Arrow memory that counts what it gives out; it has to outlive all that it gave.
WATCHED = pa.proxy_memory_pool(pa.default_memory_pool())


def test_a_block_holds_each_word_once_while_it_is_scored():
    B = byte_contexts
    # Made-up texts that all use the same words.
    text = B.canonical(pa.array([" ".join(f"w{k * 7919}" for k in range(20_000))]))
    pack = B._pack(id=pa.array([1]), text=B._documents(text), learn=np.array([True]))
    runs = np.unique(B.runs_of(text))
    values = B._pack_runs(runs, value=np.full(len(runs), -1, np.float32))
    table = pa.table({"word": pa.array([b"w0 "] + [None] * 41, pa.binary()), "n": pa.array([50] + [None] * 41, pa.int64()),
                      "packed": pa.array([None, values] + [pack] * 40, pa.binary()), "values": [False, True] + [False] * 40})
    usual = pa.default_memory_pool()
    pa.set_memory_pool(WATCHED)
    try:
        found = B.scored_block(table, 5.0)
    finally:
        pa.set_memory_pool(usual)
    assert WATCHED.max_memory() < 2.5 * 40 * len(text)
    tokens = 20_001
    assert found.to_pylist() == [{"id": 1, "n_tokens": tokens, "n_known": tokens, "score": -len(text),
                                  "base_score": pytest.approx((tokens - 1) * np.log10(40.1) + np.log10(50.1) - 5 * tokens)}] * 40


def test_byte_contexts_are_a_probability(docs, texts):
    text = np.concatenate([byte_contexts.canonical(pa.array([t])) for t in texts[:100]])
    runs, counts = np.unique(byte_contexts.runs_of(text), return_counts=True)
    stem = byte_contexts.levels(runs, counts.astype(float), range(byte_contexts.STEM + 1))
    contexts = np.unique(np.concatenate([runs[::200] >> 8, [0x0102030405, 0x0102036120]]))
    asked = np.union1d((contexts[:, None] << 8 | np.arange(256)).ravel(), runs)
    n = np.zeros(len(asked))
    n[np.searchsorted(asked, runs)] = counts
    value = 10 ** byte_contexts.log_probabilities(asked, n, stem)
    sums = [value[asked >> 8 == c].sum() for c in contexts]
    assert np.allclose(sums, 1)


def test_likelihood_base_matches_word_counts(docs, texts):
    learn = F.col("doc_id") % 5 != 0
    known = Counter(w for k, t in enumerate([*texts, texts[-1]]) if min(k, len(texts) - 1) % 5 for w in [*_words(t), None])
    total = sum(known.values())
    for r in byte_contexts.scored(docs, learn).collect():
        tokens = [*_words(texts[r["doc_id"]]), None]
        base = sum(log10((known[w] + 0.1) / (total + 0.1 * (len(known) + 1))) for w in tokens)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(known[w] > 0 for w in tokens), total)
        assert abs(r["base_score"] - base) < 1e-6 * max(1, abs(base)) and r["score"] < 0


def test_line_quality_tells_junk_from_prose(spark):
    rng = random.Random(2)
    def text(good):
        words = ["".join(rng.choices("etaoinsh", k=rng.randint(2, 8))) for _ in range(40)]
        return "\n".join(" ".join(w if good else w.upper() + "$$$" for w in words[a:a + 8]) for a in range(0, 40, 8))
    rows = [(k, text(k % 3 > 0), int(k % 3 > 0)) for k in range(240)] + [(900, None, None), (901, "", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    chain = line_quality.train(df, df.select("doc_id", "quality").filter("doc_id < 120"))
    found = {r["doc_id"]: r["quality_score"] for r in line_quality.scored(df, chain).collect()}
    assert all((found[k] >= 0.5) == (k % 3 > 0) for k in range(120, 240))
    assert 0 <= found[900] == found[901] <= 1


def test_languages_are_told_apart(spark):
    rng = random.Random(4)
    parts = {"aa": ["lo", "mi", "ra", "tu"], "bb": ["sch", "ung", "keit", "ver"]}
    rows = [(k, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(12)), lang) for k in range(200) for lang in [("aa", "bb")[k % 2]]]
    df = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !?", "bb"), (902, "lomi ratu", None)], "doc_id long, text string, lang string")
    found = {r["doc_id"]: (r["lang_pred"], r["lang_score"]) for r in languages.identified(df, languages.train(df.filter("doc_id % 4 != 0"))).collect()}
    assert all(found[k][0] == ("aa", "bb")[k % 2] for k in range(200))
    assert found[900] == found[901] == ("und", 0.0) and found[902][0] == "aa"


def test_nearest_vectors_match_all_products(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(700, 12)).round(2)
    vectors[100:300] = vectors[100]  # ties
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)] + [(1000, None), (1100, [float("nan")] * 12), (1200, [None] * 12), (1300, [1.0, float("inf")])]
    found = vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0, k=10).collect()
    whole = np.floor(1024 * vectors).astype(int)
    for q in range(0, 700, 100):
        score = whole @ whole[q]
        best = [k for k in np.lexsort((np.arange(700), -score)) if k != q][:10]
        assert [(r["vec_id"], r["score"]) for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] == [(k, score[k]) for k in best]
    assert len(found) == 70


def test_mix_meets_its_targets(spark):
    df = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.when(F.col("id") % 10 < 7, "x").otherwise("y").alias("source"),
                                    F.when(F.col("id") % 4 == 0, None).otherwise("en").alias("lang"))
    found = mixing.mixed(df, {"source": F.col("source"), "lang": F.col("lang")}, {"source": {"x": 0.5, "y": 0.5}, "lang": {"en": 0.8, "unknown": 0.2}}, 0.4)
    kept = found.filter("mix.kept")
    n = kept.count()
    assert abs(n / 30_000 - 0.4) < 0.02
    assert abs(kept.filter("source = 'x'").count() / n - 0.5) < 0.02 and abs(kept.filter("lang is null").count() / n - 0.2) < 0.02


def test_mix_keeps_languages_without_a_target(spark):
    df = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"),
                                    F.when(F.col("id") % 10 == 0, None).when(F.col("id") % 10 == 1, "it").when(F.col("id") % 10 < 8, "en")
                                     .when(F.col("id") % 10 == 8, "de").otherwise("xx").alias("lang"))
    targets = {"lang": {"en": 0.75, "de": 0.25, "fr": 0.5, "xx": 0}}
    found = mixing.mixed(df, {"lang": F.col("lang")}, targets, 0.3).filter("mix.kept").groupBy("mix.lang").count().collect()
    share = {lang: n / 6000 for lang, n in found}
    assert set(share) == {"unknown", "it", "en", "de"}
    assert all(abs(share[lang] - s) < 0.02 for lang, s in {"unknown": 0.1, "it": 0.1, "en": 0.6, "de": 0.2}.items())
    only = mixing.mixed(df.filter("lang is null"), {"lang": F.col("lang")}, targets, 0.3).filter("mix.kept").count()
    assert abs(only / 2000 - 0.3) < 0.05


def test_recognised_language_fills_a_missing_label(spark):
    rng = random.Random(6)
    parts = {"aa": ["lo", "mi", "ra", "tu"], "bb": ["sch", "ung", "keit", "ver"]}
    rows = [(k, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(12)), None if k >= 190 else lang) for k in range(200) for lang in [("aa", "bb")[k % 2]]]
    kept = corpus_pipeline.keep_identified(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert kept.columns == ["doc_id", "text", "lang"]
    assert {r["doc_id"]: r["lang"] for r in kept.filter("doc_id >= 190").collect()} == {k: ("aa", "bb")[k % 2] for k in range(190, 200)}


def test_empty_tables_give_empty_results(empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary = byte_pairs.read_vocabulary(path)
    labels = empty.select("doc_id", F.lit(1).alias("quality"))
    results = [near_duplicates.near_duplicate_groups(empty), near_duplicates.without_near_duplicates(empty), sketches.compare_with_edits(empty),
               byte_pairs.decode(byte_pairs.encode(empty, vocabulary), vocabulary), licenses.license_notices(empty), sharding.shard_documents(empty),
               byte_contexts.scored(empty, F.lit(True)), line_quality.scored(empty, line_quality.train(empty, labels)),
               languages.identified(empty, languages.train(empty)), mixing.mixed(empty, {"source": F.col("source")}, {"source": 0.5}),
               vector_search.nearest(empty.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding")), F.lit(True))]
    assert [df.count() for df in results] == [0] * len(results)


def test_row_operators_take_nulls_and_clashing_columns(docs, texts):
    chain = line_quality.train(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    for df in (line_quality.scored(docs, chain), languages.identified(docs, languages.train(docs)), mixing.mixed(docs, {"source": F.col("source")}, {"source": 0.5}),
               sharding.shard_documents(docs)):
        assert df.count() == len(texts) + 1
