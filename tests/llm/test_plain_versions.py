"""Sketches, raking, line labels, languages and vector search against plain versions.

All texts, labels and vectors are made up for these tests."""

import random
import struct
from itertools import product

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from caudal.llm import jobs, languages, line_quality, mixing, sketches, vector_search


def _sketch(text):
    words = [xxhash.xxh64_intdigest(w.encode(), 42) for w in text.replace("\t", " ").replace("\n", " ").split(" ") if w]
    found = set()
    for k in range(max(len(words) - 4, min(len(words), 1))):
        h = 42
        for word in words[k:k + 5]:
            h = xxhash.xxh64_intdigest(struct.pack("<Q", word), h)
        found.add(h >> 32)
    signed = {v - (1 << 32) if v >> 31 else v for v in found}
    return {v for v in signed if v < -(1 << 31) + (1 << 30)} or {min(signed)} if signed else set()


def test_likeness_follows_from_the_fingerprints(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefg", k=rng.randint(1, 6))) for _ in range(200)]
    texts = ["", None, "one", "a b\tc", *(" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(80))]
    texts += [texts[10] + " " + texts[11], texts[11]]
    rows = sketches.compare_with_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    held = {r.doc_id: _sketch(r.text) for r in rows}

    def likeness(a, b):
        least = min(len(a), len(b))
        return len(a & b) / least if least else float(len(a) == len(b))

    for r in rows:
        assert r.held == sorted(held[r.doc_id]) and r.edited_held == sorted(_sketch(r.edited))
        assert r.near_edited == pytest.approx(likeness(held[r.doc_id], set(r.edited_held)))
        assert r.near_next == pytest.approx(likeness(held[r.doc_id], held[(r.doc_id + 1) % len(texts)]))


def test_raking_equals_a_plain_loop(spark):
    rng = np.random.default_rng(3)
    tokens = rng.integers(1, 1000, (3, 4)).astype(float)
    rows = [(f"s{i}", f"l{j}", int(tokens[i, j])) for i in range(3) for j in range(4)]
    wanted = {"s": np.array([0.2, 0.5, 0.3]), "l": np.array([0.4, 0.3, 0.2, 0.1])}
    found = mixing.raked(spark.createDataFrame(rows, "s string, l string, tokens long"),
                         {side: {f"{side}{k}": v for k, v in enumerate(share)} for side, share in wanted.items()}, keep=0.2, tolerance=1e-7)
    p = np.full((3, 4), 0.2)
    for _ in range(2000):
        for axis, share in ((1, wanted["s"]), (0, wanted["l"])):
            factor = share * 0.2 * tokens.sum() / (tokens * p).sum(axis)
            p = np.minimum(1, p * (factor[:, None] if axis else factor))
    got = {(r.s, r.l): r.probability for r in found.collect()}
    assert np.allclose([[got[f"s{i}", f"l{j}"] for j in range(4)] for i in range(3)], p, atol=1e-4)


def test_mix_takes_columns_of_any_name(spark):
    rows = [(k, "a b c", f"s{k % 2}", 0.5, 1, "c") for k in range(100)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, probability double, tokens int, cell string")
    found = mixing.mixed(df, {"source": F.col("source")}, {"source": 0.5}, keep=0.5)
    assert found.columns == [*df.columns, "mix"] and found.filter("probability = 0.5 and abs(mix.probability - 0.5) < 0.01").count() == 100


def test_line_marginals_equal_a_listing_of_all_labellings():
    rng = np.random.default_rng(4)
    per_text, figures = np.array([3, 1, 5]), rng.normal(size=(9, 4))
    chain = line_quality.Chain(rng.normal(size=4), rng.normal(size=(2, 2)))
    by_line, moved, _ = line_quality.marginals(chain, figures, per_text)
    first, moves = 0, np.zeros((2, 2))
    for n in per_text:
        weight, good = 0.0, np.zeros(n)
        steps = np.zeros((2, 2))
        for labels in product((0, 1), repeat=int(n)):
            score = sum(figures[first + k] @ chain.lines for k in range(n) if labels[k]) + sum(chain.moves[a, b] for a, b in zip(labels, labels[1:]))
            weight += np.exp(score)
            good += np.exp(score) * np.array(labels)
            for a, b in zip(labels, labels[1:]):
                steps[a, b] += np.exp(score)
        assert np.allclose(by_line[first:first + n, 1], good / weight)
        moves += steps / weight
        first += n
    assert np.allclose(moved, moves)


def test_line_sample_keeps_to_its_bounds(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(line_quality, "fit", lambda figures, per_text, good: seen.append(per_text.sum()) or line_quality.Chain(np.zeros(28), np.zeros((2, 2))))
    df = spark.createDataFrame([(k % 50, "a line\n" * 9 + "last", k % 2) for k in range(100)], "doc_id long, text string, quality int")
    for sample, lines, expected in ((20, 10_000, 200), (50, 95, 90), (1000, 10_000, 500)):
        line_quality.train(df, df, sample, lines)
        assert seen[-1] == expected


def test_rare_languages_are_learned(spark, monkeypatch):
    monkeypatch.setattr(languages, "SHARE", 40)
    rng = random.Random(5)
    parts = {"aa": ["lo", "mi", "ra", "tu"], "bb": ["sch", "ung", "keit", "ver"], "cc": ["xqu", "zzo", "ypp", "wkk"]}
    rows = [(k, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(12)), lang)
            for k in range(3000) for lang in ["cc" if k % 100 == 0 else ("aa", "bb")[k % 2]]]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = languages.identified(df, languages.train(df, sample=120))
    assert found.filter("lang = lang_pred").count() > 2900 and found.filter("lang = 'cc' and lang_pred = 'cc'").count() == 30


@pytest.mark.parametrize("scale", [0.1, 100, 1e5, 1e14])
def test_nearest_vectors_of_any_size(spark, scale):
    rng = np.random.default_rng(6)
    vectors = np.abs(rng.normal(size=(1500, 16))) * scale
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(0, rows[0][1]), (100, rows[100][1]), (7, rows[7][1]), (7, rows[7][1])]  # repeated rows
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest(df, F.col("vec_id") % 100 == 0, k=10).collect()
    whole = [[min(int(np.floor(1024 * x)), vector_search.GREATEST) for x in v] for v in vectors.tolist()]
    for q in range(0, 1500, 100):
        score = [min(sum(a * b for a, b in zip(v, whole[q])), (1 << 63) - 1) for v in whole]
        best = [k for k in sorted(range(1500), key=lambda k: (-score[k], k)) if k != q][:10]
        assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == [(k, score[k]) for k in best]


def test_held_out_rows_and_column_types(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    for job, parts, rest in ((jobs.line_quality_scores, 3, 1), (jobs.document_languages, 4, 2), (jobs.text_likelihood, 10, 0)):
        found = job(spark, source)
        wrong = found.filter(F.col("held_out") != (F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == rest))
        assert dict(found.dtypes)["score"] == "double" and wrong.count() == 0
    prints = jobs.document_fingerprints(spark, source)
    assert prints.filter("fingerprint not rlike '^([0-9a-f]{8})*$' or length(edited_sha256) <> 64 or near_next not between 0 and 1").count() == 0
    groups = jobs.simhash_near_duplicates(spark, source)
    assert groups.dtypes == [("doc_id", "bigint"), ("fingerprint", "string"), ("component_id", "bigint")]
    assert groups.filter("fingerprint not rlike '^[0-9a-f]{16}$' or component_id > doc_id").count() == 0
