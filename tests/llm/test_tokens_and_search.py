"""Token files, token alignment and ranked search against brute-force versions.

All texts are made up for these tests."""

import os
import random
import re
import struct
from collections import Counter, defaultdict
from hashlib import sha256
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from caudal.llm import jobs, ranked_search, token_alignment, token_files

SCHEMA = "doc_id long, text string, ids string, start string, key string, n long, q string, id string"
ODD = ["", None, " ", " \t\n", "word", "Two  Words ", "a\n b\n  c \n\n d", "a  b   c\x1c d", "naïve café — ok", "x" * 50_000, "▁a b",
       "a b c d e f " * 2000, "<|endoftext|> \0 <s> tail<|startoftext|>", "漢字かな交じり文 " * 30, "don't DON'T", "same text", "same text", "same text",
       "👩‍👩‍👧 é"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgéß1.", k=rng.randint(1, 9))) for _ in range(400)]
    return ODD + [" ".join(rng.choices(words, k=rng.randint(1, 150))) for _ in range(150)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns with names that the operators use themselves, gaps between ids, and a repeated row."""
    rows = [(3 * k - 20, t, "i", "s", "k", None, "q", "x") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# ---- token files -------------------------------------------------------------------------

@pytest.mark.parametrize("numbers", [[], [0], [7], [0, 0, 0], [5] * 300, [*range(1000)], [2**62, 2**62 + 1],
                                     np.cumsum(np.random.default_rng(1).integers(0, 5000, 3000)).tolist()])
def test_ascending_sequence_gives_back_every_number(numbers):
    held, rest = token_files.Ascending.read(memoryview(token_files.Ascending.of(np.array(numbers, np.uint64)).to_bytes() + b"tail"))
    assert bytes(rest) == b"tail"
    assert held.between(0, len(numbers)).tolist() == numbers
    assert [held[i] for i in range(0, len(numbers), 37)] == numbers[::37]
    assert held.between(len(numbers) // 3, len(numbers) // 2).tolist() == numbers[len(numbers) // 3:len(numbers) // 2]


def test_boundaries_take_little_space():
    ends = np.cumsum(np.random.default_rng(2).integers(1, 2000, 100_000))
    assert len(token_files.Ascending.of(ends).to_bytes()) < 13 / 8 * len(ends)


def _encoded(texts):
    library = Tokenizer.from_file(_path("word_bpe_49k.json"))
    return [e.ids + [1] for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("part_ids", [1 << 28, 500])
def test_token_files_hold_the_tokens_of_the_library(docs, texts, tmp_path, monkeypatch, part_ids):
    monkeypatch.setattr(token_files, "PART_IDS", part_ids)
    tokenizer = token_files.WordTokenizer(_path("word_bpe_49k.json"), 1)
    rows = token_files.write_token_files(docs, tokenizer, str(tmp_path / "ids")).collect()
    ids = _encoded([*texts, texts[-1]])
    starts = np.cumsum([0, *map(len, ids)]).tolist()
    assert sorted(map(tuple, rows)) == [(3 * min(k, len(texts) - 1) - 20, starts[k], i) for k, i in enumerate(ids)]
    sums = token_files.checksums(token_files.read_token_files(docs.sparkSession, str(tmp_path / "ids"))).collect()
    assert {r.start: r.ids_crc32 for r in sums} == {s: crc32(struct.pack(f"<{len(i)}I", *i)) for s, i in zip(starts, ids)}


def test_words_are_learned_once_whatever_case_and_mark_they_come_with():
    tokenizer = token_files.WordTokenizer(_path("word_bpe_49k.json"), 1)
    # Made up so that a careless cut or lower-casing would change the tokens.
    texts = ["Word word, word. Word!\nword", None, "J\u030c I\u0307 A\u030a. a,\u0338b", "<|ENDOFTEXT|> x<|endoftext|>. Y", "It's O'S 3.14,15 ...So?!", ""]
    ids, sizes = tokenizer.encode(pa.array(texts))
    assert np.split(ids, np.cumsum(sizes)[:-1])[0].tolist() == _encoded(texts)[0]
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == _encoded(texts)
    tokenizer.forget()
    tokenizer.encode(pa.array(texts[:1]))
    assert set(tokenizer.known) == {"word", ",", ".", "!"}


def test_token_files_without_ids_or_rows(spark, empty, tmp_path):
    tokenizer = token_files.WordTokenizer(_path("word_bpe_49k.json"), 1)
    assert token_files.write_token_files(empty, tokenizer, str(tmp_path / "none")).count() == 0
    rows = spark.createDataFrame([(None, "b"), (4, "c"), (None, "a")], "doc_id long, text string")
    found = token_files.write_token_files(rows, tokenizer, str(tmp_path / "some")).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, 4] and [r.start for r in found] == [0, 2, 4]
    with pytest.raises(Exception, match="choose another folder"):
        token_files.write_token_files(rows, tokenizer, str(tmp_path / "some"))


# ---- token alignment ---------------------------------------------------------------------

def _groups(text):
    """Groups of two whole encodings, by listing where tokens end; None if one is not exact."""
    a = Tokenizer.from_file(_path("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=_path("piece_bpe_32k.model"))
    letter = token_alignment._letters()

    def run(text):
        if not text:
            return None
        ours, theirs = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        held = ([bytes(letter[c] for c in a.id_to_token(n)) for n in ours],
                [bytes([int(b.id_to_piece(n)[3:5], 16)]) if b.is_byte(n) else b.id_to_piece(n).replace("▁", " ").encode() for n in theirs])
        if any(b"".join(h) != (" " + text).encode() for h in held):
            return None
        ends = [np.cumsum([len(t) for t in h]) for h in held]
        cuts = np.intersect1d(*ends)
        found = defaultdict(lambda: ([], []))
        for side, ids in enumerate((ours, theirs)):
            for n, end in zip(ids, ends[side]):
                found[int(np.searchsorted(cuts, end))][side].append(n)
        return [found[g] for g in range(len(cuts))]

    return run(text)


def test_alignments_match_a_listing_of_all_links(docs, texts):
    every = [*texts, texts[-1]]
    groups = [_groups(t) for t in every]
    links = [[(x, y) for ours, theirs in g or [] for x in ours for y in theirs] for g in groups]
    count = Counter(pair for found in links for pair in set(found))
    most = defaultdict(int)
    for (x, _), n in count.items():
        most[x] = max(most[x], n)
    wanted = []
    for k, (g, found) in enumerate(zip(groups, links)):
        text = ";".join(",".join(map(str, o)) + "|" + ",".join(map(str, t)) for o, t in g or [])
        wanted.append((3 * min(k, len(texts) - 1) - 20, sum(len(o) for o, _ in g or []), sum(len(t) for _, t in g or []), len(g or []), len(found),
                       sum(count[p] == most[p[0]] for p in found), sum(count[p] for p in found), sha256(text.encode()).hexdigest() if g else ""))
    tokenizers = token_alignment.Tokenizers(_path("byte_bpe_50k.json"), _path("piece_bpe_32k.model"))
    rows, counts = token_alignment.alignments(docs, tokenizers)
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, rows.select(names).collect())) == sorted(wanted)
    assert {(r.a, r.b): r.docs for r in counts.collect()} == count


def test_alignments_of_no_documents(empty):
    tokenizers = token_alignment.Tokenizers(_path("byte_bpe_50k.json"), _path("piece_bpe_32k.model"))
    rows, counts = token_alignment.alignments(empty, tokenizers)
    assert rows.count() == counts.count() == 0


# ---- ranked search -----------------------------------------------------------------------

def _ranked(docs, queries, k):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text):
        return pattern.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))

    held = [(i, Counter(terms(t))) for i, t in docs]
    df = Counter(t for _, c in held for t in c)
    n, words = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    out = []
    for q, text in queries:
        scores = []
        for i, c in held:
            m = 10 + 90 * c.total() * n // words
            score = sum(floor(1000 * log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if t in c)
            if score > 0:
                scores.append((-score, i))
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k])]
    return out


@pytest.mark.parametrize("places, window, at_once", [(512, 1 << 20, 1000), (3, 100, 7)])
def test_ranked_search_matches_scoring_all_documents(spark, docs, texts, monkeypatch, places, window, at_once):
    monkeypatch.setattr(ranked_search, "PLACES", places)
    monkeypatch.setattr(ranked_search, "WINDOW", window)
    monkeypatch.setattr(ranked_search, "QUERIES", at_once)
    queries = [(k, t[:200] if t else t) for k, t in enumerate(texts[:40])]
    asked = spark.createDataFrame([(*q, 0) for q in queries], "item_id long, text string, doc_id long")
    rows = ranked_search.best_documents(docs, asked, k=5)
    held = [(3 * k - 20, t) for k, t in enumerate(texts)]
    assert sorted(map(tuple, rows.collect())) == sorted(_ranked([*held, held[-1]], queries, 5))


def test_ranked_search_of_nothing(spark, docs, empty):
    asked = spark.createDataFrame([(1, "word"), (2, None)], "item_id long, text string")
    assert ranked_search.best_documents(empty, asked).count() == 0
    assert ranked_search.best_documents(docs, asked.limit(0)).count() == 0


# ---- the jobs ----------------------------------------------------------------------------

def test_jobs_return_their_columns(spark, data_dir, fresh_lake):
    source = os.path.join(data_dir, "sf0.001")
    total = spark.read.parquet(f"{source}/documents.parquet").count()
    files = jobs.corpus_token_files(spark, source)
    assert files.dtypes == [("doc_id", "bigint"), ("start", "bigint"), ("n_tokens", "bigint"), ("ids_crc32", "bigint")]
    aligned = jobs.token_alignments(spark, source)
    assert dict(aligned.dtypes) == {"doc_id": "bigint", "groups_sha256": "string"} | dict.fromkeys(
        ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"], "bigint")
    assert files.count() == aligned.count() == total
    assert jobs.benchmark_sources(spark, source).dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
