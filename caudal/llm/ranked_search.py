"""The best documents for each of a set of queries, ranked by their words.

A document's *impact* for a word grows with how often it holds the word, and falls with the
document's length and with the number of documents that hold the word. Its score for a query
is the sum of the impacts of the query's words. All of it is whole-number arithmetic, so equal
documents have equal scores on any machine.

To avoid scoring every document for every query, each document's impacts are folded into a
short sketch: words are hashed to places, and a place keeps the greatest impact that falls on
it. Looking up a query's words there gives at least the true score, and one matrix product
does so for a block of documents and all queries. Documents are then scored exactly by falling
bound, until no bound reaches the worst score still in the result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.llm.text import buffer_of, prepare_texts, slices, stored, stretches

# Letters and digits of ASCII, and every other character beyond it.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
# Queries answered in one pass, documents in a block, places of a sketch, bytes hashed at once.
QUERIES, BLOCK_DOCS, PLACES, WINDOW = 1_000, 1_024, 512, 1 << 20
BASE = 0x9E3779B97F4A7C15

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32
_IN_WORD = np.array([c >= 0x80 or chr(c).isalnum() for c in range(256)])


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _hashes(text: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each stretch of ``text``, from one running sum over all of it."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((text.astype(np.uint64) + np.uint64(1)) * _powers(BASE, len(text)))])
    return (sums[ends] - sums[begins]) * _powers(pow(BASE, -1, 1 << 64), len(text) + 1)[begins]


@dataclass(frozen=True)
class Words:
    """The queries' distinct words, found in texts by hash and then compared byte by byte."""

    text: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, words: list[str]) -> Words:
        """Words take their places by hash: word number k is the k-th of :attr:`hashes`."""
        raw = [w.encode() for w in words]
        text = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
        ends = np.cumsum([len(w) + 1 for w in raw]) - 1
        begins = ends - [len(w) for w in raw]
        hashes = _hashes(text, begins, ends)
        order = np.argsort(hashes)
        return cls(text, begins[order], ends[order], hashes[order])

    def strings(self) -> list[str]:
        held = self.text.tobytes()
        return [held[a:b].decode() for a, b in zip(self.begins.tolist(), self.ends.tolist(), strict=True)]

    def found(self, text: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which stretches of ``text`` are one of the words, and which."""
        hashes = _hashes(text, begins, ends)
        word = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        size = ends - begins
        at = np.flatnonzero((self.hashes[word] == hashes) & (self.ends[word] - self.begins[word] == size))
        word, size = word[at], size[at]
        same = text[stretches(begins[at], size)] == self.text[stretches(self.begins[word], size)]
        fine = np.logical_and.reduceat(same, np.cumsum(size) - size) if len(at) else np.zeros(0, bool)
        return at[fine], word[fine]


def _windows(in_word: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of about ``WINDOW`` bytes that cut no word; the text ends outside a word."""
    first = 0
    while first < len(in_word):
        last = min(first + WINDOW, len(in_word))
        last += int(np.argmin(in_word[last:])) if last < len(in_word) else 0
        yield first, last
        first = last


def word_counts(docs: DataFrame, words: Words, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``id``, ``n`` (all its words, with repeats), the numbers of ``words`` that it
    holds (``held``) and how often (``times``)."""
    prepare_texts(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        size = len(words.hashes)
        for part in (part for batch in batches for part in slices(batch)):
            data, starts = buffer_of(part.column("text"))
            rows = part.num_rows
            ends_of = starts[1:] + np.arange(rows)
            text = np.full(len(data) + rows, 0x20, np.uint8)
            of_text = np.ones(len(text), bool)
            of_text[ends_of] = False
            text[of_text] = _FOLD[data]
            total, keys, times = np.zeros(rows, np.int64), [], []
            in_word = _IN_WORD[text]
            for a, b in _windows(in_word):
                change = np.flatnonzero(np.diff(in_word[a:b], prepend=False, append=False))
                begins, ends = change[::2], change[1::2]
                doc = np.searchsorted(ends_of, begins + a)
                total += np.bincount(doc, minlength=rows)
                at, word = words.found(text[a:b], begins, ends)
                key, count = np.unique(doc[at] * size + word, return_counts=True)
                keys.append(key)
                times.append(count)
            key, back = np.unique(np.concatenate(keys), return_inverse=True)
            count = np.bincount(back, np.concatenate(times), len(key)).astype(np.int64)
            ends = pa.array(np.searchsorted(key, np.arange(rows + 1) * size).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(total), pa.ListArray.from_arrays(ends, pa.array((key % size).astype(np.int32))),
                 pa.ListArray.from_arrays(ends, pa.array(count))], ["id", "n", "held", "times"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, n long, held array<int>, times array<long>")


class Ranking:
    """The best documents so far for every query, and the search for better ones."""

    def __init__(self, weights: np.ndarray, queries: list[np.ndarray], k: int):
        self.weights, self.k = weights, k
        self.asks = np.zeros((len(queries), len(weights)), bool)
        for q, words in enumerate(queries):
            self.asks[q, words] = True
        self.place = (np.arange(len(weights)) * 0x9E3779B1 >> 7) % PLACES
        self.lookup = np.zeros((PLACES, len(queries)))
        for q, words in enumerate(queries):
            np.add.at(self.lookup[:, q], self.place[words], 1)
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        self.least = np.ones(len(queries))  # the score that a document must reach

    def offer(self, q: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.best[q][0], ids]), np.concatenate([self.best[q][1], scores])
        first = np.lexsort((ids, -scores))[:self.k]
        first = first[scores[first] > 0]
        self.best[q] = ids[first], scores[first]
        if len(first) == self.k:
            self.least[q] = scores[first[-1]]

    def search(self, ids: np.ndarray, length: np.ndarray, ends: np.ndarray, words: np.ndarray, times: np.ndarray) -> None:
        """Take a block of documents into account: their ids and length factors, and the words of
        all of them in a row, document i's up to ``ends[i]``."""
        sizes = np.diff(ends, prepend=0)
        begins, doc = ends - sizes, np.repeat(np.arange(len(ids)), sizes)
        impact = self.weights[words] * (1_000_000_000 * times // (1000 * times + 8 * length[doc]))
        sketch = np.zeros((len(ids), PLACES))
        rising = np.argsort(impact, kind="stable")  # the last value written to a place stays
        sketch[doc[rising], self.place[words[rising]]] = impact[rising]
        bounds = sketch @ self.lookup
        for q in np.flatnonzero(bounds.max(0) >= self.least):
            bound = bounds[:, q]
            left = np.flatnonzero(bound >= self.least[q])
            left, step = left[np.argsort(-bound[left], kind="stable")], 2 * self.k
            while len(left) and bound[left[0]] >= self.least[q]:
                now, left, step = left[:step], left[step:], 2 * step
                now = now[bound[now] >= self.least[q]]
                at = stretches(begins[now], sizes[now])
                self.offer(q, ids[now], np.add.reduceat(impact[at] * self.asks[q, words[at]], np.cumsum(sizes[now]) - sizes[now]))


def _answered(docs: DataFrame, items: list, k: int, id_col: str, text_col: str) -> DataFrame:
    """Up to ``k`` documents per task and item (id and text), each item numbered in ``q``."""
    asked = [set(words_of(text)) for _, text in items]
    words = Words.of(sorted(set().union(*asked)) or ["-"])
    number = {w: n for n, w in enumerate(words.strings())}
    index = stored(word_counts(docs, words, id_col, text_col), "word_counts")
    n_docs, n_words = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(number))
    for word, count in index.select(F.explode("held").alias("w")).groupBy("w").count().collect():
        holding[word] = count
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding])
    shared = docs.sparkSession.sparkContext.broadcast((weights, [np.array(sorted(map(number.get, a)), np.int64) for a in asked]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(*shared.value, k)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_DOCS):
                part = batch.slice(at, BLOCK_DOCS)
                held = part.column("held")
                length = 10 + 90 * part.column("n").to_numpy() * n_docs // n_words
                ends = held.offsets.to_numpy()[1:].astype(np.int64) - held.offsets[0].as_py()
                ranking.search(part.column("id").to_numpy(), length, ends, held.flatten().to_numpy(), part.column("times").flatten().to_numpy())
        for q, (ids, scores) in enumerate(ranking.best):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), q)), pa.array(ids), pa.array(scores)], ["q", "id", "score"])

    return index.filter("id is not null and size(held) > 0").mapInArrow(run, "q long, id long, score long")


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` documents of highest score above 0 for every row of ``queries``.

    Columns: ``query_id``, ``rank`` from 1, ``id_col`` and ``score``; equal scores go to the smaller
    id. Ids are whole numbers. Null and empty texts have no words: such a query has no results.
    Documents without id count for the statistics, but are no results; repeated rows are
    documents of their own. Rows of ``queries`` with equal ids are answered one by one. An
    empty table on either side gives an empty result; other columns are ignored."""
    spark = docs.sparkSession
    found = spark.createDataFrame([], f"`{query_id}` long, rank int, `{id_col}` long, score long")
    # Each pass over the documents answers a bounded number of queries.
    for items in batched(queries.select(query_id, query_text).toLocalIterator(), QUERIES):
        rank = F.row_number().over(Window.partitionBy("q").orderBy(F.desc("score"), "id"))
        names = F.array(*[F.lit(i).cast("long") for i, _ in items])
        best = _answered(docs, items, k, id_col, text_col).withColumn("rank", rank).filter(F.col("rank") <= k)
        found = found.unionByName(best.select(F.get(names, F.col("q").cast("int")).alias(query_id), "rank",
                                              F.col("id").alias(id_col), "score"))
    return found
