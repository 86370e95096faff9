"""Which tokens of two tokenizers stand for the same text, and how often across a corpus.

Two encodings of a text are cut wherever a token of both ends at the same byte. Inside such a
group every token of one tokenizer is linked to every token of the other. A pair of token ids
counts the documents that hold it linked.

Documents are shuffled by their full text, so each distinct text is encoded and aligned once;
its pairs count as often as the text occurs, and its measures are joined back to all documents
that carry it. Aligned texts are kept in blocks that name each of their pairs once. Only these
names travel to the counts and back, many times fewer than the links of the texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.llm.text import prepare_texts, slices, stored, stretches

# A word starts at a space after a visible character: no token of either tokenizer spans that place.
WORD_START = re.compile(r" (?<=\S )")
BLANKS = [c for c in map(chr, range(0x3001)) if c.isspace()]
# Words that a task remembers before it starts afresh, and that it encodes in one piece.
REMEMBERED, WORDS_AT_ONCE = 500_000, 100
FIGURES = ("n_a", "n_b", "n_groups", "n_links")
BLOCK = ("block long, keys array<binary>, copies array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, "
         "n_links array<long>, groups array<string>, pairs array<long>, docs array<long>, link_ends array<int>, "
         "link_pairs array<int>, link_times array<long>")
MEASURES = "key binary, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def words_of(text: str) -> list[str]:
    """The words of a text, each without the one space before it."""
    odd = text.startswith(" ") or any(blank + " " in text for blank in BLANKS)
    return WORD_START.split(text) if odd else text.split(" ")


def _letters() -> dict[str, int]:
    """The letters of a byte-level vocabulary: printable ones stand for their own byte, those
    from U+0100 on for the other bytes in order."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = (b for b in range(256) if b not in shown)
    return {chr(b): b for b in shown} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


def _by_id(held: dict[int, bytes]) -> np.ndarray:
    out = np.full(max(held) + 1, b"", object)
    for n, value in held.items():
        out[n] = value
    return out


@dataclass
class Alignments:
    """Alignments of some words. ``figures``: tokens, groups and links of each; ``groups``: its
    groups as text; its links are the next ``sizes`` of ``pairs`` (two ids in one number), each
    found ``times`` times. A word whose tokens do not give back its bytes is not ``exact``."""

    figures: np.ndarray
    groups: list[str]
    exact: np.ndarray
    sizes: np.ndarray
    pairs: np.ndarray
    times: np.ndarray

    def __add__(self, other: Alignments) -> Alignments:
        return Alignments(*(a + b if isinstance(a, list) else np.concatenate([a, b])
                            for a, b in zip(vars(self).values(), vars(other).values(), strict=True)))


NOTHING = Alignments(np.zeros((0, 4), np.int64), [], np.zeros(0, bool), *(np.zeros(0, np.int64) for _ in range(3)))


def _counted(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, id and count of every distinct id in a group."""
    found, times = np.unique(group << 32 | ids, return_counts=True)
    return found >> 32, found & 0xFFFFFFFF, times


def align(ours: np.ndarray, our_ends: np.ndarray, theirs: np.ndarray, their_ends: np.ndarray, word_ends: np.ndarray) -> Alignments:
    """Align two encodings of the same words, all in a row, given where each token and word ends."""
    cuts = np.intersect1d(our_ends, their_ends, assume_unique=True)
    word, n = np.searchsorted(word_ends, cuts), len(word_ends)
    a, b = np.searchsorted(cuts, our_ends), np.searchsorted(cuts, their_ends)
    many_a, many_b = np.bincount(a, minlength=len(cuts)), np.bincount(b, minlength=len(cuts))
    figures = np.column_stack([np.bincount(word, w, n) for w in (many_a, many_b, None, many_a * many_b)]).astype(np.int64)
    # Groups as text: ids in order, our side of each group first, each with the mark that follows it.
    written = np.empty(len(a) + len(b), object)
    last_a, last_b = np.diff(a, append=-1) != 0, np.diff(b, append=-1) != 0
    closes = last_b & (np.diff(word, append=-1) != 0)[b]
    for ids, marks, at in ((ours, last_a * 1, np.arange(len(a)) + (np.cumsum(many_b) - many_b)[a]),
                           (theirs, last_b * 2 + closes, np.arange(len(b)) + np.cumsum(many_a)[b])):
        kinds, back = np.unique(ids * 4 + marks, return_inverse=True)
        written[at] = np.array([f"{k >> 2}{',|;\n'[k & 3]}" for k in kinds.tolist()], object)[back]
    groups = "".join(written.tolist()).split("\n")[:-1]
    # Within a group, each distinct id of ours meets each of theirs once.
    (in_a, id_a, times_a), (in_b, id_b, times_b) = _counted(a, ours), _counted(b, theirs)
    partners = np.bincount(in_b, minlength=len(cuts))
    at = stretches((np.cumsum(partners) - partners)[in_a], partners[in_a])
    pairs = np.repeat(id_a << 32, partners[in_a]) | id_b[at]
    return Alignments(figures, groups, np.ones(n, bool), np.bincount(word[in_a], partners[in_a], n).astype(np.int64),
                      pairs, np.repeat(times_a, partners[in_a]) * times_b[at])


class Tokenizers:
    """A byte-level tokenizer of the ``tokenizers`` library and a ``sentencepiece`` model with byte
    fallback, which puts a space before each text by itself."""

    def __init__(self, ours: str, theirs: str):
        with open(ours, encoding="utf-8") as a, open(theirs, "rb") as b:
            self.files = a.read(), b.read()

    def __getstate__(self) -> dict:
        return {"files": self.files}

    @cached_property
    def ours(self):
        """The first tokenizer, and the bytes of each of its ids."""
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        made = Tokenizer.from_str(self.files[0])
        made.no_truncation()
        made.no_padding()
        made.encode_special_tokens = True
        letters, held = _letters(), json.loads(self.files[0])["model"]["vocab"]
        return made, _by_id({n: bytes(letters[c] for c in word) for word, n in held.items() if all(c in letters for c in word)})

    @cached_property
    def theirs(self):
        """The second tokenizer, and the bytes of each of its ids."""
        from sentencepiece import SentencePieceProcessor

        made = SentencePieceProcessor(model_proto=self.files[1])
        pieces = ((n, made.id_to_piece(n)) for n in range(made.get_piece_size()))
        return made, _by_id({n: bytes([int(p[3:5], 16)]) if made.is_byte(n) else p.replace("▁", " ").encode() for n, p in pieces})

    def learn(self, words: list[str]) -> None:
        """Align new words. Many are encoded in one piece; a piece that an encoding does not give
        back, and a word that ends in white space, is taken word by word."""
        single = [w for w in words if not w or w[-1].isspace()]
        plain = [w for w in words if w and not w[-1].isspace()]
        runs = [*([w] for w in single), *(plain[k:k + WORDS_AT_ONCE] for k in range(0, len(plain), WORDS_AT_ONCE))]
        while runs:
            runs = self._learn(runs)

    def _learn(self, runs: list[list[str]]) -> list[list[str]]:
        (ours, our_bytes), (theirs, their_bytes) = self.ours, self.theirs
        texts = [" ".join(run) for run in runs]
        a = [held.ids for held in ours.encode_batch([" " + t for t in texts], add_special_tokens=False)]
        space = [theirs.piece_to_id("▁")]  # an empty text gets no space before it
        b = [ids if t else space for t, ids in zip(texts, theirs.encode(texts, num_threads=1), strict=True)]
        fine, again = [], []
        for k, text in enumerate(texts):
            want = b" " + text.encode()
            if b"".join(our_bytes[a[k]].tolist()) == want == b"".join(their_bytes[b[k]].tolist()):
                fine.append(k)
            elif len(runs[k]) > 1:
                again += [[w] for w in runs[k]]
            else:
                self._keep(runs[k], Alignments(np.zeros((1, 4), np.int64), [""], np.zeros(1, bool), np.zeros(1, np.int64), *[NOTHING.pairs] * 2))
        if fine:
            words = list(chain.from_iterable(runs[k] for k in fine))
            ids = [np.fromiter(chain.from_iterable(held[k] for k in fine), np.int64) for held in (a, b)]
            ends = [np.cumsum(np.fromiter(map(len, held[i].tolist()), np.int64, len(i))) for held, i in zip((our_bytes, their_bytes), ids, strict=True)]
            self._keep(words, align(ids[0], ends[0], ids[1], ends[1], np.cumsum([len(w.encode()) + 1 for w in words])))
        return again

    def _keep(self, words: list[str], found: Alignments) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.held += found

    def block(self, texts: list[str], keys: pa.Array, copies: np.ndarray) -> pa.RecordBatch:
        """Alignments of some distinct texts as one row."""
        if not hasattr(self, "known") or len(self.known) > REMEMBERED:
            self.known, self.held = {}, NOTHING
        words = [words_of(t) for t in texts]
        if fresh := list(set().union(*words) - self.known.keys()):
            self.learn(fresh)
        held, n = self.held, len(texts)
        word = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64)
        text = np.repeat(np.arange(n), [len(w) for w in words])
        fine = np.ones(n, bool)
        fine[text[~held.exact[word]]] = False
        groups, at = [], 0
        for k, part in enumerate(words):
            joined = ";".join([held.groups[w] for w in word[at:at + len(part)].tolist()]) if fine[k] else None
            groups.append("" if joined is None else sha256(joined.encode()).hexdigest())
            at += len(part)
        word, text = word[fine[text]], text[fine[text]]
        totals = [np.bincount(text, held.figures[word, k], n).astype(np.int64) for k in range(4)]
        # The links of each text, from those of its distinct words.
        once, repeats = np.unique(text * len(held.sizes) + word, return_counts=True)
        text, word = once // len(held.sizes), once % len(held.sizes)
        sizes = held.sizes[word]
        at = stretches((np.cumsum(held.sizes) - held.sizes)[word], sizes)
        pairs, pair = np.unique(held.pairs[at], return_inverse=True)
        links, back = np.unique(np.repeat(text, sizes) * max(len(pairs), 1) + pair, return_inverse=True)
        times = np.bincount(back, held.times[at] * np.repeat(repeats, sizes), len(links)).astype(np.int64)
        text, pair = links // max(len(pairs), 1), links % max(len(pairs), 1)
        docs = np.bincount(pair, copies[text], len(pairs)).astype(np.int64)
        ends = np.searchsorted(text, np.arange(n), "right").astype(np.int32)
        block = int.from_bytes(keys[0].as_py()[:8], "little", signed=True)
        lists = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v if isinstance(v, pa.Array) else pa.array(v))
                 for v in (keys, copies, *totals, groups, pairs, docs, ends, pair.astype(np.int32), times)]
        return pa.RecordBatch.from_arrays([pa.array([block]), *lists], [c.split()[0] for c in BLOCK.split(", ")])


def aligned_blocks(texts: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Distinct texts (``text``, ``key``, ``copies``) aligned, in blocks of about two megabytes."""
    prepare_texts(texts.sparkSession)
    shared = texts.sparkSession.sparkContext.broadcast(tokenizers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield shared.value.block(part.column("text").to_pylist(), part.column("key"), part.column("copies").to_numpy())

    return texts.select("text", "key", "copies").mapInArrow(run, BLOCK)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """``pair``, its two ids ``a`` and ``b``, ``docs`` (documents that hold it linked) and ``best``
    (no other pair of its ``a`` has more)."""
    counts = (blocks.select(F.inline(F.arrays_zip("pairs", "docs"))).groupBy(F.col("pairs").alias("pair")).agg(F.sum("docs").alias("docs"))
                    .withColumns({"a": F.shiftright("pair", 32).cast("int"), "b": F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int")}))
    most = counts.groupBy("a").agg(F.max("docs").alias("most"))
    return counts.join(most, "a").select("pair", "a", "b", "docs", (F.col("docs") == F.col("most")).alias("best"))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch.column(name)[k].values for name in batch.schema.names if name != "block"}
            keys = row["keys"]
            found = row["found"].flatten() if row["found"] is not None else [np.zeros(0, np.int64)] * 3
            docs, best = np.asarray(found[1]), np.asarray(found[2]).astype(np.int64)
            pair, times = row["link_pairs"].to_numpy(), row["link_times"].to_numpy()
            ends = np.concatenate([[0], row["link_ends"].to_numpy()])
            sums = [np.diff(np.concatenate([[0], np.cumsum(times * of[pair])])[ends]) for of in (best, docs)]
            yield pa.RecordBatch.from_arrays([keys, *(row[f] for f in FIGURES), *map(pa.array, sums), row["groups"]],
                                             [c.split()[0] for c in MEASURES.split(", ")])


def alignments(docs: DataFrame, tokenizers: Tokenizers, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Measures of every document, and the corpus-wide counts of :func:`pair_counts`.

    Per row of ``docs``: ``id_col``; its tokens ``n_a`` and ``n_b``, ``n_groups`` and ``n_links``;
    ``n_best``, the links whose pair is the commonest of its first id; ``count_sum``, the counts of
    all links together; ``groups_sha256``, the digest of the groups as text, ids separated by
    commas, the two sides by a bar, groups by semicolons. Null and empty texts, and texts that an
    encoding does not give back byte by byte, have zeros and an empty digest. Repeated rows count
    and stay. An empty table gives two empty results; other columns are ignored."""
    rows = docs.select(id_col, F.col(text_col).alias("text"))
    texts = rows.filter("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    key = F.unhex(F.sha2("text", 256))
    blocks = stored(aligned_blocks(texts.withColumn("key", key), tokenizers), "aligned")
    counts = stored(pair_counts(blocks), "pair_counts")
    names = blocks.select("block", F.posexplode("pairs").alias("place", "pair"))
    found = (names.join(counts, "pair").groupBy("block")
                  .agg(F.array_sort(F.collect_list(F.struct("place", "docs", "best"))).alias("found")))
    measures = (blocks.drop("copies", "pairs", "docs").join(found, "block", "left").mapInArrow(_measured, MEASURES))
    per_doc = rows.select(id_col, key.alias("key")).join(measures, "key", "left").drop("key")
    return per_doc.fillna(0, [*FIGURES, "n_best", "count_sum"]).fillna("", ["groups_sha256"]), counts
