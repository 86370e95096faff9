"""Byte-pair encoding and decoding with a published byte-level vocabulary.

Words are encoded by speculation. A greedy scan takes the longest vocabulary entry at each
place. Such a proposal is the true encoding exactly when every two neighbours in it are
compatible, that is, when merging the bytes of these two alone gives the same two tokens. All
neighbours of a batch are tested at once, and only words with a failing pair are merged step
by step.
"""

from __future__ import annotations

import gc
import json
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from caudal.llm.text import prepare_texts, slices

# The published word pattern of this family of vocabularies.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Words that an encoder remembers before it starts afresh.
REMEMBERED = 300_000
# Words of more bytes are merged one by one.
LONG_WORD = 24
# Bytes of text whose words are held at once; each word takes many times its length then.
ENCODED_BYTES = 1_000_000
NEVER, TOKEN = np.iinfo(np.int64).max, -1


@dataclass(frozen=True)
class Vocabulary:
    tokens: dict[bytes, int]
    ranks: dict[tuple[int, int], tuple[int, int]]  # pair of ids: place in the merge order, merged id
    special: dict[str, int]

    @cached_property
    def encoder(self) -> Encoder:
        """Made once per Python process, whose later tasks go on with the words it knows."""
        return Encoder(self)


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in the file: printable ones for themselves, the others
    for letters from U+0100 on, in order."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE file of the ``tokenizers`` library on the driver."""
    with open(path, encoding="utf-8") as file:
        held = json.load(file)
    letters, ids = _byte_letters(), held["model"]["vocab"]
    ranks = {}
    for rank, (a, b) in enumerate(m if isinstance(m, list) else m.split(" ") for m in held["model"]["merges"]):
        ranks[ids[a], ids[b]] = (rank, ids[a + b])
    return Vocabulary({bytes(letters[c] for c in word): n for word, n in ids.items()}, ranks,
                      {t["content"]: t["id"] for t in held["added_tokens"]})


class Encoder:
    """Encodes texts and remembers their words."""

    def __init__(self, vocabulary: Vocabulary):
        self.ranks = vocabulary.ranks
        self.special = {text: np.int32(n).tobytes() for text, n in vocabulary.special.items()}
        self.singles = np.array([vocabulary.tokens[bytes([b])] for b in range(256)])
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}  # the ids of a word as 32-bit integers in a row
        size = max(vocabulary.tokens.values()) + 1
        merges = sorted(((a << 32) | b, rank, new) for (a, b), (rank, new) in self.ranks.items())
        self.pairs = np.array([pair for pair, _, _ in merges])
        self.joins = np.array([(rank << 32) | new for _, rank, new in merges])
        # When a token comes into being, and from which two; a single byte is there from the start.
        self.made, self.left, self.right = np.full(size, -1), np.arange(size), np.arange(size)
        for pair, rank, new in merges:
            self.made[new], self.left[new], self.right[new] = rank, pair >> 32, pair & 0xFFFFFFFF
        # Only a token whose own bytes merge to it can be part of an encoding.
        whole = self.compatible(self.left, self.right, themselves=self.made) | (self.made < 0)
        self.tree: dict = {}
        for word, n in vocabulary.tokens.items():
            if whole[n]:
                node = self.tree
                for byte in word:
                    node = node.setdefault(byte, {})
                node[TOKEN] = n

    def join_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Merge order and merged id of each pair in one number; NEVER if it does not merge."""
        pair = (a << 32) | b
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.joins[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray, themselves: np.ndarray | None = None) -> np.ndarray:
        """Whether neighbours a and b stay apart when their bytes are merged.

        They do not if, at any time, the last part of a and the first part of b are there
        and join before either joins its other side. Both are followed back to single bytes.
        ``themselves`` tells when a and b join as wholes, which is then no objection."""
        a, b = a.copy(), b.copy()
        until_a, until_b = (np.full(len(a), NEVER) if themselves is None else themselves.copy() for _ in range(2))
        apart, rest = np.ones(len(a), bool), np.arange(len(a))
        while len(rest):
            x, y = a[rest], b[rest]
            joins = self.join_of(x, y) >> 32
            if themselves is not None:
                joins[joins == themselves[rest]] = NEVER
            clash = (joins < until_a[rest]) & (joins <= until_b[rest]) & (joins < NEVER >> 32)
            apart[rest[clash]] = False
            made_a, made_b = self.made[x], self.made[y]
            later = made_a > made_b
            back_a, back_b = rest[later], rest[~later]
            until_a[back_a], a[back_a] = made_a[later], self.right[x[later]]
            until_b[back_b], b[back_b] = made_b[~later], self.left[y[~later]]
            rest = rest[~clash & ((made_a >= 0) | (made_b >= 0))]
        return apart

    def merged(self, words: list[bytes]) -> list[list[int]]:
        """The exact encodings: neighbours merge in the order of the merge list, leftmost first.

        All words take their next merge together."""
        lengths = np.array([len(w) for w in words])
        parts = self.singles[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), lengths)

        def joins_at(at: np.ndarray) -> np.ndarray:
            following = np.minimum(at + 1, len(parts) - 1)
            inside = (word[at] == word[following]) & (following > at)
            return np.where(inside, self.join_of(parts[at], parts[following]), NEVER)

        joins = joins_at(np.arange(len(parts)))
        while True:
            first_of = np.flatnonzero(np.diff(word, prepend=-1))
            least = np.minimum.reduceat(joins, first_of)
            at = np.flatnonzero((joins == least[word]) & (joins < NEVER))
            if not len(at):
                break
            at = at[np.diff(word[at], prepend=-1) > 0]
            parts[at] = joins[at] & 0xFFFFFFFF
            kept = np.ones(len(parts), bool)
            kept[at + 1] = False
            parts, joins, word = parts[kept], joins[kept], word[kept]
            at -= np.arange(len(at))
            joins[at] = joins_at(at)
            earlier = at[at > 0] - 1
            joins[earlier] = joins_at(earlier)
        return [p.tolist() for p in np.split(parts, np.flatnonzero(np.diff(word)) + 1)]

    def merged_long(self, word: bytes) -> list[int]:
        """The same for one word with a queue, whose time hardly grows faster than the word."""
        parts, ranks = self.singles[np.frombuffer(word, np.uint8)].tolist(), self.ranks
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(ranks[p][0], i, ranks[p][1], p) for i, p in enumerate(pairwise(parts)) if p in ranks]
        heapify(queue)
        while queue:
            _, i, new, (a, b) = heappop(queue)
            j = after[i] if parts[i] == a else n
            if j >= n or parts[j] != b:
                continue
            parts[i], parts[j], after[i] = new, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < n and (found := ranks.get(p := (parts[x], parts[y]))):
                    heappush(queue, (found[0], x, found[1], p))
        return [p for p in parts if p >= 0]

    def proposed(self, word: bytes) -> list[int]:
        """The longest vocabulary entry at each place, from left to right."""
        tree, found, at, n = self.tree, [], 0, len(word)
        while at < n:
            node, ahead = tree, at
            while ahead < n and (node := node.get(word[ahead])) is not None:
                ahead += 1
                if TOKEN in node:
                    token, end = node[TOKEN], ahead
            found.append(token)
            at = end
        return found

    def learn(self, words: list[str]) -> None:
        """Encode words that are not known yet."""
        raw = [w.encode() for w in words]
        drafts = [self.proposed(w) for w in raw]
        ids = np.fromiter(chain.from_iterable(drafts), np.int64)
        last = np.cumsum([len(d) for d in drafts])
        within = np.ones(len(ids), bool)
        within[last - 1] = False  # the next token belongs to another word
        inner = np.flatnonzero(within)
        clashes = inner[~self.compatible(ids[inner], ids[inner + 1])]
        failed = np.unique(np.searchsorted(last, clashes, "right")).tolist()
        short = [k for k in failed if len(raw[k]) <= LONG_WORD]
        if short:
            for k, exact in zip(short, self.merged([raw[k] for k in short]), strict=True):
                drafts[k] = exact
        for k in failed:
            if len(raw[k]) > LONG_WORD:
                drafts[k] = self.merged_long(raw[k])
        held = np.fromiter(chain.from_iterable(drafts), np.int32).tobytes()
        ends = accumulate((4 * len(d) for d in drafts), initial=0)
        self.known.update(zip(words, (held[a:b] for a, b in pairwise(ends)), strict=True))

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [np.frombuffer(ids, np.int32).tolist() for ids in self.packed(texts)]

    def packed(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers in a row."""
        split = [[WORD.findall(p) if k % 2 == 0 else p for k, p in enumerate(self.marks.split(text) if self.marks else [text])]
                 for text in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        fresh = set().union(*[words for parts in split for words in parts[::2]]) - self.known.keys()
        if fresh:
            self.learn(list(fresh))
        known, special = self.known, self.special
        return [b"".join(chain.from_iterable(map(known.__getitem__, words) if k % 2 == 0 else [special[words]]
                                             for k, words in enumerate(parts))) for parts in split]


def encode(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``ids``, the token ids of the whole text.

    Strings of special tokens become these tokens, as in the ``tokenizers`` library. Null and
    empty texts have no tokens. A column named ``ids`` is replaced."""
    spark = docs.sparkSession
    prepare_texts(spark)
    shared = spark.sparkContext.broadcast(vocabulary)
    kept = docs.drop("ids")

    def run(batches):
        gc.disable()  # the many small lists hold no cycles, and looking for some takes a fifth of the time
        try:
            encoder = shared.value.encoder
            for batch in batches:
                for part in slices(batch, text_col, ENCODED_BYTES):
                    found = encoder.packed(["" if t is None else t for t in part.column(text_col).to_pylist()])
                    ends = (np.cumsum([0, *map(len, found)]) // 4).astype(np.int32)
                    ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))
                    yield pa.RecordBatch.from_arrays([*part.columns, ids], [*part.schema.names, "ids"])
        finally:
            gc.enable()  # later tasks of this process may need it

    return kept.mapInArrow(run, _with(kept, "ids array<int>"))


def decode(docs: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids") -> DataFrame:
    """All columns of ``docs`` with ``decoded``, the text of the token ids.

    Bytes that are no valid text become U+FFFD; null counts as no tokens."""
    known = [*((n, b) for b, n in vocabulary.tokens.items()), *((n, t.encode()) for t, n in vocabulary.special.items())]
    by_id = [None] * (max(n for n, _ in known) + 1)
    for n, held in known:
        by_id[n] = held
    shared = docs.sparkSession.sparkContext.broadcast(by_id)
    kept = docs.drop("decoded")

    def run(batches):
        bytes_of = np.array(shared.value, object)
        for batch in batches:
            ids = batch.column(ids_col)
            parts = bytes_of[ids.flatten().to_numpy()].tolist()
            ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy()).tolist()
            texts = [b"".join(parts[a:b]).decode(errors="replace") for a, b in pairwise([0, *ends])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return kept.mapInArrow(run, _with(kept, "decoded string"))


def _with(df: DataFrame, column: str):
    name, kind = column.split()
    return df.limit(0).selectExpr("*", f"cast(null as {kind}) as {name}").schema
