"""Text likelihood by prediction from partial matches of byte contexts.

The model is a trie of contexts of up to five bytes with the counts of the bytes that follow.
A byte is predicted from the longest context seen in training; if it never followed there,
the model escapes to the next shorter context, whose prediction leaves out the bytes already
ruled out, and at last to all remaining byte values alike. Each context's escape probability
grows with the number of different bytes seen after it. A document's score is the sum of the
log probabilities of its bytes, its end included.

Texts are scored in canonical form: lower-case words, each followed by one space, then an end
mark. The trie is nowhere held as a whole. Tasks pack documents into blocks and note which
distinct runs of six bytes, and which distinct words, each block has. Counts are summed over
the corpus by run and by word; the probability of each distinct run is worked out once, among
all runs that share the last three bytes of context; and every block gets back the values of
its own runs and words. Only contexts of up to two bytes, 256 cubed entries at most, go to
every task. Runs travel as compressed arrays rather than as rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.llm.text import END, SPACE, canonical, prepare_texts, slices, stored

ORDER, STEM = 5, 2
CONTEXT = (1 << (8 * (STEM + 1))) - 1
# Text bytes that share one list of runs and words, and those that are handled at once.
BLOCK_BYTES, CHUNK_BYTES = 28_000_000, 1_000_000
# Chunks whose runs and words are held apart before they are added up.
CHUNKS_APART = 5
# The runs are dealt to so many parts by the last three bytes of their contexts, and a part's
# runs of so many blocks meet in one task.
PARTS, BLOCKS_AT_ONCE = 64, 64
NAMES = ["block", "part", "word", "n", "packed"]


def runs_of(text: np.ndarray) -> np.ndarray:
    """Every byte with the four before it, as one number; texts begin as after an end mark."""
    ends = np.flatnonzero(text == END)
    begins = np.concatenate([[0], ends[:-1] + 1])[:len(ends)]
    out = text.astype(np.int64)
    for back in range(1, ORDER + 1):
        earlier = np.full(len(text), END, np.int64)
        earlier[back:] = text[:-back]
        for k in range(back):
            at = begins + k
            earlier[at[at < len(text)]] = END
        # A text shorter than the context lets the loop above reach into the next text, whose
        # own first bytes are then set again by its own begin.
        out |= earlier << (8 * back)
    return out


def words_with_ends(text: np.ndarray) -> pa.Array:
    """Every word with the space after it, and every end mark, as binary values."""
    stops = np.flatnonzero((text == SPACE) | (text == END)) + 1
    offsets = np.concatenate([[0], stops]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(stops), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(text))])


class Level:
    """Counts of the bytes seen after contexts of one length."""

    def __init__(self, runs: np.ndarray, counts: np.ndarray, order: int, shorter: Level | None):
        self.mask = (1 << (8 * (order + 1))) - 1
        keys, which = np.unique(runs & self.mask, return_inverse=True)
        seen = np.bincount(which, counts, len(keys))
        self.keys, self.seen = keys[seen > 0], seen[seen > 0]
        self.contexts, context = np.unique(self.keys >> 8, return_inverse=True)
        n = len(self.contexts)
        self.sums, self.kinds = np.bincount(context, self.seen, n), np.bincount(context, minlength=n)
        # How often the bytes seen here were seen after the shorter context.
        self.below = np.bincount(context, shorter.count(self.keys), n) if shorter else np.zeros(n)

    def count(self, runs: np.ndarray) -> np.ndarray:
        return _looked_up(self.keys, runs & self.mask, self.seen)

    def context(self, runs: np.ndarray) -> tuple[np.ndarray, ...]:
        """Seen bytes, different bytes, and ``below`` after the context of each run."""
        return tuple(_looked_up(self.contexts, (runs & self.mask) >> 8, v) for v in (self.sums, self.kinds, self.below))


def _looked_up(keys: np.ndarray, wanted: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0).astype(float)


def levels(runs: np.ndarray, counts: np.ndarray, orders: range, shorter: Level | None = None) -> list[Level]:
    found = []
    for order in orders:
        shorter = Level(runs, counts, order, shorter)
        found.append(shorter)
    return found


def log_probabilities(runs: np.ndarray, counts: np.ndarray, stem: list[Level]) -> np.ndarray:
    """Base-10 log probability of the last byte of each run after the bytes before it.

    ``runs`` are distinct, and complete for the contexts that are longer than those of
    ``stem``; ``counts`` tell how often each was seen in training, maybe 0."""
    total, open_ = np.zeros(len(runs)), np.ones(len(runs), bool)
    excluded, excluded_kinds = np.zeros(len(runs)), np.zeros(len(runs))
    for level in reversed(stem + levels(runs, counts, range(len(stem), ORDER + 1), stem[-1])):
        n = level.count(runs)
        seen, kinds, below = level.context(runs)
        left = seen - excluded
        hit, miss = open_ & (n > 0), open_ & (n == 0) & (left > 0)
        total[hit] += np.log10((2 * n[hit] - 1) / (2 * left[hit]))
        total[miss] += np.log10((kinds - excluded_kinds)[miss] / (2 * left[miss]))
        open_ &= ~hit
        excluded, excluded_kinds = below, kinds
    total[open_] -= np.log10(256 - excluded_kinds[open_])
    return total


def _ends(text: np.ndarray) -> np.ndarray:
    return np.flatnonzero(text == END) + 1


def _tokens(text: np.ndarray) -> np.ndarray:
    """How many words, its end included, each document has."""
    marks = text[(text == SPACE) | (text == END)]
    return np.diff(_ends(marks), prepend=0)


def _batch(block: int, size: int, **columns: pa.Array) -> pa.RecordBatch:
    kinds = {"part": pa.int32(), "word": pa.binary(), "n": pa.int64(), "packed": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(np.full(size, block)), *[columns.get(c, pa.nulls(size, t)) for c, t in kinds.items()]], NAMES)


def _pack(**columns) -> bytes:
    """Columns of equal length as one compressed value."""
    table = pa.table(columns).combine_chunks()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpack(packed: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(packed.as_buffer()).read_all().combine_chunks()


def _pack_runs(runs: np.ndarray, **columns: np.ndarray) -> bytes:
    """Ascending runs, kept as steps from one to the next, with further columns."""
    return _pack(step=np.diff(runs, prepend=0), **columns)


def _unpack_runs(packed: pa.Scalar, column: str) -> tuple[np.ndarray, np.ndarray]:
    table = _unpack(packed)
    return np.cumsum(table["step"].to_numpy()), table[column].to_numpy()


def _summed(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs in order, and the sum of their counts."""
    runs, which = np.unique(np.concatenate([r for r, _ in held]), return_inverse=True)
    return runs, np.bincount(which, np.concatenate([n for _, n in held]), len(runs)).astype(np.int64)


def _documents(text: np.ndarray) -> pa.Array:
    stops = np.concatenate([[0], _ends(text)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(stops) - 1, [None, pa.py_buffer(stops), pa.py_buffer(np.ascontiguousarray(text))])


def _taught(text: np.ndarray, learn: np.ndarray) -> np.ndarray:
    """For each byte, whether its document is a training document."""
    return np.repeat(learn, np.diff(_ends(text), prepend=0))


def _word_counts(text: np.ndarray, learn: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of the text, and how often training documents have each different one."""
    used = words_with_ends(text).dictionary_encode()
    taught = _taught(text, learn)[(text == SPACE) | (text == END)]
    return used, np.bincount(used.indices.to_numpy(), taught, len(used.dictionary)).astype(np.int64)


def _all_words(held: list[tuple[pa.Array, np.ndarray]]) -> pa.Table:
    tables = [pa.table({"word": words, "n": n}) for words, n in held]
    return pa.concat_tables(tables).group_by("word").aggregate([("n", "sum")]).select(["word", "n_sum"]).combine_chunks()


def blocks(docs: DataFrame) -> DataFrame:
    """Rows of three kinds for ``docs`` (``id``, ``text``, ``learn``): some packed documents of a
    block; the block's runs in one part, packed; or one of its words. Runs and words come with
    their number in training documents."""

    def note(block, ids, learns, texts, runs, words):
        text, learn = np.concatenate(texts), np.concatenate(learns)
        which, kinds = pd.factorize(runs_of(text))
        runs.append((kinds, np.bincount(which, _taught(text, learn), len(kinds))))
        used, counts = _word_counts(text, learn)
        words.append((used.dictionary, counts))
        if len(runs) >= CHUNKS_APART:
            runs[:], words[:] = [_summed(runs)], [tuple(_all_words(words).columns)]
        return _batch(block, 1, packed=pa.array([_pack(id=pa.chunked_array(ids), text=_documents(text), learn=learn)], pa.binary()))

    def close(block, runs, words):
        kinds, seen = _summed(runs)
        part = (((kinds >> 8) & CONTEXT) * 0x9E3779B1 >> 12) % PARTS
        for p in np.unique(part).tolist():
            own = part == p
            yield _batch(block, 1, part=pa.array([p], pa.int32()), packed=pa.array([_pack_runs(kinds[own], n=seen[own])], pa.binary()))
        for some in _all_words(words).to_batches(100_000):
            yield _batch(block, some.num_rows, word=some["word"], n=some["n_sum"])
        pa.default_memory_pool().release_unused()

    def run(batches):
        block, size, runs, words = TaskContext.get().partitionId() << 32, 0, [], []
        ids, learns, texts, held = [], [], [], 0
        for batch in batches:
            for part in slices(batch):
                ids.append(part.column("id"))
                learns.append(part.column("learn").fill_null(False).to_numpy(zero_copy_only=False))
                texts.append(canonical(part.column("text")))
                held += len(texts[-1])
                if held >= CHUNK_BYTES:
                    yield note(block, ids, learns, texts, runs, words)
                    size, ids, learns, texts, held = size + held, [], [], [], 0
                if size >= BLOCK_BYTES:
                    yield from close(block, runs, words)
                    block, size, runs, words = block + 1, 0, [], []
        if ids:
            yield note(block, ids, learns, texts, runs, words)
        if runs:
            yield from close(block, runs, words)

    return docs.mapInArrow(run, "block long, part int, word binary, n long, packed binary")


def _stem(runs: DataFrame) -> list[Level]:
    """The shortest contexts of the whole corpus: 256 cubed counts at most."""

    def run(batches):
        for batch in batches:
            for packed in batch.column("packed"):
                kinds, seen = _unpack_runs(packed, "n")
                short, seen = _summed([(kinds & CONTEXT, seen)])
                yield pa.RecordBatch.from_arrays([pa.array(short[seen > 0]), pa.array(seen[seen > 0])], ["run", "n"])

    found = runs.select("packed").mapInArrow(run, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toPandas()
    return levels(found["run"].to_numpy(np.int64), found["n"].to_numpy(float), range(STEM + 1))


def run_values(runs: DataFrame) -> DataFrame:
    """(block, packed): the log probabilities of each block's runs in each part."""
    stem = _stem(runs)
    salts = runs.select("block").distinct().count() // BLOCKS_AT_ONCE + 1
    salt = F.pmod(F.xxhash64("block"), F.lit(salts))

    def add(table: pa.Table) -> pa.Table:
        kinds, seen = _summed([_unpack_runs(p, "n") for p in table["packed"]])
        return pa.table({"part": table["part"][:1], "packed": pa.array([_pack_runs(kinds, n=seen)], pa.binary())})

    def predict(table: pa.Table) -> pa.Table:
        kinds, seen = _summed([_unpack_runs(p, "n") for p in table["packed"]])
        value = log_probabilities(kinds, seen.astype(float), stem).astype(np.float32)
        return pa.table({"part": table["part"][:1], "packed": pa.array([_pack_runs(kinds, value=value)], pa.binary())})

    def give(asked: pa.Table, known: pa.Table) -> pa.Table:
        kinds, value = _unpack_runs(known["packed"][0], "value") if known.num_rows else (np.zeros(0), np.zeros(0))
        found = []
        for packed in asked["packed"]:
            own, _ = _unpack_runs(packed, "n")
            found.append(_pack_runs(own, value=value[np.searchsorted(kinds, own)]))
        return pa.table({"block": asked["block"], "packed": pa.array(found, pa.binary())})

    dealt = runs.select("block", "part", salt.alias("salt"), "packed")
    values = (dealt.groupBy("part", "salt").applyInArrow(add, "part int, packed binary")
                   .groupBy("part").applyInArrow(predict, "part int, packed binary")
                   .select("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))).alias("salt"), "packed"))
    return dealt.groupBy("part", "salt").cogroup(values.groupBy("part", "salt")).applyInArrow(give, "block long, packed binary")


def scored_block(table: pa.Table, scale: float) -> pa.Table:
    """Scores of a block's documents, from its packed texts, the packed values of its runs
    (``values``), and the counts of those of its words that training texts elsewhere have too."""
    held = table.filter(pc.is_valid(table["packed"]))
    by_run = [_unpack_runs(p, "value") for p in held.filter(held["values"])["packed"]]
    index, run_values = pd.Index(np.concatenate([r for r, _ in by_run])), np.concatenate([v for _, v in by_run])
    del by_run
    documents = [_unpack(p) for p in held.filter(pc.invert(held["values"]))["packed"]]
    texts = [np.frombuffer(d["text"].chunk(0).buffers()[2], np.uint8) for d in documents]
    # One dictionary for the whole block; the words of each text are places in it.
    words = pa.chunked_array([words_with_ends(text) for text in texts]).dictionary_encode()
    names, used = words.chunk(words.num_chunks - 1).dictionary, [w.indices.to_numpy() for w in words.chunks]
    del words
    counts = np.zeros(len(names), np.int64)
    for document, text, word in zip(documents, texts, used, strict=True):
        learn = np.repeat(document["learn"].to_numpy(), _tokens(text))
        counts += np.bincount(word[learn], minlength=len(names))
    told = table.filter(pc.is_valid(table["word"]))
    counts[pc.index_in(told["word"], value_set=names).to_numpy()] = told["n"].to_numpy()
    found = []
    for document, text, word in zip(documents, texts, used, strict=True):
        seen, n = counts[word], _tokens(text)
        first, begins = np.cumsum(n) - n, np.concatenate([[0], _ends(text)[:-1]])
        found.append(pa.table({"id": document["id"], "n_tokens": n, "n_known": np.add.reduceat((seen > 0).astype(np.int64), first),
                               "base_score": np.add.reduceat(np.log10(seen + 0.1), first) - n * scale,
                               "score": np.add.reduceat(run_values[index.get_indexer(runs_of(text))].astype(float), begins)}))
    pa.default_memory_pool().release_unused()
    return pa.concat_tables(found)


def scored(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Likelihood of every text under a model of the rows for which ``learn`` holds.

    Columns: ``id_col``; ``n_tokens``, words and one end; ``n_known``, those that occur in
    training texts; ``train_tokens``, tokens of all training texts; ``base_score``, the log10
    probability by smoothed word frequencies; and ``score``, the one by byte contexts. Null
    texts count as empty and have their end alone. Repeated rows are scored and learned from
    one by one; an empty table gives an empty result; other columns are ignored."""
    prepare_texts(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), learn.alias("learn"))
    noted = stored(blocks(rows), "blocks")
    words = noted.filter("word is not null").select("block", "word", "n")
    tokens, kinds = words.filter("n > 0").groupBy("word").agg(F.sum("n").alias("n")).agg(F.sum("n"), F.count("*")).first()
    tokens = tokens or 0
    scale = float(np.log10(tokens + 0.1 * (kinds + 1)))
    # A block knows its own counts; it is told of the words that training texts elsewhere have too.
    shared = (words.withColumn("all", F.sum("n").over(Window.partitionBy("word"))).filter("all > n")
                   .select("block", "word", F.col("all").alias("n"), F.lit(None).cast("binary").alias("packed"), F.lit(False).alias("values")))

    def packed(df: DataFrame, values: bool) -> DataFrame:
        return df.select("block", F.lit(None).cast("binary").alias("word"), F.lit(None).cast("long").alias("n"), "packed",
                         F.lit(values).alias("values"))

    def score(table: pa.Table) -> pa.Table:
        return scored_block(table, scale)

    runs = noted.filter("part is not null").select("block", "part", "packed")
    texts = noted.filter("part is null and packed is not null")
    kind = rows.schema["id"].dataType.simpleString()
    found = (packed(texts, False).unionByName(packed(run_values(runs), True)).unionByName(shared).groupBy("block")
             .applyInArrow(score, f"id {kind}, n_tokens long, n_known long, base_score double, score double"))
    return found.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
