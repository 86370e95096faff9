"""Document quality from a linear-chain conditional random field over lines.

Each line is described by its share of capitals, symbols, digits, repeated words and the
like, together with the same figures of the lines before and after it. The chain labels every
line good or bad; forward and backward passes give each line's probability of being good, and
a document's score is the mean of these, weighted by line length.

Labels exist for whole documents, so every line of a training document carries its document's
label. The weights are fitted on a bounded sample of labelled documents, bounded in lines as
well; the line figures of these, a few numbers per line, are all that goes to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.llm.text import buffer_of, prepare_texts, slices, stored

# Labelled documents that the weights are fitted on, and their lines, at most.
SAMPLE, LINES = 5_000, 500_000
STEPS, RATE, RIDGE = 200, 0.2, 1e-5

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_PLAIN = np.zeros(256, bool)
_PLAIN[list(b".,;:'\"-()?")] = True
_SYMBOL = ~(_LETTER | _DIGIT | _BLANK | _PLAIN)
FIGURES = 9


@dataclass(frozen=True)
class Chain:
    """``lines``: weights of a line's figures, the last for its bias; ``moves``: scores of one
    label (row) followed by another (column)."""

    lines: np.ndarray
    moves: np.ndarray


def line_figures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Figures of every line with its neighbours', its length in bytes, and lines per text.

    Every text has at least one line, which may be empty."""
    data, starts = buffer_of(texts)
    n = len(starts) - 1
    ends = starts[1:] + np.arange(n)
    text = np.empty(len(data) + n, np.uint8)  # with a line feed after each text
    of_text = np.ones(len(text), bool)
    of_text[ends] = False
    text[of_text], text[ends] = data, 10
    stops = np.flatnonzero(text == 10)
    begins = np.concatenate([[0], stops[:-1] + 1])
    per_text = np.diff(np.searchsorted(stops, ends, "right"), prepend=0)
    length = (stops - begins).astype(float)

    def share(mask: np.ndarray, of: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, begins, dtype=np.int64) / np.maximum(of, 1)

    blank = _BLANK[text]
    opens = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    closes = np.flatnonzero(~blank & np.concatenate([blank[1:], [True]])) + 1
    line_of = np.searchsorted(stops, opens)
    words = np.bincount(line_of, minlength=len(stops))
    # Words are compared by length and a sum of their bytes weighted by position.
    weighted = np.concatenate([[0], np.cumsum(text.astype(np.int64))])
    placed = np.concatenate([[0], np.cumsum(text.astype(np.int64) * (np.arange(len(text)) & 0xFFFFF))])
    total = weighted[closes] - weighted[opens]
    print_of = placed[closes] - placed[opens] - (opens & 0xFFFFF) * total
    same = (np.diff(total, prepend=-1) == 0) & (np.diff(print_of, prepend=-1) == 0) & (np.diff(line_of, prepend=-1) == 0)
    run = np.zeros(len(text), bool)
    run[2:] = (text[2:] == text[1:-1]) & (text[1:-1] == text[:-2]) & ~blank[2:]
    letters = np.add.reduceat(_LETTER[text], begins, dtype=np.int64)
    own = np.column_stack([
        share(_UPPER[text], letters), share(_SYMBOL[text], length), share(_DIGIT[text], length),
        np.minimum(4 * share(run, length), 1), np.bincount(line_of, same, len(stops)) / np.maximum(words, 1),
        share(text == ord("|"), np.maximum(words, 1)), np.minimum(length / np.maximum(words, 1), 30) / 30,
        np.log1p(length) / 10, letters == 0])
    first = np.zeros(len(stops), bool)
    first[np.cumsum(per_text) - per_text] = True
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[first] = 0
    after[np.roll(first, -1)] = 0
    return np.column_stack([own, before, after, np.ones(len(own))]), length, per_text


def _padded(per_text: np.ndarray) -> np.ndarray:
    """Line number by place in the text (row) and text (column); -1 where a text has ended."""
    first = np.cumsum(per_text) - per_text
    place = np.arange(max(per_text, default=0))[:, None]
    return np.where(place < per_text, first + place, -1)


def marginals(chain: Chain, figures: np.ndarray, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per line: probabilities of bad and good; per move: summed probabilities of all moves
    between neighbouring lines; per text: which order its lines have in the first."""
    score = np.column_stack([np.zeros(len(figures)), figures @ chain.lines])
    order = np.argsort(-per_text, kind="stable")
    lines = _padded(per_text[order]) if len(per_text) else np.zeros((0, 0), int)
    # Longer texts come first, so the texts that have a line at some place are the leading ones.
    first = (np.cumsum(per_text) - per_text)[order]
    live = (lines >= 0).sum(1)
    forward, backward = np.zeros_like(score), np.zeros_like(score)
    for t, k in enumerate(live):
        now = first[:k] + t
        forward[now] = score[now]
        if t:
            forward[now] += np.logaddexp.reduce(forward[now - 1][:, :, None] + chain.moves, 1)
    moved = np.zeros((2, 2))
    for t in range(len(live) - 2, -1, -1):
        now = first[:live[t + 1]] + t
        ahead = score[now + 1] + backward[now + 1]
        backward[now] = np.logaddexp.reduce(chain.moves + ahead[:, None, :], 2)
        both = forward[now][:, :, None] + chain.moves + ahead[:, None, :]
        moved += np.exp(both - np.logaddexp.reduce(both, (1, 2), keepdims=True)).sum(0)
    joint = forward + backward
    return np.exp(joint - np.logaddexp.reduce(joint, 1, keepdims=True)), moved, order


def fit(figures: np.ndarray, per_text: np.ndarray, good: np.ndarray) -> Chain:
    """Weights of greatest penalised likelihood, by gradient steps of adaptive size."""
    label = np.repeat(good, per_text)
    inner = per_text - 1
    seen = np.diag([inner[good == 0].sum(), inner[good == 1].sum()]).astype(float)
    weights = np.zeros(figures.shape[1] + 4)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        chain = Chain(weights[:-4].astype(figures.dtype), weights[-4:].reshape(2, 2))
        by_line, moved, _ = marginals(chain, figures, per_text)
        slope = np.concatenate([(label - by_line[:, 1]).astype(figures.dtype) @ figures, (seen - moved).ravel()]) / max(len(label), 1) - RIDGE * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights = weights + RATE * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return Chain(weights[:-4], weights[-4:].reshape(2, 2))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, lines: int = LINES) -> Chain:
    """Fit on the documents of ``labels`` (``doc_id``, ``quality`` of 0 or 1).

    When there are more than ``sample`` labels, those with the smallest hashes of their ids are
    taken; when their documents have more than ``lines`` lines, the last of them by hash are
    left out. Of documents that share an id, one counts. Without labels every document scores
    one half."""
    prepare_texts(docs.sparkSession)
    chosen = (labels.filter("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
                    .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    rows = stored(labelled.select(F.xxhash64("doc_id").alias("place"), "text", "quality"), "quality_sample")
    sizes = sorted(map(tuple, rows.select("place", 1 + F.length(F.regexp_replace(F.coalesce("text", F.lit("")), "[^\n]", ""))).collect()))
    last = np.searchsorted(np.cumsum([n for _, n in sizes]), lines, "right")

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                figures, _, per_text = line_figures(part.column("text"))
                ends = np.cumsum(per_text)
                packed = [figures[b - n:b].astype(np.float32).tobytes() for b, n in zip(ends, per_text, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), part.column("quality")], ["figures", "quality"])

    kept = rows.filter(F.col("place") <= sizes[max(last, 1) - 1][0]) if sizes else rows
    found = sorted((bytes(r.figures), r.quality) for r in kept.mapInArrow(run, "figures binary, quality int").toLocalIterator())
    if not found:
        return Chain(np.zeros(3 * FIGURES + 1), np.zeros((2, 2)))
    figures = [np.frombuffer(f, np.float32).reshape(-1, 3 * FIGURES + 1) for f, _ in found]
    return fit(np.concatenate(figures), np.array([len(f) for f in figures]), np.array([q for _, q in found]))


def quality_of(texts: pa.Array, chain: Chain) -> np.ndarray:
    """Mean probability of a good line per text, weighted by length (plus one byte)."""
    figures, length, per_text = line_figures(texts)
    if not len(per_text):
        return np.zeros(0)
    by_line, _, _ = marginals(chain, figures, per_text)
    first = np.cumsum(per_text) - per_text
    return np.clip(np.add.reduceat(by_line[:, 1] * (length + 1), first) / np.add.reduceat(length + 1, first), 0, 1)


def scored(docs: DataFrame, chain: Chain, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``quality_score`` (0 to 1, higher is better).

    Null texts count as empty; these have a score too. An empty table gives an empty result. Rows are scored one by one, so
    repeated rows and clashing columns do no harm; a column named ``quality_score`` is replaced."""
    prepare_texts(docs.sparkSession)
    kept = docs.drop("quality_score")

    def run(batches):
        for batch in batches:
            for part in slices(batch, text_col):
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(quality_of(part.column(text_col), chain))],
                                                 [*part.schema.names, "quality_score"])

    return kept.mapInArrow(run, kept.limit(0).withColumn("quality_score", F.lit(0.0)).schema)
