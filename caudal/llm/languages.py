"""Language identification by sparse logistic regression on character n-grams.

Texts are folded to lower-case letters and single blanks. Runs of one to three characters are
hashed into a fixed number of features, weighted by log frequency and by rarity among all
training documents, and scaled to length one. A multinomial logistic regression is trained
with the follow-the-regularised-leader rule, whose elastic-net penalty leaves most weights at
exactly zero; one temperature, fitted on a part of the sample kept aside, turns its outputs
into calibrated probabilities.

Document frequencies cover every training document; the weights are fitted on a bounded
sample of them, in which every language has an equal share, so that rare ones are learned too.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.llm.text import prepare_texts, slices, stored

FEATURES = 1 << 15
# Documents that the weights are fitted on (about), the least share of a language, and how
# often each document is seen.
SAMPLE, SHARE, PASSES = 10_000, 100, 2
ALPHA, BETA, LASSO, RIDGE = 0.5, 1.0, 0.02, 0.01
UNKNOWN = "und"
DOCS_AT_ONCE = 64

_LETTERS: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """Which code points are letters; made once per process."""
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _LETTERS[0]


@dataclass(frozen=True)
class Model:
    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float


def features_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, feature and count of every n-gram feature that occurs, and whether each
    document has a letter."""
    joined = "\0".join(["", *((t or "").replace("\0", " ").lower() for t in texts), ""])
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[points]
    mark = points == 0
    kept = letter | mark | np.concatenate([[False], letter[:-1]])
    folded = np.where(letter, points, 32)[kept].astype(np.uint64)
    doc = np.cumsum(mark[kept]) - 1
    has = np.bincount(doc[folded != 32], minlength=len(texts))[:len(texts)] > 0
    keys = []
    code = np.zeros(len(folded), np.uint64)
    for size in (1, 2, 3):
        code = code[:len(folded) - size + 1] * np.uint64(0x100000001B3) + folded[size - 1:] + np.uint64(size)
        hashed = (code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 15)
        keys.append(doc[:len(hashed)] * FEATURES + hashed.astype(np.int64))
    counts = np.bincount(np.concatenate(keys), minlength=len(texts) * FEATURES)[:len(texts) * FEATURES]
    there = np.flatnonzero(counts)
    there = there[has[there // FEATURES]]
    return there // FEATURES, there % FEATURES, counts[there], has


def _groups(batches, column: str = "text"):
    """Runs of rows for one call of :func:`features_of`."""
    for batch in batches:
        for part in slices(batch, column):
            for at in range(0, part.num_rows, DOCS_AT_ONCE):
                yield part.slice(at, DOCS_AT_ONCE)


def _weighted(doc: np.ndarray, feature: np.ndarray, count: np.ndarray, rarity: np.ndarray, docs: int) -> np.ndarray:
    value = np.log1p(count) * rarity[feature]
    norm = np.sqrt(np.bincount(doc, value**2, docs))
    return value / np.maximum(norm, 1e-12)[doc]


def rarity_of(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of every feature over all rows of ``docs``."""

    def run(batches):
        held, seen = np.zeros(FEATURES, np.int64), 0
        for part in _groups(batches):
            _, feature, _, _ = features_of(part.column("text").to_pylist())
            held += np.bincount(feature, minlength=FEATURES)
            seen += part.num_rows
        there = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array([*there.tolist(), -1], pa.int32()), pa.array([*held[there].tolist(), seen], pa.int64())],
                                         ["feature", "n"])

    rows = docs.select("text").mapInArrow(run, "feature int, n long").groupBy("feature").agg(F.sum("n")).collect()
    held = np.zeros(FEATURES + 1)  # the last is the number of documents
    for feature, n in rows:
        held[feature] = n
    return np.log((1 + held[-1]) / (1 + held[:-1])) + 1


def fit(rows: list[tuple[bytes, int]], rarity: np.ndarray, classes: int) -> np.ndarray:
    """Weights by feature and class from the :func:`packed` features and class of each document."""
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def current(at):
        push = np.maximum(np.abs(z[at]) - LASSO, 0) * -np.sign(z[at])
        return push / ((BETA + np.sqrt(n[at])) / ALPHA + RIDGE)

    for _ in range(PASSES):
        for held, label in rows:
            at, value = unpacked(held, rarity)
            w = current(at)
            out = value @ w
            p = np.exp(out - out.max())
            p /= p.sum()
            p[label] -= 1
            slope = value[:, None] * p
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += slope**2
    return current(np.arange(FEATURES))


def packed(feature: np.ndarray, count: np.ndarray) -> bytes:
    """One document's features and their counts; counts from 65,535 on are the same."""
    return np.concatenate([feature, np.minimum(count, 0xFFFF)]).astype(np.uint16).tobytes()


def unpacked(held: bytes, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    feature, count = np.frombuffer(held, np.uint16).reshape(2, -1).astype(np.int64)
    return feature, _weighted(np.zeros(len(feature), np.int64), feature, count, rarity, 1)


def _temperature(outputs: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the outputs under which the labels are likeliest."""
    def loss(t):
        scaled = outputs / t
        return np.mean(np.logaddexp.reduce(scaled, 1) - scaled[np.arange(len(labels)), labels])
    return float(min(np.geomspace(0.02, 20, 200), key=loss)) if len(labels) else 1.0


def train(docs: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn the languages of ``docs`` (``text``, ``lang``); rows without a language are left out.
    Without any, every text is of unknown language.

    The sample holds about ``sample`` documents: an equal share of every language, ``SHARE`` at
    least, or all that a language has. Rows are drawn one by one, so copies do not add up."""
    prepare_texts(docs.sparkSession)
    known = docs.filter("lang is not null").select("text", "lang")
    rarity = rarity_of(known)
    sizes = dict(known.groupBy("lang").count().collect())
    if not sizes:
        return Model([UNKNOWN], rarity, np.zeros((FEATURES, 1)), 1.0)
    languages = sorted(sizes)
    share = max(sample / len(languages), SHARE)
    chance = F.create_map(*chain.from_iterable((F.lit(lang), F.lit(min(1.0, share / n))) for lang, n in sizes.items()))
    chosen = known.filter(F.rand(0) < F.element_at(chance, F.col("lang")))

    def run(batches):
        for part in _groups(batches):
            doc, feature, count, has = features_of(part.column("text").to_pylist())
            ends = np.searchsorted(doc, np.arange(part.num_rows + 1))
            held = [packed(feature[a:b], count[a:b]) for a, b in pairwise(ends)]
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary()), part.column("lang")], ["held", "lang"]).filter(pa.array(has))

    # Stored first, so that the driver can fetch the sample part by part.
    found = stored(chosen.mapInArrow(run, "held binary, lang string"), "language_sample")
    rows = sorted((bytes(r.held), languages.index(r.lang)) for r in found.toLocalIterator())
    rows = [rows[k] for k in np.random.default_rng(0).permutation(len(rows))]
    aside, rest = rows[::5], [r for k, r in enumerate(rows) if k % 5]
    weights = fit(rest or rows, rarity, len(languages))
    outputs = np.array([value @ weights[at] for at, value in (unpacked(held, rarity) for held, _ in aside)])
    return Model(languages, rarity, weights, _temperature(outputs, np.array([label for _, label in aside])))


def identified(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``lang_pred`` and ``lang_score``, its probability.

    Null texts and texts without a letter are ``und`` with score 0. An empty table gives an empty
    result. Columns of these names
    are replaced; others may have any name."""
    spark = docs.sparkSession
    prepare_texts(spark)
    kept = docs.drop("lang_pred", "lang_score")
    shared = spark.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for part in _groups(batches, text_col):
            doc, feature, count, has = features_of(part.column(text_col).to_pylist())
            value = _weighted(doc, feature, count, model.rarity, part.num_rows)
            output = np.column_stack([np.bincount(doc, value * w[feature], part.num_rows) for w in model.weights.T]) / model.temperature
            share = np.exp(output - np.logaddexp.reduce(output, 1, keepdims=True))
            best = np.where(has, share.argmax(1), len(model.languages))
            score = np.where(has, share.max(1), 0.0)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names[best], pa.string()), pa.array(np.clip(score, 0, 1))],
                                             [*part.schema.names, "lang_pred", "lang_score"])

    return kept.mapInArrow(run, kept.limit(0).withColumns({"lang_pred": F.lit("").cast("string"), "lang_score": F.lit(0.0)}).schema)
