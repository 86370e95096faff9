"""Exact nearest vectors by inner product, from an impact-ordered index.

Vectors are cut into blocks. In each block every dimension's entries are sorted into segments
of like value. For a query, a segment's impact is the most that its entries can add to a score.
Segments are taken by falling impact, over all dimensions at once, and their quantised impacts
are added up per vector. What is still to come can add at most the next impact per dimension,
which bounds every vector's score from above; once only few vectors can still be among the
best, these are scored exactly. The search stops on that proof alone, so nothing is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vectors and queries that one task compares at a time.
BLOCK_ROWS, QUERY_ROWS = 50_000, 4_000
SEGMENTS, STEPS = 32, 16
# The bounds have done their work when one in so many vectors is left.
FEW = 50


# Components are cut to this size, so that differences of two fit into 64 bits.
GREATEST = 1 << 61


class Index:
    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.low, self.high = vectors.min(0), vectors.max(0)
        self.width = self.high // SEGMENTS - self.low // SEGMENTS + 2
        level = ((vectors - self.low) // self.width).T.astype(np.int16)
        self.postings = np.argsort(level, 1, kind="stable").astype(np.int32).ravel()
        sizes = np.array([np.bincount(row, minlength=SEGMENTS) for row in level]).ravel()
        self.ends = np.cumsum(sizes)
        self.begins, self.sizes = self.ends - sizes, sizes

    def possible(self, query: np.ndarray, k: int) -> np.ndarray:
        """Numbers of vectors among which the ``k`` best for ``query`` are certain to be."""
        n, dims = self.vectors.shape
        edge = self.low[:, None] + self.width[:, None] * np.arange(SEGMENTS + 1.0)
        part = query[:, None] * edge
        least, most = np.minimum(part[:, :-1], part[:, 1:]), np.maximum(part[:, :-1], part[:, 1:])
        floor = least.min(1, keepdims=True)
        least, most = (least - floor).ravel(), (most - floor).ravel()
        # The most that quantised impacts leave out, and what sums of floating-point numbers may be off.
        blur = (np.abs(query) * self.width.astype(float)).sum() + 1e-12 * np.abs(part).max(1).sum()
        order = np.argsort(-most, kind="stable")
        order = order[self.sizes[order] > 0]
        done = np.cumsum(self.sizes[order])
        cuts = np.unique(np.searchsorted(done, np.arange(1, STEPS + 1) * (done[-1] / STEPS)) + 1)
        score, seen, at = np.zeros(n), np.zeros(n, np.int64), 0
        for cut in np.minimum(cuts, len(order)):
            taken = order[at:cut]
            entries = np.concatenate([self.postings[a:b] for a, b in zip(self.begins[taken], self.ends[taken], strict=True)] or [self.postings[:0]])
            score += np.bincount(entries, np.repeat(least[taken], self.sizes[taken]), n)
            seen += np.bincount(entries, minlength=n)
            at = cut
            if at * 2 < len(order):
                continue
            ahead = most[order[at]] if at < len(order) else 0
            left = np.flatnonzero(score + blur + (dims - seen) * ahead >= np.partition(score, n - k)[n - k])
            if len(left) * FEW <= n or at >= len(order):
                return left
        return np.arange(n)

    def fits(self, query: np.ndarray) -> bool:
        """Whether all scores are sure to fit into 64 bits."""
        return (np.abs(query.astype(float)) * np.maximum(np.abs(self.low), np.abs(self.high))).sum() < 1 << 62

    def scores(self, at: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Exact inner products; those beyond 64 bits count as the last number within."""
        if self.fits(query):
            return self.vectors[at] @ query
        sums = self.vectors[at].astype(object) @ query.astype(object)
        return np.clip(sums, -(1 << 63), (1 << 63) - 1).astype(np.int64)

    def best(self, query: np.ndarray, k: int, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and scores of the ``k`` best vectors; of equal ones, those of smaller id."""
        left = self.possible(query, k) if k < len(ids) and self.fits(query) else np.arange(len(ids))
        score = self.scores(left, query)
        first = np.lexsort((ids[left], -score))[:k]
        return left[first], score[first]


def _matrix(column: pa.ChunkedArray, dims: int) -> np.ndarray:
    column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(sizes), dims), np.int64)
    out[np.arange(dims) < sizes[:, None]] = np.clip(column.flatten().to_numpy(), -GREATEST, GREATEST)
    return out


def _distinct(rows: pa.Table, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors; of rows with one id, the smallest vector."""
    ids, vectors = rows["id"].to_numpy(), _matrix(rows["v"], dims)
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*vectors.T[::-1], ids))
        order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]
        ids, vectors = ids[order], vectors[order]
    return ids, vectors


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the greatest inner product for every row that ``is_query`` picks.

    Components count as ``floor(scale * x)``. Columns: ``query_id``, ``rank`` from 1,
    ``id_col`` and ``score``; equal scores go to the smaller id. A row is no result of its own
    query. Rows that share an id count once, with the smallest of their vectors. Scores beyond
    64 bits count as the greatest or least number within. Rows whose id or vector is null, or whose vector has a null or non-finite component,
    take no part; a shorter vector counts as filled up with zeros. Fewer than ``k`` other rows
    give as many results; an empty table gives none."""
    parts = F.transform(vector_col, lambda x: x.cast("double"))
    fine = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.filter(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & fine)
                   .select(F.col(id_col).cast("long").alias("id"), F.transform(parts, lambda x: F.floor(x * scale).cast("long")).alias("v"),
                           F.coalesce(is_query, F.lit(False)).alias("q")))
    n, asked = rows.agg(F.count("*"), F.count_if("q")).first()
    blocks, shares = n // BLOCK_ROWS + 1, asked // QUERY_ROWS + 1

    # Every block of vectors meets every share of the queries, each pair in a task of its own.
    def dealt(df: DataFrame, own: str, groups: int, other: str, others: int) -> DataFrame:
        return df.select("id", "v", F.pmod(F.xxhash64("id"), F.lit(groups)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    def search(held: pa.Table, queries: pa.Table) -> pa.Table:
        found = {"query_id": [], "id": [], "score": []}
        if held.num_rows and queries.num_rows:
            dims = max(int(np.diff(t["v"].combine_chunks().offsets.to_numpy()).max()) for t in (held, queries))
            ids, vectors = _distinct(held, dims)
            index = Index(vectors) if dims else None
            for query, vector in zip(*_distinct(queries, dims), strict=True):
                at, score = index.best(vector, k + 1, ids) if dims else (np.argsort(ids)[:k + 1], np.zeros(min(k + 1, len(ids)), np.int64))
                other = ids[at] != query
                found["query_id"].append(np.full(other.sum(), query))
                found["id"].append(ids[at][other])
                found["score"].append(score[other])
        return pa.table({c: np.concatenate(v) if v else np.zeros(0, np.int64) for c, v in found.items()})

    pairs = (dealt(rows, "block", blocks, "share", shares).groupBy("block", "share")
             .cogroup(dealt(rows.filter("q"), "share", shares, "block", blocks).groupBy("block", "share"))
             .applyInArrow(search, "query_id long, id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (pairs.withColumn("rank", rank).filter(F.col("rank") <= k)
                 .select("query_id", "rank", F.col("id").alias(id_col), "score"))
