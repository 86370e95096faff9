"""Near-duplicate documents by 64-bit SimHash fingerprints.

A document's fingerprint holds, per bit, the majority of its word-shingle hashes. Documents
whose fingerprints differ in at most ``max_bits`` bits are linked, and linked documents form
groups.

Candidates come from deletion variants: the fingerprint is cut into so few segments that one
of them differs by at most one bit, and each segment is indexed once per bit with that bit
blanked. Fingerprints that share a variant are compared in full. Equal fingerprints are one
entry of the index, however many documents carry them.

A group of thousands of near copies can share one variant, where comparing every pair would
be quadratic. Fingerprints of such crowded variants are linked through their neighbourhoods
instead: two fingerprints differ in at most two bits exactly when some value lies within one
bit of both, so each links to the smallest fingerprint around each such value. That finds the
same groups with a fixed number of rows per fingerprint.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.llm.text import canonical, prepare_texts, shingles_of, slices
from caudal.operators.graph import connected_components
from caudal.sources.lake import cut_lineage

BITS = 64
# Variants shared by more fingerprints than this are linked through neighbourhoods.
CROWDED = 24


def simhash(texts: pa.Array, words: int, seed: int = 42) -> np.ndarray:
    """Signed 64-bit fingerprints; 0 for a text without words."""
    text = canonical(texts)
    begins, ends, doc = shingles_of(text, words)
    out = np.zeros(len(texts), np.uint64)
    if len(doc):
        raw, digest = text.tobytes(), xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(raw[a:b], seed) for a, b in zip(begins.tolist(), ends.tolist(), strict=True)),
                             np.uint64, len(doc))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        first = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]]))
        total = np.diff(np.concatenate([first, [len(doc)]]))
        set_in = np.add.reduceat(bits, first, axis=0, dtype=np.int32)
        out[doc[first]] = np.packbits(2 * set_in > total[:, None], axis=1, bitorder="little").view(np.uint64).ravel()
    return out.view(np.int64)


def fingerprints(docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``simhash`` (a long) of every row; null texts count as empty."""
    prepare_texts(docs.sparkSession)

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(simhash(part.column("text"), words))],
                                                 ["id", "simhash"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, simhash long").withColumnRenamed("id", id_col)


def _distance(a, b) -> F.Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def deletion_variants(prints: DataFrame, max_bits: int) -> DataFrame:
    """(variant, simhash): every segment of every fingerprint with each of its bits blanked."""
    segments = max_bits // 2 + 1
    width = BITS // segments
    return (prints.select("simhash", F.explode(F.sequence(F.lit(0), F.lit(segments * width - 1))).alias("k"))
                  .select(F.expr(f"shiftleft(cast(k as long), {width}) | (shiftrightunsigned(simhash, (k div {width}) * {width})"
                                 f" & {(1 << width) - 1}L & ~shiftleft(1L, cast(k % {width} as int)))").alias("variant"), "simhash"))


def _around(prints: DataFrame) -> DataFrame:
    """Links of every fingerprint to the smallest one within one bit of a shared value."""
    values = prints.select("simhash", F.explode(F.sequence(F.lit(0), F.lit(BITS))).alias("k")).select(
        "simhash", F.expr(f"if(k = {BITS}, simhash, simhash ^ shiftleft(1L, k))").alias("value"))
    shared = values.groupBy("value").agg(F.min("simhash").alias("v"), F.count("*").alias("n")).filter("n > 1")
    return (values.join(shared, "value").filter("simhash <> v")
                  .select(F.col("simhash").alias("u"), "v").distinct())


def links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs (u, v) that connect all distinct fingerprints within ``max_bits`` of each other.

    Every pair returned is a true link; in crowded places a chain of pairs may stand for a
    direct one."""
    if max_bits != 2:
        raise ValueError("crowded variants are linked for a distance of 2 bits")
    variants = deletion_variants(prints, max_bits)
    shared = cut_lineage(variants.groupBy("variant").agg(F.count("*").alias("n"), F.min("simhash").alias("u"),
                                                         F.max("simhash").alias("v")).filter("n > 1"))
    near = _distance("u", "v") <= max_bits
    pairs = shared.filter("n = 2").filter(near).select("u", "v")
    some = variants.join(shared.filter("n > 2").select("variant", "n"), "variant")
    few = some.filter(F.col("n") <= CROWDED).select("variant", "simhash")
    joined = (few.withColumnRenamed("simhash", "u").join(few.withColumnRenamed("simhash", "v"), "variant")
                 .filter("u < v").filter(near).select("u", "v"))
    crowded = some.filter(F.col("n") > CROWDED).select("simhash").distinct()
    return pairs.unionByName(joined).unionByName(_around(crowded)).distinct()


def near_duplicate_groups(docs: DataFrame, words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``simhash`` and ``component_id``, the smallest id of
    all documents reachable over links (its own id when it has none).

    Null and empty texts have fingerprint 0 and are linked like any other. Repeated rows keep
    their own rows. An empty table gives an empty result; other columns are ignored."""
    found = cut_lineage(fingerprints(docs, words, id_col, text_col))
    prints = cut_lineage(found.groupBy("simhash").agg(F.min(id_col).alias("first_id")))
    roots = connected_components(links(prints, max_bits)).select(F.col("vertex").alias("simhash"), "component")
    placed = prints.join(roots, "simhash", "left").withColumn("component", F.coalesce("component", "simhash"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = placed.join(smallest, "component").select("simhash", "component_id")
    return found.join(groups, "simhash").select(id_col, "simhash", "component_id")


def without_near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group, the one of smallest id.

    Exact repetitions of a row's id and text go as well. Documents without id stay only where
    their whole group has none. Rows that share an id but not a text stay if either would."""
    groups = near_duplicate_groups(docs, words, max_bits, id_col, text_col)
    stays = groups.filter(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("_stays")).distinct()
    return docs.join(stays, F.col(id_col).eqNullSafe(F.col("_stays")), "left_semi").dropDuplicates([id_col, text_col])
