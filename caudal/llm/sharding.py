"""A reproducible global shuffle that tells every row its shard and its place there.

Rows get gapless global numbers, and a Feistel network permutes these numbers. Its two
halves are residues whose product only just covers the number of rows; a value beyond the
last row walks on along its cycle until it falls inside. The permuted number alone gives
shard and slot, so any worker can compute where a row goes, and shard sizes differ by one row
at most.

All of it is Spark expressions.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.sources.lake import cut_lineage

ROUNDS = 6
# A cycle leaves the rows' range for fewer steps than this: always so for up to 4,096 rows, and
# for more rows the chance that any row needs more is below 10^-100.
STEPS = 64
# About as many rows are numbered in one run.
RUN_ROWS = 50_000


def _whole(x: Column, by: int) -> Column:
    return ((x - x % by) / by).cast("long")


def permuted(number: Column, rows: int, seed: int = 0) -> Column:
    """The image of ``number`` under a permutation of 0 .. ``rows`` - 1 chosen by ``seed``."""
    a = isqrt(max(rows, 1) - 1) + 1
    b = -(-rows // a) or 1

    def network(x: Column) -> Column:
        left, right = _whole(x, b), x % b
        for r in range(0, ROUNDS, 2):
            left = (left + F.pmod(F.xxhash64(F.lit(seed), F.lit(r), right), F.lit(a))) % a
            right = (right + F.pmod(F.xxhash64(F.lit(seed), F.lit(r + 1), left), F.lit(b))) % b
        return left * b + right

    return F.aggregate(F.array_repeat(F.lit(0), STEPS), network(number),
                       lambda x, _: F.when(x >= rows, network(x)).otherwise(x))


def numbered(df: DataFrame, by: list[str]) -> DataFrame:
    """``df`` with gapless ``number`` from 0, which depends on the values of ``by`` alone.

    Rows are dealt to runs by a hash of ``by`` and numbered within their run; equal rows get
    different numbers."""
    runs = df.count() // RUN_ROWS + 1
    placed = df.withColumn("_run", F.pmod(F.xxhash64(*by), F.lit(runs)))
    before = Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_run").count().select("_run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_run").orderBy(*by))
    # One row per run: a fifty-thousandth of the table.
    return (placed.withColumn("_at", within).join(F.broadcast(starts), "_run")
                  .withColumn("number", F.col("_start") + F.col("_at") - 1).drop("_run", "_at", "_start"))


def shard_documents(docs: DataFrame, shards: int = 24, seed: int = 0, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``size`` (bytes of the text plus 8), ``text_crc32``,
    ``shard`` and ``slot``, gapless from 0 within each shard.

    Null texts count as empty. Repeated rows get slots of their own. An empty table gives an
    empty result; other columns are ignored."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = cut_lineage(docs.select(id_col, (F.octet_length(text) + 8).cast("long").alias("size"),
                                   F.crc32(text.cast("binary")).alias("text_crc32")))
    place = permuted(F.col("number"), rows.count(), seed)
    return (numbered(rows, [id_col, "text_crc32", "size"]).withColumn("place", place)
            .select(id_col, "size", "text_crc32", (F.col("place") % shards).cast("int").alias("shard"),
                    _whole(F.col("place"), shards).alias("slot")))
