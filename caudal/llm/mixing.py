"""Sampling a corpus to target shares of several properties at once.

Tokens are summed per cell, a combination of values such as source, language and topic.
Iterative proportional fitting rakes the cells: for one property after the other, each
value's cells are scaled until the value has its target share, round after round, while no
cell gives more tokens than it has. A cell's fitted tokens over its tokens are the
probability with which each of its documents is kept, and a hash of the document id decides,
so that reruns keep the same documents.

All of it is Spark expressions; only the cells' largest deviation goes to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.operators.joins import broadcast_if_small
from caudal.sources.lake import cut_lineage

# A target is a share for each value, or an exponent: shares in proportion to tokens to that power.
# Values that a target does not name keep their own share of the tokens; the named ones divide the rest.
Target = Mapping[str, float] | float
ROUNDS_AT_ONCE = 8
UNKNOWN = "unknown"

TOPICS = {
    "rights": r"[Ll]icen[sc]e|[Cc]opyright",
    "contact": r"\w@\w",
    "tables": r"\|[^|\n]+\|",
}


def topic_of(text: Column, patterns: Mapping[str, str] = TOPICS, other: str = "prose") -> Column:
    """The first topic whose pattern the text holds, ``other`` if none or if it is null."""
    found = F.lit(None).cast("string")
    for name, pattern in patterns.items():
        found = F.coalesce(found, F.when(text.rlike(pattern), name))
    return F.coalesce(found, F.lit(other))


def token_count(text: Column) -> Column:
    """Words of the text, split at white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def _shares(cells: DataFrame, column: str, target: Target) -> DataFrame:
    """(value, share): the target of every value that has tokens, together 1."""
    there = cells.filter("tokens > 0").groupBy(column).agg(F.sum("tokens").alias("t"))
    everything = Window.partitionBy(F.lit(0))
    if isinstance(target, Mapping):
        named = F.coalesce(*[F.when(F.col(column) == v, float(s)) for v, s in target.items()], F.lit(None).cast("double"))
        there = there.withColumn("named", named)
        to_divide = F.sum(F.when(F.col("named").isNotNull(), F.col("t")).otherwise(0)).over(everything)
        wanted = F.coalesce(F.try_divide(F.col("named") * to_divide, F.sum("named").over(everything)),
                            F.when(F.col("named").isNull(), F.col("t")).otherwise(0).cast("double"))
        there = there.withColumn("wanted", wanted)
    else:
        there = there.withColumn("wanted", F.pow(F.col("t").cast("double"), F.lit(float(target))))
    share = F.try_divide(F.col("wanted"), F.sum("wanted").over(everything))
    return there.select(column, F.coalesce(share, F.lit(0.0)).alias(f"{column}_share"))


def raked(cells: DataFrame, targets: Mapping[str, Target], keep: float = 0.5, tolerance: float = 1e-3,
          most_rounds: int = 200) -> DataFrame:
    """Cells (one row per combination, with ``tokens``) with ``probability``, fitted so that
    the kept tokens are ``keep`` of all and follow the targets.

    Values that a target does not name keep their share of the tokens; one named with 0 gets
    none. Where a cell is used up before a target is met, the
    fit ends when the probabilities no longer move, as near to the targets as the corpus
    allows; the same holds after ``most_rounds`` rounds."""
    for column, target in targets.items():
        cells = cells.join(_shares(cells, column, target), column, "left").fillna(0.0, [f"{column}_share"])
    everything = Window.partitionBy(F.lit(0))
    cells = cut_lineage(cells.coalesce(1).withColumn("_wanted", F.sum("tokens").over(everything) * float(keep))
                             .withColumn("probability", F.lit(float(keep))))
    for _ in range(0, most_rounds, ROUNDS_AT_ONCE):
        # The cells are a summary of the corpus; one task rakes them, round after round, without a shuffle.
        step = cells.coalesce(1).withColumn("_before", F.col("probability"))
        for _ in range(ROUNDS_AT_ONCE):
            for column in targets:
                has = F.sum(F.col("tokens") * F.col("probability")).over(Window.partitionBy(column))
                scaled = F.col("probability") * F.col(f"{column}_share") * F.col("_wanted") / F.col("_has")
                step = step.withColumn("_has", has).withColumn(
                    "probability", F.when(F.col("_has") > 0, F.least(F.lit(1.0), scaled)).otherwise(0.0))
        step = cut_lineage(step.drop("_has"))
        moved = step.agg(F.max(F.abs(F.col("probability") - F.col("_before")))).first()[0] or 0.0
        cells = step.drop("_before")
        if moved < tolerance:
            break
    return cells.drop("_wanted", *[f"{c}_share" for c in targets])


def mixed(docs: DataFrame, properties: Mapping[str, Column], targets: Mapping[str, Target], keep: float = 0.5,
          seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with a struct ``mix``: the row's value of every property,
    its ``probability`` and whether it is ``kept``.

    ``properties`` names the expression of each property of ``targets``; null counts as the
    value ``unknown``. Documents without words have no tokens to weigh; they are kept with
    the probability of their cell, which is 0 where a cell has no tokens at all. Rows with
    equal ids are kept or dropped together. An empty table gives an empty result."""
    values = F.struct(*[F.coalesce(p.cast("string"), F.lit(UNKNOWN)).alias(name) for name, p in properties.items()])
    rows = docs.withColumn("_cell", values)
    cells = rows.groupBy("_cell").agg(F.sum(token_count(F.col(text_col))).alias("tokens"))
    fitted = raked(cells.select("_cell.*", "tokens"), targets, keep).select(
        F.struct(*properties).alias("_cell"), F.col("probability").alias("_probability"))
    drawn = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return (rows.join(broadcast_if_small(fitted), "_cell", "left")
                .withColumn("mix", F.struct("_cell.*", F.col("_probability").alias("probability"), (drawn < F.col("_probability")).alias("kept")))
                .drop("_cell", "_probability"))
