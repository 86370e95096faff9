"""Document fingerprints that keep every shingle hash below a fixed fraction of the range.

The sketch of a text holds the 32-bit hashes of its five-word shingles that fall into the
lowest ``1 / SCALE`` of all values. Since the cut is the same for every text, the sketch grows
with the text, the sketch of two texts together is the union of theirs, and the share of a
small text's sketch found in a large one's estimates how much of it the large one contains.
A text whose shingles all miss the cut keeps its smallest hash, so no text with words is
without a sketch; the union rule still holds when such a hash is dropped again beside one
below the cut. Upper and lower case count as different.

All of it is Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = 5
SCALE = 4
# Rows of one run of consecutive ids, and the most runs that a table is cut into.
RUN_ROWS, MOST_RUNS = 1000, 10_000


def _given(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), use)[0]


def _cut(scale: int) -> Column:
    return F.lit(-(1 << 31) + (1 << 32) // scale)


def sketch(text: Column, words: int = WORDS, scale: int = SCALE) -> Column:
    """Sorted distinct shingle hashes below the cut; empty for null and for no words.

    A text of fewer than ``words`` words is one shingle."""
    cut = _cut(scale)
    found = F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), lambda w: w != "")
    hashed = F.transform(found, lambda w: F.xxhash64(w))

    def shingles(h):
        def one(x, i):
            return F.shiftright(F.xxhash64(x, *(F.get(h, i + k) for k in range(1, words))), 32).cast("int")
        return F.slice(F.transform(h, one), 1, F.greatest(F.size(h) - (words - 1), F.least(F.size(h), F.lit(1))))

    def low(s):
        kept = F.filter(s, lambda x: x < cut)
        return F.when(F.size(kept) > 0, F.array_sort(F.array_distinct(kept))).otherwise(
            F.filter(F.array(F.array_min(s)), lambda x: x.isNotNull()))

    return _given(_given(hashed, shingles), low)


def as_text(hashes: Column) -> Column:
    """A sketch as one string of eight hexadecimal digits per hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.lpad(F.hex(h.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0"))), "")


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shorter text's shingles that the other text has too (0 to 1);
    1 for two texts without words, 0 if only one has none."""
    least = F.least(F.size(a), F.size(b))
    return F.when(least > 0, F.size(F.array_intersect(a, b)) / least).otherwise(
        F.when(F.greatest(F.size(a), F.size(b)) == 0, 1.0).otherwise(0.0))


def text_containment(a: Column, held_a: Column, b: Column, held_b: Column) -> Column:
    """:func:`containment` of two texts whose sketches are ``held_a`` and ``held_b``; where all
    shingles of one miss the cut, of all their shingles, as its one hash tells nothing."""
    missed = F.coalesce(F.greatest(F.get(held_a, F.lit(0)), F.get(held_b, F.lit(0))) >= _cut(SCALE), F.lit(False))
    return F.when(missed, containment(sketch(a, scale=1), sketch(b, scale=1))).otherwise(containment(held_a, held_b))


def _run_of(key: Column, bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` are at most ``key``, by binary search."""
    steps = [1 << k for k in reversed(range(len(bounds).bit_length()))]
    held = F.array(*[F.lit(b).cast("long") for b in bounds])
    return F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0),
                       lambda at, s: F.when(F.get(held, at + s - 1) <= key, at + s).otherwise(at)) if bounds else F.lit(0)


def with_next(df: DataFrame, id_col: str, carried: list[str], run_rows: int = RUN_ROWS) -> DataFrame:
    """Every row with the ``carried`` columns of the row that follows by ascending ``id_col``
    as ``next_<name>``; the first row follows the last.

    Ids are cut into runs at approximate quantiles. Each run is ordered on its own, with a
    copy of the row that opens the next run at its end. Rows without id come first; rows
    with equal ids follow each other in the order of the carried columns."""
    spark = df.sparkSession
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))
    ids = df.select(key.alias("key"))
    runs = min(MOST_RUNS, ids.count() // run_rows + 1)
    cuts = [k / runs for k in range(1, runs)]
    bounds = sorted({int(b) for b in ids.stat.approxQuantile("key", cuts, 0.25 / runs)}) if cuts else []
    placed = df.select("*", key.alias("_key"), _run_of(key, bounds).alias("_run"))
    first = sorted(ids.groupBy(_run_of(F.col("key"), bounds).alias("run")).agg(F.min("key")).collect())
    opens = [(head, first[i - 1][0]) for i, (_, head) in enumerate(first)]
    heads = F.broadcast(spark.createDataFrame(opens, "_key long, _before int"))
    copies = placed.join(heads, "_key").withColumn("_run", F.col("_before")).select(*placed.columns, F.lit(1).alias("_copy"))
    along = Window.partitionBy("_run").orderBy("_copy", "_key", *carried)
    return (placed.withColumn("_copy", F.lit(0)).unionByName(copies)
                  .select("*", *[F.lead(c).over(along).alias(f"next_{c}") for c in carried])
                  .filter("_copy = 0").drop("_key", "_run", "_copy"))


def edited_by_next(text: Column, following: Column) -> Column:
    """``text`` with its last quarter replaced by as much of the start of ``following``."""
    n = F.char_length(text)
    moved = F.floor(n / 4).cast("int")
    return F.concat(F.substring(text, F.lit(1), n - moved), F.substring(following, F.lit(1), moved))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Sketches of every text, of the text with its last quarter overwritten by the next
    document's start, and how alike they are to the original.

    Columns: ``id_col``, ``text``, ``edited``, ``held`` and ``edited_held`` (sketches),
    ``next_held``, ``near_edited`` and ``near_next`` (:func:`containment` of the sketches), and
    ``text_near_edited`` and ``text_near_next`` (:func:`text_containment`). Null texts count as empty; an empty table gives an empty result."""
    rows = docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("held", sketch(F.col("text")))
    pairs = with_next(rows, id_col, ["text", "held"]).withColumn("edited", edited_by_next(F.col("text"), F.col("next_text")))
    text, held = F.col("text"), F.col("held")
    return (pairs.withColumn("edited_held", sketch(F.col("edited")))
                 .withColumns({"near_edited": containment(held, F.col("edited_held")), "near_next": containment(held, F.col("next_held")),
                               "text_near_edited": text_containment(text, held, F.col("edited"), F.col("edited_held")),
                               "text_near_next": text_containment(text, held, F.col("next_text"), F.col("next_held"))})
                 .drop("next_text"))
