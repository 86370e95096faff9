"""Pairs of similar names by edit distance, without comparing every pair.

Candidate pairs come from two exact blocking schemes, and every candidate is verified with
a threshold-bounded Levenshtein distance. No qualifying pair is missed:

* Short names (both at most ``SHORT_MAX`` characters): two strings within k edits always
  share a string obtainable from each by deleting at most k characters (the deletion
  neighbourhood). Names are joined on hashes of those variants; sharing a variant already
  implies a distance of at most 2k, so candidates are few.
* Long names: split the shorter string of a pair into k + 1 segments. k edits can touch
  at most k of them, so one segment appears unchanged in the other string, shifted by at
  most k positions. Each name is indexed by its segments and probed with the substrings
  at the allowed offsets, a few dozen keys per name whatever its length. Where many names
  share a segment, such as a legal form at their end, the segment alone tells little. All
  edits of a pair then lie in what is left of the names without it, so these rests must
  share a segment in turn, and both segments together make the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.sources.lake import cut_lineage

# Names up to this many characters are blocked by deletion neighbourhoods (at most
# 1 + L + L(L-1)/2 variants each); longer names by segments.
SHORT_MAX = 12
# A segment that more names than this share needs a second one beside it.
COMMON = 50


def _one_deletion(s: Column) -> Column:
    """The string itself plus every string with one character removed."""
    positions = F.filter(F.sequence(F.lit(0), F.length(s)), lambda i: i >= 1)
    dropped = F.transform(positions, lambda i: F.concat(F.substring(s, 1, i - 1),
                                                        F.substring(s, i + 1, 1 << 30)))
    return F.concat(F.array(s), dropped)


def deletion_signatures(name: Column, max_edits: int) -> Column:
    """64-bit hashes of the distinct strings obtained from ``name`` by deleting up to
    ``max_edits`` characters. A hash collision only adds a candidate pair, which the
    exact distance check then rejects."""
    variants = F.array(name)
    for _ in range(max_edits - 1):
        variants = F.array_distinct(F.flatten(F.transform(variants, _one_deletion)))
    if max_edits == 0:
        return F.transform(variants, lambda v: F.xxhash64(v))
    return F.array_distinct(F.flatten(F.transform(
        variants, lambda v: F.transform(_one_deletion(v), lambda x: F.xxhash64(x)))))


def _segment(length: Column, i: int, parts: int) -> tuple[Column, Column]:
    """(0-based start, length) of segment ``i`` when a string of ``length`` characters is
    cut into ``parts`` near-equal segments, the longer ones last."""
    base = F.floor(length / parts).cast("int")
    rem = (length % parts).cast("int")
    longer_from = F.lit(parts) - rem
    seg_len = base + F.when(F.lit(i) >= longer_from, 1).otherwise(0)
    start = F.lit(i) * base + F.greatest(F.lit(0), F.lit(i) - longer_from)
    return start, seg_len


def _key(name: Column, length: Column, part: int, start: Column, size: Column) -> Column:
    """A segment of a name at ``start``, and the name without it."""
    rest = F.concat(F.substring(name, F.lit(1), start), F.substring(name, start + size + 1, F.length(name)))
    return F.struct(length.alias("len"), F.lit(part).alias("part"), F.substring(name, start + 1, size).alias("seg"), rest.alias("rest"))


def _index_keys(name: Column, max_edits: int) -> Column:
    parts, n = max_edits + 1, F.length(name)
    return F.array(*[_key(name, n, i, *_segment(n, i, parts)) for i in range(parts)])


def _probe_keys(name: Column, max_edits: int) -> Column:
    """For every length L within max_edits below this name's length (and the length
    itself), the substrings where a segment of a length-L string could sit."""
    k, parts = max_edits, max_edits + 1
    n = F.length(name)
    lengths = F.filter(F.sequence(n - k, n), lambda length: length >= 0)

    def per_length(length: Column) -> Column:
        delta = n - length
        per_part = []
        for i in range(parts):
            start, seg_len = _segment(length, i, parts)
            shifts = F.filter(F.sequence(F.lit(-k), F.lit(k)),
                              lambda d: (F.abs(d) + F.abs(delta - d) <= k)
                              & (start + d >= 0) & (start + d + seg_len <= n))
            per_part.append(F.transform(shifts, lambda d: _key(name, length, i, start + d, seg_len)))
        return F.flatten(F.array(*per_part))

    return F.array_distinct(F.flatten(F.transform(lengths, per_length)))


def _short_candidates(names: DataFrame, max_edits: int) -> DataFrame:
    short = names.filter(F.length("name") <= SHORT_MAX)
    expanded = short.select("name", F.explode(deletion_signatures(F.col("name"), max_edits)).alias("variant"))
    left = expanded.select(F.col("name").alias("name_a"), "variant")
    right = expanded.select(F.col("name").alias("name_b"), "variant")
    return left.hint("merge").join(right, "variant").select("name_a", "name_b")


KEY = ["len", "part", "seg"]


def _long_candidates(names: DataFrame, max_edits: int) -> DataFrame:
    # A pair whose longer name exceeds SHORT_MAX: the shorter has at least
    # SHORT_MAX + 1 - max_edits characters and is the indexed side.
    indexed = (names.filter(F.length("name") > SHORT_MAX - max_edits)
                    .select(F.col("name").alias("name_a"), F.inline(_index_keys(F.col("name"), max_edits))))
    probes = (names.filter(F.length("name") > SHORT_MAX)
                   .select(F.col("name").alias("name_b"), F.inline(_probe_keys(F.col("name"), max_edits))))
    common = cut_lineage(indexed.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > COMMON).select(*KEY))

    def with_second(side: DataFrame, name: str, keys) -> DataFrame:
        shared = side.join(common, KEY, "left_semi")
        second = F.transform(keys(F.col("rest"), max_edits), lambda s: F.struct(*[s[c].alias(f"{c}2") for c in KEY]))
        return shared.select(name, *KEY, F.inline(F.array_distinct(second)))

    few = indexed.join(common, KEY, "left_anti").drop("rest").hint("merge").join(probes.drop("rest"), KEY)
    many = with_second(indexed, "name_a", _index_keys).hint("merge").join(
        with_second(probes, "name_b", _probe_keys), [*KEY, *(f"{c}2" for c in KEY)])
    return few.select("name_a", "name_b").unionByName(many.select("name_a", "name_b"))


def similar_pairs(names: DataFrame, name_col: str, max_edits: int = 2) -> DataFrame:
    """Unordered pairs of different names within ``max_edits`` edits.

    ``names`` must hold distinct, non-null names. Returns name_a < name_b (code-point
    order) and their edit distance."""
    base = cut_lineage(names.select(F.col(name_col).alias("name")))  # read by several joins
    candidates = _short_candidates(base, max_edits).unionByName(_long_candidates(base, max_edits))
    pairs = (candidates.filter(F.col("name_a") != F.col("name_b"))
                       .select(F.least("name_a", "name_b").alias("name_a"),
                               F.greatest("name_a", "name_b").alias("name_b"))
                       .filter(F.abs(F.length("name_a") - F.length("name_b")) <= max_edits)
                       .distinct())
    scored = pairs.withColumn("edit_distance", F.levenshtein("name_a", "name_b", max_edits))
    return (scored.filter((F.col("edit_distance") >= 1) & (F.col("edit_distance") <= max_edits))
                  .withColumn("edit_distance", F.col("edit_distance").cast("int")))
