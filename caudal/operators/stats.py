"""Exact order statistics without gathering a column in one place.

``percentile`` buffers every value of a group in one aggregation buffer, which for a
whole table means one task holds the whole column. Here the value at a given rank is found
by narrowing: an approximate quantile brackets the rank, the values below the bracket are
counted, and the bracket is narrowed again until it holds few enough values to read
exactly. Each pass is a distributed aggregate; only the final, bounded slice reaches the
driver.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A bracket with at most this many values is read exactly.
EXACT_SLICE = 50_000
# Relative error of each narrowing pass.
PASS_ERROR = 1e-4


def value_at_rank(df: DataFrame, col: str, rank: int):
    """Value at 0-based ``rank`` of the ascending non-null values of ``col``."""
    values = df.select(F.col(col).alias("v")).filter(F.col("v").isNotNull())
    v, window, below, bracket = F.col("v"), values, 0, None
    while True:
        n, low, high = window.agg(F.count("v"), F.min("v"), F.max("v")).first()
        if low == high:
            return low
        if n <= EXACT_SLICE:
            for value, copies in sorted(window.groupBy("v").count().collect()):
                below += copies
                if below > rank:
                    return value
        share, margin = (rank - below) / n, 3 * PASS_ERROR
        ends = window.approxQuantile("v", [max(0.0, share - margin), min(1.0, share + margin)], PASS_ERROR)
        new_low = low if share <= margin else ends[0]
        new_high = high if share >= 1 - margin else ends[1]
        if (new_low, new_high) == bracket:
            # Many copies of the ends hold the bracket open: look whether the rank is one of
            # them, else go on between them.
            at_low, at_high = window.agg(F.count_if(v == F.lit(low)), F.count_if(v == F.lit(high))).first()
            if rank - below < at_low:
                return low
            if rank - below >= n - at_high:
                return high
            below, window, bracket = below + at_low, window.filter((v > F.lit(low)) & (v < F.lit(high))), None
            continue
        below += window.filter(v < F.lit(new_low)).count()
        window, bracket = values.filter(v.between(F.lit(new_low), F.lit(new_high))), (new_low, new_high)


def exact_quantiles(df: DataFrame, col: str, qs: list[float]) -> list:
    """Exact quantiles with linear interpolation between closest ranks (the definition of
    ``percentile``). None when the column has no non-null value."""
    # Every pass reads only this one column; keep it instead of re-deriving it.
    values = df.select(col).filter(F.col(col).isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = values.count()
        if n == 0:
            return [None] * len(qs)
        out = []
        for q in qs:
            pos = Decimal(repr(q)) * (n - 1)
            f = int(pos)
            a, b = (value_at_rank(values, col, r) for r in (f, min(f + 1, n - 1)))
            a = Decimal(str(a))
            b = Decimal(str(b))
            out.append(a + (pos - f) * (b - a))
        return out
    finally:
        values.unpersist()
