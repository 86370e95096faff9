"""Join helpers.

A side is broadcast only after its row count has been measured and found under a bound;
otherwise the join is left to the planner (sort-merge, or a broadcast chosen by adaptive
execution from runtime sizes). Adaptive skew handling splits hot keys of the large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Reference tables up to this many rows are shipped to every task.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
