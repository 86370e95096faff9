"""Deterministic keys built from column values.

Values are serialised with ``to_json(struct(...))`` before hashing: unlike ``concat_ws`` it
keeps nulls apart from empty strings and values cannot shift between columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_fingerprint(cols: list[str]) -> Column:
    """SHA-256 (hex) of the named columns' values, nulls and column boundaries included."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}), 256)


def bucket_of(cols: list[str], buckets: int) -> Column:
    """Stable hash bucket in [0, buckets) of the named columns, used to salt hot groups."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets))


def global_id(system: Column, source_id: Column) -> Column:
    """Stable global id of a record from its source system and its id in that system.
    Equal for every version of a record, different across systems for the same id."""
    return F.sha2(F.concat(system, F.lit(":"), source_id), 256)
