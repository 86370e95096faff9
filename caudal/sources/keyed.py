"""Keyed tables on plain Parquet that take changes without being rewritten.

Every write is a folder of its own below the table's path, numbered in order: ``000007-all``
holds the whole table, ``000008-changes`` only the rows that changed since. Reading takes the
last whole table without the keys that changed later, and those keys' newest rows. Once the
changes are a fair share of the table, the next write is a whole table again. Folders count
only when Spark has marked them complete, so a failed write leaves the table as it was. One
writer at a time.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.operators.joins import BROADCAST_MAX_ROWS
from caudal.sources.lake import cut_lineage
from caudal.sources.tables import complete_folders

WHOLE, CHANGES = "all", "changes"
# The whole table is written anew when its changes are this share of it, or this many folders.
SHARE, FOLDERS = 0.25, 50


def newest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the greatest (order...) tuple. An aggregate, so each task keeps only its
    newest row per key before the shuffle."""
    others = [c for c in df.columns if c not in keys and c not in order]
    newest = F.max(F.struct(*order, *others)).alias("_v")
    return df.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in order + others]).select(*df.columns)


class KeyedTable:
    """One row per ``keys``; of several versions of a row, the greatest ``order`` counts."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], order: list[str]):
        self.spark, self.path, self.keys, self.order = spark, path.rstrip("/"), keys, order

    def _folders(self) -> list[str]:
        """Complete writes from the last whole table on."""
        done = sorted(complete_folders(self.spark, self.path))
        first = max((k for k, n in enumerate(done) if n.endswith(WHOLE)), default=len(done))
        return done[first:]

    def _write(self, rows: DataFrame, kind: str, after: list[str]) -> None:
        number = int(after[-1].split("-")[0]) + 1 if after else 1
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{self.path}/{number:06d}-{kind}")

    def _same_key(self, rows: DataFrame, other: DataFrame):
        same = F.lit(True)
        for key in self.keys:
            same = same & rows[key].eqNullSafe(other[f"_{key}"])
        return same

    def _keys_of(self, rows: DataFrame, most: int) -> DataFrame:
        """The keys of ``rows``, of which there are ``most`` at most."""
        keys = rows.select(*[F.col(k).alias(f"_{k}") for k in self.keys])
        return F.broadcast(keys) if most <= BROADCAST_MAX_ROWS else keys

    def read(self) -> DataFrame | None:
        """The current table; None before the first write."""
        folders = self._folders()
        if not folders:
            return None
        whole = self.spark.read.parquet(f"{self.path}/{folders[0]}")
        if len(folders) == 1:
            return whole
        later = self.spark.read.schema(whole.schema).parquet(*[f"{self.path}/{f}" for f in folders[1:]])
        changed = self._keys_of(later, later.count()).distinct()
        later = newest_per_key(later, self.keys, self.order)
        return whole.join(changed, self._same_key(whole, changed), "left_anti").unionByName(later)

    def compare(self, batch: DataFrame) -> DataFrame:
        """What a batch would change: structs ``new`` and ``old``, the latter null for a new key.

        Rows that are not newer than the stored ones change nothing."""
        fresh, current = newest_per_key(batch, self.keys, self.order), self.read()
        if current is None:
            fresh = cut_lineage(fresh)
            return fresh.select(F.struct("*").alias("new"), F.lit(None).cast(fresh.select(F.struct("*")).schema[0].dataType).alias("old"))
        fresh = fresh.select(*current.columns).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            keys = self._keys_of(fresh, fresh.count())
            held = current.join(keys, self._same_key(current, keys), "left_semi")
            held = held.select(*[F.col(k).alias(f"_{k}") for k in self.keys], F.struct("*").alias("old"))
            newer = F.col("old").isNull() | (F.struct(*self.order) > F.struct(*[F.col(f"old.{c}") for c in self.order]))
            return cut_lineage(fresh.join(held, self._same_key(fresh, held), "left").filter(newer)
                                    .select(F.struct(*[fresh[c] for c in fresh.columns]).alias("new"), "old"))
        finally:
            fresh.unpersist()

    def add(self, pairs: DataFrame) -> None:
        """Store the ``new`` rows of :meth:`compare`."""
        folders, rows = self._folders(), pairs.select("new.*")
        if not folders:
            self._write(rows, WHOLE, folders)
        elif not rows.isEmpty():
            self._write(rows, CHANGES, folders)
            whole, *later = [f"{self.path}/{f}" for f in self._folders()]
            if len(later) > FOLDERS or self.spark.read.parquet(*later).count() > SHARE * self.spark.read.parquet(whole).count():
                self._write(self.read(), WHOLE, self._folders())

    def merge(self, batch: DataFrame) -> DataFrame:
        """Take a batch in; returns what it changed (see :meth:`compare`). The same batch again, or
        batches in another order, lead to the same table."""
        pairs = self.compare(batch)
        self.add(pairs)
        return pairs
