"""Incremental extraction and change application.

Current rows are kept in a :class:`~caudal.sources.keyed.KeyedTable`, which keeps, per key, the
version with the greatest ordering value: replaying a batch, retrying a failed one, or applying
batches in another order gives the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caudal.sources.keyed import newest_per_key
from caudal.sources.tables import read_if_there


# ---- high-water marks -----------------------------------------------------------------

def window_filter(df: DataFrame, col: str, low, high) -> DataFrame:
    """Rows with low < col <= high; any col <= high when ``low`` is None."""
    cond = F.col(col) <= F.lit(high)
    if low is not None:
        cond = (F.col(col) > F.lit(low)) & cond
    return df.filter(cond)


def read_mark(spark: SparkSession, marks_path: str, source: str):
    """Greatest stored high-water mark of ``source`` (text), or None before the first run.

    Running an old window again stores a smaller mark, which changes nothing."""
    marks = read_if_there(spark, marks_path)
    return None if marks is None else marks.filter(F.col("source") == source).agg(F.max("mark")).first()[0]


def store_mark(spark: SparkSession, marks_path: str, source: str, mark) -> None:
    """Append a new mark; called only after the extract has been written."""
    row = [(source, None if mark is None else str(mark), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
    (spark.createDataFrame(row, "source string, mark string, recorded_at timestamp")
          .write.mode("append").parquet(marks_path))


def incremental_extract(df: DataFrame, col: str, low, high, out_path: str,
                        marks_path: str, source: str) -> tuple[DataFrame, object]:
    """Write the rows changed in (low, high] and then advance the mark to the greatest
    value written (or keep ``low`` when nothing changed). A failure before the mark is
    stored leaves it unchanged, so the window is simply retried."""
    spark = df.sparkSession
    window = window_filter(df, col, low, high)
    window.write.mode("overwrite").parquet(out_path)
    written = spark.read.parquet(out_path)
    # Rendered to text by Spark in the session zone, so the mark reads back exactly.
    top = written.agg(F.max(col).cast("string").alias("m")).first()["m"]
    new_mark = low if top is None else top
    store_mark(spark, marks_path, source, new_mark)
    return written, new_mark


# ---- change feeds ---------------------------------------------------------------------

SNAPSHOT_SEQ = -1


def snapshot_as_changes(snapshot: DataFrame, key: str = "transaction_id") -> DataFrame:
    """A snapshot expressed as changes older than any real one."""
    return snapshot.withColumns({"seq": F.lit(SNAPSHOT_SEQ).cast("long"), "op": F.lit("S")})


def change_rows(changes: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct changes (equal seq means a redelivery) with their after-image columns."""
    return changes.dropDuplicates(["seq"]).select("seq", "op", *columns)


def apply_changes(snapshot: DataFrame, changes: DataFrame, columns: list[str],
                  key: str = "transaction_id") -> DataFrame:
    """Per key, the change with the greatest seq decides: I or U gives its after-image, D
    removes the key. Keys without changes keep their snapshot row. Returns the state with
    delete markers (``op`` = 'D') so later replays cannot revive deleted rows."""
    unioned = snapshot_as_changes(snapshot.select(*columns), key).select("seq", "op", *columns) \
        .unionByName(change_rows(changes, columns))
    return newest_per_key(unioned, [key], ["seq"])


def current_rows(state: DataFrame, columns: list[str]) -> DataFrame:
    """Surviving rows of a change state (delete markers hidden)."""
    return state.filter(F.col("op") != "D").select(*columns)


# ---- history --------------------------------------------------------------------------

def version_history(df: DataFrame, key: str, ts: str, columns: list[str]) -> DataFrame:
    """Validity intervals of every distinct (key, ts) version: version number, valid_from,
    valid_to (the next version's ts) and whether it is current. A key has few versions,
    so the window per key is small."""
    versions = df.dropDuplicates([key, ts])
    w = Window.partitionBy(key).orderBy(ts)
    return (versions.withColumn("version_no", F.row_number().over(w).cast("int"))
                    .withColumn("valid_from", F.col(ts))
                    .withColumn("valid_to", F.lead(ts).over(w))
                    .withColumn("is_current", F.col("valid_to").isNull())
                    .select(key, "version_no", "valid_from", "valid_to", "is_current", *columns))
