"""Whole texts as byte arrays, so that tasks work on many documents per NumPy call.

A *canonical* text is lower-cased (A-Z only), with every run of white space
(``\\x20``, ``\\x09``-``\\x0D``) replaced by one space after each word, and one line feed as
end mark: ``"Hello  World"`` becomes ``"hello world \\n"``. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from caudal.sources.lake import ensure_checkpoint_dir

SPACE, END = 0x20, 0x0A
# Bytes of text that a task handles at once; one longer document makes a slice of its own.
SLICE_BYTES = 2_000_000
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
ROWS_AT_ONCE = 500

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32
_FOLD[0x09:0x0E] = SPACE


def prepare_texts(spark: SparkSession) -> None:
    """Hand texts to Python in small batches, since one text may be very long."""
    if int(spark.conf.get(BATCH_ROWS)) > ROWS_AT_ONCE:
        spark.conf.set(BATCH_ROWS, str(ROWS_AT_ONCE))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder beside the checkpoints, and read from there.

    A lost executor then costs only its running tasks, and later steps read the columns
    they need."""
    spark = df.sparkSession
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{spark._jvm.java.util.UUID.randomUUID()}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def buffer_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (one more at the end)."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[starts[0]:starts[-1]], starts - starts[0]


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows holding about ``size`` bytes of text each."""
    _, starts = buffer_of(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + size, "right")) - 1)
        last = min(last, batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def canonical(column: pa.Array) -> np.ndarray:
    """Canonical bytes of all texts in a row; every line feed ends one text."""
    data, starts = buffer_of(column)
    n = len(starts) - 1
    ends = starts[1:] + 2 * np.arange(n)
    spread = np.empty(len(data) + 2 * n, np.uint8)
    of_text = np.ones(len(spread), bool)
    of_text[ends] = of_text[ends + 1] = False
    spread[of_text] = _FOLD[data]
    spread[ends], spread[ends + 1] = SPACE, END
    blank = (spread == SPACE) | (spread == END)
    after_word = np.concatenate([[False], ~blank[:-1]])
    return spread[~blank | after_word | (spread == END)]


def words_of(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document number of every word in canonical bytes."""
    marks = np.flatnonzero((text == SPACE) | (text == END))
    begins = np.concatenate([[0], marks[:-1] + 1])[:len(marks)]
    is_end = text[marks] == END
    doc = np.cumsum(is_end) - is_end
    return begins[~is_end], marks[~is_end], doc[~is_end]


def shingles_of(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document number of every run of ``length`` words; a document with
    fewer words gives all of them as its only run, one without words gives none."""
    begins, ends, doc = words_of(text)
    n = len(doc)
    if not n:
        return begins, ends, doc
    last = np.arange(n) + length - 1
    whole = last < n
    whole[whole] = doc[last[whole]] == doc[whole]
    first_of = np.concatenate([[True], doc[1:] != doc[:-1]])
    stop = np.concatenate([np.flatnonzero(first_of)[1:], [n]]) - 1
    short = first_of & ~whole
    last[first_of] = np.where(short[first_of], stop, last[first_of])
    kept = whole | short
    return begins[kept], ends[last[kept]], doc[kept]


def stretches(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of all stretches in a row, each from its begin on."""
    last = np.cumsum(sizes)
    return np.arange(last[-1] if len(last) else 0) + np.repeat(begins - last + sizes, sizes)
