"""Bronze standardization: the first, loss-free cleanup of a raw batch.

Every row is kept. Column names become lower snake case, text is trimmed of Unicode
whitespace with blanks as null, and declared types are applied with safe casts, so a value
that does not convert becomes null instead of failing the batch. Technical columns record
the source system, the batch and the ingestion date.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caudal.functions.text import blank_to_null


def snake_case(name: str) -> str:
    """Column name in lower snake case: 'Customer ID ' -> 'customer_id'."""
    out = re.sub(r"[^0-9a-zA-Z]+", "_", re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name.strip()))
    return out.strip("_").lower()


def bronze_standardize(df: DataFrame, types: dict[str, str], source_system: str, batch_id: str,
                       ingestion_date: str) -> DataFrame:
    """First standardization of a raw batch: snake_case column names, text trimmed with
    blanks as null, columns cast to ``types`` with safe casts (a value that does not
    convert becomes null instead of failing the batch), plus the technical columns."""
    renamed = df.toDF(*[snake_case(c) for c in df.columns])
    trimmed = trim_text_columns(renamed)
    typed = trimmed.withColumns({c: F.col(c).try_cast(t) for c, t in types.items() if c in trimmed.columns})
    return with_batch_columns(typed, source_system, batch_id, ingestion_date)


def with_batch_columns(df: DataFrame, source_system: str, batch_id: str, ingestion_date: str) -> DataFrame:
    return df.withColumns({"source_system": F.lit(source_system), "batch_id": F.lit(batch_id),
                           "ingestion_date": F.lit(ingestion_date).cast("date")})


def trim_text_columns(df: DataFrame) -> DataFrame:
    """Every text column trimmed of Unicode whitespace, empty becoming null; other
    columns unchanged. Applying it twice changes nothing more."""
    return df.select(*[blank_to_null(f.name).alias(f.name) if isinstance(f.dataType, T.StringType)
                       else F.col(f.name) for f in df.schema.fields])
