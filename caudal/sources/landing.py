"""Reading the landing file of company transactions.

The landing file is a headed CSV whose every column is read as text (inference would turn
``007`` into 7). Header names are stripped of surrounding whitespace, carriage returns
included. The same reader accepts a Parquet copy of the landing data, casting every column
to text, so the jobs run unchanged on either format.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caudal.functions.text import strip_names

# Columns of a landing transaction, in file order.
LANDING_COLUMNS = ("id", "name", "company_id", "amount", "status", "created_at", "paid_at")
# Columns the daily summary cannot do without.
REQUIRED_COLUMNS = ("id", "name", "company_id", "created_at")

LANDING_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in LANDING_COLUMNS])


class LandingFileMissing(FileNotFoundError):
    """The landing input does not exist; nothing has been processed or written."""


def _format_of(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt
    lowered = path.rstrip("/").lower()
    return "parquet" if lowered.endswith(".parquet") else "csv"


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip whitespace from column names; fail when two names become equal."""
    names = strip_names(df.columns)
    seen: set[str] = set()
    for n in names:
        if n in seen:
            raise ValueError(f"landing header has column {n!r} twice after trimming")
        seen.add(n)
    return df.toDF(*names)


def require_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"landing input lacks required column(s): {', '.join(missing)}")
    return df


def read_landing(spark: SparkSession, path: str, fmt: str | None = None,
                 multiline: bool = False, required=REQUIRED_COLUMNS, as_text: bool = True) -> DataFrame:
    """Landing rows with every column as text.

    ``multiline`` reads quoted newlines inside fields; it makes each file a single split,
    so it is off unless the data needs it. ``as_text=False`` keeps the stored types of a
    typed format (used to check a batch against its contract). Raises
    :class:`LandingFileMissing` before any processing when the path does not exist."""
    fmt = _format_of(path, fmt)
    try:
        if fmt == "csv":
            reader = (spark.read.option("header", True).option("escape", '"')
                      .option("inferSchema", False).option("multiLine", multiline)
                      .option("mode", "PERMISSIVE"))
            df = reader.csv(path)
        else:
            df = spark.read.format(fmt).load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise LandingFileMissing(f"landing input not found: {path}") from exc
        raise
    df = normalize_headers(df)
    if as_text:
        df = df.select([F.col(c).cast("string").alias(c) for c in df.columns])
    return require_columns(df, required)
