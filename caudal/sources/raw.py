"""Landing source exports unchanged in the raw zone.

Exports arrive as JSON, CSV, Parquet or Avro (Avro needs the external ``spark-avro``
package on the classpath). Values are kept exactly as received; CSV is read as text so
nothing is reinterpreted. Each load is tagged with its batch and stored under
``batch_id=/ingestion_date=`` folders, so reloading a batch replaces only that batch.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUPPORTED_FORMATS = ("json", "csv", "parquet", "avro")


def read_export(spark: SparkSession, path: str, fmt: str, options: dict[str, str] | None = None) -> DataFrame:
    if fmt not in SUPPORTED_FORMATS:
        raise ValueError(f"unsupported export format {fmt!r}; expected one of {SUPPORTED_FORMATS}")
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("inferSchema", False).option("escape", '"')
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path)


def raw_ingest(spark: SparkSession, path: str, fmt: str, dest: str, source_system: str,
               batch_id: str, ingestion_date: str, options: dict[str, str] | None = None) -> DataFrame:
    """Store an export unchanged, tagged with source system, batch and ingestion date.
    Returns the stored batch."""
    tagged = read_export(spark, path, fmt, options).withColumns({
        "source_system": F.lit(source_system), "batch_id": F.lit(batch_id),
        "ingestion_date": F.lit(ingestion_date).cast("date")})
    return store_batch(tagged, dest, batch_id)


def store_batch(df: DataFrame, dest: str, batch_id: str) -> DataFrame:
    """Write a batch, which carries ``batch_id`` and ``ingestion_date``, in place of any earlier
    load of the same batch, whatever its date. Returns the stored batch."""
    folder = f"{dest}/batch_id={quote(batch_id, safe='')}"
    (df.drop("batch_id").write.mode("overwrite").option("partitionOverwriteMode", "static")
       .partitionBy("ingestion_date").parquet(folder))
    # The schema keeps a batch id such as 007 a text.
    return df.sparkSession.read.schema(df.schema).option("basePath", dest).parquet(folder).select(*df.columns)
