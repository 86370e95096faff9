"""Writers and SQL catalog registration.

Outputs are folders of Parquet part files; nothing is coalesced to a single file, so
writes stay parallel at any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet, replacing what the folder held before."""
    df.write.mode(mode).parquet(path)
    return path


def write_partitioned(df: DataFrame, path: str, *partition_cols: str) -> str:
    """Write Parquet partitioned by ``partition_cols``, replacing only the partitions that
    ``df`` contains (dynamic partition overwrite). Null values land in the default
    partition and read back as null."""
    # Rows of one value go to one task, and so to one file, unless the value is large:
    # adaptive execution then splits it over several tasks.
    (df.hint("rebalance", *partition_cols).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols)
       .parquet(path))
    return path


def quote_ident(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace if it does not exist (idempotent)."""
    sql = f"CREATE NAMESPACE IF NOT EXISTS {quote_ident(namespace)}"
    if location:
        sql += f" LOCATION '{location}'"
    spark.sql(sql)


def publish_external_table(spark: SparkSession, table: str, location: str,
                           columns: list[tuple[str, str]],
                           partitioned_by: list[str] | None = None) -> str:
    """Drop and recreate an external Parquet table over ``location``.

    Only ``columns`` are exposed; other columns in the files stay hidden. Dropping an
    external table keeps its files. Partitions of a partitioned table are recovered so
    every folder, the null partition included, is visible."""
    spark.sql(f"DROP TABLE IF EXISTS {quote_ident(table)}")
    cols = ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns)
    sql = f"CREATE TABLE {quote_ident(table)} ({cols}) USING parquet"
    if partitioned_by:
        sql += " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partitioned_by) + ")"
    sql += f" LOCATION '{location}'"
    spark.sql(sql)
    if partitioned_by:
        spark.sql(f"ALTER TABLE {quote_ident(table)} RECOVER PARTITIONS")
    return table


def save_table(df: DataFrame, table: str, location: str) -> str:
    """Write ``df`` to ``location`` and register it as an external table with all its
    columns, replacing any earlier version of both."""
    write_parquet(df, location)
    spark = df.sparkSession
    fields = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    publish_external_table(spark, table, location, fields)
    return table


def table_count(spark: SparkSession, table: str) -> int:
    """Row count of a published table through SQL, proving it is readable."""
    return int(spark.sql(f"SELECT count(*) AS n FROM {quote_ident(table)}").first()["n"])
