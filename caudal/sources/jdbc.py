"""Reading a source database table in bounded parallel slices.

Used against a read replica so extraction never loads the primary. Only the chosen
columns are selected, and the numeric or date ``partition_column`` splits the read into
``num_partitions`` range queries that run in parallel. Credentials come from the caller's
``properties`` (normally from a secret store), never from code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_extract(spark: SparkSession, url: str, table: str, columns: list[str],
                 partition_column: str, lower_bound, upper_bound, num_partitions: int,
                 properties: dict[str, str] | None = None, where: str | None = None) -> DataFrame:
    query = f"SELECT {', '.join(columns)} FROM {table}"
    if where:
        query += f" WHERE {where}"
    reader = (spark.read.format("jdbc").option("url", url)
              .option("dbtable", f"({query}) extract")
              .option("partitionColumn", partition_column)
              .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
              .option("numPartitions", num_partitions)
              .option("fetchsize", 10_000))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
