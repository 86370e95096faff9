"""Readers for the source extracts kept as Parquet in one folder per delivery."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_if_there(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``; None before its first write. Any other fault is raised.
    With a ``schema``, a table without any row can be read too."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def stream_location(spark: SparkSession, source_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern under which a file stream finds the table, which is either one
    file or a folder of part files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(source_dir, name))
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if files.getFileStatus(path).isDirectory():
        return table_path(source_dir, name), "*.parquet"
    return source_dir, f"{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders below ``path`` whose write was completed, the first completed first."""
    at = spark._jvm.org.apache.hadoop.fs.Path
    files = at(path).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not files.exists(at(path)):
        return []
    marks = [at(f"{path}/{f.getPath().getName()}/_SUCCESS") for f in files.listStatus(at(path))]
    return [name for _, name in sorted((files.getFileStatus(m).getModificationTime(), m.getParent().getName()) for m in marks if files.exists(m))]
