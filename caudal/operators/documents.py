"""Fields of nested JSON documents, and how they change from delivery to delivery."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# JSON's names for the types that Spark reports.
JSON_TYPES = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def _json_type(value: str) -> Column:
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return F.coalesce(*[F.when(kind == spark, name) for spark, name in JSON_TYPES.items()], F.lit("number"))


def document_fields(documents: DataFrame) -> DataFrame:
    """How many documents of each ``delivery`` have a field (``path``) with a ``json_type``.

    Nested fields are unfolded level by level, down to the deepest document, within each task.
    Paths join names by dots and mark elements of a list with ``[]``. ``text`` that is null or
    no JSON has no fields."""
    spark = documents.sparkSession
    level = documents.select("delivery", F.monotonically_increasing_id().alias("document"), F.lit("").alias("path"),
                             F.try_parse_json("text").alias("value")).filter("value is not null")
    levels = []
    while True:
        level = spark.sql("""select l.delivery, l.document, f.value,
                                    case when f.key is null then l.path || '[]' when l.path = '' then f.key else l.path || '.' || f.key end as path
                             from {level} l, lateral variant_explode(l.value) f""", level=level)
        if level.isEmpty():
            break
        levels.append(level.select("delivery", "document", "path", _json_type("value").alias("json_type")))
    empty = documents.limit(0).select("delivery", F.lit(0).cast("long").alias("document"), F.lit("").alias("path"), F.lit("").alias("json_type"))
    return reduce(DataFrame.unionByName, levels, empty).groupBy("delivery", "path", "json_type").agg(F.count_distinct("document").alias("documents"))


def field_changes(fields: DataFrame) -> DataFrame:
    """``fields`` with ``change``: ``new`` where no earlier delivery has the path, ``retyped`` where
    earlier ones have it but not with this type, else ``known``."""
    first = {name: F.min("delivery").over(Window.partitionBy(*by)) for name, by in (("_path", ["path"]), ("_type", ["path", "json_type"]))}
    change = F.when(F.col("delivery") == F.col("_path"), "new").when(F.col("delivery") == F.col("_type"), "retyped").otherwise("known")
    return fields.withColumns(first).withColumn("change", change).drop(*first)
