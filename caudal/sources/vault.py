"""Random tokens that stand for personal values, kept from run to run.

A token is drawn at random, so nothing but the vault leads from one to the other. Runs only ever
add a folder of new values, and they may do so at the same time: where two drew a token for
one value, that of the folder completed first counts. A run reads its tokens back after it
has added its own, so it sees every folder that could take precedence. Keep the vault where
only users who may resolve tokens can read.
"""

from __future__ import annotations

import os
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.sources.tables import complete_folders

SCHEMA = "kind string, value string, token string"
TOKEN_BYTES = 16


def _with_tokens(batches):
    for batch in batches:
        drawn, size = os.urandom(TOKEN_BYTES * batch.num_rows).hex(), 2 * TOKEN_BYTES
        tokens = pa.array([drawn[size * k:size * (k + 1)] for k in range(batch.num_rows)], pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns, tokens], ["kind", "value", "token"])


class TokenVault:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def read(self) -> DataFrame:
        """``kind``, ``value`` and ``token`` of every value."""
        folders = complete_folders(self.spark, self.path)
        if not folders:
            return self.spark.createDataFrame([], SCHEMA)
        rows = self.spark.read.schema(SCHEMA).parquet(*[f"{self.path}/{f}" for f in folders])
        place = F.array_position(F.array(*map(F.lit, folders)), F.element_at(F.split("_metadata.file_path", "/"), -2))
        return rows.groupBy("kind", "value").agg(F.min_by("token", F.struct(place, "token")).alias("token"))

    def add(self, values: DataFrame) -> DataFrame:
        """Give a token to every ``kind`` and ``value`` without one; returns the whole vault."""
        new = values.select("kind", "value").filter("value is not null").distinct().join(self.read(), ["kind", "value"], "left_anti")
        new.mapInArrow(_with_tokens, SCHEMA).write.parquet(f"{self.path}/{uuid.uuid4().hex}")
        return self.read()

    def resolve(self, tokens: DataFrame) -> DataFrame:
        """``tokens`` (column ``token``) with the kind and value that each stands for."""
        return tokens.join(self.read(), "token", "left")
