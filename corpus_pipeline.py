"""From raw documents to a tokenised training mix, in five stages.

Each stage takes what its predecessor kept, as written to Parquet, and returns the documents
that it keeps itself; the last returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm import byte_pairs, jobs, languages, line_quality, mixing, near_duplicates
from caudal.llm.text import stored
from caudal.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose lines are more likely good than bad."""
    chain = line_quality.train(docs, read_table(spark, source_dir, "labels"))
    return line_quality.scored(docs, chain).filter("quality_score >= 0.5").select(docs.columns)


def keep_identified(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose language is recognised with more than even odds; it becomes the label
    of those without one."""
    found = languages.identified(docs, languages.train(docs))
    kept = found.filter((F.col("lang_pred") != languages.UNKNOWN) & (F.col("lang_score") >= 0.5))
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs, words=3, max_bits=2)


def keep_mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """A sample whose tokens follow the target shares of sources, languages and topics."""
    return mixing.mixed(docs, jobs.mix_properties(), jobs.MIX, jobs.MIX_KEEP).filter("mix.kept").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its exact text.

    The ids are stored before they are decoded, so that a task needs one Python process at a
    time instead of one for each of the two steps."""
    vocabulary = byte_pairs.read_vocabulary(jobs.vocabulary_path())
    ids = stored(byte_pairs.encode(docs.select("doc_id", "text"), vocabulary), "token_ids")
    coded = byte_pairs.decode(ids, vocabulary)
    return coded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("quality", keep_good),
    ("language", keep_identified),
    ("near_duplicates", keep_one_of_each),
    ("mix", keep_mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
