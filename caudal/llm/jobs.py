"""The corpus operators applied to the stored tables, each with its production settings.

Every job takes ``(spark, source_dir)`` and covers the whole table.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm import (byte_contexts, byte_pairs, languages, licenses, line_quality, mixing, near_duplicates, ranked_search,
                        sharding, sketches, token_alignment, token_files, vector_search)
from caudal.sources.lake import source_tag, zone_path
from caudal.sources.tables import read_table

# Languages of the training mix; others, and documents of unknown language, keep their own share.
# Sources are levelled by the square root of their size.
MIX = {"source": 0.5, "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
       "topic": {"prose": 0.8, "tables": 0.1, "contact": 0.06, "rights": 0.04}}
MIX_KEEP = 0.5


def simhash_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates.near_duplicate_groups(read_table(spark, source_dir, "documents"), words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch of every document, of its edited text, and their likeness to each other and to
    the next document."""
    rows = sketches.compare_with_edits(read_table(spark, source_dir, "documents"))
    return rows.select("doc_id", F.char_length("text").cast("long").alias("n_chars"),
                       F.sha2(F.col("edited"), 256).alias("edited_sha256"),
                       sketches.as_text(F.col("held")).alias("fingerprint"),
                       sketches.as_text(F.col("edited_held")).alias("edited_fingerprint"), "near_edited", "near_next",
                       "text_near_edited", "text_near_next")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible global shuffle over 24 shards."""
    placed = sharding.shard_documents(read_table(spark, source_dir, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def mix_properties() -> dict[str, Column]:
    return {"source": F.col("source"), "lang": F.col("lang"), "topic": mixing.topic_of(F.col("text"))}


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability and decision for every document in the training mix."""
    rows = mixing.mixed(read_table(spark, source_dir, "documents"), mix_properties(), MIX, MIX_KEEP)
    return rows.select("doc_id", "mix.*")


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    """A published vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_pair_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of every document and the text that they decode to, as digests."""
    vocabulary = byte_pairs.read_vocabulary(vocabulary_path())
    coded = byte_pairs.encode(read_table(spark, source_dir, "documents").select("doc_id", "text"), vocabulary)
    rows = byte_pairs.decode(coded.select("doc_id", "ids"), vocabulary)
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


def _share(column: str, parts: int) -> Column:
    """Which of ``parts`` random parts a row belongs to, by the checksum of its id as text."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def line_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document; a third of the ids, marked held out, teach nothing."""
    docs, labels = (read_table(spark, source_dir, name) for name in ("documents", "labels"))
    chain = line_quality.train(docs, labels.filter(_share("doc_id", 3) != 1))
    rows = line_quality.scored(docs.select("doc_id", "text"), chain)
    return rows.select("doc_id", (_share("doc_id", 3) == 1).alias("held_out"), F.col("quality_score").alias("score"),
                       (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document; a quarter of the ids, marked held out, teach nothing."""
    docs = read_table(spark, source_dir, "documents")
    model = languages.train(docs.filter(_share("doc_id", 4) != 2))
    rows = languages.identified(docs.select("doc_id", "text"), model)
    return rows.select("doc_id", (_share("doc_id", 4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def text_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document; a tenth of the ids, marked held out, teach nothing."""
    rows = byte_contexts.scored(read_table(spark, source_dir, "documents"), _share("doc_id", 10) != 0)
    return rows.select("doc_id", (_share("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                       "base_score", "score")


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices found in documents."""
    return licenses.license_notices(read_table(spark, source_dir, "documents"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best matches among all vectors for every hundredth vector id."""
    return vector_search.nearest(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


# Id that ends each document in the token files.
END_ID = 1


def corpus_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as binary token files, a new version on each run, and what these hold."""
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    folder = zone_path(spark, "gold", "token_files", source_tag(spark, source_dir), f"version={version}")
    tokenizer = token_files.WordTokenizer(vocabulary_path("word_bpe_49k.json"), END_ID)
    return token_files.checksums(token_files.write_token_files(read_table(spark, source_dir, "documents"), tokenizer, folder))


def token_alignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two published vocabularies match in every document."""
    both = token_alignment.Tokenizers(vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model"))
    return token_alignment.alignments(read_table(spark, source_dir, "documents"), both)[0]


def benchmark_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents whose words match each benchmark item best."""
    return ranked_search.best_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"), k=10)
