"""Quality jobs over the landing transactions: keys, duplicates, rules, triage,
quarantine, gate, schema drift and run metrics."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.functions.text import normalize_name
from caudal.operators import quality as Q
from caudal.operators.matching import similar_pairs
from caudal.plans.landing import landing_path, load_landing
from caudal.session import prepare
from caudal.sources.landing import read_landing
from caudal.sources.lake import cut_lineage, zone_path

log = logging.getLogger(__name__)


class QualityGateFailed(RuntimeError):
    """A landing batch has a rule failing more often than its limit allows."""


def landing_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landing row with a stable, unique traceability key."""
    return Q.surrogate_keys(load_landing(spark, source_dir))


def identified_landing_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing rows that carry a user id."""
    return Q.identified_rows(load_landing(spark, source_dir))


def landing_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing rows occurring more than once, with their number of occurrences."""
    return Q.exact_duplicates(load_landing(spark, source_dir))


def company_key_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company ids that carry more than one cleaned company name."""
    return Q.key_name_conflicts(load_landing(spark, source_dir))


def company_name_variants(spark: SparkSession, source_dir: str, max_edits: int = 2) -> DataFrame:
    """Pairs of distinct cleaned company names within ``max_edits`` edits."""
    names = (load_landing(spark, source_dir).select(normalize_name("name").alias("name"))
             .filter(F.col("name").isNotNull()).distinct())
    return similar_pairs(names, "name", max_edits)


def amount_outliers(spark: SparkSession, source_dir: str, k: float = 3.0) -> DataFrame:
    """Landing rows with an unreadable, negative or extremely high amount."""
    return Q.amount_outliers(load_landing(spark, source_dir), k)


def landing_rule_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failures per data-quality rule."""
    return Q.rule_failures(load_landing(spark, source_dir))


def landing_triage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landing row labelled valid, warning, review or rejected."""
    return Q.triage(load_landing(spark, source_dir))


def quarantine_batch(triaged: DataFrame, expected: int, accepted_path: str, rejected_path: str) -> DataFrame:
    """Write accepted and rejected rows apart, replacing an earlier run of the same batch,
    and check that together they hold the ``expected`` input rows. Returns the rejected rows."""
    spark = triaged.sparkSession
    # Labelling needs a shuffle; do it once for both writes.
    triaged = triaged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        triaged.filter(F.col("label") != "rejected").write.mode("overwrite").parquet(accepted_path)
        triaged.filter(F.col("label") == "rejected").write.mode("overwrite").parquet(rejected_path)
    finally:
        triaged.unpersist()
    accepted = spark.read.parquet(accepted_path)
    rejected = spark.read.parquet(rejected_path)
    stored = accepted.count() + rejected.count()
    if stored != expected:
        raise ValueError(f"quarantine stored {stored} rows for {expected} input rows")
    return rejected


def landing_quarantine(spark: SparkSession, source_dir: str, batch_id: str = "landing") -> DataFrame:
    """Rejected landing rows, stored apart from the accepted ones."""
    landing = load_landing(spark, source_dir)
    return quarantine_batch(Q.triage(landing), landing.count(),
                            zone_path(spark, "bronze", "landing_accepted", f"batch_id={batch_id}"),
                            zone_path(spark, "quarantine", "landing_rejected", f"batch_id={batch_id}"))


def landing_quality_gate(spark: SparkSession, source_dir: str, max_share=0.05,
                         fail_on_breach: bool = False) -> DataFrame:
    """Each rule's failing share against its limit, and whether the batch may proceed.

    A failed gate is logged as an alert; with ``fail_on_breach`` it stops the run."""
    # A row per rule, read for the alert and again by the caller: the batch is judged once.
    gate = cut_lineage(Q.quality_gate(Q.rule_failures(load_landing(spark, source_dir)), max_share))
    breached = [r["rule"] for r in gate.filter(~F.col("passed")).select("rule").collect()]
    if breached:
        message = "landing quality gate failed for rule(s): " + ", ".join(sorted(breached))
        log.warning(message)
        if fail_on_breach:
            raise QualityGateFailed(message)
    return gate


def status_domain_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw status value with its frequency and whether it is allowed."""
    return Q.status_profile(load_landing(spark, source_dir))


def schema_drift_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landing batch compared with its data contract."""
    prepare(spark)
    raw = read_landing(spark, landing_path(source_dir), required=(), as_text=False)
    return Q.schema_drift(raw)


def record_run_metrics(metrics: DataFrame, audit_path: str) -> DataFrame:
    """Store the audit row, partitioned by batch id: a rerun of a batch replaces its row,
    other batches stay."""
    (metrics.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(audit_path))
    return metrics.sparkSession.read.schema(metrics.schema).parquet(audit_path)


def batch_run_metrics(spark: SparkSession, source_dir: str, batch_id: str = "landing",
                      ingestion_date: str | None = None) -> DataFrame:
    """Rows read, processed and rejected for the landing batch, appended to the run audit."""
    ingestion_date = ingestion_date or dt.date.today().isoformat()
    metrics = Q.run_metrics(load_landing(spark, source_dir), batch_id, ingestion_date)
    audit = record_run_metrics(metrics, zone_path(spark, "audit", "run_metrics"))
    return audit.filter(F.col("batch_id") == batch_id).select(*metrics.columns)
