"""Jobs over the landing file of company transactions.

``run_daily_summary`` is the core job: landing file to a reconciled Parquet summary.
``publish_summary_table`` registers that summary as a SQL table and proves it readable.
The functions taking ``(spark, source_dir)`` run a job over the landing extract kept in a
source folder, writing under the session's lake root.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from caudal.operators import payments
from caudal.operators import summary as S
from caudal.session import prepare
from caudal.sources.landing import read_landing
from caudal.sources.lake import source_tag, zone_path
from caudal.sources.sinks import (create_namespace, publish_external_table, table_count,
                                  write_parquet, write_partitioned)
from caudal.sources.tables import table_path

SUMMARY_TABLE = "reports.daily_summary"
SUMMARY_SQL_TYPES = [("name", "STRING"), ("created_date", "DATE"), ("total_records", "BIGINT"),
                     ("ids_nulls", "BIGINT"), ("companies_distinct", "BIGINT"),
                     ("company_id_invalids", "BIGINT"), ("created_at_invalids", "BIGINT")]


def landing_path(source_dir: str) -> str:
    return table_path(source_dir, "landing_txn")


def load_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return read_landing(spark, landing_path(source_dir))


def run_daily_summary(spark: SparkSession, input_path: str, output_path: str,
                      fmt: str | None = None) -> DataFrame:
    """Read, clean, aggregate, reconcile, then write the daily summary as Parquet.

    The summary is persisted once and reconciled against an independent count of the
    input before anything is written, so a summary that loses rows never replaces the
    previous run. Returns the written summary, sorted."""
    prepare(spark)
    landing = read_landing(spark, input_path, fmt)
    summary = S.summarize_daily(S.clean_landing(landing)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        S.reconcile(summary, landing.count())
        write_parquet(summary, output_path)
    finally:
        summary.unpersist()
    return S.sort_summary(spark.read.parquet(output_path))


def publish_summary_table(spark: SparkSession, summary_path: str,
                          table: str = SUMMARY_TABLE) -> DataFrame:
    """Register the summary folder as an external table exposing five columns, count it
    through SQL, and return the table as SQL reads it. A rerun replaces the table."""
    namespace = table.rsplit(".", 1)[0]
    create_namespace(spark, namespace)
    publish_external_table(spark, table, summary_path,
                           SUMMARY_SQL_TYPES[:len(S.PUBLISHED_COLUMNS)])
    published = table_count(spark, table)
    groups = spark.read.parquet(summary_path).count()
    if published != groups:
        raise S.ReconciliationError(f"table {table} reads {published} rows but the summary has {groups} groups")
    return spark.sql(f"SELECT * FROM {table}")


# ---- jobs over a source folder -------------------------------------------------------

def daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-company, per-day summary of the landing transactions, reconciled and written."""
    return run_daily_summary(spark, landing_path(source_dir), zone_path(spark, "gold", "daily_summary"))


def publish_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily summary published as the SQL table ``reports.daily_summary``, over a folder
    of its own so the table never shares files with other outputs."""
    path = zone_path(spark, "gold", "published", "daily_summary")
    run_daily_summary(spark, landing_path(source_dir), path)
    return publish_summary_table(spark, path)


def partitioned_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily summary stored with one Parquet partition per day; a rerun replaces only the
    days it produces. Returns the stored data read back with every partition visible."""
    landing = load_landing(spark, source_dir)
    summary = S.summarize_daily(S.clean_landing(landing)).persist(StorageLevel.MEMORY_AND_DISK)
    # One folder per landing source: a rerun replaces only the days it produces, and
    # another delivery never leaves its days in this one.
    path = zone_path(spark, "gold", "daily_summary_by_day", f"source={source_tag(spark, source_dir)}")
    try:
        S.reconcile(summary, landing.count())
        write_partitioned(summary, path, "created_date")
    finally:
        summary.unpersist()
    schema = ", ".join(f"`{n}` {t}" for n, t in SUMMARY_SQL_TYPES)
    stored = spark.read.schema(schema).parquet(path)
    return S.sort_summary(stored.select(*S.SUMMARY_COLUMNS))


def landing_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: input size and the count of each defect."""
    return S.profile_landing(load_landing(spark, source_dir))


def landing_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landing row with normalized name, key and time and four defect flags."""
    return S.clean_landing(load_landing(spark, source_dir))


def summary_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """First five rows of the sorted daily summary."""
    return S.preview(S.summarize_daily(S.clean_landing(load_landing(spark, source_dir))))




def company_daily_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per company and day: readable amounts and their total, negative and unreadable ones."""
    return payments.company_daily_amounts(load_landing(spark, source_dir))


def payment_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per company and month: paid rows and the delay from creation to payment."""
    return payments.payment_delays(load_landing(spark, source_dir))
