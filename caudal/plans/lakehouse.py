"""The daily run: every layer in order, with one audit row per step.

Extract and land the sources, validate the landing batch, build Bronze, Silver and Gold,
the feature table and the graph, and record what each step read and wrote. Steps share
the session and the lake root; each writes its own output, so a failed step can be rerun
alone.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.operators import graph as G
from caudal.operators import integration as I
from caudal.plans import analytics, gold, ingest, landing, quality, silver
from caudal.sources.lake import zone_path


def daily_lakehouse_run(spark: SparkSession, source_dir: str, batch_id: str | None = None,
                        run_date: str | None = None) -> DataFrame:
    """Run the whole daily flow and return its audit rows (step, rows, seconds)."""
    run_date = run_date or dt.date.today().isoformat()
    batch_id = batch_id or f"daily-{run_date}"
    current: dict[str, DataFrame] = {}

    def txn_a_current() -> DataFrame:
        current["A"] = ingest.txn_a_apply_changes(spark, source_dir)
        return current["A"]

    def stored_silver() -> DataFrame:
        return spark.read.parquet(zone_path(spark, "silver", "transactions"))

    steps = [
        ("landing_summary", lambda: landing.publish_daily_summary(spark, source_dir)),
        ("landing_quality_gate", lambda: quality.landing_quality_gate(spark, source_dir)),
        ("landing_quarantine", lambda: quality.landing_quarantine(spark, source_dir, batch_id)),
        ("landing_run_metrics", lambda: quality.batch_run_metrics(spark, source_dir, batch_id, run_date)),
        ("crm_raw", lambda: ingest.crm_raw_ingest(spark, source_dir, batch_id, run_date)),
        ("txn_a_raw", lambda: ingest.txn_raw_ingest(spark, source_dir, "A", batch_id, run_date)),
        ("txn_b_raw", lambda: ingest.txn_raw_ingest(spark, source_dir, "B", batch_id, run_date)),
        ("crm_bronze", lambda: ingest.crm_bronze(spark, source_dir, batch_id, run_date)),
        ("txn_a_bronze", lambda: ingest.txn_a_bronze(spark, source_dir, batch_id, run_date)),
        ("txn_b_bronze", lambda: ingest.txn_b_bronze(spark, source_dir, batch_id, run_date)),
        # Silver takes system A as it is after its change feed, not as first extracted.
        ("txn_a_current", txn_a_current),
        ("silver_transactions", lambda: silver.silver_transactions(spark, source_dir, current["A"])),
        ("silver_customers", lambda: silver.silver_customers(spark, source_dir)),
        # Later steps read the Silver table written above instead of rebuilding it.
        ("silver_rule_failures", lambda: I.silver_rule_failures(stored_silver())),
        ("gold_tables", lambda: gold.publish_gold_tables(spark, source_dir, stored_silver())),
        ("mart_reconciliation", lambda: gold.mart_reconciliation(
            spark, source_dir, silver=stored_silver(), kpis=spark.table(f"{gold.GOLD_NAMESPACE}.daily_kpis"))),
        ("protected_customers", lambda: gold.protected_customers(spark, source_dir)),
        ("customer_features", lambda: analytics.customer_features(spark, source_dir, silver=stored_silver())),
        ("graph_edges", lambda: _write(G.edges(stored_silver()), zone_path(spark, "gold", "graph_edges"))),
    ]
    audit = []
    for name, step in steps:
        start = time.monotonic()
        out = step()
        rows = out.count()
        audit.append((batch_id, name, int(rows), round(time.monotonic() - start, 3)))
    result = spark.createDataFrame(audit, "batch_id string, step string, rows bigint, seconds double")
    result = result.withColumn("run_date", F.lit(run_date).cast("date"))
    (result.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("batch_id").parquet(zone_path(spark, "audit", "daily_runs")))
    return result


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
