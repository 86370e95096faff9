"""All data checks of the daily run in one report."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from caudal.plans import gold, quality, silver

log = logging.getLogger(__name__)


class ChecksFailed(RuntimeError):
    """Checks of the daily run have findings."""


def daily_run_checks(spark: SparkSession, source_dir: str, fail_on_findings: bool = False) -> DataFrame:
    """Run every check, from landing file to marts, and report the number of findings of each.

    All checks run, whatever earlier ones find; then one alert names those with findings. With
    ``fail_on_findings`` the alert stops the run."""
    found = {
        "landing_quality": quality.landing_quality_gate(spark, source_dir).filter("not passed"),
        "schema_drift": quality.schema_drift_check(spark, source_dir).filter("state <> 'ok'"),
        "exchange_rates": silver.fx_rate_overlaps(spark, source_dir),
        "unmapped_codes": silver.unmapped_codes_report(spark, source_dir),
        "unresolved_customers": silver.unresolved_customer_transactions(spark, source_dir),
        "mart_reconciliation": gold.mart_reconciliation(spark, source_dir).filter("not matches"),
    }
    findings = {name: rows.count() for name, rows in found.items()}
    alerts = [f"{name} ({n})" for name, n in findings.items() if n]
    if alerts:
        message = "daily run checks with findings: " + ", ".join(alerts)
        log.warning(message)
        if fail_on_findings:
            raise ChecksFailed(message)
    return spark.createDataFrame([(name, n, n > 0) for name, n in findings.items()], "check_name string, findings bigint, alert boolean")
