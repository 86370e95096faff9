"""Session settings shared by every job.

Jobs pin the session time zone to UTC: every instant the library produces is a UTC
instant, and every calendar date is a UTC date, whatever zone the cluster runs in.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings a job relies on. Adaptive execution re-plans joins from runtime sizes
# (a proven bound before broadcasting) and splits skewed shuffle partitions.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "caudal",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the library's jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings a job needs to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark
