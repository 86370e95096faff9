"""Cleaning, profiling and the per-company, per-day summary of landing transactions.

No row is ever dropped: defects are flagged and counted. Null names and null dates are
group values of their own, so the group counts always add up to the input row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.functions.temporal import parse_timestamp
from caudal.functions.text import is_blank, normalize_key, normalize_name

SUMMARY_COLUMNS = ("name", "created_date", "total_records", "ids_nulls",
                   "companies_distinct", "company_id_invalids", "created_at_invalids")
# Columns of the published SQL table; the two invalid counters stay in the files only.
PUBLISHED_COLUMNS = SUMMARY_COLUMNS[:5]


class ReconciliationError(ValueError):
    """The summary does not account for every input row."""


def clean_landing(df: DataFrame) -> DataFrame:
    """Add normalized name, key and time plus four defect flags; keep every row and column.

    ``id`` is tested for null only: a blank id is a value, not a missing one."""
    ts = parse_timestamp("created_at")
    return (df
            .withColumns({
                "name_clean": normalize_name("name"),
                "company_id_clean": normalize_key("company_id"),
                "created_at_ts": ts,
            })
            .withColumn("created_date", F.to_date("created_at_ts"))
            .withColumns({
                "id_is_null": F.col("id").isNull(),
                "name_is_invalid": F.col("name_clean").isNull(),
                "company_id_is_invalid": F.col("company_id_clean").isNull(),
                "created_at_is_invalid": F.col("created_at_ts").isNull(),
            }))


def profile_landing(df: DataFrame) -> DataFrame:
    """One row: input size and the count of each defect, in a single pass over the data."""
    invalid_ts = parse_timestamp("created_at").isNull()
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("id").isNull()).alias("null_ids"),
        F.count_if(is_blank("name")).alias("blank_names"),
        F.count_if(is_blank("company_id")).alias("blank_company_ids"),
        F.count_if(invalid_ts).alias("invalid_created_at"),
    )


def summarize_daily(clean: DataFrame) -> DataFrame:
    """Group cleaned rows by (name, created_date), null keys included.

    The distinct company count is exact. Spark plans it as two hash aggregations with
    partial (map-side) aggregation, so a company holding a large share of rows is
    pre-aggregated before any shuffle."""
    return (clean
            .groupBy(F.col("name_clean").alias("name"), "created_date")
            .agg(F.count(F.lit(1)).alias("total_records"),
                 F.count_if("id_is_null").alias("ids_nulls"),
                 F.count_distinct("company_id_clean").alias("companies_distinct"),
                 F.count_if("company_id_is_invalid").alias("company_id_invalids"),
                 F.count_if("created_at_is_invalid").alias("created_at_invalids")))


def sort_summary(summary: DataFrame) -> DataFrame:
    """Order by day, then name, nulls first."""
    return summary.orderBy(F.col("created_date").asc_nulls_first(), F.col("name").asc_nulls_first())


def daily_summary(landing: DataFrame) -> DataFrame:
    """Landing rows to the sorted daily summary (no reconciliation, no write)."""
    return sort_summary(summarize_daily(clean_landing(landing)))


def preview(summary: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` rows of the sorted summary (planned as a top-k, not a full sort)."""
    return sort_summary(summary).limit(n)


def reconcile(summary: DataFrame, input_rows: int) -> int:
    """Raise unless the summary's total_records add up to ``input_rows``."""
    total = summary.agg(F.coalesce(F.sum("total_records"), F.lit(0)).alias("t")).first()["t"]
    if int(total) != int(input_rows):
        raise ReconciliationError(
            f"summary accounts for {total} rows but the input has {input_rows}")
    return int(total)
