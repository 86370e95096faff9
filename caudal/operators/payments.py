"""Amount and payment views of the landing transactions.

Both group by the cleaned company name like the daily summary (null names and null dates
are groups of their own) and read amounts and payment dates with the same strict rules as
the quality checks, counting what cannot be read instead of dropping it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.functions.numeric import parse_amount
from caudal.functions.temporal import parse_date
from caudal.functions.text import is_blank, normalize_code
from caudal.operators.summary import clean_landing


def company_daily_amounts(landing: DataFrame) -> DataFrame:
    """Per company and day: rows, readable amounts, their total, and the negative and
    unreadable ones."""
    rows = clean_landing(landing).withColumn("amount_value", parse_amount("amount"))
    value = F.col("amount_value")
    return (rows.groupBy(F.col("name_clean").alias("name"), "created_date")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.count(value).alias("amount_rows"),
                     F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,2)").alias("amount_total"),
                     F.count_if(value < 0).alias("negative_amounts"),
                     F.count_if(value.isNull() & ~is_blank("amount")).alias("unreadable_amounts")))


def payment_delays(landing: DataFrame) -> DataFrame:
    """Per company and month of creation: rows reading as paid, how many carry a real
    payment date, the average and longest delay in days from creation to payment, payments
    dated before creation, and paid rows with a payment date that cannot be read."""
    rows = (clean_landing(landing)
            .withColumn("month", F.trunc("created_date", "month"))
            .withColumn("paid", F.coalesce(normalize_code("status") == "paid", F.lit(False)))
            .withColumn("paid_date", parse_date("paid_at"))
            .withColumn("delay", F.when(F.col("paid"), F.datediff("paid_date", "created_date"))))
    delay = F.col("delay")
    return (rows.groupBy(F.col("name_clean").alias("name"), "month")
                .agg(F.count_if("paid").alias("paid_rows"),
                     F.count_if(F.col("paid") & F.col("paid_date").isNotNull()).alias("paid_dated"),
                     F.avg(delay).alias("avg_delay_days"),
                     F.max(delay).alias("max_delay_days"),
                     F.count_if(delay < 0).alias("paid_before_created"),
                     F.count_if(F.col("paid") & F.col("paid_date").isNull() & ~is_blank("paid_at")).alias("paid_date_unreadable"))
                .filter(F.col("paid_rows") > 0))
