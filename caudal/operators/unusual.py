"""Transactions far above what the same customer usually moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.operators.features import APPROVED
from caudal.sources.lake import cut_lineage

# Months before a transaction's own month that tell what is usual.
MONTHS = 3
# Steps per e-fold of an amount: neighbouring steps lie 0.2% apart.
FINENESS = 500


def _ahead() -> list:
    """The months for which a row of ``month`` counts as earlier."""
    return [F.add_months("month", i).alias("month") for i in range(1, MONTHS + 1)]


def unusual_transactions(silver: DataFrame, factor: float = 20, least: int = 5) -> DataFrame:
    """Approved transactions of more than ``factor`` times the customer's median amount in the
    three UTC calendar months before, where these hold ``least`` transactions or more and a
    median above zero.

    The median is exact, yet no task sees all amounts of a customer. Amounts are counted in
    steps of 0.2%, at most some ten thousand per customer and month, which shows the step that
    holds the median. Single amounts are looked at in that step only, and only for customers and
    months whose greatest amount is high enough to matter."""
    amount = F.col("amount_mxn").cast("double")
    rows = cut_lineage(
        silver.filter((F.col("status") == APPROVED) & F.col("global_customer_id").isNotNull() & F.col("transaction_date").isNotNull() & F.col("amount_mxn").isNotNull())
              .select("source_system", "source_transaction_id", "global_customer_id", "transaction_date", "amount_mxn",
                      F.trunc("transaction_date", "month").alias("month"),
                      (F.signum(amount) * F.floor(F.log1p(F.abs(amount)) * FINENESS)).cast("int").alias("step")))
    steps = cut_lineage(rows.groupBy("global_customer_id", "month", "step")
                            .agg(F.count(F.lit(1)).alias("n"), F.min("amount_mxn").alias("low"), F.max("amount_mxn").alias("high")))
    group = Window.partitionBy("global_customer_id", "month")
    earlier = (steps.select("global_customer_id", "step", "n", "low", F.explode(F.array(*_ahead())).alias("month"))
                    .groupBy("global_customer_id", "month", "step").agg(F.sum("n").alias("n"), F.min("low").alias("low"))
                    .withColumns({"total": F.sum("n").over(group), "below": F.sum("n").over(group.orderBy("step")) - F.col("n")})
                    .filter(F.col("total") >= least))
    # The median is the mean of these two places, which are one for an odd number.
    first, second = F.expr("(total - 1) div 2"), F.expr("total div 2")

    def within(place):
        return (F.col("below") <= place) & (place < F.col("below") + F.col("n"))

    peaks = steps.groupBy("global_customer_id", "month").agg(F.max("high").alias("peak"))
    middle = (earlier.filter(within(first) | within(second)).withColumn("least_median", F.min("low").over(group))
                     .join(peaks, ["global_customer_id", "month"]).filter((F.col("peak") > 0) & (F.col("peak") > F.lit(factor) * F.col("least_median")))
                     .select("global_customer_id", F.col("month").alias("for_month"), "step", "below", "total",
                             F.explode(F.array(*[F.add_months("month", -i) for i in range(1, MONTHS + 1)])).alias("month")))
    inside = (rows.join(middle, ["global_customer_id", "month", "step"])
                  .groupBy("global_customer_id", "for_month", "step", "below", "total", "amount_mxn").agg(F.count(F.lit(1)).alias("n")))
    order = Window.partitionBy("global_customer_id", "for_month", "step").orderBy("amount_mxn")
    placed = inside.withColumn("below", F.col("below") + F.sum("n").over(order) - F.col("n"))
    share = (within(first).cast("int") + within(second).cast("int")).cast("decimal(1,0)")
    usual = (placed.groupBy("global_customer_id", F.col("for_month").alias("month"))
                   .agg(F.first("total").alias("earlier_transactions"), (F.sum(F.col("amount_mxn") * share) * F.expr("0.5BD")).cast("decimal(19,3)").alias("usual_amount_mxn"))
                   .filter("usual_amount_mxn > 0"))
    return (rows.join(usual, ["global_customer_id", "month"]).filter(F.col("amount_mxn") > F.lit(factor) * F.col("usual_amount_mxn"))
                .select("source_system", "source_transaction_id", "global_customer_id", "transaction_date", "amount_mxn",
                        "earlier_transactions", "usual_amount_mxn"))
