"""Questions about the past: what was valid at a moment, and what was known by then."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.operators.features import APPROVED, DIGITAL_CHANNELS

FEATURES = ["global_customer_id", "recency_days", "frequency", "monetary_mxn", "products_distinct", "digital_share", "churned"]


def valid_at(rows: DataFrame, time: str, versions: DataFrame, keys: list[str], since: str, tie: str, value: str) -> DataFrame:
    """``rows`` with ``value`` as it was at each row's ``time``: of the versions with equal ``keys``
    that began by then, the latest, and of several the one with the smallest ``tie``.

    The versions of a key become one sorted list first. Every row then meets one row, not one
    per version, so the join stays an ordinary one: a key with very many rows is split over
    tasks like in any other. Null where no version had begun."""
    entry = F.struct(F.col(since).alias("since"), F.col(tie).alias("tie"), F.col(value).alias("value"))
    lines = versions.groupBy(*keys).agg(F.collect_list(entry).alias("_versions"))

    def earlier(a: Column, b: Column) -> Column:
        return F.when((a["since"] < b["since"]) | ((a["since"] == b["since"]) & (a["tie"] > b["tie"])), -1).otherwise(1)

    begun = F.filter("_versions", lambda v: v["since"] <= F.col(time))
    return (rows.join(lines.withColumn("_versions", F.array_sort("_versions", earlier)), keys, "left")
                .withColumn(value, F.get(begun, F.size(begun) - 1)["value"]).drop("_versions"))


def _passed(cutoffs: Column, time: Column) -> Column:
    """How many of the ascending cutoffs are at or before ``time``."""
    return F.size(F.filter(cutoffs, lambda c: c <= time))


def with_end(versions: DataFrame, keys: list[str], since: str, until: str) -> DataFrame:
    """Every version with the moment ``until`` when the next of its key replaces it."""
    return versions.withColumn(until, F.lead(since).over(Window.partitionBy(*keys).orderBy(since)))


def churn_examples(versions: DataFrame, cutoffs: list[dt.datetime], days: int = 90) -> DataFrame:
    """Customer features as known at each cutoff, and whether the customer had no transaction in
    the ``days`` after it.

    ``versions`` are Silver rows of every transaction version with ``updated_at`` and
    ``replaced_at`` (null for the newest). A version is known at the cutoffs between these two
    moments, a run of neighbours. Versions with the same run are summed up per customer and
    product before they are dealt to its cutoffs, so all cutoffs take one pass and no
    transaction is copied for each of them. Customers are listed at a cutoff when they had a
    known transaction in the ``days`` before it."""
    moments = [F.lit(c.isoformat(" ")).cast("timestamp") for c in sorted(cutoffs)]
    every, span = F.array(*moments), F.expr(f"interval {days} days")
    approved, when = F.col("status") == APPROVED, F.col("transaction_date")
    known = {"first": F.greatest(_passed(every, F.col("updated_at")), _passed(every, when)),
             "end": F.when(F.col("replaced_at").isNull(), len(moments)).otherwise(_passed(every, F.col("replaced_at")))}
    # The newest version tells what became of the customer: cutoffs up to ``days`` before it.
    ahead = {"next_first": _passed(every, when - span), "next_end": F.when(F.col("replaced_at").isNull(), _passed(every, when)).otherwise(0)}
    summed = (versions.filter(F.col("global_customer_id").isNotNull() & when.isNotNull()).withColumns(known | ahead)
                      .groupBy("global_customer_id", "product_id", *known, *ahead)
                      .agg(F.count_if(approved).alias("frequency"), F.count_if(approved & F.col("channel").isin(*DIGITAL_CHANNELS)).alias("digital"),
                           F.sum(F.when(approved, F.col("amount_mxn"))).alias("amount"), F.max(F.when(approved, when)).alias("last_approved"),
                           F.max(when).alias("last_seen")))

    def places(first: str, end: str, seen: bool) -> Column:
        run = F.when(F.col(first) < F.col(end), F.sequence(F.col(first), F.col(end) - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(run, lambda c: F.struct(c.alias("place"), F.lit(seen).alias("seen")))

    dealt = summed.select("*", F.inline(F.concat(places("first", "end", True), places("next_first", "next_end", False))))
    seen = F.col("seen")
    found = dealt.groupBy("global_customer_id", "place").agg(
        F.sum(F.when(seen, F.col("frequency"))).alias("frequency"), F.sum(F.when(seen, F.col("digital"))).alias("digital"),
        F.sum(F.when(seen, F.col("amount"))).alias("amount"), F.max(F.when(seen, F.col("last_approved"))).alias("last_approved"),
        F.max(F.when(seen, F.col("last_seen"))).alias("last_seen"),
        F.count_distinct(F.when(seen & (F.col("frequency") > 0), F.col("product_id"))).alias("products_distinct"),
        F.bool_and(seen).alias("churned"))
    cutoff = F.get(every, F.col("place"))
    return (found.filter(F.col("last_seen") >= cutoff - span)
                 .select(F.to_date(cutoff).alias("cutoff"), "global_customer_id",
                         F.datediff(F.to_date(cutoff), F.to_date("last_approved")).cast("int").alias("recency_days"), "frequency",
                         F.coalesce("amount", F.lit(0)).cast("decimal(38,2)").alias("monetary_mxn"), "products_distinct",
                         F.when(F.col("frequency") > 0, F.col("digital") / F.col("frequency")).alias("digital_share"), "churned"))
