"""Positions after each delivery of a change feed, kept by adding and taking away."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.sources.keyed import newest_per_key

VALUES = ["currency", "transaction_status", "amount"]
COLUMNS = ["delivery_date", "currency", "transactions", "approved_transactions", "approved_amount"]
POSITION = "delivery_date date, currency string, transactions long, approved_transactions long, approved_amount decimal(38,2)"
APPROVED_CODE = "AP"


def by_delivery(changes: DataFrame) -> DataFrame:
    """The newest change of every transaction within each delivery, a UTC date of commit."""
    rows = changes.select("transaction_id", F.to_date("commit_ts").alias("delivery_date"), "seq", "op", *VALUES)
    return newest_per_key(rows, ["transaction_id", "delivery_date"], ["seq"])


def _totals(rows: DataFrame, *by: str) -> DataFrame:
    """Sums of ``sign`` over transactions, approved ones and their amounts."""
    approved = F.when(F.col("transaction_status") == APPROVED_CODE, F.col("sign")).otherwise(0)
    return rows.groupBy("currency", *by).agg(F.sum("sign").alias("transactions"), F.sum(approved).alias("approved_transactions"),
                                             F.coalesce(F.sum(approved * F.col("amount")), F.lit(0)).cast("decimal(38,2)").alias("approved_amount"))


def positions(extract: DataFrame, deliveries: DataFrame, first: dt.date) -> DataFrame:
    """One row per delivery from ``first`` on and currency in the state after it.

    ``extract`` holds the rows before any change, ``deliveries`` the rows of :func:`by_delivery`.
    A transaction's changes are few, so each takes its own small window: where a delivery brings
    a greater ``seq`` than all before, its values are added and the former ones taken away."""
    held = ["transaction_id", "delivery_date", "seq", "op", *VALUES]
    origin = extract.select("transaction_id", F.lit(None).cast("date").alias("delivery_date"), F.lit(-1).cast("long").alias("seq"),
                            F.lit("S").alias("op"), *VALUES)
    along = Window.partitionBy("transaction_id").orderBy(F.asc_nulls_first("delivery_date"))
    version = F.struct("seq", "op", *VALUES)
    changed = deliveries.select("transaction_id").distinct()
    rows = (origin.join(changed, "transaction_id", "left_semi").unionByName(deliveries.select(*held))
                  .withColumn("best", F.max(version).over(along)).withColumn("former", F.lag("best").over(along))
                  .filter("delivery_date is not null and (former is null or best.seq > former.seq)"))
    moves = F.array(F.struct(F.lit(1).alias("sign"), F.col("best").alias("v")), F.struct(F.lit(-1).alias("sign"), F.col("former").alias("v")))
    moved = rows.select("delivery_date", F.inline(moves)).filter("v is not null and v.op <> 'D'").select("delivery_date", "sign", "v.*")
    every = _totals(moved, "delivery_date").unionByName(
        _totals(origin.withColumn("sign", F.lit(1))).withColumn("delivery_date", F.lit(None).cast("date")))
    # Each delivery's position is the sum of all moves up to it; there are few days and currencies.
    days = [r[0] for r in deliveries.select("delivery_date").distinct().filter(F.col("delivery_date") >= F.lit(first)).collect()]
    reached = F.filter(F.array(*map(F.lit, sorted(days))), lambda day: F.col("delivery_date").isNull() | (F.col("delivery_date") <= day))
    upto = every.withColumn("day", F.explode(reached))
    return (upto.groupBy(F.col("day").alias("delivery_date"), "currency")
                .agg(*[F.sum(c).alias(c) for c in ("transactions", "approved_transactions")],
                     F.sum("approved_amount").cast("decimal(38,2)").alias("approved_amount"))
                .filter("transactions > 0").select(*COLUMNS))
