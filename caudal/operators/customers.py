"""One record per customer: activity in all systems beside the profile, and one master record
per person where the CRM holds several customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.operators.features import APPROVED


def customer_overview(xref: DataFrame, customers: DataFrame, silver: DataFrame) -> DataFrame:
    """Every customer of the cross-reference with segment, status, age band and zone from the
    customer dimension, the linked systems, and what Silver transactions tell: counts per
    system, the last one, the channel used most, approved peso volume and products held.

    Transactions are first summed up per customer, channel and product, so a customer with very
    many of them is a handful of rows before the customers are put together."""
    held = F.when(F.col("status") == APPROVED, F.col("product_id")).alias("product_id")
    summed = (silver.filter(F.col("global_customer_id").isNotNull()).groupBy("global_customer_id", "channel", held)
                    .agg(*[F.count_if(F.col("source_system") == s).alias(s) for s in ("A", "B")],
                         F.max("transaction_date").alias("last"), F.sum(F.when(F.col("status") == APPROVED, F.col("amount_mxn"))).alias("amount")))
    # Placed by customer once, for both groupings that follow.
    per_channel = (summed.repartition("global_customer_id").groupBy("global_customer_id", "channel")
                         .agg(F.sum("A").alias("A"), F.sum("B").alias("B"), F.max("last").alias("last"), F.sum("amount").alias("amount"),
                              F.collect_set("product_id").alias("products")))
    use = F.when(F.col("channel").isNotNull(), F.struct(-(F.col("A") + F.col("B")), F.col("channel")))
    activity = per_channel.groupBy("global_customer_id").agg(
        F.sum("A").alias("transactions_a"), F.sum("B").alias("transactions_b"), F.max("last").alias("last_transaction"),
        F.min_by("channel", use).alias("main_channel"), F.sum("amount").alias("amount"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("products")))).alias("products"))
    linked = (xref.filter(F.col("global_customer_id").isNotNull()).groupBy("global_customer_id")
                  .agg(F.array_sort(F.collect_set("source_system")).alias("systems")))
    profile = customers.select("global_customer_id", "customer_segment", "customer_status", "age_band", "zone")
    return (linked.join(profile, "global_customer_id", "left").join(activity, "global_customer_id", "left")
                  .select("global_customer_id", "customer_segment", "customer_status", "age_band", "zone", "systems",
                          *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("transactions_a", "transactions_b")],
                          "last_transaction", "main_channel", F.coalesce("amount", F.lit(0)).cast("decimal(38,2)").alias("approved_amount_mxn"),
                          F.coalesce("products", F.array().cast("array<string>")).alias("products")))


MASTER_ATTRIBUTES = ("name", "gender", "customer_segment", "email", "phone", "address", "customer_status", "birth_date")


def master_records(versions: DataFrame, components: DataFrame, xref: DataFrame) -> DataFrame:
    """One record per component of customers that are the same person.

    ``versions`` are all cleaned CRM versions. Each attribute is its newest known value, whichever
    customer it came from; of equally new ones, that of the smallest ``customer_id``. A newer
    version without a value leaves the older value standing."""
    newest_first = F.struct(-F.unix_micros("updated_at"), F.col("customer_id"))

    def newest(name: str) -> Column:
        return F.min_by(name, F.when(F.col(name).isNotNull(), newest_first)).alias(name)

    linked = xref.filter("source_system = 'CRM'").select(F.col("source_customer_id").alias("customer_id"), "global_customer_id")
    return (versions.join(components.select("customer_id", "component_id"), "customer_id").join(linked, "customer_id", "left")
                    .groupBy("component_id")
                    .agg(F.array_sort(F.collect_set("customer_id")).alias("customer_ids"),
                         F.array_sort(F.collect_set("global_customer_id")).alias("global_customer_ids"),
                         *[newest(name) for name in MASTER_ATTRIBUTES], F.to_date(F.min("created_at")).alias("customer_since")))
