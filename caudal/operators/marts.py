"""Gold tables for SQL users: fact and dimensions, indicator marts and estimates.

Marts aggregate Silver with partial (map-side) aggregation; distinct customers are exact
unless the mart is explicitly an estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions.keys import bucket_of
from caudal.functions.temporal import date_key
from caudal.operators.history import valid_at
from caudal.operators.privacy import DEFAULT_AS_OF, generalized_columns

APPROVED = "APPROVED"
AMOUNT_TYPE = "decimal(38,2)"


def _approved():
    return F.col("status") == APPROVED


def fact_transactions(silver: DataFrame, *keep: str) -> DataFrame:
    """One fact row per Silver row, with further columns ``keep`` as they are."""
    return silver.select(
        "global_transaction_id", "source_system", "source_transaction_id",
        date_key(F.col("transaction_date")).alias("date_key"),
        "global_customer_id", "product_id", "channel", "status",
        F.coalesce(_approved(), F.lit(False)).alias("is_approved"),
        "amount_mxn", *keep)


def dim_customer(silver_customers: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per global customer: the CRM record with the greatest updated_at (ties to
    the smallest customer_id), generalized. No identifying value is kept."""
    known = silver_customers.filter(F.col("global_customer_id").isNotNull())
    order = F.struct((-F.unix_micros("updated_at")).alias("u"), F.col("customer_id").alias("c"))
    record = F.struct("customer_segment", "customer_status", "gender", *generalized_columns(as_of),
                      F.to_date("created_at").alias("customer_since"))
    return (known.select("global_customer_id", order.alias("place"), record.alias("record"))
                 .groupBy("global_customer_id").agg(F.min_by("record", "place").alias("record"))
                 .select("global_customer_id", "record.*"))


def dim_product(code_map: DataFrame) -> DataFrame:
    products = code_map.filter(F.col("domain") == "product")
    return (products.groupBy(F.col("canonical_value").alias("product_id"))
                    .agg(F.array_sort(F.collect_set("source_system")).alias("source_systems"),
                         F.array_sort(F.collect_set("source_value")).alias("source_product_ids")))


LEVELS = {0: "day_product_channel", 1: "day_product", 3: "day", 7: "all"}


def daily_kpis(silver: DataFrame) -> DataFrame:
    """Counts, approved peso volume and distinct customers per day, product and channel,
    with subtotals per day and product, per day, and overall (a rollup).

    Rows are first combined into one row per (day, product, channel, customer), so the
    rollup expands that reduced table, not every transaction; counts and sums add up and
    distinct customers are counted over the reduced rows, which gives the same result."""
    base = (silver.withColumn("txn_date", F.to_date("transaction_date"))
                  .groupBy("txn_date", "product_id", "channel", "global_customer_id")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.count_if(_approved()).alias("n_approved"),
                       F.sum(F.when(_approved(), F.col("amount_mxn"))).alias("amount_approved")))
    level = F.lit(None).cast("string")
    gid = F.grouping_id("txn_date", "product_id", "channel")
    for code, name in LEVELS.items():
        level = F.when(gid == code, F.lit(name)).otherwise(level)
    return (base.rollup("txn_date", "product_id", "channel")
                .agg(F.sum("n").alias("transactions"),
                     F.sum("n_approved").alias("approved_transactions"),
                     F.coalesce(F.sum("amount_approved"), F.lit(0)).cast(AMOUNT_TYPE).alias("approved_amount_mxn"),
                     F.count_distinct("global_customer_id").alias("customers"),
                     level.alias("grouping_level"))
                .select("grouping_level", "txn_date", "product_id", "channel", "transactions",
                        "approved_transactions", "approved_amount_mxn", "customers"))


def customer_monthly_activity(silver: DataFrame) -> DataFrame:
    known = silver.filter(F.col("global_customer_id").isNotNull())
    return (known.groupBy("global_customer_id", F.trunc(F.to_date("transaction_date"), "month").alias("month"))
                 .agg(F.count(F.lit(1)).alias("transactions"),
                      F.count_if(_approved()).alias("approved_transactions"),
                      F.coalesce(F.sum(F.when(_approved(), F.col("amount_mxn"))),
                                 F.lit(0)).cast(AMOUNT_TYPE).alias("approved_amount_mxn"),
                      F.count_distinct("product_id").alias("products_distinct"),
                      F.count_distinct("channel").alias("channels_distinct")))


# Customers of one month are ranked in this many slices before the final ranking, so a
# month with very many customers is never ranked by a single task.
TOP_K_SLICES = 64


def top_customers_monthly(silver: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` customers by approved peso volume per month; ties by smaller id.

    Each month's customers are first ranked within hash slices, keeping the top ``k`` of
    each; the global top ``k`` is always among them, so the final ranking per month sees
    at most ``TOP_K_SLICES * k`` rows."""
    rows = silver.filter(F.col("global_customer_id").isNotNull() & _approved()
                         & F.col("amount_mxn").isNotNull())
    per_customer = (rows.groupBy(F.trunc(F.to_date("transaction_date"), "month").alias("month"),
                                 "global_customer_id")
                        .agg(F.sum("amount_mxn").cast(AMOUNT_TYPE).alias("approved_amount_mxn"),
                             F.count(F.lit(1)).alias("approved_transactions")))
    order = [F.col("approved_amount_mxn").desc(), F.col("global_customer_id").asc()]
    sliced = per_customer.withColumn("_slice", bucket_of(["global_customer_id"], TOP_K_SLICES))
    local = (sliced.withColumn("_r", F.row_number().over(Window.partitionBy("month", "_slice").orderBy(*order)))
                   .filter(F.col("_r") <= k))
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("month").orderBy(*order)))
    return (ranked.filter(F.col("rank") <= k)
                  .select("month", F.col("rank").cast("int"), "global_customer_id", "approved_amount_mxn",
                          "approved_transactions"))


# Relative standard deviation of the distinct-count sketch: 1%, so the 10% error bound of
# the daily active customer estimate is ten standard deviations away.
DISTINCT_RSD = 0.01


def approx_daily_active_customers(silver: DataFrame) -> DataFrame:
    known = silver.filter(F.col("global_customer_id").isNotNull())
    return (known.groupBy(F.to_date("transaction_date").alias("txn_date"))
                 .agg(F.approx_count_distinct("global_customer_id", DISTINCT_RSD).alias("_est"))
                 .select("txn_date", F.greatest(F.col("_est"), F.lit(1)).cast("long").alias("active_customers")))


def product_penetration(silver: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Per month and customer segment, the share of active customers holding each product.

    A customer is active in months with a transaction, and holds a product from the month of
    the first approved one on. Customers without a known segment form the null segment."""
    rows = (silver.filter(F.col("global_customer_id").isNotNull())
                  .select("global_customer_id", "product_id", "status", F.trunc("transaction_date", "month").alias("month")))
    active = (rows.select("global_customer_id", "month").distinct()
                  .join(customers.select("global_customer_id", "customer_segment"), "global_customer_id", "left"))
    held = rows.filter(_approved()).groupBy("global_customer_id", "product_id").agg(F.min("month").alias("since"))
    holders = (active.join(held, "global_customer_id").filter(F.col("since") <= F.col("month"))
                     .groupBy(F.col("month").alias("m"), F.col("customer_segment").alias("s"), F.col("product_id").alias("p"))
                     .agg(F.count(F.lit(1)).alias("holders")))
    every = products.agg(F.collect_set("product_id")).scalar()
    groups = (active.groupBy("month", "customer_segment").agg(F.count(F.lit(1)).alias("active_customers"))
                    .withColumn("product_id", F.explode(every)))
    same = ((F.col("month") == F.col("m")) & F.col("customer_segment").eqNullSafe(F.col("s")) & (F.col("product_id") == F.col("p")))
    return (groups.join(holders, same, "left").withColumn("holders", F.coalesce("holders", F.lit(0).cast("long")))
                  .select("month", "customer_segment", "product_id", "active_customers", "holders",
                          (F.col("holders") / F.col("active_customers")).alias("share")))


QUANTILES = (0.5, 0.9, 0.99)
# Accuracy of the quantile sketch (relative rank error 1 / accuracy).
SKETCH_ACCURACY = 10_000


def approx_amount_quantiles(silver: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of approved peso amounts per product, each a value
    of the group whose rank is within 1% of the group size of the exact rank.

    Spark's quantile sketch is merged map-side and never holds a group in one task."""
    rows = silver.filter(_approved() & F.col("product_id").isNotNull() & F.col("amount_mxn").isNotNull())
    found = rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("amount_mxn", list(QUANTILES), SKETCH_ACCURACY).alias("q"))
    return found.select("product_id", "n", *[F.col("q")[i].cast("decimal(18,2)").alias(f"p{_pct(q)}") for i, q in enumerate(QUANTILES)])


def _pct(q: float) -> int:
    return int(round(q * 100))


def mart_reconciliation(silver: DataFrame, kpis: DataFrame) -> DataFrame:
    """Per UTC date, counts and approved peso totals from Silver and from the mart's
    'day' rows, and whether they match."""
    direct = (silver.groupBy(F.to_date("transaction_date").alias("txn_date"))
                    .agg(F.count(F.lit(1)).alias("silver_transactions"),
                         F.coalesce(F.sum(F.when(_approved(), F.col("amount_mxn"))), F.lit(0))
                          .cast(AMOUNT_TYPE).alias("silver_approved_amount_mxn")))
    mart = (kpis.filter(F.col("grouping_level") == "day")
                .select("txn_date", F.col("transactions").alias("mart_transactions"),
                        F.col("approved_amount_mxn").alias("mart_approved_amount_mxn")))
    # Transactions without a date are of no day.
    joined = direct.filter("txn_date is not null").join(mart, "txn_date", "left").fillna(0, ["mart_transactions"])
    joined = joined.withColumn("mart_approved_amount_mxn",
                               F.coalesce(F.col("mart_approved_amount_mxn"), F.lit(0).cast(AMOUNT_TYPE)))
    return joined.select(
        "txn_date", "silver_transactions", F.col("mart_transactions").cast("long"),
        "silver_approved_amount_mxn", "mart_approved_amount_mxn",
        ((F.col("silver_transactions") == F.col("mart_transactions"))
         & (F.col("silver_approved_amount_mxn") == F.col("mart_approved_amount_mxn"))).alias("matches"))


def segment_volume(silver: DataFrame, versions: DataFrame) -> DataFrame:
    """Approved transactions, customers and peso volume per UTC month and customer segment.

    ``versions`` holds ``global_customer_id``, ``valid_from``, ``customer_id`` and
    ``customer_segment``. A transaction counts for the segment of its own time, so a later change
    of segment moves nothing; without one it counts for the null segment."""
    rows = (silver.filter(_approved() & F.col("global_customer_id").isNotNull())
                  .select("global_customer_id", "transaction_date", "amount_mxn"))
    placed = valid_at(rows, "transaction_date", versions, ["global_customer_id"], "valid_from", "customer_id", "customer_segment")
    # First one row per customer, month and segment: hot customers shrink before the shuffle.
    per_customer = (placed.groupBy(F.trunc("transaction_date", "month").alias("month"), "customer_segment", "global_customer_id")
                          .agg(F.count(F.lit(1)).alias("n"), F.sum("amount_mxn").alias("amount")))
    return (per_customer.groupBy("month", "customer_segment")
                        .agg(F.sum("n").alias("transactions"), F.count(F.lit(1)).alias("customers"),
                             F.coalesce(F.sum("amount"), F.lit(0)).cast(AMOUNT_TYPE).alias("approved_amount_mxn")))
