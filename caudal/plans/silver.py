"""Silver jobs: the two core systems and the CRM integrated into trusted tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.operators import changes as C
from caudal.operators import integration as I
from caudal.session import prepare
from caudal.sources.keyed import KeyedTable
from caudal.sources.lake import cut_lineage, feed_name, source_tag, zone_path
from caudal.sources.tables import read_table


class DuplicateKeyError(ValueError):
    """A table that must hold one row per key holds more."""


def _t(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, source_dir, name)


def tagged_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.both_systems(_t(spark, source_dir, "core_txn_a"), _t(spark, source_dir, "core_txn_b"))


def build_silver_transactions(spark: SparkSession, source_dir: str, txn_a: DataFrame | None = None) -> DataFrame:
    """Silver transactions as a plan over the source extracts (not written). ``txn_a`` may be
    system A's current state, to be used instead of its extract."""
    return I.silver_transactions(_t(spark, source_dir, "core_txn_a") if txn_a is None else txn_a, _t(spark, source_dir, "core_txn_b"),
                                 _t(spark, source_dir, "code_map"), _t(spark, source_dir, "customer_xref"),
                                 _t(spark, source_dir, "fx_rates"))


def silver_columns(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    """Some columns of Silver transactions, built once for jobs that read them several times."""
    return cut_lineage(build_silver_transactions(spark, source_dir).select(*columns))


def build_silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.silver_customers(_t(spark, source_dir, "crm_customers"), _t(spark, source_dir, "customer_xref"))


def check_unique(df: DataFrame, keys: list[str]) -> DataFrame:
    """Raise when a key occurs twice."""
    counts = df.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(F.struct(*keys)).alias("k")).first()
    if counts["n"] != counts["k"]:
        raise DuplicateKeyError(f"{counts['n'] - counts['k']} repeated key(s) on {keys}")
    return df


# ---- jobs over a source folder -------------------------------------------------------

def canonical_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both systems in one canonical model with a global transaction id; repeats kept."""
    return I.canonical(tagged_transactions(spark, source_dir))


def transactions_mapped_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source product, status and channel codes mapped to standard codes."""
    return I.mapped_codes(tagged_transactions(spark, source_dir),
                          I.code_lookup(_t(spark, source_dir, "code_map")))


def unmapped_codes_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source code values with no standard mapping and how many rows carry them."""
    return I.unmapped_codes(tagged_transactions(spark, source_dir),
                            I.code_lookup(_t(spark, source_dir, "code_map")))


def customer_id_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer id used by systems A and B with its global customer id."""
    return I.customer_resolution(tagged_transactions(spark, source_dir),
                                 _t(spark, source_dir, "customer_xref"))


def transaction_time_utc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction and update times of both systems as UTC instants and UTC dates."""
    versions = I.distinct_versions(tagged_transactions(spark, source_dir))
    return versions.select("source_system", "transaction_id",
                           F.col("updated_at").alias("updated_at_utc"),
                           F.col("transaction_date").alias("transaction_ts_utc"),
                           F.to_date("transaction_date").alias("transaction_date_utc"))


def amounts_in_mxn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction amounts converted to pesos with the rate of their UTC date."""
    versions = (I.distinct_versions(tagged_transactions(spark, source_dir))
                 .withColumn("currency", I.normalize_currency("currency"))
                 .withColumn("txn_date_utc", F.to_date("transaction_date")))
    converted = I.convert_to_mxn(versions, _t(spark, source_dir, "fx_rates"))
    return converted.select("source_system", "transaction_id", F.col("updated_at").alias("updated_at_utc"),
                            "amount", "currency", "rate", "amount_mxn")


def fx_rate_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days covered twice and days without a rate, per currency."""
    return I.fx_issues(_t(spark, source_dir, "fx_rates"))


def latest_transaction_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest version of every transaction per system."""
    return I.latest_versions(tagged_transactions(spark, source_dir))


def silver_transactions(spark: SparkSession, source_dir: str, txn_a: DataFrame | None = None) -> DataFrame:
    """Integrated Silver transactions, written and checked for one row per transaction."""
    path = zone_path(spark, "silver", "transactions")
    build_silver_transactions(spark, source_dir, txn_a).write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    return check_unique(stored, ["source_system", "source_transaction_id"])


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integrated Silver customers, written."""
    path = zone_path(spark, "silver", "customers")
    build_silver_customers(spark, source_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def unresolved_customer_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current transactions whose customer id has no global customer."""
    latest = I.latest_versions(tagged_transactions(spark, source_dir))
    return I.unresolved(latest, _t(spark, source_dir, "customer_xref"))


def silver_rule_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failures per Silver quality rule."""
    return I.silver_rule_failures(build_silver_transactions(spark, source_dir))


TXN_TABLES = {"A": "core_txn_a", "B": "core_txn_b"}
Bounds = tuple[dt.datetime | None, dt.datetime]


def changed_transactions(spark: SparkSession, source_dir: str, windows: dict[str, Bounds]) -> DataFrame:
    """Rows of each system in ``windows`` last changed in its own (low, high], given in UTC.

    The stored columns are compared with bounds in their own time, so the scan skips what
    lies outside."""
    found = []
    for system, bounds in windows.items():
        offset = I.SYSTEM_UTC_OFFSET[system]
        kind = "timestamp" if offset is None else "timestamp_ntz"
        ends = [None if t is None else F.lit(str(t + dt.timedelta(hours=offset or 0))).cast(kind) for t in bounds]
        found.append(I.tag_system(C.window_filter(_t(spark, source_dir, TXN_TABLES[system]), "updated_at", *ends), system))
    return reduce(DataFrame.unionByName, found)


def silver_transactions_incremental(spark: SparkSession, source_dir: str, windows: int = 4) -> DataFrame:
    """Silver transactions kept current window by window instead of rebuilt.

    Changed rows of both systems arrive in consecutive windows of their UTC updated_at, oldest
    first: what is new in each system's extract, cut into ``windows`` equal parts. New is what
    lies beyond the system's own stored mark in the session's feed, as one system's delivery
    may end earlier than the other's; without a feed it is everything. Each window is merged,
    and only then are the marks advanced; rerunning a window leaves the table unchanged.

    What is kept is each transaction's newest source row. Codes, customers and rates are looked
    up when it is read, so a customer linked or a code mapped later reaches old transactions."""
    code_map, xref, fx = (_t(spark, source_dir, n) for n in ("code_map", "customer_xref", "fx_rates"))
    tag = source_tag(spark, source_dir)
    marks = zone_path(spark, "state", "marks")
    table = KeyedTable(spark, zone_path(spark, "silver", "transactions_incremental", f"source={tag}"),
                       ["source_system", "transaction_id"], ["updated_at"])
    spans = {r[0]: r[1:] for r in tagged_transactions(spark, source_dir).groupBy("source_system").agg(
        *[f("updated_at").cast("string") for f in (F.min, F.max)]).collect()}
    parts: dict[str, list[Bounds]] = {}
    for system, span in spans.items():
        mark = C.read_mark(spark, marks, f"silver_transactions_{system}:{tag}") if feed_name(spark) else None
        first, last, low = (None if t is None else dt.datetime.fromisoformat(t) for t in (*span, mark))
        if last is not None and (low is None or last > low):
            start = low or first
            highs = [start + (last - start) / windows * i for i in range(1, windows)] + [last]
            parts[system] = list(zip([low, *highs[:-1]], highs, strict=True))
    for i in range(windows if parts else 0):
        now = {system: bounds[i] for system, bounds in parts.items()}
        table.merge(changed_transactions(spark, source_dir, now))
        for system, (_, high) in now.items():
            C.store_mark(spark, marks, f"silver_transactions_{system}:{tag}", high)
    current = table.read()
    latest = tagged_transactions(spark, source_dir) if current is None else current
    return I.silver_from_latest(latest, code_map, xref, fx)


def late_update_report(spark: SparkSession, source_dir: str, days: int = 7) -> DataFrame:
    """Per system and month, the transactions whose latest version came more than ``days``
    days after the transaction."""
    return I.late_updates(I.latest_versions(tagged_transactions(spark, source_dir)), days)
