"""Gold jobs: fact and dimension tables, indicator marts, estimates, publication and
privacy-protected customer views."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caudal.operators import customers as CU
from caudal.operators import marts as M
from caudal.operators import privacy as P
from caudal.operators.integration import clean_customers, clean_segment
from caudal.operators.quality import column_profile
from caudal.operators.unusual import unusual_transactions as find_unusual
from caudal.plans.silver import _t, build_silver_customers, build_silver_transactions, silver_columns
from caudal.sources.lake import cut_lineage, zone_path
from caudal.sources.sinks import create_namespace, quote_ident, save_table, table_count
from caudal.sources.vault import TokenVault

log = logging.getLogger(__name__)

GOLD_NAMESPACE = "gold"
PROTECTED_NAMESPACE = "protected"
OPERATIONS_NAMESPACE = "operations"


class MartMismatch(RuntimeError):
    """The indicator mart disagrees with Silver."""


def _written(df: DataFrame, *parts: str) -> DataFrame:
    path = zone_path(df.sparkSession, *parts)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def gold_fact_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction fact table with date, customer, product and channel keys."""
    return _written(M.fact_transactions(build_silver_transactions(spark, source_dir)), "gold", "fact_transactions")


def gold_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension keyed by global customer id, generalized attributes only."""
    return _written(M.dim_customer(build_silver_customers(spark, source_dir)), "gold", "dim_customer")


def gold_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension: each standard product with the source codes mapping to it."""
    return M.dim_product(_t(spark, source_dir, "code_map"))


def daily_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Indicators per day, product and channel with subtotals."""
    return M.daily_kpis(build_silver_transactions(spark, source_dir))


def customer_monthly_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly activity per global customer."""
    return M.customer_monthly_activity(build_silver_transactions(spark, source_dir))


def top_customers_monthly(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Top customers by approved peso volume in each month."""
    return M.top_customers_monthly(build_silver_transactions(spark, source_dir), k)


def approx_daily_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct active customers per day (within 10%)."""
    return M.approx_daily_active_customers(build_silver_transactions(spark, source_dir))


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of approved peso amounts per product."""
    return M.approx_amount_quantiles(build_silver_transactions(spark, source_dir))


def product_penetration_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each segment's active customers holding each standard product, by month."""
    silver = silver_columns(spark, source_dir, "global_customer_id", "product_id", "status", "transaction_date")
    return M.product_penetration(silver, M.dim_customer(build_silver_customers(spark, source_dir)),
                                 M.dim_product(_t(spark, source_dir, "code_map")))


def segment_volume_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approved peso volume per month and the segment each customer had at the time."""
    xref = _t(spark, source_dir, "customer_xref").filter("source_system = 'CRM'").select(
        F.col("source_customer_id").alias("customer_id"), "global_customer_id")
    versions = (_t(spark, source_dir, "crm_customers").dropDuplicates(["customer_id", "updated_at"]).join(xref, "customer_id")
                .select("global_customer_id", "customer_id", F.col("updated_at").alias("valid_from"), clean_segment("customer_segment").alias("customer_segment")))
    return M.segment_volume(build_silver_transactions(spark, source_dir), versions)


def customer_360(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per global customer with profile and activity, as the SQL table
    ``gold.customer_360``."""
    create_namespace(spark, GOLD_NAMESPACE)
    found = CU.customer_overview(_t(spark, source_dir, "customer_xref"), M.dim_customer(build_silver_customers(spark, source_dir)),
                                 build_silver_transactions(spark, source_dir))
    return spark.table(save_table(found, f"{GOLD_NAMESPACE}.customer_360", zone_path(spark, "gold", "customer_360")))


def unusual_transactions(spark: SparkSession, source_dir: str, factor: float = 20, least: int = 5) -> DataFrame:
    """Approved transactions above ``factor`` times the customer's median of the three months
    before, for operations to review."""
    return find_unusual(build_silver_transactions(spark, source_dir), factor, least)


def mart_reconciliation(spark: SparkSession, source_dir: str, fail_on_mismatch: bool = False,
                        silver: DataFrame | None = None, kpis: DataFrame | None = None) -> DataFrame:
    """Daily mart totals compared with Silver; a mismatch raises an alert. Stored tables may be
    given as ``silver`` and ``kpis``; by default both are built from the extracts."""
    # Both sides read Silver: build it once, and keep only the small per-day result.
    silver = (build_silver_transactions(spark, source_dir) if silver is None else silver).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        result = cut_lineage(M.mart_reconciliation(silver, M.daily_kpis(silver) if kpis is None else kpis))
    finally:
        silver.unpersist()
    bad = result.filter(~F.col("matches")).count()
    if bad:
        message = f"daily indicator mart disagrees with Silver on {bad} day(s)"
        log.warning(message)
        if fail_on_mismatch:
            raise MartMismatch(message)
    return result


def gold_tables(spark: SparkSession, source_dir: str, silver: DataFrame | None = None) -> dict[str, DataFrame]:
    if silver is None:
        silver = build_silver_transactions(spark, source_dir)
    return {
        "fact_transactions": M.fact_transactions(silver),
        "dim_customer": M.dim_customer(build_silver_customers(spark, source_dir)),
        "dim_product": M.dim_product(_t(spark, source_dir, "code_map")),
        "daily_kpis": M.daily_kpis(silver),
    }


def publish_gold_tables(spark: SparkSession, source_dir: str, silver: DataFrame | None = None) -> DataFrame:
    """Gold fact, dimensions and indicators registered in the ``gold`` namespace, each
    replaced on rerun and counted through SQL. ``silver`` may be a stored Silver table;
    by default Silver is built from the extracts in ``source_dir``."""
    create_namespace(spark, GOLD_NAMESPACE)
    counts = []
    # The fact table and the indicators both read Silver: build it once for all writes.
    if silver is None:
        silver = build_silver_transactions(spark, source_dir)
    silver = silver.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, df in gold_tables(spark, source_dir, silver).items():
            table = f"{GOLD_NAMESPACE}.{name}"
            save_table(df, table, zone_path(spark, "gold", "published", name))
            counts.append((name, table_count(spark, table)))
    finally:
        silver.unpersist()
    return spark.createDataFrame(counts, "table_name string, rows bigint")


WAREHOUSE_URL_CONF = "spark.caudal.warehouse.jdbcUrl"


class WarehouseMismatch(RuntimeError):
    """A loaded table is not what SQL users rely on."""


def _load_warehouse(spark: SparkSession, source_dir: str, namespace: str) -> dict[str, tuple[int, DataFrame]]:
    """Per loaded table the number of rows sent, counted while they are written, and the table
    as read back."""
    url = spark.conf.get(WAREHOUSE_URL_CONF, None)
    if not url:
        create_namespace(spark, namespace)
    loaded = {}
    for name, df in gold_tables(spark, source_dir).items():
        if name == "daily_kpis":
            continue
        seen = Observation()
        observed = df.observe(seen, F.count(F.lit(1)).alias("rows"))
        if url:
            observed.write.mode("overwrite").jdbc(url, f"{namespace}_{name}")
            table = spark.read.jdbc(url, f"{namespace}_{name}")
        else:
            table = spark.table(save_table(observed, f"{namespace}.{name}", zone_path(spark, "warehouse", name)))
        loaded[name] = (seen.get["rows"], table)
    return loaded


def warehouse_load(spark: SparkSession, source_dir: str, namespace: str = "warehouse") -> DataFrame:
    """Load the Gold fact and dimension tables into the warehouse for SQL users.

    With ``spark.caudal.warehouse.jdbcUrl`` set, tables are written over JDBC (the
    connection's user and password come from the URL or the driver's own settings);
    otherwise they are saved under the lake's ``warehouse`` zone and registered as
    tables of the session catalog, replacing earlier loads. Returns the loaded row count
    of each table."""
    counts = [(name, table.count()) for name, (_, table) in _load_warehouse(spark, source_dir, namespace).items()]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


# What SQL users may rely on: columns with their types, in order, and the key of each table.
WAREHOUSE_TABLES = {
    "fact_transactions": ("global_transaction_id STRING, source_system STRING, source_transaction_id STRING, date_key INT, global_customer_id BIGINT, "
                          "product_id STRING, channel STRING, status STRING, is_approved BOOLEAN, amount_mxn DECIMAL(18,2)",
                          ["source_system", "source_transaction_id"]),
    "dim_customer": ("global_customer_id BIGINT, customer_segment STRING, customer_status STRING, gender STRING, age_band STRING, zone STRING, "
                     "email_domain STRING, customer_since DATE", ["global_customer_id"]),
    "dim_product": ("product_id STRING, source_systems ARRAY<STRING>, source_product_ids ARRAY<STRING>", ["product_id"]),
}


def check_table(name: str, table: DataFrame, columns: str, key: list[str], rows: int) -> DataFrame:
    """Fill and variety of every column of ``table``; raises :class:`WarehouseMismatch` when
    columns, types, key or number of rows are not as promised."""
    def shape(schema: StructType) -> list[tuple[str, str]]:
        return [(f.name, f.dataType.simpleString().upper()) for f in schema]

    promised = shape(StructType.fromDDL(columns))
    if shape(table.schema) != promised:
        raise WarehouseMismatch(f"{name}: columns are {shape(table.schema)}, promised are {promised}")
    found = cut_lineage(column_profile(table))
    stored = found.first()["table_rows"]
    if stored != rows:
        raise WarehouseMismatch(f"{name}: {rows} rows loaded, {stored} stored")
    if not found.filter(F.col("column_name").isin(key) & (F.col("filled_rows") < F.col("table_rows"))).isEmpty():
        raise WarehouseMismatch(f"{name}: null in key {key}")
    if not table.groupBy(*key).count().filter("count > 1").isEmpty():
        raise WarehouseMismatch(f"{name}: repeated key {key}")
    types = F.create_map(*[F.lit(part) for column in promised for part in column])
    return found.select(F.lit(name).alias("table_name"), "column_name", "position", types[F.col("column_name")].alias("column_type"),
                        F.col("column_name").isin(key).alias("key_part"), "table_rows", "filled_rows", "distinct_values")


def warehouse_load_contract(spark: SparkSession, source_dir: str, namespace: str = "warehouse") -> DataFrame:
    """Load the warehouse, read it back and report every column that SQL users rely on. The load
    fails when a table departs from :data:`WAREHOUSE_TABLES` or lacks rows."""
    loaded = _load_warehouse(spark, source_dir, namespace)
    return reduce(DataFrame.unionByName, [check_table(name, loaded[name][1], columns, key, loaded[name][0])
                                          for name, (columns, key) in WAREHOUSE_TABLES.items()])


# ---- privacy -------------------------------------------------------------------------

def protected_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with masked and tokenized contact data and no raw personal values."""
    protected = P.protect(build_silver_customers(spark, source_dir), P.token_key(spark))
    return _written(protected, "gold", "protected_customers")


def customer_generalized_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age band, postal zone and email domain in place of personal data."""
    return P.generalized_attributes(build_silver_customers(spark, source_dir))


def customer_secure_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The operations view over protected customers: permitted columns only."""
    customers = build_silver_customers(spark, source_dir)
    create_namespace(spark, PROTECTED_NAMESPACE)
    create_namespace(spark, OPERATIONS_NAMESPACE)
    protected = f"{PROTECTED_NAMESPACE}.customers"
    attributes = f"{PROTECTED_NAMESPACE}.customer_attributes"
    save_table(P.protect(customers, P.token_key(spark)), protected, zone_path(spark, "gold", "protected_customers_tbl"))
    save_table(P.generalized_attributes(customers), attributes, zone_path(spark, "gold", "customer_attributes"))
    view = f"{OPERATIONS_NAMESPACE}.customer_secure_view"
    spark.sql(f"""
        CREATE OR REPLACE VIEW {quote_ident(view)} AS
        SELECT p.customer_id, p.global_customer_id, p.customer_segment, p.customer_status, p.zone,
               g.age_band, p.email_masked, p.phone_masked
        FROM {quote_ident(protected)} p JOIN {quote_ident(attributes)} g ON p.customer_id = g.customer_id
    """)
    return spark.table(view)


PERSONAL = ("name", "email", "phone", "address")


def customer_vault(spark: SparkSession) -> TokenVault:
    return TokenVault(spark, zone_path(spark, "vault", "customers"))


def customer_token_vault(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every personal value of the CRM with its lasting random token, since when it is known and
    how many customers have it.

    All customer versions are written with tokens in place of these values; only the vault, in
    a zone of its own, leads back (:meth:`~caudal.sources.vault.TokenVault.resolve`)."""
    crm = _t(spark, source_dir, "crm_customers")
    versions = cut_lineage(clean_customers(crm))
    values = versions.select("customer_id", "updated_at",
                             F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("value")) for kind in PERSONAL])))
    known = values.filter("value is not null").groupBy("kind", "value").agg(F.min("updated_at").alias("first_seen"), F.count_distinct("customer_id").alias("customers"))
    tokens = cut_lineage(customer_vault(spark).add(known).join(known, ["kind", "value"]))
    tokenized = versions
    for kind in PERSONAL:
        own = tokens.filter(F.col("kind") == kind).select(F.col("value").alias(kind), F.col("token").alias(f"{kind}_token"))
        tokenized = tokenized.join(own, kind, "left").drop(kind)
    _written(tokenized, "gold", "tokenized_customers")
    return tokens.select("kind", "value", "token", "first_seen", "customers")
