"""Integration of the two core transaction systems and the CRM into Silver.

System A stores zone-less wall-clock times of UTC-6 (no daylight saving); system B stores
UTC instants. Everything leaving this module is a UTC instant. Codes are mapped exactly
(case and spaces matter), and no row is dropped for an unmapped code, an unresolved
customer, a missing amount or a missing rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions.keys import global_id
from caudal.functions.temporal import wall_clock_to_utc
from caudal.functions.text import blank_to_null, collapse_whitespace, strip
from caudal.operators.joins import broadcast_if_small

TXN_COLUMNS = ("transaction_id", "customer_id", "product_id", "product_type", "amount",
               "currency", "transaction_date", "transaction_status", "channel", "branch_id",
               "updated_at")
# UTC offset of each system's stored wall-clock times; None when it stores instants.
SYSTEM_UTC_OFFSET = {"A": -6, "B": None}
# Code domains and the transaction column each maps.
CODE_DOMAINS = {"product": "product_id", "status": "transaction_status", "channel": "channel"}


def to_utc(df: DataFrame, system: str, cols=("transaction_date", "updated_at")) -> DataFrame:
    """Bring a system's timestamps to UTC instants."""
    offset = SYSTEM_UTC_OFFSET[system]
    if offset is None:
        return df.withColumns({c: F.col(c).cast("timestamp") for c in cols})
    return df.withColumns({c: wall_clock_to_utc(c, offset) for c in cols})


def tag_system(df: DataFrame, system: str) -> DataFrame:
    """Source rows with their system tag and UTC timestamps."""
    return to_utc(df.select(*TXN_COLUMNS), system).withColumn("source_system", F.lit(system))


def both_systems(a: DataFrame, b: DataFrame) -> DataFrame:
    """Every row of systems A and B, tagged, with UTC timestamps; repeats kept."""
    return tag_system(a, "A").unionByName(tag_system(b, "B"))


def canonical(tagged: DataFrame) -> DataFrame:
    """Canonical transaction model with source ids kept and a global transaction id."""
    return tagged.select(
        global_id(F.col("source_system"), F.col("transaction_id")).alias("global_transaction_id"),
        F.col("transaction_id").alias("source_transaction_id"),
        "source_system",
        F.col("customer_id").alias("source_customer_id"),
        F.col("product_id").alias("source_product_id"),
        "transaction_date", "amount", "currency",
        F.col("transaction_status").alias("source_status"),
        F.col("channel").alias("source_channel"),
        "branch_id", "updated_at")


def latest_versions(tagged: DataFrame) -> DataFrame:
    """One row per (source_system, transaction_id): the greatest updated_at.

    A max over a struct led by updated_at is an aggregate, so each task keeps only its
    newest version per transaction before the shuffle (map-side combine) instead of
    sorting every version. Rows equal in transaction_id and updated_at are copies, so the
    remaining fields only break ties between identical rows."""
    others = [c for c in TXN_COLUMNS if c not in ("transaction_id", "updated_at")]
    newest = F.max(F.struct(F.col("updated_at"), *[F.col(c) for c in others])).alias("v")
    return (tagged.groupBy("source_system", "transaction_id").agg(newest)
                  .select("source_system", "transaction_id",
                          *[F.col(f"v.{c}").alias(c) for c in others], F.col("v.updated_at").alias("updated_at"))
                  .select("source_system", *TXN_COLUMNS))


def distinct_versions(tagged: DataFrame) -> DataFrame:
    """One row per (source_system, transaction_id, updated_at) version; copies collapse."""
    return tagged.dropDuplicates(["source_system", "transaction_id", "updated_at"])


# ---- code mapping ---------------------------------------------------------------------

def code_lookup(code_map: DataFrame) -> DataFrame:
    """The code map without repeated rows, ready to broadcast (its size is checked)."""
    clean = code_map.select("source_system", "domain", "source_value", "canonical_value").dropDuplicates(
        ["source_system", "domain", "source_value"])
    return broadcast_if_small(clean)


def map_codes(df: DataFrame, lookup: DataFrame, system_col: str = "source_system",
              columns: dict[str, str] | None = None) -> DataFrame:
    """Add the standard value of each code domain as ``<domain>_std`` (null when unmapped)."""
    columns = columns or CODE_DOMAINS
    out = df
    for domain, col in columns.items():
        table = (lookup.filter(F.col("domain") == domain)
                       .select(F.col("source_system").alias("_sys"), F.col("source_value").alias("_val"),
                               F.col("canonical_value").alias(f"{domain}_std")))
        out = (out.join(table, (out[system_col] == table["_sys"]) & (out[col] == table["_val"]), "left")
                  .drop("_sys", "_val"))
    return out


def unmapped_list(domains=tuple(CODE_DOMAINS)) -> Column:
    """Sorted domains whose standard value is null."""
    return F.array_sort(F.filter(F.array(*[F.when(F.col(f"{d}_std").isNull(), F.lit(d)) for d in domains]),
                                 lambda x: x.isNotNull()))


def mapped_codes(tagged: DataFrame, lookup: DataFrame) -> DataFrame:
    mapped = map_codes(tagged, lookup)
    return mapped.select(
        "source_system", "transaction_id", "updated_at",
        F.col("product_id").alias("source_product_id"), F.col("product_std").alias("product_id"),
        F.col("transaction_status").alias("source_status"), F.col("status_std").alias("status"),
        F.col("channel").alias("source_channel"), F.col("channel_std").alias("channel"),
        unmapped_list().alias("unmapped"))


def unmapped_codes(tagged: DataFrame, lookup: DataFrame) -> DataFrame:
    """Source code values without a mapping, with the rows carrying them.

    Each row gives one value per domain; these are counted in one pass (combined map-side),
    and only the distinct values are checked against the map."""
    values = F.array(*[F.struct(F.lit(domain).alias("domain"), F.col(col).alias("source_value"))
                       for domain, col in CODE_DOMAINS.items()])
    counted = (tagged.select("source_system", F.inline(values))
                     .groupBy("source_system", "domain", "source_value").agg(F.count(F.lit(1)).alias("rows")))
    keys = lookup.select("source_system", "domain", "source_value")
    return (counted.join(keys, ["source_system", "domain", "source_value"], "left_anti")
                   .select("source_system", "domain", "source_value", "rows"))


# ---- customers ------------------------------------------------------------------------

def xref_for(xref: DataFrame, systems) -> DataFrame:
    return xref.filter(F.col("source_system").isin(*systems)).select(
        F.col("source_system").alias("_xsys"), F.col("source_customer_id").alias("_xid"),
        "global_customer_id")


def resolve_customers(df: DataFrame, xref: DataFrame, system_col: str = "source_system",
                      id_col: str = "customer_id") -> DataFrame:
    """Add global_customer_id (null when the id is not in the cross-reference).

    The cross-reference grows with the customer base, so it is not forced into a
    broadcast; adaptive execution broadcasts it when its runtime size allows and splits
    the partitions of hot customers otherwise."""
    x = xref_for(xref, ["A", "B", "CRM"])
    return (df.join(x, (df[system_col] == x["_xsys"]) & (df[id_col] == x["_xid"]), "left")
              .drop("_xsys", "_xid"))


def customer_resolution(tagged: DataFrame, xref: DataFrame) -> DataFrame:
    ids = (tagged.groupBy("source_system", F.col("customer_id").alias("source_customer_id"))
                 .agg(F.count_distinct("transaction_id").alias("transactions")))
    resolved = resolve_customers(ids, xref, id_col="source_customer_id")
    return resolved.select("source_system", "source_customer_id", "global_customer_id",
                           F.col("global_customer_id").isNotNull().alias("resolved"), "transactions")


def unresolved(latest: DataFrame, xref: DataFrame) -> DataFrame:
    x = xref_for(xref, ["A", "B"])
    return (latest.join(x, (latest["source_system"] == x["_xsys"]) & (latest["customer_id"] == x["_xid"]),
                        "left_anti")
                  .select("source_system", "transaction_id", "customer_id", "amount", "currency",
                          "transaction_date", "updated_at"))


def late_updates(latest: DataFrame, days: int) -> DataFrame:
    """Transactions per system and UTC month, and how many of them were last changed more than
    ``days`` times 24 hours after they took place."""
    delay = F.unix_micros("updated_at") - F.unix_micros("transaction_date")
    return (latest.groupBy("source_system", F.trunc("transaction_date", "month").alias("month"))
                  .agg(F.count(F.lit(1)).alias("transactions"), F.count_if(delay > days * 86_400_000_000).alias("late_transactions"))
                  .withColumn("late_share", F.col("late_transactions") / F.col("transactions")))


# ---- currency -------------------------------------------------------------------------

def _real_ranges(fx: DataFrame) -> DataFrame:
    """Ranges that cover a day; one that ends where it starts covers none."""
    return fx.filter(F.col("valid_from") < F.col("valid_to"))


def daily_rates(fx: DataFrame) -> DataFrame:
    """One row per (currency, day) a rate covers, from ranges [valid_from, valid_to).

    Turning ranges into days makes the conversion an equi-join. If two ranges of a
    currency ever cover the same day, the later-starting one wins, so no transaction is
    duplicated."""
    days = _real_ranges(fx).select("currency", "rate", "valid_from",
                     F.explode(F.sequence("valid_from", F.date_sub("valid_to", 1))).alias("day"))
    return (days.groupBy("currency", "day")
                .agg(F.max_by("rate", "valid_from").alias("rate")))


def normalize_currency(c) -> Column:
    return F.upper(strip(c))


def convert_to_mxn(df: DataFrame, fx: DataFrame, date_col: str = "txn_date_utc") -> DataFrame:
    """Add ``rate`` (MXN per unit on the UTC transaction date) and ``amount_mxn``, rounded
    to 2 decimals with halves away from zero. Null when the amount or the rate is missing, or
    when the result has more than 16 digits before the point."""
    rates = broadcast_if_small(daily_rates(fx).select(
        F.col("currency").alias("_cur"), F.col("day").alias("_day"), "rate"))
    joined = df.join(rates, (df["currency"] == rates["_cur"]) & (df[date_col] == rates["_day"]), "left") \
               .drop("_cur", "_day")
    return joined.withColumn("amount_mxn",
                             F.round(F.col("amount") * F.col("rate"), 2).try_cast("decimal(18,2)"))


def fx_issues(fx: DataFrame) -> DataFrame:
    """Runs of days covered twice or more ('overlap') or not at all ('gap') per currency,
    between its earliest valid_from and latest valid_to."""
    covered = (_real_ranges(fx).select("currency", F.explode(F.sequence("valid_from", F.date_sub("valid_to", 1))).alias("day"))
                 .groupBy("currency", "day").agg(F.count(F.lit(1)).alias("n")))
    span = fx.groupBy("currency").agg(F.min("valid_from").alias("lo"), F.max("valid_to").alias("hi"))
    calendar = span.select("currency", F.explode(F.sequence("lo", F.date_sub("hi", 1))).alias("day"))
    days = (calendar.join(covered, ["currency", "day"], "left")
                    .withColumn("issue", F.when(F.col("n").isNull(), F.lit("gap"))
                                          .when(F.col("n") >= 2, F.lit("overlap")))
                    .filter(F.col("issue").isNotNull()))
    # Consecutive days of one issue share day - row_number (gaps and islands).
    w = Window.partitionBy("currency", "issue").orderBy("day")
    runs = days.withColumn("_grp", F.date_sub("day", F.row_number().over(w)))
    return (runs.groupBy("currency", "issue", "_grp")
                .agg(F.min("day").alias("from_date"), F.date_add(F.max("day"), 1).alias("to_date"))
                .select("currency", "issue", "from_date", "to_date"))


# ---- Silver ---------------------------------------------------------------------------

def silver_transactions(a: DataFrame, b: DataFrame, code_map: DataFrame, xref: DataFrame,
                        fx: DataFrame) -> DataFrame:
    """Latest version of every transaction of both systems with standard codes, global
    customer, UTC time and peso amount."""
    latest = latest_versions(both_systems(a, b))
    return silver_from_latest(latest, code_map, xref, fx)


def silver_from_latest(latest: DataFrame, code_map: DataFrame, xref: DataFrame,
                       fx: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One Silver row per row of ``latest``, with its columns ``keep`` as they are."""
    lookup = code_lookup(code_map)
    out = map_codes(latest, lookup)
    out = resolve_customers(out, xref)
    out = (out.withColumn("currency", normalize_currency("currency"))
              .withColumn("txn_date_utc", F.to_date("transaction_date")))
    out = convert_to_mxn(out, fx)
    return out.select(
        global_id(F.col("source_system"), F.col("transaction_id")).alias("global_transaction_id"),
        F.col("transaction_id").alias("source_transaction_id"),
        "global_customer_id",
        F.col("customer_id").alias("source_customer_id"),
        F.col("product_std").alias("product_id"),
        F.col("product_id").alias("source_product_id"),
        "source_system", "transaction_date", "amount", "currency",
        F.col("status_std").alias("status"),
        F.col("channel_std").alias("channel"),
        "amount_mxn", *keep)


# Silver transaction rule -> failure predicate.
def silver_rule_predicates() -> dict[str, Column]:
    return {
        "customer_unresolved": F.col("global_customer_id").isNull(),
        "product_unmapped": F.col("product_id").isNull(),
        "status_unmapped": F.col("status").isNull(),
        "channel_unmapped": F.col("channel").isNull(),
        "amount_missing": F.col("amount").isNull(),
        "amount_negative": F.coalesce(F.col("amount") < 0, F.lit(False)),
        "currency_missing": F.col("currency").isNull(),
        "amount_not_converted": F.col("amount").isNotNull() & F.col("amount_mxn").isNull(),
    }


def silver_rule_failures(silver: DataFrame) -> DataFrame:
    preds = silver_rule_predicates()
    counts = silver.agg(F.count(F.lit(1)).alias("total_rows"),
                        *[F.count_if(p).alias(r) for r, p in preds.items()])
    stack = ", ".join(f"'{r}', `{r}`" for r in preds)
    return (counts.selectExpr(f"stack({len(preds)}, {stack}) AS (rule, failed_rows)", "total_rows")
                  .withColumn("failed_rows", F.col("failed_rows").cast("long"))
                  .withColumn("failed_share", F.when(F.col("total_rows") > 0,
                                                     F.col("failed_rows") / F.col("total_rows"))
                              .otherwise(F.lit(0.0))))


# ---- CRM customers --------------------------------------------------------------------

CRM_COLUMNS = ("customer_id", "name", "gender", "customer_segment", "email", "phone", "address",
               "customer_status", "birth_date", "created_at", "updated_at")
# Gender spellings (lower-cased, trimmed) and the standard code each stands for.
GENDER_CODES = {"f": "F", "femenino": "F", "m": "M", "masculino": "M", "x": "X"}
# Placeholder birth date used by the CRM for unknown dates.
PLACEHOLDER_BIRTH_DATE = "1900-01-01"


def latest_customer_versions(crm: DataFrame) -> DataFrame:
    """One row per customer_id: its greatest updated_at version (copies collapse)."""
    others = [c for c in CRM_COLUMNS if c not in ("customer_id", "updated_at")]
    newest = F.max(F.struct(F.col("updated_at"), *[F.col(c) for c in others])).alias("v")
    return (crm.groupBy("customer_id").agg(newest)
               .select("customer_id", *[F.col(f"v.{c}").alias(c) for c in others],
                       F.col("v.updated_at").alias("updated_at"))
               .select(*CRM_COLUMNS))


def clean_email(c) -> Column:
    """Lower-cased, trimmed email; null unless exactly one '@' with text on both sides
    and no whitespace."""
    e = F.lower(blank_to_null(c))
    return F.when(e.rlike(r"(?U)^[^@\s]+@[^@\s]+$"), e)


def clean_phone(c) -> Column:
    """Digits only; a 52 country prefix on twelve digits is dropped; null unless ten
    digits remain."""
    digits = F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"[^0-9]", "")
    local = F.when((F.length(digits) == 12) & digits.startswith("52"), F.substring(digits, 3, 10)) \
             .otherwise(digits)
    return F.when(F.length(local) == 10, local)


def clean_segment(c) -> Column:
    """Upper-cased and trimmed; null when blank."""
    return F.upper(blank_to_null(c))


def clean_gender(c) -> Column:
    g = F.lower(strip(c))
    out = F.lit(None).cast("string")
    for spelling, code in GENDER_CODES.items():
        out = F.when(g == spelling, F.lit(code)).otherwise(out)
    return out


def clean_customers(latest: DataFrame) -> DataFrame:
    bd = F.col("birth_date")
    return latest.select(
        "customer_id",
        F.upper(collapse_whitespace("name")).alias("name"),
        clean_gender("gender").alias("gender"),
        clean_segment("customer_segment").alias("customer_segment"),
        clean_email("email").alias("email"),
        clean_phone("phone").alias("phone"),
        collapse_whitespace("address").alias("address"),
        F.upper(blank_to_null("customer_status")).alias("customer_status"),
        F.when((bd == F.lit(PLACEHOLDER_BIRTH_DATE).cast("date")) | (bd > F.to_date("updated_at")),
               F.lit(None).cast("date")).otherwise(bd).alias("birth_date"),
        "created_at", "updated_at")


def silver_customers(crm: DataFrame, xref: DataFrame) -> DataFrame:
    """Latest CRM version per customer, cleaned, with its global customer id."""
    cleaned = clean_customers(latest_customer_versions(crm))
    x = xref_for(xref, ["CRM"])
    joined = cleaned.join(x, cleaned["customer_id"] == x["_xid"], "left").drop("_xsys", "_xid")
    return joined.select("customer_id", "global_customer_id", "name", "gender", "customer_segment",
                         "email", "phone", "address", "customer_status", "birth_date",
                         "created_at", "updated_at")
