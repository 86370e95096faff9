"""Data-quality checks on landing transactions.

Every check flags or counts; none drops input rows unless its purpose is to select them
(identified rows, quarantine). Rules are plain column predicates, so all of them are
evaluated in one pass inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions.keys import row_fingerprint
from caudal.functions.numeric import is_numeric_amount, parse_amount
from caudal.functions.temporal import parse_date, parse_timestamp
from caudal.functions.text import is_blank, normalize_code, normalize_key, normalize_name
from caudal.operators.stats import exact_quantiles
from caudal.sources.landing import LANDING_COLUMNS

# Statuses a landing transaction may carry, compared trimmed and lower-cased.
ALLOWED_STATUSES = ("paid", "pending", "voided")
# Largest plausible landing amount.
MAX_AMOUNT = 10_000_000

# Rule name -> severity of failing it.
RULE_SEVERITY = {
    "id_required": "warning",
    "name_required": "rejected",
    "company_id_required": "review",
    "created_at_format": "rejected",
    "paid_at_format": "warning",
    "status_allowed": "review",
    "amount_numeric": "review",
    "amount_range": "review",
    "duplicate_row": "warning",
}
RULES = tuple(RULE_SEVERITY)
SEVERITY_ORDER = ("rejected", "review", "warning")

# So many copies of one row are written out by one task; further ones go to other tasks.
COPIES_AT_ONCE = 100_000


def with_occurrence(df: DataFrame, cols=LANDING_COLUMNS, fp_col: str = "_fp",
                    occ_col: str = "_occurrence") -> DataFrame:
    """The ``cols`` of every row, with the copies of identical rows numbered 1..n.

    Rows are identical when all ``cols`` are equal, nulls counting as equal. They are counted
    and then written out again as often as they occurred, so the result does not depend on
    the order in which rows are read, and a row with very many copies keeps no task busy
    alone."""
    # Grouped as one value, the rows are shuffled once for both branches below.
    counted = df.groupBy(F.struct(*cols).alias("_row")).agg(F.count(F.lit(1)).alias("_n")).select("_row.*", "_n")
    few = counted.filter(F.col("_n") <= COPIES_AT_ONCE).withColumn("_from", F.lit(1).cast("long"))
    starts = F.sequence(F.lit(1).cast("long"), F.col("_n"), F.lit(COPIES_AT_ONCE).cast("long"))
    many = counted.filter(F.col("_n") > COPIES_AT_ONCE).withColumn("_from", F.explode(starts)).repartition(*cols, "_from")
    last = F.least(F.col("_n"), F.col("_from") + COPIES_AT_ONCE - 1)
    return (few.unionByName(many).withColumn(fp_col, row_fingerprint(list(cols)))
               .withColumn(occ_col, F.explode(F.sequence(F.col("_from"), last))).drop("_n", "_from"))


def surrogate_keys(df: DataFrame, cols=LANDING_COLUMNS) -> DataFrame:
    """Add a traceability key unique per row: the row's value fingerprint plus its
    occurrence number among identical rows. ``id`` and every other column are untouched."""
    numbered = with_occurrence(df, cols)
    return numbered.select(
        F.concat(F.col("_fp"), F.lit("-"), F.col("_occurrence").cast("string")).alias("surrogate_key"),
        *cols)


def identified_rows(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Rows that carry a user id; a blank id is a value and is kept."""
    return df.filter(F.col(id_col).isNotNull())


def exact_duplicates(df: DataFrame, cols=LANDING_COLUMNS) -> DataFrame:
    """Distinct rows occurring at least twice, with their number of occurrences."""
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
              .filter(F.col("occurrences") >= 2))


def key_name_conflicts(df: DataFrame, key: str = "company_id", name: str = "name") -> DataFrame:
    """Company ids carrying two or more distinct cleaned names.

    ``collect_set`` is bounded by the number of distinct names per key and is deduplicated
    map-side, so a company holding many rows does not grow the aggregation buffer."""
    clean = (df.select(normalize_key(key).alias("company_id"), normalize_name(name).alias("n"))
               .filter(F.col("company_id").isNotNull() & F.col("n").isNotNull()))
    return (clean.groupBy("company_id")
                 .agg(F.count_distinct("n").alias("names_distinct"),
                      F.array_sort(F.collect_set("n")).alias("names"),
                      F.count(F.lit(1)).alias("rows"))
                 .filter(F.col("names_distinct") >= 2))


# ---- amounts --------------------------------------------------------------------------

def amount_outliers(df: DataFrame, k: float = 3.0, amount_col: str = "amount") -> DataFrame:
    """Rows whose amount is unreadable, negative, or above the upper Tukey fence
    Q3 + k * (Q3 - Q1). Quartiles are exact, linearly interpolated."""
    valued = df.withColumn("amount_value", parse_amount(amount_col))
    q1, q3 = exact_quantiles(valued, "amount_value", [0.25, 0.75])
    value = F.col("amount_value")
    if q1 is None:
        high = F.lit(False)
    else:
        fence = q3 + Decimal(str(k)) * (q3 - q1)
        high = value.cast("decimal(38,10)") > F.lit(str(fence)).cast("decimal(38,10)")
    reason = (F.when(value < 0, F.lit("negative"))
               .when(high, F.lit("high"))
               .when(value.isNull() & ~is_blank(amount_col), F.lit("unparsable")))
    return (valued.withColumn("reason", reason).filter(F.col("reason").isNotNull())
                  .select(*df.columns, "amount_value", "reason"))


# ---- rules ----------------------------------------------------------------------------

def rule_predicates(occurrence: Column | None = None) -> dict[str, Column]:
    """Failure predicate of every landing rule; each is true or false, never null."""
    status_ok = F.coalesce(normalize_code("status").isin(*ALLOWED_STATUSES), F.lit(False))
    numeric = F.coalesce(is_numeric_amount("amount"), F.lit(False))
    wide_value = parse_amount("amount", 38, 2)
    out_of_range = F.coalesce((wide_value < 0) | (wide_value > MAX_AMOUNT), F.lit(True))
    preds = {
        "id_required": F.col("id").isNull(),
        "name_required": is_blank("name"),
        "company_id_required": is_blank("company_id"),
        "created_at_format": parse_timestamp("created_at").isNull(),
        "paid_at_format": F.col("paid_at").isNotNull() & parse_date("paid_at").isNull(),
        "status_allowed": ~status_ok,
        "amount_numeric": ~numeric,
        "amount_range": numeric & out_of_range,
    }
    if occurrence is not None:
        preds["duplicate_row"] = occurrence > 1
    return preds


def _rule_rows(counts: DataFrame, rules, total_col: str = "total_rows") -> DataFrame:
    stack = ", ".join(f"'{r}', `{r}`" for r in rules)
    return (counts.selectExpr(f"stack({len(rules)}, {stack}) AS (rule, failed_rows)", total_col)
                  .withColumn("failed_rows", F.col("failed_rows").cast("long"))
                  .withColumn("failed_share",
                              F.when(F.col(total_col) > 0,
                                     F.col("failed_rows") / F.col(total_col)).otherwise(F.lit(0.0))))


def rule_failures(df: DataFrame, cols=LANDING_COLUMNS) -> DataFrame:
    """One row per rule: rows failing it, input rows and the failing share.

    Surplus copies are counted as input rows minus distinct rows, so no row-level
    numbering is needed for the counts. Rows are told apart by their fingerprints, which are
    much shorter to shuffle."""
    preds = rule_predicates()
    counts = df.agg(F.count(F.lit(1)).alias("total_rows"),
                    F.count_distinct(F.unhex(row_fingerprint(list(cols)))).alias("_distinct"),
                    *[F.count_if(p).alias(r) for r, p in preds.items()])
    counts = counts.withColumn("duplicate_row", F.col("total_rows") - F.col("_distinct"))
    return _rule_rows(counts, RULES).select("rule", "failed_rows", "total_rows", "failed_share")


def triage(df: DataFrame, cols=LANDING_COLUMNS) -> DataFrame:
    """Label every row by the worst severity among the rules it fails.

    Of k identical rows exactly k-1 carry ``duplicate_row``."""
    numbered = with_occurrence(df, cols)
    preds = rule_predicates(F.col("_occurrence"))
    failed = F.array_sort(F.filter(F.array(*[F.when(p, F.lit(r)) for r, p in preds.items()]),
                                   lambda x: x.isNotNull()))
    out = numbered.withColumn("failed_rules", failed)
    label = F.lit("valid")
    for severity in reversed(SEVERITY_ORDER):
        names = [r for r, s in RULE_SEVERITY.items() if s == severity]
        hit = F.arrays_overlap(F.col("failed_rules"), F.array(*[F.lit(n) for n in names]))
        label = F.when(hit, F.lit(severity)).otherwise(label)
    return out.withColumn("label", label).select(*cols, "failed_rules", "label")


def quality_gate(failures: DataFrame, max_share: dict[str, float] | float = 0.05) -> DataFrame:
    """Compare each rule's failing share with its limit; the gate passes only when all do."""
    if isinstance(max_share, dict):
        limit = F.lit(0.05)
        for rule, share in max_share.items():
            limit = F.when(F.col("rule") == rule, F.lit(float(share))).otherwise(limit)
    else:
        limit = F.lit(float(max_share))
    judged = (failures.withColumn("max_share", limit.cast("double"))
                      .withColumn("passed", F.col("failed_share") <= F.col("max_share")))
    # The window spans the rule table only: one row per rule, never the data.
    return judged.withColumn("gate_passed", F.min(F.col("passed").cast("int")).over(Window.partitionBy()) == 1)


def status_profile(df: DataFrame, status_col: str = "status") -> DataFrame:
    """Every raw status value with its frequency and whether it is allowed."""
    normalized = normalize_code(status_col)
    return (df.groupBy(status_col).agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("normalized", normalize_code(status_col))
              .withColumn("allowed", F.coalesce(normalized.isin(*ALLOWED_STATUSES), F.lit(False)))
              .select(status_col, "normalized", "rows", "allowed"))


# ---- schema contract ------------------------------------------------------------------

# Expected landing contract: column name -> type.
LANDING_CONTRACT = {
    "id": "string", "name": "string", "company_id": "string", "amount": "decimal(18,2)",
    "status": "string", "created_at": "timestamp", "paid_at": "date",
}


def _bad_value(name: str, expected: str) -> Column | None:
    text = F.col(name).cast("string")
    if expected.startswith("decimal"):
        return text.isNotNull() & ~F.coalesce(is_numeric_amount(text), F.lit(False))
    if expected == "timestamp":
        return text.isNotNull() & parse_timestamp(text).isNull()
    if expected == "date":
        return text.isNotNull() & parse_date(text).isNull()
    return None


def schema_drift(df: DataFrame, contract: dict[str, str] = LANDING_CONTRACT) -> DataFrame:
    """Compare a batch with its contract: missing, added and retyped columns, and the
    number of values in each expected column that no longer convert."""
    spark = df.sparkSession
    renamed = df.toDF(*[c.strip() for c in df.columns])
    present = {f.name: f.dataType.simpleString() for f in renamed.schema.fields}
    states, checks = [], []
    for name, expected in contract.items():
        if name not in present:
            states.append((name, "missing"))
            continue
        actual = present[name]
        states.append((name, "ok" if actual in (expected, "string") else "retyped"))
        bad = _bad_value(name, expected)
        if bad is not None:
            checks.append(F.count_if(bad).alias(name))
    for name in present:
        if name not in contract:
            states.append((name, "added"))
    state_df = spark.createDataFrame(states, "column string, state string")
    if not checks:
        return state_df.withColumn("bad_values", F.lit(0).cast("long"))
    counts = renamed.agg(*checks)
    names = [c for c in contract if c in present and _bad_value(c, contract[c]) is not None]
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    bad = counts.selectExpr(f"stack({len(names)}, {stack}) AS (column, bad_values)")
    return (state_df.join(bad, "column", "left")
                    .withColumn("bad_values", F.coalesce(F.col("bad_values"), F.lit(0)).cast("long")))


def run_metrics(df: DataFrame, batch_id: str, ingestion_date: str,
                source_system: str = "landing", source_table: str = "landing_txn") -> DataFrame:
    """One audit row for a batch: rows read, processed and rejected.

    Being a copy never makes a row rejected, so the rows are counted in one pass."""
    preds = rule_predicates()
    rejected = F.greatest(*[p for rule, p in preds.items() if RULE_SEVERITY[rule] == "rejected"])
    counts = df.agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(rejected).alias("rows_rejected"))
    return counts.select(
        F.lit(source_system).alias("source_system"), F.lit(source_table).alias("source_table"),
        F.lit(batch_id).alias("batch_id"), F.lit(ingestion_date).cast("date").alias("ingestion_date"),
        F.col("rows_read"), (F.col("rows_read") - F.col("rows_rejected")).alias("rows_processed"),
        F.col("rows_rejected"), F.lit("Success").alias("status"))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column its position (from 1), the rows of the table, those where it is not null, and
    its distinct values.

    Every column is a branch that reads nothing else, and equal values are counted together
    before they are shuffled; counting all columns at once would copy each row per column."""
    value = F.col("value")
    branches = [df.select(F.col(f"`{name}`").alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
                  .agg(F.sum("n").alias("rows"), F.sum(F.when(value.isNotNull(), F.col("n"))).alias("filled"), F.count("value").alias("distinct_values"))
                  .select(F.lit(name).alias("column_name"), F.lit(place).alias("position"), F.coalesce("rows", F.lit(0)).cast("long").alias("table_rows"),
                          F.coalesce("filled", F.lit(0)).cast("long").alias("filled_rows"), "distinct_values")
                for place, name in enumerate(df.columns, 1)]
    return reduce(DataFrame.unionByName, branches)
