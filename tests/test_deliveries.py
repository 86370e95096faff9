"""State that carries from one delivery, batch or run to the next.

All rows are made up for these tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from caudal.operators import integration as I
from caudal.operators import marts as M
from caudal.operators import privacy as P
from caudal.operators import quality as Q
from caudal.operators import stats
from caudal.plans import ingest, silver
from caudal.sources.lake import FEED_CONF
from caudal.sources.landing import LANDING_COLUMNS, LANDING_SCHEMA
from caudal.streaming import jobs as streaming


@pytest.fixture()
def feed(spark):
    spark.conf.set(FEED_CONF, "core")
    yield
    spark.conf.unset(FEED_CONF)


def _ordered(df):
    return sorted(map(str, df.collect()))


def _split(spark, source, target, tables, by):
    """Two deliveries of ``source``: rows changed up to a moment, and those after it."""
    for table in tables:
        df = spark.read.parquet(f"{source}/{table}.parquet")
        if table in by:
            low, high = df.agg(F.min("updated_at"), F.max("updated_at")).first()
            early = F.col("updated_at") <= F.lit(low + (high - low) / 2).cast(df.schema["updated_at"].dataType)
        for k in (0, 1):
            (df.filter(early if k == 0 else ~early) if table in by else df).write.parquet(f"{target}/{k}/{table}.parquet")


def test_two_deliveries_of_a_feed_equal_one(spark, fresh_lake, tmp_path, data_dir):
    tables = ("crm_customers", "core_txn_a", "core_txn_b", "code_map", "customer_xref", "fx_rates")
    _split(spark, f"{data_dir}/sf0.001", str(tmp_path), tables, tables[:3])
    whole = _ordered(ingest.crm_incremental_upsert(spark, f"{data_dir}/sf0.001"))
    whole_silver = _ordered(silver.silver_transactions(spark, f"{data_dir}/sf0.001"))
    columns = silver.build_silver_transactions(spark, f"{data_dir}/sf0.001").columns
    spark.conf.set(FEED_CONF, "core")
    try:
        for k in (0, 1):
            crm = ingest.crm_incremental_upsert(spark, f"{tmp_path}/{k}")
            merged = silver.silver_transactions_incremental(spark, f"{tmp_path}/{k}", 2)
        assert _ordered(crm) == whole
        assert _ordered(merged.select(*columns)) == whole_silver
    finally:
        spark.conf.unset(FEED_CONF)


def test_a_system_that_delivers_less_far_misses_nothing(spark, fresh_lake, feed, tmp_path, data_dir):
    source = f"{data_dir}/sf0.001"
    for table in ("core_txn_a", "core_txn_b", "code_map", "customer_xref", "fx_rates"):
        df = spark.read.parquet(f"{source}/{table}.parquet")
        # The first delivery holds all of B, but A only up to the middle of its time.
        if table == "core_txn_a":
            low, high = df.agg(F.min("updated_at"), F.max("updated_at")).first()
            early = F.col("updated_at") <= F.lit(low + (high - low) / 2).cast(df.schema["updated_at"].dataType)
            df.filter(early).write.parquet(f"{tmp_path}/0/{table}.parquet")
            df.filter(~early).write.parquet(f"{tmp_path}/1/{table}.parquet")
        else:
            for k in (0, 1):
                (df.limit(0) if k and table == "core_txn_b" else df).write.parquet(f"{tmp_path}/{k}/{table}.parquet")
    for k in (0, 1):
        merged = silver.silver_transactions_incremental(spark, f"{tmp_path}/{k}", 1)
    whole = silver.build_silver_transactions(spark, source)
    assert _ordered(merged.select(*whole.columns)) == _ordered(whole)


def test_a_mark_never_moves_back(spark, fresh_lake, feed, data_dir):
    source = f"{data_dir}/sf0.001"
    assert ingest.txn_b_incremental_extract(spark, source).count() > 0
    ingest.txn_b_incremental_extract(spark, source, dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1))
    assert ingest.txn_b_incremental_extract(spark, source).count() == 0


def test_a_batch_run_again_next_day_is_replaced(spark, fresh_lake, data_dir):
    source = f"{data_dir}/sf0.001"
    for job in (ingest.crm_raw_ingest, ingest.crm_bronze):
        other = job(spark, source, "7", "2026-01-01").count()
        job(spark, source, "007", "2026-01-01")
        again = job(spark, source, "007", "2026-01-02")
        assert again.count() == other
        assert again.select("batch_id", F.col("ingestion_date").cast("string")).distinct().collect() == [("007", "2026-01-02")]


def test_copies_are_numbered_whatever_the_row_order(spark):
    row = ("u", "Copy Co", "C1", "1.00", "paid", "2025-01-01", None)
    df = spark.createDataFrame([row] * 50 + [("v", *row[1:])], LANDING_SCHEMA).repartition(7).orderBy(F.rand())
    got = Q.with_occurrence(df, LANDING_COLUMNS).select("id", "_occurrence").collect()
    assert sorted(got) == [("u", k) for k in range(1, 51)] + [("v", 1)]


def test_streams_read_folders_of_files(spark, fresh_lake, tmp_path, data_dir):
    source = f"{data_dir}/sf0.001"
    for table, parts in (("core_txn_a", 2), ("txn_changes", 4)):
        spark.read.parquet(f"{source}/{table}.parquet").repartition(parts).write.parquet(f"{tmp_path}/{table}.parquet")
    assert _ordered(streaming.txn_a_change_stream(spark, str(tmp_path))) == _ordered(ingest.txn_a_apply_changes(spark, source))
    kpis = _ordered(streaming.stream_hourly_txn_kpis(spark, str(tmp_path)))
    assert kpis == _ordered(streaming.stream_hourly_txn_kpis(spark, source)) != []
    # A further file with a late copy of an old change and one new change, after a restart.
    changes = spark.read.parquet(f"{source}/txn_changes.parquet")
    old = changes.orderBy("seq").limit(1)
    new = old.withColumns({"seq": F.lit(10**17).cast("long"), "op": F.lit("D")})
    old.unionByName(new).write.mode("append").parquet(f"{tmp_path}/txn_changes.parquet")
    gone = old.first()["transaction_id"]
    left = streaming.txn_a_change_stream(spark, str(tmp_path))
    assert left.filter(F.col("transaction_id") == gone).count() == 0


def test_landing_stream_starts_without_company_ids(spark, fresh_lake, tmp_path):
    spark.createDataFrame([("u", "A", " ", "1", "paid", "2025-01-01", None)], LANDING_SCHEMA).write.parquet(f"{tmp_path}/landing_txn.parquet")
    assert streaming.stream_daily_summary(spark, str(tmp_path)).first()["companies_distinct"] == 0


def test_tied_amounts_have_exact_quartiles(spark, monkeypatch):
    monkeypatch.setattr(stats, "EXACT_SLICE", 50)
    df = spark.range(4000).select(F.when(F.col("id") % 3 == 0, 5).otherwise(9).cast("decimal(18,2)").alias("v"))
    assert stats.exact_quantiles(df, "v", [0.25, 0.5, 0.75]) == [5, 9, 9]
    spread = spark.range(1000).select(F.when(F.col("id") < 400, 0).when(F.col("id") >= 600, 999).otherwise(F.col("id")).cast("decimal(18,2)").alias("v"))
    assert stats.exact_quantiles(spread, "v", [0.1, 0.5, 0.9]) == [0, Decimal("499.5"), 999]


def test_the_token_key_is_in_no_plan(spark):
    df = spark.createDataFrame([("a@b.c",)], "email string")
    out = df.select(P.TokenMaker(spark, b"made-up key")(F.col("email")).alias("t"))
    plan = out._jdf.queryExecution().toString()
    for pad in (0x36, 0x5C):
        block = bytes(b ^ pad for b in b"made-up key")
        assert block.hex() not in plan.lower() and block.decode("latin-1") not in plan
    import hashlib
    import hmac
    assert out.first()["t"] == hmac.new(b"made-up key", b"a@b.c", hashlib.sha256).hexdigest()


def test_rates_at_the_edges(spark):
    day = dt.date
    fx = spark.createDataFrame([("USD", day(2025, 1, 1), day(2025, 1, 2), Decimal("20.005")),
                                ("USD", day(2025, 1, 3), day(2025, 1, 3), Decimal("99")),  # covers no day
                                ("USD", day(2025, 1, 4), day(2025, 1, 5), Decimal("20"))],
                               "currency string, valid_from date, valid_to date, rate decimal(18,6)")
    rows = spark.createDataFrame([("USD", Decimal("1"), day(2025, 1, 1)), ("USD", Decimal("1"), day(2025, 1, 2)), ("USD", Decimal("1"), day(2025, 1, 3)),
                                  ("USD", Decimal("9999999999999999"), day(2025, 1, 4))], "currency string, amount decimal(18,2), txn_date_utc date")
    got = {(r["txn_date_utc"].day): r["amount_mxn"] for r in I.convert_to_mxn(rows, fx).collect()}
    assert got == {1: Decimal("20.01"), 2: None, 3: None, 4: None}
    assert [tuple(r) for r in I.fx_issues(fx).collect()] == [("USD", "gap", day(2025, 1, 2), day(2025, 1, 4))]


def test_late_updates_and_penetration(spark):
    at = dt.datetime
    latest = spark.createDataFrame([("A", at(2025, 1, 5), at(2025, 1, 12)), ("A", at(2025, 1, 5), at(2025, 1, 12, 0, 0, 1)), ("B", at(2025, 2, 1), at(2025, 2, 1))],
                                   "source_system string, transaction_date timestamp, updated_at timestamp")
    assert sorted(map(tuple, I.late_updates(latest, 7).collect())) == [("A", dt.date(2025, 1, 1), 2, 1, 0.5), ("B", dt.date(2025, 2, 1), 1, 0, 0.0)]
    rows = spark.createDataFrame([(1, "CARD", "APPROVED", at(2025, 1, 5)), (1, "LOAN", "PENDING", at(2025, 2, 5)), (2, "CARD", "PENDING", at(2025, 2, 5)),
                                  (3, "LOAN", "APPROVED", at(2025, 2, 5))], "global_customer_id long, product_id string, status string, transaction_date timestamp")
    customers = spark.createDataFrame([(1, "PYME"), (2, "PYME")], "global_customer_id long, customer_segment string")
    products = spark.createDataFrame([("CARD",), ("LOAN",)], "product_id string")
    got = sorted(((r["month"].month, r["customer_segment"], r["product_id"], r["active_customers"], r["holders"]) for r in M.product_penetration(rows, customers, products).collect()), key=str)
    assert got == [(1, "PYME", "CARD", 1, 1), (1, "PYME", "LOAN", 1, 0), (2, "PYME", "CARD", 2, 1), (2, "PYME", "LOAN", 2, 0), (2, None, "CARD", 1, 0), (2, None, "LOAN", 1, 1)]
