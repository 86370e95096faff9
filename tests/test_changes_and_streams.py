"""Change application, keyed merges, incremental windows and streaming restarts."""

import datetime as dt
import shutil
from decimal import Decimal

from pyspark.sql import functions as F

from caudal.operators import changes as C
from caudal.sources.keyed import KeyedTable
from caudal.operators.summary import SUMMARY_COLUMNS, sort_summary
from caudal.plans import ingest, landing, silver
from caudal.streaming import jobs as streaming

COLS = ["transaction_id", "customer_id", "product_id", "product_type", "amount", "currency",
        "transaction_date", "transaction_status", "channel", "branch_id", "updated_at"]
CHANGE_SCHEMA = ("seq bigint, op string, transaction_id string, customer_id string, product_id string, "
                 "product_type string, amount decimal(18,2), currency string, transaction_date timestamp_ntz, "
                 "transaction_status string, channel string, branch_id string, updated_at timestamp_ntz")


def _row(seq, op, tid, amount):
    t = dt.datetime(2026, 1, 1) + dt.timedelta(minutes=seq)
    if op == "D":
        return (seq, op, tid, None, None, None, None, None, None, None, None, None, None)
    return (seq, op, tid, "c", "p", "t", Decimal(amount), "MXN", t, "AP", "APP", None, t)


def test_apply_changes_newest_seq_wins(spark):
    snapshot = spark.createDataFrame([_row(0, "S", "t1", 1), _row(0, "S", "t2", 2), _row(0, "S", "t3", 3)],
                                     CHANGE_SCHEMA).select(*COLS)
    feed = [_row(5, "U", "t1", 10), _row(3, "U", "t1", 9),      # late, older update must lose
            _row(4, "D", "t2", 0), _row(4, "D", "t2", 0),       # redelivered delete
            _row(6, "D", "t3", 0), _row(7, "I", "t3", 30),      # delete then revive
            _row(8, "U", "t9", 90)]                             # update of an unseen id creates it
    changes = spark.createDataFrame(feed, CHANGE_SCHEMA)
    state = C.apply_changes(snapshot, changes, COLS)
    current = {r["transaction_id"]: r["amount"] for r in C.current_rows(state, COLS).collect()}
    assert current == {"t1": Decimal(10), "t3": Decimal(30), "t9": Decimal(90)}
    replay = C.apply_changes(C.current_rows(state, COLS), changes, COLS)
    assert C.current_rows(replay, COLS).count() == 3


def test_keyed_table_is_order_free_and_idempotent(spark, tmp_path, data_dir):
    crm = spark.read.parquet(f"{data_dir}/odd/crm_customers.parquet")
    parts = crm.randomSplit([0.3, 0.3, 0.4], seed=11)
    cols = crm.columns
    expected = sorted(map(str, C.newest_per_key(crm, ["customer_id"], ["updated_at"]).collect()))
    for order in ([0, 1, 2], [2, 0, 1, 2]):
        table = KeyedTable(spark, str(tmp_path / f"state{len(order)}"), ["customer_id"], ["updated_at"])
        for i in order:
            table.merge(parts[i])
        assert sorted(map(str, table.read().select(*cols).collect())) == expected


def test_keyed_table_writes_only_what_changes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["k"], ["n"])
    table.merge(spark.range(200).select(F.col("id").alias("k"), F.lit(0).alias("n"), F.lit("a").alias("v")))
    for n in range(1, 9):  # small batches, the last rows of which make up a new whole table
        pairs = table.merge(spark.range(n, n + 10).select(F.col("id").alias("k"), F.lit(n).alias("n"), F.lit("b").alias("v")))
        assert pairs.count() == 10 and pairs.filter("old is null").count() == 0
    names = sorted(p.name for p in (tmp_path / "t").iterdir())
    assert spark.read.parquet(str(tmp_path / "t" / names[1])).count() == 10
    assert 1 < sum(n.endswith("all") for n in names) < 4
    (tmp_path / "t" / names[-1] / "_SUCCESS").unlink()  # as if the last write had broken off
    rows = {r.k: r.n for r in table.read().collect()}
    assert len(rows) == 200 and rows[7] == 7 and rows[17] == 0 and rows[0] == 0


def test_incremental_windows_return_each_row_once(spark, fresh_lake, data_dir):
    src = f"{data_dir}/odd"
    a = spark.read.parquet(f"{src}/core_txn_a.parquet")
    lo, hi = a.agg(F.min("updated_at"), F.max("updated_at")).first()
    mid = lo + (hi - lo) / 2
    first = ingest.txn_a_incremental_extract(spark, src, None, mid)
    second = ingest.txn_a_incremental_extract(spark, src, mid, hi)
    assert first.count() + second.count() == a.count()
    assert sorted(map(str, first.unionByName(second).collect())) == sorted(map(str, a.collect()))


def test_incremental_silver_equals_full_rebuild(spark, fresh_lake, data_dir):
    src = f"{data_dir}/odd"
    full = sorted(map(str, silver.silver_transactions(spark, src).collect()))
    for windows in (3, 3, 7):  # a rerun, then other window boundaries
        got = silver.silver_transactions_incremental(spark, src, windows)
        assert sorted(map(str, got.select(*silver.build_silver_transactions(spark, src).columns).collect())) == full


def test_landing_stream_survives_stops(spark, tmp_path, data_dir, monkeypatch):
    monkeypatch.setattr(streaming, "MERGED_AT_ONCE", 1)
    src = f"{data_dir}/sf0.001"
    landing_df = spark.read.parquet(f"{src}/landing_txn.parquet")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    chunks = landing_df.randomSplit([0.25, 0.25, 0.5], seed=3)
    state, out = str(tmp_path / "state"), str(tmp_path / "summary")
    for i, chunk in enumerate(chunks):  # files arrive over three runs; each run stops and resumes
        chunk.coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        for f in (tmp_path / f"part{i}").glob("*.parquet"):
            shutil.copy(f, inbox / f"landing_{i}.parquet")
        streaming.landing_summary_stream(spark, str(inbox), "landing_*.parquet", state, out, max_files=1)
    streaming.landing_summary_stream(spark, str(inbox), "landing_*.parquet", state, out)
    got = [tuple(r) for r in sort_summary(spark.read.parquet(out).select(*SUMMARY_COLUMNS)).collect()]
    expected = [tuple(r) for r in landing.daily_summary(spark, src).collect()]
    assert got == expected


def test_change_stream_matches_batch_apply(spark, fresh_lake, data_dir):
    src = f"{data_dir}/odd"
    batch = sorted(map(str, ingest.txn_a_apply_changes(spark, src).collect()))
    first = sorted(map(str, streaming.txn_a_change_stream(spark, src).collect()))
    again = sorted(map(str, streaming.txn_a_change_stream(spark, src).collect()))
    assert first == batch == again


def test_resumed_windows_cover_each_row_once(spark, fresh_lake, data_dir):
    src = f"{data_dir}/odd"
    b = spark.read.parquet(f"{src}/core_txn_b.parquet")
    lo, hi = b.agg(F.min("updated_at"), F.max("updated_at")).first()
    cuts = [lo + (hi - lo) * i / 4 for i in (1, 2, 3)] + [hi]
    parts = [ingest.resume_extract(spark, src, "core_txn_b", cut).collect() for cut in cuts]
    rerun = ingest.resume_extract(spark, src, "core_txn_b", hi).collect()  # nothing new
    assert rerun == []
    assert sorted(map(str, [r for p in parts for r in p])) == sorted(map(str, b.collect()))
