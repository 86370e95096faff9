"""Changes carried into derived tables, positions, history and training sets, against full
rebuilds and plain Python. Rows are made up or taken from the table sets."""

import datetime as dt
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caudal.operators import changes as C
from caudal.operators import graph as G
from caudal.operators import history as H
from caudal.operators import integration as I
from caudal.operators import marts as M
from caudal.plans import analytics, gold, ingest, propagation, silver
from caudal.sources.keyed import KeyedTable
from caudal.sources.lake import FEED_CONF


@pytest.fixture()
def feed(spark, fresh_lake):
    spark.conf.set(FEED_CONF, "test")
    yield
    spark.conf.unset(FEED_CONF)


def _after(spark, src):
    return silver.build_silver_transactions(spark, src, ingest.txn_a_apply_changes(spark, src))


def _rows(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fact_changes_equal_a_full_comparison(spark, fresh_lake, data_dir, folder):
    src = f"{data_dir}/{folder}"
    before, after = (_rows(M.fact_transactions(s).filter("source_system = 'A'"), "source_transaction_id")
                     for s in (silver.build_silver_transactions(spark, src), _after(spark, src)))
    wanted = {}
    for key in before.keys() | after.keys():
        b, a = before.get(key), after.get(key)
        if b != a:
            action = "added" if b is None else "removed" if a is None else "changed"
            wanted[key] = (*key, action, *[x[c] if x else None for c in ("date_key", "status", "amount_mxn") for x in (b, a)])
    found = propagation.gold_change_propagation(spark, src).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, wanted.values())) and len(found) > 10


def test_fact_changes_arriving_in_parts(spark, feed, data_dir, tmp_path):
    """Two deliveries of a feed, the later changes first, then all of it again."""
    src = f"{data_dir}/odd"
    feed_rows = spark.read.parquet(f"{src}/txn_changes.parquet")
    middle = feed_rows.approxQuantile("seq", [0.5], 0)[0]
    for name, part in (("late", feed_rows.filter(F.col("seq") > middle)), ("early", feed_rows.filter(F.col("seq") <= middle)), ("all", feed_rows)):
        folder = tmp_path / name
        folder.mkdir()
        for table in ("core_txn_a", "core_txn_b", "code_map", "customer_xref", "fx_rates"):
            shutil.copy(f"{src}/{table}.parquet", folder)
        part.write.parquet(str(folder / "txn_changes.parquet"))
        facts, edges = (job(spark, str(folder)).count() for job in (propagation.gold_change_propagation, propagation.graph_change_propagation))
        assert (facts > 0 and edges > 0) == (name != "all")
    after = _after(spark, src)
    root = propagation._state(spark, src, "gold", "current_fact_transactions")
    stored = propagation.fact_table(spark, root).read().filter("not removed").drop("seq", "removed")
    assert sorted(map(str, stored.collect())) == sorted(map(str, M.fact_transactions(after).select(*stored.columns).collect()))
    root = propagation._state(spark, src, "gold", "current_graph")
    edges = KeyedTable(spark, f"{root}/edges", propagation.EDGE, ["written"]).read().filter("weight > 0").drop("written")
    assert sorted(map(str, edges.collect())) == sorted(map(str, G.edges(after).select(*edges.columns).collect()))
    vertices = KeyedTable(spark, f"{root}/vertices", ["vertex_id"], ["written"]).read().filter("weight > 0").select("vertex_id", "kind")
    assert sorted(map(str, vertices.collect())) == sorted(map(str, G.vertices(after).collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_edge_changes_equal_a_full_comparison(spark, fresh_lake, data_dir, folder):
    src = f"{data_dir}/{folder}"
    before, after = (_rows(G.edges(s), "src", "dst", "rel") for s in (silver.build_silver_transactions(spark, src), _after(spark, src)))
    wanted = []
    for key in before.keys() | after.keys():
        b, a = (side[key].weight if key in side else None for side in (before, after))
        if a != b:
            wanted.append((*key, "added" if b is None else "removed" if a is None else "changed", b, a))
    assert sorted(map(str, map(tuple, propagation.graph_change_propagation(spark, src).collect()))) == sorted(map(str, wanted))


def test_daily_positions_equal_each_state(spark, feed, data_dir):
    src = f"{data_dir}/odd"
    columns = list(I.TXN_COLUMNS)
    changes = spark.read.parquet(f"{src}/txn_changes.parquet").withColumn("day", F.to_date("commit_ts"))
    found = propagation.txn_a_daily_position(spark, src)
    days = sorted(r[0] for r in changes.select("day").distinct().collect())
    assert sorted(r[0] for r in found.select("delivery_date").distinct().collect()) == days
    snapshot = C.newest_per_key(spark.read.parquet(f"{src}/core_txn_a.parquet").select(*columns), ["transaction_id"], ["updated_at"])
    for day in days[::12] + [days[-1]]:
        state = C.current_rows(C.apply_changes(snapshot, changes.filter(F.col("day") <= day), columns), columns)
        counts, approved, amounts = Counter(), Counter(), Counter()
        for r in state.collect():
            counts[r.currency] += 1
            if r.transaction_status == "AP":
                approved[r.currency] += 1
                amounts[r.currency] += r.amount or 0
        got = {r.currency: tuple(r)[2:] for r in found.filter(F.col("delivery_date") == day).collect()}
        assert got == {c: (n, approved[c], amounts[c]) for c, n in counts.items()}
    once = sorted(map(str, found.collect()))
    again = propagation.txn_a_daily_position(spark, src)  # every day delivered again
    assert sorted(map(str, again.collect())) == once


def test_values_valid_at_a_moment(spark):
    day = [dt.datetime(2025, 1, d) for d in range(1, 10)]
    versions = [(1, day[1], "b", "B1"), (1, day[1], "a", "A1"), (1, day[4], "b", None), (1, day[6], "a", "A6"), (2, day[5], "c", "C5")]
    rows = [(k, t) for k in (1, 2, 3) for t in [*day, None]]
    found = H.valid_at(spark.createDataFrame(rows, "k int, t timestamp"), "t", spark.createDataFrame(versions, "k int, since timestamp, who string, v string"),
                       ["k"], "since", "who", "v").collect()
    for r in found:
        begun = [v for v in versions if v[0] == r.k and r.t and v[1] <= r.t]
        latest = [v for v in begun if v[1] == max(b[1] for b in begun)]
        assert r.v == (min(latest, key=lambda v: v[2])[3] if latest else None)
    assert len(found) == len(rows)


def test_segment_volume_equals_a_plain_loop(spark, fresh_lake, data_dir):
    src = f"{data_dir}/odd"
    owner = {r.source_customer_id: r.global_customer_id for r in spark.read.parquet(f"{src}/customer_xref.parquet").filter("source_system = 'CRM'").collect()}
    versions = {}
    for r in ingest.customer_change_history(spark, src).collect():
        versions.setdefault(owner.get(r.customer_id), []).append(r)
    counts, customers, amounts = Counter(), {}, Counter()
    for r in silver.build_silver_transactions(spark, src).filter("status = 'APPROVED' and global_customer_id is not null").collect():
        begun = [v for v in versions.get(r.global_customer_id, []) if r.transaction_date and v.valid_from <= r.transaction_date and (v.valid_to is None or r.transaction_date < v.valid_to)]
        begun.sort(key=lambda v: (-v.valid_from.timestamp(), v.customer_id))
        segment = (begun[0].customer_segment or "").strip().upper() or None if begun else None
        key = (r.transaction_date.date().replace(day=1) if r.transaction_date else None, segment)
        counts[key] += 1
        customers.setdefault(key, set()).add(r.global_customer_id)
        amounts[key] += r.amount_mxn or 0
    found = {(r.month, r.customer_segment): tuple(r)[2:] for r in gold.segment_volume_history(spark, src).collect()}
    assert found == {k: (n, len(customers[k]), amounts[k]) for k, n in counts.items()}


def _as_of(spark, src, cutoff):
    """Features and labels of one cutoff from source rows known by then, built the plain way."""
    tables = [spark.read.parquet(f"{src}/{t}.parquet") for t in ("core_txn_a", "core_txn_b")]
    known = I.latest_versions(I.both_systems(*tables).filter(F.col("updated_at") < F.lit(cutoff).cast("timestamp")))
    rows = I.silver_from_latest(known, *(spark.read.parquet(f"{src}/{t}.parquet") for t in ("code_map", "customer_xref", "fx_rates")))
    from caudal.operators.features import customer_features
    span = F.expr("interval 90 days")
    start = F.lit(cutoff).cast("timestamp")
    active = rows.filter((F.col("transaction_date") >= start - span) & (F.col("transaction_date") < start)).select("global_customer_id").distinct()
    later = silver.build_silver_transactions(spark, src).filter((F.col("transaction_date") >= start) & (F.col("transaction_date") < start + span))
    stay = {r[0] for r in later.select("global_customer_id").distinct().collect()}
    return sorted((*tuple(r), r.global_customer_id not in stay) for r in customer_features(rows, cutoff).join(active, "global_customer_id").collect())


def test_training_set_knows_only_the_past(spark, fresh_lake, data_dir, tmp_path):
    src = f"{data_dir}/sf0.001"
    found = analytics.churn_training_set(spark, src).cache()
    for day in ("2024-04-01", "2025-01-01", "2025-10-01"):
        got = found.filter(F.col("cutoff") == day).drop("cutoff").collect()
        assert sorted(map(str, map(tuple, got))) == sorted(map(str, _as_of(spark, src, f"{day} 00:00:00")))
    # Rows updated later, made to look different, leave the features as they were.
    for table in ("core_txn_b", "code_map", "customer_xref", "fx_rates"):
        shutil.copy(f"{src}/{table}.parquet", tmp_path)
    rows = spark.read.parquet(f"{src}/core_txn_a.parquet")
    late = F.col("updated_at") >= F.lit("2024-12-31 18:00:00").cast("timestamp_ntz")
    rows.withColumn("amount", F.when(late, F.lit(1)).otherwise(F.col("amount")).cast("decimal(18,2)")).write.parquet(str(tmp_path / "core_txn_a.parquet"))
    first = found.filter("cutoff <= '2025-01-01'").drop("churned").collect()
    assert sorted(map(str, first)) == sorted(map(str, analytics.churn_training_set(spark, str(tmp_path)).filter("cutoff <= '2025-01-01'").drop("churned").collect()))
