"""Graph algorithms, mart laws, estimates, clustering and data protection."""

import hashlib
import hmac
import math
import random
from decimal import Decimal
from collections import defaultdict, deque

from pyspark.sql import functions as F

from caudal.operators import features as FT
from caudal.operators import graph as G
from caudal.operators import marts as M
from caudal.operators import privacy as P
from caudal.plans import analytics, gold
from caudal.plans.silver import build_silver_customers, build_silver_transactions


def test_connected_components_match_union_find(spark):
    rnd = random.Random(2)
    n = 300
    edges = [(f"v{i:03d}", f"v{i + 1:03d}") for i in range(0, 120)]           # a long chain
    edges += [(f"v{rnd.randrange(150, n):03d}", f"v{rnd.randrange(150, n):03d}") for _ in range(120)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in {x for e in edges for x in e}:
        members[find(v)].append(v)
    expected = {v: min(vs) for vs in members.values() for v in vs if len(vs) > 1}
    df = spark.createDataFrame(edges, "u string, v string")
    got = {r["vertex"]: r["component"] for r in G.connected_components(df).collect()}
    assert got == expected


def test_hops_match_breadth_first_search(spark, data_dir):
    silver = build_silver_transactions(spark, f"{data_dir}/sf0.001")
    holds = G.holdings(silver)
    pairs = [(f"C:{r[0]}", f"P:{r[1]}") for r in holds.select("global_customer_id", "product_id").collect()]
    adj = defaultdict(set)
    for a, b in pairs:
        adj[a].add(b)
        adj[b].add(a)
    seed = G.default_seed(silver)
    dist = {f"C:{seed}": 0}
    queue = deque([f"C:{seed}"])
    while queue:
        x = queue.popleft()
        for y in adj[x]:
            if y not in dist and dist[x] < 3:
                dist[y] = dist[x] + 1
                queue.append(y)
    got = {r["vertex_id"]: r["hops"] for r in G.hops(holds, [seed], 3).collect()}
    assert got == dist


def test_kpi_levels_add_up(spark, data_dir):
    kpis = gold.daily_kpis(spark, f"{data_dir}/odd")
    sums = {r["grouping_level"]: r["t"] for r in kpis.groupBy("grouping_level").agg(F.sum("transactions").alias("t")).collect()}
    assert len(set(sums.values())) == 1
    assert kpis.filter(F.col("grouping_level") == "all").first()["transactions"] == sums["day"]
    recon = gold.mart_reconciliation(spark, f"{data_dir}/odd")
    assert recon.filter(~F.col("matches")).count() == 0


def test_top_customers_match_full_ranking(spark, data_dir, monkeypatch):
    monkeypatch.setattr(M, "TOP_K_SLICES", 3)
    silver = build_silver_transactions(spark, f"{data_dir}/sf0.01")
    got = sorted(map(tuple, M.top_customers_monthly(silver, 4).collect()))
    per = (silver.filter(F.col("global_customer_id").isNotNull() & (F.col("status") == "APPROVED")
                         & F.col("amount_mxn").isNotNull())
                 .groupBy(F.trunc(F.to_date("transaction_date"), "month").alias("m"), "global_customer_id")
                 .agg(F.sum("amount_mxn").alias("a"), F.count(F.lit(1)).alias("n")).collect())
    by_month = defaultdict(list)
    for r in per:
        by_month[r["m"]].append((-r["a"], r["global_customer_id"], r["n"]))
    expected = sorted((m, i + 1, c, -a, n) for m, rows in by_month.items()
                      for i, (a, c, n) in enumerate(sorted(rows)[:4]))
    assert [(g[0], g[1], g[2], float(g[3]), g[4]) for g in got] == \
           [(e[0], e[1], e[2], float(e[3]), e[4]) for e in expected]


def test_estimates_within_their_bounds(spark, data_dir):
    silver = build_silver_transactions(spark, f"{data_dir}/sf0.01")
    exact = {r[0]: r[1] for r in silver.filter(F.col("global_customer_id").isNotNull())
             .groupBy(F.to_date("transaction_date")).agg(F.count_distinct("global_customer_id")).collect()}
    est = {r[0]: r[1] for r in M.approx_daily_active_customers(silver).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= max(0.1 * exact[d], 2) and est[d] >= 1 for d in exact)
    values = defaultdict(list)
    for r in silver.filter((F.col("status") == "APPROVED") & F.col("product_id").isNotNull()
                           & F.col("amount_mxn").isNotNull()).select("product_id", "amount_mxn").collect():
        values[r[0]].append(r[1])
    for r in M.approx_amount_quantiles(silver).collect():
        vs = sorted(values[r["product_id"]])
        n = len(vs)
        assert r["n"] == n and r["p50"] <= r["p90"] <= r["p99"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_clusters_are_stable_assignments(spark, data_dir):
    features = FT.customer_features(build_silver_transactions(spark, f"{data_dir}/sf0.01"))
    assigned, centers, stats, k, _ = FT.cluster_customers(features, 5)
    scaled, _ = FT.standardize(features)
    pts = {r["global_customer_id"]: [r[n] for n in FT.FEATURE_NAMES] for r in scaled.collect()}
    labels = {r[0]: r[1] for r in assigned.collect()}
    assert set(labels.values()) == set(range(k))
    groups = defaultdict(list)
    for c, j in labels.items():
        groups[j].append(pts[c])
    means = {j: [sum(x) / len(x) for x in zip(*ps)] for j, ps in groups.items()}
    for c, j in labels.items():
        d = {i: sum((a - b) ** 2 for a, b in zip(pts[c], m)) for i, m in means.items()}
        assert d[j] <= min(d.values()) * (1 + 1e-6) + 1e-9


def test_clustering_computes_the_features_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(i, i % 50, i % 7 + 1, Decimal(i * i % 90), i % 3, i % 4 / 4) for i in range(200)]
    kinds = ("global_customer_id long, recency_days int, frequency long, monetary_mxn decimal(38,2), "
             "products_distinct long, digital_share double")
    assigned, *_ = FT.cluster_customers(spark.createDataFrame(rows, kinds).mapInArrow(counted, kinds), 4)
    assert assigned.count() == read.value == 200


def test_planted_clusters_are_recovered(spark):
    rnd = random.Random(4)
    rows = []
    for j, centre in enumerate([(0, 1, 1), (400, 3, 9), (30, 5, 14)]):
        for i in range(40):
            rows.append((j * 1000 + i, centre[0] + rnd.randrange(3), centre[1] + i % 2,
                         Decimal(centre[2]), 1, 0.5))
    df = spark.createDataFrame(rows, "global_customer_id long, recency_days int, frequency long, "
                                     "monetary_mxn decimal(38,2), products_distinct long, digital_share double")
    assigned, _, _, _, _ = FT.cluster_customers(df, 3)
    groups = defaultdict(set)
    for cid, label in assigned.collect():
        groups[cid // 1000].add(label)
    assert all(len(v) == 1 for v in groups.values()) and len({min(v) for v in groups.values()}) == 3


def test_protection_masks_and_tokens(spark, data_dir):
    customers = build_silver_customers(spark, f"{data_dir}/sf0.001")
    key = b"made-up test key"
    out = P.protect(customers, key)
    raw = {r["customer_id"]: r for r in customers.collect()}
    for r in out.collect():
        src = raw[r["customer_id"]]
        if src["email"] is not None:
            assert r["email_token"] == hmac.new(key, src["email"].encode(), hashlib.sha256).hexdigest()
            assert r["email_masked"] == src["email"][0] + "***@" + src["email"].split("@")[1]
        if src["phone"] is not None:
            assert r["phone_masked"] == "******" + src["phone"][-4:]
        if src["name"] is not None:
            assert r["name_masked"] == " ".join(w[0] + "." for w in src["name"].split(" "))
        values = {str(v) for v in r.asDict().values()}
        assert not values & {src["email"], src["phone"], src["address"], src["name"]} - {None}


def test_secure_view_exposes_permitted_columns(spark, fresh_lake, data_dir):
    view = gold.customer_secure_view(spark, f"{data_dir}/sf0.001")
    assert view.columns == ["customer_id", "global_customer_id", "customer_segment", "customer_status",
                            "zone", "age_band", "email_masked", "phone_masked"]
    assert view.count() == build_silver_customers(spark, f"{data_dir}/sf0.001").count()


def test_identity_components_group_shared_contacts(spark, data_dir):
    comps = analytics.customer_identity_components(spark, f"{data_dir}/odd")
    rows = comps.collect()
    assert len(rows) == len({r["customer_id"] for r in rows})
    sizes = defaultdict(int)
    for r in rows:
        sizes[r["component_id"]] += 1
        assert r["component_id"] <= r["customer_id"]
    assert all(sizes[r["component_id"]] == r["component_size"] for r in rows)


def test_daily_run_records_every_step(spark, fresh_lake, data_dir):
    from caudal.plans.lakehouse import daily_lakehouse_run
    audit = daily_lakehouse_run(spark, f"{data_dir}/sf0.001", batch_id="b1", run_date="2026-01-02").collect()
    steps = {r["step"]: r["rows"] for r in audit}
    assert len(steps) == 19 and all(r["batch_id"] == "b1" for r in audit)
    assert steps["silver_transactions"] > 0 and steps["gold_tables"] == 4
    stored = spark.read.parquet(str(fresh_lake / "audit" / "daily_runs"))
    assert stored.filter("batch_id = 'b1'").count() == 19
    # What the change feed inserted in January is in the fact table.
    changes = spark.read.parquet(f"{data_dir}/sf0.001/txn_changes.parquet")
    kept = changes.groupBy("transaction_id").agg(F.max_by("op", "seq").alias("last"), F.min_by("op", "seq").alias("first"))
    new = kept.filter("first = 'I' and last <> 'D'").select(F.col("transaction_id").alias("source_transaction_id"))
    facts = spark.table("gold.fact_transactions").filter("source_system = 'A'")
    assert new.count() > 0 and new.join(facts, "source_transaction_id", "left_anti").count() == 0
