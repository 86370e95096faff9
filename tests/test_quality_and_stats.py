"""Quality rules, occurrence numbering, exact quantiles and name matching."""

import random
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from caudal.operators import quality as Q
from caudal.operators import stats
from caudal.operators import matching
from caudal.operators.matching import similar_pairs
from caudal.plans import quality

SCHEMA = "id string, name string, company_id string, amount string, status string, created_at string, paid_at string"


def test_surrogate_keys_unique_and_partitioning_free(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/odd/landing_txn.parquet")
    keys = Q.surrogate_keys(df)
    assert keys.count() == df.count() == keys.select("surrogate_key").distinct().count()
    again = sorted(r[0] for r in Q.surrogate_keys(df.repartition(5).orderBy(F.rand(3))).select("surrogate_key").collect())
    assert again == sorted(r[0] for r in keys.select("surrogate_key").collect())
    assert keys.filter(F.col("id").isNull()).count() == df.filter(F.col("id").isNull()).count()


def test_copies_are_counted_in_one_pass_over_the_rows(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = spark.createDataFrame([("u", "Copy Co", str(k % 30), None, "paid", None, None) for k in range(90)], SCHEMA)
    assert len(Q.with_occurrence(rows.mapInArrow(counted, SCHEMA).toDF(*rows.columns)).collect()) == 90
    assert read.value == 90


def test_the_gate_is_judged_once(spark, data_dir):
    gate = quality.landing_quality_gate(spark, f"{data_dir}/sf0.001")
    assert gate.count() == len(Q.RULES) and not gate.inputFiles()


def test_occurrences_of_a_hot_copy_group(spark, monkeypatch):
    monkeypatch.setattr(Q, "COPIES_AT_ONCE", 4)
    rows = [("u1", "A", "c", "1", "paid", "2024-01-01", None)] * 50 + [(None, None, None, None, None, None, None)] * 3
    numbered = Q.with_occurrence(spark.createDataFrame(rows, SCHEMA).repartition(6))
    by_fp = numbered.groupBy("_fp").agg(F.sort_array(F.collect_list("_occurrence")).alias("o")).collect()
    assert sorted(len(r["o"]) for r in by_fp) == [3, 50]
    for r in by_fp:
        assert r["o"] == list(range(1, len(r["o"]) + 1))


def test_triage_and_rules_agree(spark, data_dir):
    src = f"{data_dir}/odd"
    triaged = quality.landing_triage(spark, src)
    failures = {r["rule"]: r["failed_rows"] for r in quality.landing_rule_failures(spark, src).collect()}
    assert len(failures) == 9
    exploded = triaged.select(F.explode("failed_rules").alias("r")).groupBy("r").count().collect()
    assert {r["r"]: r["count"] for r in exploded} == {k: v for k, v in failures.items() if v}
    labels = {r["label"]: r["count"] for r in triaged.groupBy("label").count().collect()}
    assert sum(labels.values()) == triaged.count()
    assert set(labels) <= {"valid", "warning", "review", "rejected"}


def test_quarantine_splits_every_row(spark, fresh_lake, data_dir):
    src = f"{data_dir}/odd"
    total = spark.read.parquet(f"{src}/landing_txn.parquet").count()
    rejected = quality.landing_quarantine(spark, src).count()
    again = quality.landing_quarantine(spark, src).count()
    accepted = spark.read.parquet(str(fresh_lake / "bronze" / "landing_accepted" / "batch_id=landing")).count()
    assert rejected == again and accepted + rejected == total


def test_gate_flags_every_rule(spark, data_dir):
    gate = quality.landing_quality_gate(spark, f"{data_dir}/sf0.001", max_share=0.0)
    rows = gate.collect()
    assert len(rows) == 9
    assert all(r["gate_passed"] == all(x["passed"] for x in rows) for r in rows)


def test_exact_quantiles_match_sorting(spark, monkeypatch):
    monkeypatch.setattr(stats, "EXACT_SLICE", 7)  # force several narrowing passes

    @settings(max_examples=12, deadline=None)
    @given(st.lists(st.integers(-50, 50), min_size=1, max_size=300), st.floats(0, 1))
    def check(values, q):
        df = spark.createDataFrame([(Decimal(v),) for v in values], "v decimal(18,2)")
        got = stats.exact_quantiles(df, "v", [q])[0]
        expected = np.percentile(np.array(values, dtype=float), q * 100, method="linear")
        assert abs(float(got) - expected) < 1e-6

    check()


def _levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@pytest.mark.parametrize("common", [2, 50])
def test_similar_pairs_match_brute_force(spark, monkeypatch, common):
    """Names of all lengths, many with the same ending, compared with every pair."""
    monkeypatch.setattr(matching, "COMMON", common)
    rnd = random.Random(5)
    alphabet = "ABCÑÉ .,"
    base = ["".join(rnd.choice(alphabet) for _ in range(rnd.choice([1, 2, 5, 11, 12, 13, 14, 20, 60, 120])))
            + rnd.choice(["", " SA DE CV"]) for _ in range(50)]
    names = set(base)
    for b in base:  # near copies: one or two edits, some across the short/long boundary
        s = list(b)
        for _ in range(rnd.choice([1, 2, 3])):
            op = rnd.choice("ids")
            pos = rnd.randrange(len(s) + 1)
            if op == "i":
                s.insert(pos, rnd.choice(alphabet))
            elif s and pos < len(s):
                if op == "d":
                    del s[pos]
                else:
                    s[pos] = rnd.choice(alphabet)
        names.add("".join(s))
    names.discard("")
    df = spark.createDataFrame([(n,) for n in sorted(names)], "name string")
    for k in (1, 2):
        got = {(r[0], r[1], r[2]) for r in similar_pairs(df, "name", k).collect()}
        expected = {(a, b, _levenshtein(a, b)) for a in names for b in names
                    if a < b and _levenshtein(a, b) <= k}
        assert got == expected


def test_schema_drift_reports_missing_added_and_retyped(spark):
    from decimal import Decimal as D
    # Made-up batch: amount arrives typed, paid_at is missing, an extra column appears.
    df = spark.createDataFrame([("u1", " Acme ", "c1", D("1.50"), "paid", "2024-02-30", 7)],
                               "id string, ` name` string, company_id string, amount decimal(18,2), "
                               "status string, created_at string, extra int")
    rows = {r["column"]: (r["state"], r["bad_values"]) for r in Q.schema_drift(df).collect()}
    assert rows == {"id": ("ok", 0), "name": ("ok", 0), "company_id": ("ok", 0), "amount": ("ok", 0),
                    "status": ("ok", 0), "created_at": ("ok", 1), "paid_at": ("missing", 0),
                    "extra": ("added", 0)}
    retyped = Q.schema_drift(df.withColumn("created_at", F.lit(3)))
    assert retyped.filter("column = 'created_at'").first()["state"] == "retyped"
