"""Customer records, unusual transactions, churn scores and the checks of the daily run and the
warehouse. Rows are made up for these tests or taken from the table sets."""

import datetime as dt
import random
import shutil
from decimal import Decimal
from statistics import median

import pytest
from pyspark.sql import functions as F

from caudal.operators.churn import churn_probabilities
from caudal.operators.integration import clean_customers
from caudal.operators.quality import column_profile
from caudal.operators.unusual import unusual_transactions
from caudal.plans import analytics, checks, gold

SILVER = ("source_system string, source_transaction_id string, global_customer_id long, transaction_date timestamp, "
          "amount_mxn decimal(18,2), status string")


def _payments(seed: int) -> list[tuple]:
    """Half a year of payments: one customer holds half of all rows, amounts repeat, some are
    negative, zero or missing."""
    draw = random.Random(seed)
    amounts = [Decimal(a) for a in ("-20.00", "0.00", "0.01", "5.00", "5.01", "100.00", "9999999999999999.99")] + [None]
    rows = []
    for i in range(1500):
        amount = draw.choice(amounts) if draw.random() < 0.2 else Decimal(f"{draw.lognormvariate(3, 2):.2f}")
        moment = dt.datetime(2024, 12, 1) + dt.timedelta(seconds=draw.randrange(180 * 86_400))
        rows.append((draw.choice("AB"), f"t{i}", draw.choice([1, 1, 1, 2, 3, 4, *range(5, 12), None]), draw.choice([moment] * 30 + [None]), amount,
                     draw.choice(["APPROVED", "APPROVED", "APPROVED", "REJECTED", None])))
    return rows


def _unusual(rows: list[tuple], factor: int, least: int) -> list[tuple]:
    used = [r for r in rows if r[5] == "APPROVED" and None not in r[2:5]]
    months = [(r[2], r[3].year * 12 + r[3].month) for r in used]
    found = []
    for r, (customer, month) in zip(used, months, strict=True):
        earlier = [e[4] for e, (c, m) in zip(used, months, strict=True) if c == customer and month - 3 <= m < month]
        if len(earlier) >= least and median(earlier) > 0 and r[4] > factor * median(earlier):
            found.append((r[1], len(earlier), median(earlier)))
    return sorted(found)


@pytest.mark.parametrize(("seed", "factor", "least"), [(1, 20, 5), (2, 3, 1), (3, 1, 40)])
def test_unusual_transactions_equal_plain_medians(spark, seed, factor, least):
    rows = _payments(seed)
    found = unusual_transactions(spark.createDataFrame(rows, SILVER), factor, least).collect()
    expected = _unusual(rows, factor, least)
    assert len(expected) > 5
    assert sorted((r.source_transaction_id, r.earlier_transactions, r.usual_amount_mxn) for r in found) == expected


def test_unusual_transactions_of_nobody(spark):
    assert unusual_transactions(spark.createDataFrame([], SILVER)).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_master_records_take_the_newest_known_values(spark, fresh_lake, data_dir, folder):
    src = f"{data_dir}/{folder}"
    component = {r.customer_id: r.component_id for r in analytics.customer_identity_components(spark, src).collect()}
    linked = {r.source_customer_id: r.global_customer_id for r in spark.read.parquet(f"{src}/customer_xref.parquet").filter("source_system = 'CRM'").collect()}
    versions = {}
    for v in clean_customers(spark.read.parquet(f"{src}/crm_customers.parquet")).collect():
        versions.setdefault(component[v.customer_id], []).append(v)
    found = {r.component_id: r for r in analytics.customer_master_records(spark, src).collect()}
    assert found.keys() == versions.keys() and any(len(r.customer_ids) > 1 for r in found.values())
    for key, held in versions.items():
        held.sort(key=lambda v: v.customer_id)
        held.sort(key=lambda v: v.updated_at, reverse=True)
        ids = sorted({v.customer_id for v in held})
        assert found[key].customer_ids == ids
        assert found[key].global_customer_ids == sorted({linked[i] for i in ids if i in linked})
        for name in ("name", "gender", "customer_segment", "email", "phone", "address", "customer_status", "birth_date"):
            assert found[key][name] == next((v[name] for v in held if v[name] is not None), None)
        assert found[key].customer_since == min(v.created_at for v in held).date()


def test_churn_scores_rank_and_level(spark, fresh_lake, data_dir):
    """Held out: the cutoff that is scored is never learned from."""
    src = f"{data_dir}/sf0.1"
    scored = analytics.churn_scores(spark, src)
    truth = analytics.churn_training_set(spark, src).filter("cutoff = '2025-10-01'")
    rows = truth.join(scored, "global_customer_id").select("churned", "churn_probability", "frequency").collect()
    assert len(rows) == scored.count() == truth.count() >= 1000

    def right_order(score) -> float:
        gone, left = ([score(r) for r in rows if r.churned is side] for side in (True, False))
        return sum((a > b) + (a == b) / 2 for a in gone for b in left) / len(gone) / len(left)

    assert right_order(lambda r: r.churn_probability) >= right_order(lambda r: -r.frequency) - 0.03
    assert abs(sum(r.churn_probability - r.churned for r in rows)) / len(rows) <= 0.1


def test_churn_scores_know_nothing_of_the_future(spark, fresh_lake, data_dir, tmp_path):
    src, as_of = f"{data_dir}/sf0.01", dt.datetime(2025, 4, 1)
    before = analytics.churn_scores(spark, src, as_of).collect()
    for table in ("code_map", "customer_xref", "fx_rates"):
        shutil.copy(f"{src}/{table}.parquet", tmp_path)
    for table, moment in (("core_txn_a", "2025-03-31 18:00:00"), ("core_txn_b", "2025-04-01 00:00:00")):
        rows = spark.read.parquet(f"{src}/{table}.parquet")
        rows.filter(F.col("transaction_date") < F.lit(moment).cast(rows.schema["transaction_date"].dataType)).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert sorted(before) == sorted(analytics.churn_scores(spark, str(tmp_path), as_of).collect())


def test_churn_scores_without_a_past(spark, fresh_lake, data_dir):
    scored = analytics.churn_scores(spark, f"{data_dir}/sf0.001", dt.datetime(2024, 4, 1))
    assert scored.count() > 0 and scored.filter("churn_probability is not null").isEmpty()
    assert churn_probabilities(None, spark.createDataFrame([], "global_customer_id long")).isEmpty()


def test_daily_run_checks_name_all_findings(spark, fresh_lake, data_dir, caplog):
    src = f"{data_dir}/odd"
    found = {r.check_name: r for r in checks.daily_run_checks(spark, src).collect()}
    assert len(found) == 6 and all(r.alert == (r.findings > 0) for r in found.values())
    assert found["mart_reconciliation"].findings == 0 and found["unmapped_codes"].findings > 0
    message = caplog.records[-1].getMessage()
    assert all((name in message) == r.alert for name, r in found.items())
    with pytest.raises(checks.ChecksFailed, match="unmapped_codes"):
        checks.daily_run_checks(spark, src, fail_on_findings=True)


def test_column_profile(spark):
    rows = [(1, "a", ["x"]), (1, None, ["x"]), (2, "", None), (None, "a", [])]
    found = column_profile(spark.createDataFrame(rows, "id long, `a.b` string, list array<string>"))
    assert [tuple(r) for r in found.orderBy("position").collect()] == [("id", 1, 4, 3, 2), ("a.b", 2, 4, 3, 2), ("list", 3, 4, 3, 2)]


def test_warehouse_contract(spark, fresh_lake, data_dir):
    src = f"{data_dir}/sf0.001"
    first, again = (sorted(gold.warehouse_load_contract(spark, src, "checked_warehouse").collect()) for _ in range(2))
    assert first == again and len(first) == 21
    rows = {r.table_name: r.table_rows for r in first}
    assert rows == {r.table_name: r.rows for r in gold.warehouse_load(spark, src, "checked_warehouse").collect()}
    assert all(r.filled_rows == r.table_rows for r in first if r.key_part)


def test_warehouse_contract_of_empty_sources(spark, fresh_lake, data_dir, tmp_path):
    for table in ("crm_customers", "core_txn_a", "core_txn_b", "code_map", "customer_xref", "fx_rates"):
        spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet").limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    found = gold.warehouse_load_contract(spark, str(tmp_path), "empty_warehouse").collect()
    assert len(found) == 21 and all(r.table_rows == r.filled_rows == r.distinct_values == 0 for r in found)


@pytest.mark.parametrize(("rows", "columns", "sent", "fault"), [
    ([(1, "a"), (2, "b")], "id BIGINT, name STRING, zone STRING", 2, "columns are"),
    ([(1, "a"), (2, "b")], "id INT, name STRING", 2, "columns are"),
    ([(1, "a"), (2, "b")], "id BIGINT, name STRING", 3, "3 rows loaded, 2 stored"),
    ([(1, "a"), (None, "b")], "id BIGINT, name STRING", 2, "null in key"),
    ([(1, "a"), (1, "b")], "id BIGINT, name STRING", 2, "repeated key")])
def test_a_table_that_departs_fails_the_load(spark, rows, columns, sent, fault):
    with pytest.raises(gold.WarehouseMismatch, match=fault):
        gold.check_table("customers", spark.createDataFrame(rows, "id long, name string"), columns, ["id"], sent)
