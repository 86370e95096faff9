"""Raw landing of exports, Bronze standardization and zone-aware time parsing."""

import datetime as dt
import json

from pyspark.sql import functions as F

from caudal.functions.temporal import local_text_to_utc
from caudal.operators.bronze import bronze_standardize
from caudal.plans import ingest
from caudal.sources.raw import raw_ingest


def test_raw_ingest_keeps_values_and_replaces_its_batch(spark, tmp_path):
    # Made-up export rows with padding, case and a missing field.
    rows = [{"customer_id": "CRM-1", "name": "  Ana  ", "email": "ANA@X.EXAMPLE"},
            {"customer_id": "CRM-2", "name": None}]
    src = tmp_path / "export.json"
    src.write_text("\n".join(json.dumps(r) for r in rows))
    dest = str(tmp_path / "raw")
    first = raw_ingest(spark, str(src), "json", dest, "CRM", "b1", "2026-01-02").collect()
    raw_ingest(spark, str(src), "json", dest, "CRM", "b2", "2026-01-02")
    again = raw_ingest(spark, str(src), "json", dest, "CRM", "b1", "2026-01-02").collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    assert spark.read.parquet(dest).count() == 4
    names = {r["customer_id"]: r["name"] for r in first}
    assert names == {"CRM-1": "  Ana  ", "CRM-2": None}


def test_bronze_standardize_is_idempotent(spark):
    # Made-up source rows with odd headers and values that do not convert.
    df = spark.createDataFrame([(" 12 ", "  x ", "2024-01-05"), ("n/a", "\t", None)],
                               "`Amount Value` string, `Customer ID` string, birthDate string")
    types = {"amount_value": "decimal(18,2)", "birth_date": "date"}
    once = bronze_standardize(df, types, "CRM", "b1", "2026-01-01")
    assert once.columns[:3] == ["amount_value", "customer_id", "birth_date"]
    twice = bronze_standardize(once.drop("source_system", "batch_id", "ingestion_date"), types,
                                      "CRM", "b1", "2026-01-01")
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
    by_customer = {r["customer_id"]: r for r in once.collect()}
    assert by_customer[None]["amount_value"] is None
    assert str(by_customer["x"]["amount_value"]) == "12.00"
    assert str(by_customer["x"]["birth_date"]) == "2024-01-05"


def test_bronze_jobs_keep_every_row(spark, fresh_lake, data_dir):
    src = f"{data_dir}/odd"
    for job, table in ((ingest.crm_bronze, "crm_customers"), (ingest.txn_a_bronze, "core_txn_a"),
                       (ingest.txn_b_bronze, "core_txn_b"), (ingest.crm_raw_ingest, "crm_customers")):
        out = job(spark, src, "b1", "2026-01-01")
        assert out.count() == spark.read.parquet(f"{src}/{table}.parquet").count()
        assert out.select("batch_id").distinct().collect()[0][0] == "b1"


def test_local_text_to_utc(spark):
    df = spark.createDataFrame([("2024-03-01 19:30:00",), ("2024-13-01",)], "t string")
    got = [r[0] for r in df.select(local_text_to_utc(F.col("t"), "-06:00")).collect()]
    assert got == [dt.datetime(2024, 3, 2, 1, 30), None]
