"""The landing pipeline: golden case, file handling, reconciliation and publishing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from caudal.functions.text import normalize_name
from caudal.operators import summary as S
from caudal.plans import landing
from caudal.sources.landing import LandingFileMissing, read_landing

# Twelve made-up rows with known defects: 3 null ids, 3 blank names, 4 blank company
# ids and 2 invalid dates.
GOLDEN_ROWS = [
    ["u1", "Acme Pay", "c1", "2024-03-01"],
    ["u2", "  acme   pay ", " c1 ", "2024-03-01"],
    [None, "ACME\tPAY", "C1", "2024-03-01T23:59:59"],
    ["u1", " Acme Pay", None, "2024-03-01 08:00:00"],
    ["u3", "Acme Pay", "c1", "2024-03-02"],
    [" ", "Peña, S.A.", "c2", "2024-03-01"],
    [None, "peña, s.a.", "  ", "2024-03-02"],
    ["u4", None, "c2", "2024-03-01"],
    ["u5", "   ", None, "2024-03-01"],
    [None, "\t", "c3", "2024-02-30"],
    ["u6", "Acme Pay", "\t", None],
    ["u6", "Acme Pay", "c1", "2024-03-02"],
]
GOLDEN_SUMMARY = [
    (None, None, 1, 1, 1, 0, 1),
    ("ACME PAY", None, 1, 0, 0, 1, 1),
    (None, dt.date(2024, 3, 1), 2, 0, 1, 1, 0),
    ("ACME PAY", dt.date(2024, 3, 1), 4, 1, 2, 1, 0),
    ("PEÑA, S.A.", dt.date(2024, 3, 1), 1, 0, 1, 0, 0),
    ("ACME PAY", dt.date(2024, 3, 2), 2, 0, 1, 0, 0),
    ("PEÑA, S.A.", dt.date(2024, 3, 2), 1, 1, 0, 1, 0),
]


def golden_df(spark):
    rows = [(i, n, c, None, None, t, None) for i, n, c, t in GOLDEN_ROWS]
    schema = "id string, name string, company_id string, amount string, status string, created_at string, paid_at string"
    return spark.createDataFrame(rows, schema)


def test_golden_summary(spark):
    got = [tuple(r) for r in S.daily_summary(golden_df(spark)).collect()]
    assert got == GOLDEN_SUMMARY


def test_golden_profile(spark):
    row = S.profile_landing(golden_df(spark)).first()
    assert tuple(row) == (12, 3, 3, 4, 2)


def test_cleaning_is_idempotent_and_case_blind(spark):
    df = golden_df(spark)

    def names(frame):
        return sorted((r["name_clean"] for r in S.clean_landing(frame).select("name_clean").collect()),
                      key=lambda v: (v is None, v))

    once = names(df)
    assert names(df.withColumn("name", normalize_name("name"))) == once
    assert names(df.withColumn("name", F.lower("name"))) == once


def test_summary_does_not_depend_on_partitioning(spark):
    df = golden_df(spark)
    base = S.daily_summary(df).collect()
    for n in (1, 3, 7):
        assert S.daily_summary(df.repartition(n)).collect() == base


def _write_csv(path, text):
    path.write_bytes(text.encode("utf-8"))
    return str(path)


def test_csv_headers_quotes_and_text(spark, tmp_path):
    # Made-up landing file: padded headers, a carriage return, quoted comma, doubled quote.
    text = ('id , name ,company_id,amount,status,created_at,paid_at \r\n'
            '007,"Acme, ""Pay""",c1,12e34,paid,2024-03-01,\r\n'
            '008,Beta,c2,5,paid,2024-03-02,2024-03-03\r\n')
    df = read_landing(spark, _write_csv(tmp_path / "in.csv", text))
    assert df.columns == ["id", "name", "company_id", "amount", "status", "created_at", "paid_at"]
    rows = df.orderBy("id").collect()
    assert rows[0]["id"] == "007" and rows[0]["amount"] == "12e34"
    assert rows[0]["name"] == 'Acme, "Pay"'
    assert rows[1]["paid_at"] == "2024-03-03"


def test_quoted_newline_with_multiline(spark, tmp_path):
    text = 'id,name,company_id,"created_at\r"\nu1,"Acme\nPay",c1,2024-03-01\n'
    df = read_landing(spark, _write_csv(tmp_path / "nl.csv", text), multiline=True)
    assert df.columns == ["id", "name", "company_id", "created_at"]
    assert df.count() == 1


def test_duplicate_and_missing_headers(spark, tmp_path):
    with pytest.raises(ValueError, match="name"):
        read_landing(spark, _write_csv(tmp_path / "dup.csv", "id,name, name ,company_id,created_at\n"))
    with pytest.raises(ValueError, match="created_at"):
        read_landing(spark, _write_csv(tmp_path / "miss.csv", "id,name,company_id\nu1,a,b\n"))


def test_missing_input_fails_before_writing(spark, tmp_path):
    out = tmp_path / "out"
    with pytest.raises(LandingFileMissing):
        landing.run_daily_summary(spark, str(tmp_path / "absent.csv"), str(out))
    assert not out.exists()


def test_header_only_file_gives_empty_reconciled_summary(spark, tmp_path):
    path = _write_csv(tmp_path / "empty.csv", "id,name,company_id,amount,status,created_at,paid_at\n")
    result = landing.run_daily_summary(spark, path, str(tmp_path / "out"))
    assert result.count() == 0
    assert tuple(S.profile_landing(read_landing(spark, path)).first()) == (0, 0, 0, 0, 0)


def test_reconciliation_failure_keeps_previous_output(spark, tmp_path):
    summary = S.summarize_daily(S.clean_landing(golden_df(spark)))
    with pytest.raises(S.ReconciliationError):
        S.reconcile(summary.filter(F.col("name").isNotNull()), 12)
    assert S.reconcile(summary, 12) == 12


def test_publish_twice_keeps_one_copy(spark, fresh_lake, data_dir):
    src = f"{data_dir}/sf0.001"
    first = landing.publish_daily_summary(spark, src).count()
    second = landing.publish_daily_summary(spark, src)
    assert second.count() == first
    assert second.columns == ["name", "created_date", "total_records", "ids_nulls", "companies_distinct"]
    assert spark.sql(f"SELECT count(*) FROM {landing.SUMMARY_TABLE}").first()[0] == first


def test_partitioned_summary_rerun_and_null_day(spark, fresh_lake, data_dir):
    src = f"{data_dir}/sf0.001"
    expected = sorted(map(tuple, landing.daily_summary(spark, src).collect()), key=str)
    for _ in range(2):
        got = sorted(map(tuple, landing.partitioned_daily_summary(spark, src).collect()), key=str)
        assert got == expected
    assert any(r[1] is None for r in got)
