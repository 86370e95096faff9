"""CSV files, change feeds and deliveries as they arrive, over stops and reruns.

The CSV texts, odd file names and corrupted values are made up for these tests."""

import csv
import io
import shutil

import pytest
from pyspark.sql import functions as F

from caudal.plans import ingest
from caudal.sources.files import place_files
from caudal.sources.landing import LANDING_SCHEMA
from caudal.sources.tables import read_table
from caudal.streaming import jobs as streaming

HEAD = ",".join(LANDING_SCHEMA.names)
FILES = {"a b%.csv": f'{HEAD}\r\n1,"x, ""y""\nz",c,1.0,paid,2024-01-01,\r\n,,,,,,\r\n2, spaced ,c,"1,000",,,"a\n\nb"',
         "_hidden.csv": f'"{HEAD.replace(",", chr(34) + "," + chr(34))}"\r\n"3","back\\slash","#c","-1","paid","d","e"\r\n',
         "empty=.csv": f"{HEAD}\r\n", "bare.csv": HEAD}


def _records(files):
    return [(name, *[v or None for v in row]) for name, text in files for row in list(csv.reader(io.StringIO(text, newline="")))[1:]]


def _sorted(rows):
    return sorted(map(repr, map(tuple, rows)))


def test_csv_records_over_stops(spark, tmp_path):
    """Files arrive one after the other; each run starts anew from what the last one left."""
    inbox, table, checkpoint = (str(tmp_path / n) for n in ("inbox", "table", "checkpoint"))
    for name, text in FILES.items():
        place_files(spark.createDataFrame([(name, text)], "n string, t string"), inbox, "n", "t")
        streaming.csv_record_stream(spark, inbox, table, checkpoint, max_files=1)
    assert _sorted(spark.read.parquet(table).collect()) == _sorted(_records(FILES.items()))


def test_landing_csv_batches_read_every_record(spark, fresh_lake, data_dir):
    src = f"{data_dir}/sf0.001"
    wanted = _sorted(_records((r.file_name, r.content) for r in read_table(spark, src, "landing_csv_files").collect()))
    for _ in range(2):
        assert _sorted(streaming.landing_csv_batches(spark, src).collect()) == wanted


@pytest.mark.parametrize("memory", ["7 days", "1 hour"])
def test_change_log_holds_each_change_once(spark, tmp_path, data_dir, memory):
    """The feed comes in three files, the newest changes first, each in a run of its own."""
    feed = spark.read.parquet(f"{data_dir}/odd/txn_changes.parquet")
    cuts = feed.approxQuantile("seq", [0.4, 0.7], 0)
    parts = [feed.filter(F.col("seq") > cuts[1]), feed.filter(F.col("seq") <= cuts[0]), feed.filter(F.col("seq") > cuts[0] / 2)]
    (tmp_path / "in").mkdir()
    for k, part in enumerate(parts):
        part.coalesce(1).write.parquet(str(tmp_path / f"part{k}"))
        shutil.copy(next((tmp_path / f"part{k}").glob("*.parquet")), tmp_path / "in" / f"changes_{k}.parquet")
        log = streaming.change_log_stream(spark, str(tmp_path / "in"), "changes_*.parquet", feed.schema, str(tmp_path / "log"), memory, max_files=1)
    assert _sorted(log.collect()) == _sorted(feed.dropDuplicates(["seq"]).collect())
    if memory == "1 hour":
        assert spark.read.parquet(str(tmp_path / "log" / "recent")).count() < log.count()


def test_landed_deliveries_equal_the_sources(spark, fresh_lake, data_dir, monkeypatch):
    src = f"{data_dir}/odd"
    for batch, date in (("007", "2026-01-01"), ("7", "2026-01-01"), ("007", "2026-01-02")):
        found = {r.source_table: r for r in ingest.all_sources_raw_landing(spark, src, batch, date).collect()}
        assert {(r.batch_id, str(r.ingestion_date)) for r in found.values()} == {(batch, date)}
    for table, r in found.items():
        rows = read_table(spark, src, table)
        assert r.rows_read == r.rows_landed == rows.count() and r.repeated_rows == r.rows_read - rows.distinct().count()
        landed = spark.read.parquet(f"{fresh_lake}/raw/deliveries/{table}/batch_id=007")
        assert landed.select("ingestion_date").distinct().count() == 1
        assert landed.select(*rows.columns).exceptAll(rows).isEmpty() and landed.count() == r.rows_read
    newest = read_table(spark, src, "core_txn_a").agg(F.max("updated_at") + F.expr("interval 6 hours")).first()[0]
    assert found["core_txn_a"].newest_change == newest and found["landing_txn"].newest_change is None
    store = ingest.store_batch
    monkeypatch.setattr(ingest, "store_batch", lambda rows, *to: store(rows, *to).limit(3))  # a write that loses rows
    with pytest.raises(ingest.IncompleteLanding):
        ingest.all_sources_raw_landing(spark, src, "short")
