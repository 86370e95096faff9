"""Ingestion jobs: raw landing of exports, Bronze standardization, incremental extracts,
change application and keyed upserts."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from caudal.functions.temporal import wall_clock_to_utc
from caudal.operators import changes as C
from caudal.operators import integration as I
from caudal.operators.bronze import trim_text_columns, with_batch_columns
from caudal.operators.documents import document_fields, field_changes
from caudal.plans.silver import _t
from caudal.session import prepare
from caudal.sources.keyed import KeyedTable
from caudal.sources.lake import cut_lineage, feed_name, source_tag, zone_path
from caudal.sources.raw import raw_ingest, store_batch
from caudal.sources.sinks import write_partitioned
from caudal.sources.tables import table_path
from caudal.streaming.jobs import snapshot_latest

log = logging.getLogger(__name__)

CRM_SYSTEM = "CRM"


def _today() -> str:
    return dt.date.today().isoformat()


def land_batch(df: DataFrame, path: str, batch_id: str) -> DataFrame:
    """Store one batch by batch id and ingestion date; a rerun of the same batch replaces it
    only, whatever its date."""
    return store_batch(df, path, batch_id)


def crm_raw_ingest(spark: SparkSession, source_dir: str, batch_id: str = "crm-export",
                   ingestion_date: str | None = None) -> DataFrame:
    """The CRM export landed unchanged in the raw zone, tagged with its batch."""
    prepare(spark)
    return raw_ingest(spark, table_path(source_dir, "crm_customers"), "parquet",
                      zone_path(spark, "raw", "crm_customers"), CRM_SYSTEM, batch_id,
                      ingestion_date or _today())


def txn_raw_ingest(spark: SparkSession, source_dir: str, system: str, batch_id: str,
                   ingestion_date: str | None = None) -> DataFrame:
    """A transaction system's extract landed unchanged in the raw zone."""
    prepare(spark)
    table = "core_txn_a" if system == "A" else "core_txn_b"
    return raw_ingest(spark, table_path(source_dir, table), "parquet", zone_path(spark, "raw", table), system,
                      batch_id, ingestion_date or _today())


class IncompleteLanding(RuntimeError):
    """The raw zone holds another number of rows than were delivered."""


def _newest(table: str) -> Column:
    """The newest change in a delivery, as a UTC instant."""
    if table == "core_txn_a":
        return F.max(wall_clock_to_utc("updated_at", I.SYSTEM_UTC_OFFSET["A"]))
    column = {"txn_changes": "commit_ts", "landing_txn": None}.get(table, "updated_at")
    return F.max(F.col(column).cast("timestamp")) if column else F.max(F.lit(None).cast("timestamp"))


# Every source table of a daily delivery and the system it comes from.
DELIVERED = {"landing_txn": "landing", "crm_customers": CRM_SYSTEM, "core_txn_a": "A", "core_txn_b": "B", "txn_changes": "A"}


def all_sources_raw_landing(spark: SparkSession, source_dir: str, batch_id: str = "delivery", ingestion_date: str | None = None) -> DataFrame:
    """The day's delivery of every source landed unchanged in the raw zone, and its manifest.

    Rows and newest change are observed while the rows are written, not in a pass of their own.
    The run fails when another number of rows can be read back. A batch that runs again takes
    the place of its former self, whatever its date."""
    date, manifest = ingestion_date or _today(), []
    for table, system in DELIVERED.items():
        rows, seen = _t(spark, source_dir, table), Observation()
        observed = rows.observe(seen, F.count(F.lit(1)).alias("rows"), _newest(table).cast("string").alias("newest"))
        tagged = observed.withColumns({"batch_id": F.lit(batch_id), "ingestion_date": F.lit(date).cast("date")})
        landed = store_batch(tagged, zone_path(spark, "raw", "deliveries", table), batch_id).select(*rows.columns)
        read, stored = seen.get["rows"], landed.count()
        if read != stored:
            raise IncompleteLanding(f"{table}: {read} rows delivered, {stored} landed")
        manifest.append((table, system, batch_id, date, read, stored, read - landed.distinct().count(), seen.get["newest"]))
    text = "source_table string, source_system string, batch_id string, ingestion_date string, rows_read long, rows_landed long, repeated_rows long, newest_change string"
    found = spark.createDataFrame(manifest, text).withColumns({"ingestion_date": F.col("ingestion_date").cast("date"),
                                                               "newest_change": F.col("newest_change").cast("timestamp")})
    return store_batch(found, zone_path(spark, "audit", "deliveries"), batch_id)


def document_drift(documents: DataFrame, name: str) -> DataFrame:
    """JSON documents (``delivery``, ``text``) landed unchanged under ``name``, and every field of
    each delivery with whether it is new or has changed its type. Later deliveries that bring
    such fields raise an alert. A delivery that comes again takes its own place."""
    spark = documents.sparkSession
    path = zone_path(spark, "raw", "documents", name)
    write_partitioned(documents.select("delivery", "text"), path, "delivery")
    fields = cut_lineage(field_changes(document_fields(spark.read.schema("text string, delivery date").parquet(path))))
    first = fields.agg(F.min("delivery")).first()[0]
    for r in fields.filter((F.col("change") != "known") & (F.col("delivery") > F.lit(first))).orderBy("delivery", "path", "json_type").toLocalIterator():
        log.warning("%s of %s: field %s is %s (%s)", name, r.delivery, r.path, r.change, r.json_type)
    return fields.select("delivery", "path", "json_type", "documents", "change")


def crm_bronze(spark: SparkSession, source_dir: str, batch_id: str = "crm-export",
               ingestion_date: str | None = None) -> DataFrame:
    """The CRM export with text trimmed and blanks as null, every row kept."""
    crm = trim_text_columns(_t(spark, source_dir, "crm_customers"))
    tagged = with_batch_columns(crm, CRM_SYSTEM, batch_id, ingestion_date or _today())
    return land_batch(tagged, zone_path(spark, "bronze", "crm_customers"), batch_id)


def _txn_bronze(spark: SparkSession, source_dir: str, system: str, batch_id: str,
                ingestion_date: str | None) -> DataFrame:
    table = "core_txn_a" if system == "A" else "core_txn_b"
    rows = I.to_utc(trim_text_columns(_t(spark, source_dir, table).select(*I.TXN_COLUMNS)), system)
    tagged = with_batch_columns(rows, system, batch_id, ingestion_date or _today())
    return land_batch(tagged, zone_path(spark, "bronze", table), batch_id)


def txn_a_bronze(spark: SparkSession, source_dir: str, batch_id: str = "core-a",
                 ingestion_date: str | None = None) -> DataFrame:
    """System A's extract standardized: trimmed codes, UTC instants, batch columns."""
    return _txn_bronze(spark, source_dir, "A", batch_id, ingestion_date)


def txn_b_bronze(spark: SparkSession, source_dir: str, batch_id: str = "core-b",
                 ingestion_date: str | None = None) -> DataFrame:
    """System B's extract standardized: trimmed codes and batch columns."""
    return _txn_bronze(spark, source_dir, "B", batch_id, ingestion_date)


def _extract(spark: SparkSession, source_dir: str, table: str, low, high) -> DataFrame:
    df = _t(spark, source_dir, table)
    if high is None:
        high = df.agg(F.max("updated_at")).first()[0]
    tag = source_tag(spark, source_dir)
    out = zone_path(spark, "raw", f"{table}_extract", f"source={tag}",
                    f"window={str(low)}_{str(high)}".replace(" ", "T").replace(":", ""))
    written, _ = C.incremental_extract(df, "updated_at", low, high, out,
                                       zone_path(spark, "state", "marks"), f"{table}:{tag}")
    return written


def resume_extract(spark: SparkSession, source_dir: str, table: str, high) -> DataFrame:
    """Next incremental window of ``table``: from the stored high-water mark (exclusive;
    everything on the first run) up to ``high`` (inclusive). The mark advances only after
    the window has been written."""
    tag = source_tag(spark, source_dir)
    low = C.read_mark(spark, zone_path(spark, "state", "marks"), f"{table}:{tag}")
    return _extract(spark, source_dir, table, low, high)


def _next_extract(spark: SparkSession, source_dir: str, table: str, low, high) -> DataFrame:
    if low is None and feed_name(spark):
        return resume_extract(spark, source_dir, table, high)
    return _extract(spark, source_dir, table, low, high)


def txn_a_incremental_extract(spark: SparkSession, source_dir: str, low=None, high=None) -> DataFrame:
    """System A rows changed in (low, high], in A's own wall-clock time; the mark
    advances after the extract is written. ``high`` defaults to the latest change, ``low`` to
    the mark of the session's feed. Without a feed every such call is a first run."""
    return _next_extract(spark, source_dir, "core_txn_a", low, high)


def txn_b_incremental_extract(spark: SparkSession, source_dir: str, low=None, high=None) -> DataFrame:
    """System B rows changed in (low, high] (UTC instants)."""
    return _next_extract(spark, source_dir, "core_txn_b", low, high)


def txn_a_apply_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """System A's extract with its change feed applied: the current state of every
    transaction. The state is written as a new version folder; the previous version stays
    until the new one is complete."""
    columns = list(I.TXN_COLUMNS)
    state = C.apply_changes(snapshot_latest(spark, source_dir), _t(spark, source_dir, "txn_changes"), columns)
    tag = source_tag(spark, source_dir)
    versions = zone_path(spark, "silver", "txn_a_state", f"source={tag}")
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    path = f"{versions}/version={version}"
    state.write.mode("overwrite").parquet(path)
    return C.current_rows(spark.read.parquet(path), columns)


def crm_incremental_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM extract merged into the current-customer table: one row per customer, its
    latest version. Older versions never overwrite newer ones; a rerun changes nothing."""
    crm = _t(spark, source_dir, "crm_customers").select(*I.CRM_COLUMNS)
    state = zone_path(spark, "silver", "crm_current", f"source={source_tag(spark, source_dir)}")
    table = KeyedTable(spark, state, ["customer_id"], ["updated_at"])
    table.merge(crm)
    return table.read().select(*I.CRM_COLUMNS)


def customer_change_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every CRM customer version with its validity interval."""
    crm = _t(spark, source_dir, "crm_customers")
    cols = [c for c in I.CRM_COLUMNS if c not in ("customer_id", "updated_at")]
    return C.version_history(crm, "customer_id", "updated_at", cols)
