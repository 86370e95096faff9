"""Structured Streaming jobs.

Every stream keeps its progress in a checkpoint folder, so a stopped job resumes where it
left off: the file source never re-reads a committed file and never skips one. Nothing is
dropped for arriving late; none of these jobs uses a watermark to discard rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.operators import changes as C
from caudal.operators import integration as I
from caudal.operators.summary import SUMMARY_COLUMNS, clean_landing, sort_summary
from caudal.session import prepare
from caudal.sources.files import PREFIX, given_name, place_files
from caudal.sources.keyed import KeyedTable
from caudal.sources.landing import LANDING_SCHEMA
from caudal.sources.lake import source_tag, zone_path
from caudal.sources.sinks import write_partitioned
from caudal.sources.tables import complete_folders, read_if_there, read_table, stream_location


def _file_stream(spark: SparkSession, folder: str, file_glob: str, schema, fmt: str = "parquet",
                 max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt).option("pathGlobFilter", file_glob)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"')
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(folder)


def _run(writer, available_now: bool = True):
    """Start the query; with ``available_now`` process everything present and stop."""
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


# ---- landing files to the daily summary ------------------------------------------------

# Partial results: counts per name, day and company key.
FIGURES = {"total_records": "true", "ids_nulls": "id_is_null", "company_id_invalids": "company_id_is_invalid",
           "created_at_invalids": "created_at_is_invalid"}
PARTIAL = "name string, created_date date, company_id_clean string, " + ", ".join(f"{c} long" for c in FIGURES)
# Batches whose partial results are merged into one.
MERGED_AT_ONCE = 20


def stored_partials(spark: SparkSession, state_dir: str) -> tuple[DataFrame, int]:
    """Partial results of all batches, and how many batches are not merged yet."""
    merged = [int(n) for n in complete_folders(spark, f"{state_dir}/merged")]
    last = max(merged, default=-1)
    single = [n for n in map(int, complete_folders(spark, f"{state_dir}/batches")) if n > last]
    paths = [f"{state_dir}/merged/{last}"] * bool(merged) + [f"{state_dir}/batches/{n}" for n in single]
    return spark.read.schema(PARTIAL).parquet(*paths), len(single)


def landing_summary_stream(spark: SparkSession, landing_dir: str, file_glob: str, state_dir: str,
                           summary_path: str, fmt: str = "parquet", max_files: int | None = None,
                           available_now: bool = True):
    """Keep the daily summary current as landing files arrive.

    Each micro-batch stores its counts per name, day and company under its batch id, so a
    retried batch replaces its own and nothing is counted twice. Now and then the results of
    all batches are merged into one. Only the months that a batch touches are summed up and
    written again."""
    prepare(spark)
    stream = _file_stream(spark, landing_dir, file_glob, LANDING_SCHEMA, fmt, max_files)
    month = F.trunc("created_date", "month")

    def replace(rows: DataFrame, path: str) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)

    def process(batch: DataFrame, batch_id: int) -> None:
        session, key = batch.sparkSession, ["name", "created_date", "company_id_clean"]
        clean = clean_landing(batch).groupBy(F.col("name_clean").alias("name"), "created_date", "company_id_clean")
        replace(clean.agg(*[F.count_if(F.expr(told)).alias(name) for name, told in FIGURES.items()]), f"{state_dir}/batches/{batch_id}")
        partials, single = stored_partials(session, state_dir)
        if single > MERGED_AT_ONCE:
            replace(partials.groupBy(*key).agg(*[F.sum(c).alias(c) for c in FIGURES]), f"{state_dir}/merged/{batch_id}")
            partials, _ = stored_partials(session, state_dir)
        new = session.read.schema(PARTIAL).parquet(f"{state_dir}/batches/{batch_id}")
        months = [r[0] for r in new.select(month).distinct().collect()]
        touched = month.isin([m for m in months if m is not None])
        if None in months:  # rows without a date are a month too
            touched = month.isNull() | touched
        summary = partials.filter(touched).groupBy("name", "created_date").agg(
            *[F.sum(c).alias(c) for c in FIGURES], F.count_distinct("company_id_clean").alias("companies_distinct"))
        write_partitioned(summary.select(*SUMMARY_COLUMNS, month.alias("month")), summary_path, "month")

    writer = (stream.writeStream.foreachBatch(process)
                    .option("checkpointLocation", f"{state_dir}/checkpoint"))
    return _run(writer, available_now)


def stream_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily summary maintained from the landing folder read as a file stream."""
    tag = source_tag(spark, source_dir)
    state_dir = zone_path(spark, "state", "stream_daily_summary", tag)
    summary_path = zone_path(spark, "gold", "stream_daily_summary", tag)
    landing_summary_stream(spark, *stream_location(spark, source_dir, "landing_txn"), state_dir, summary_path)
    return sort_summary(spark.read.parquet(summary_path).select(*SUMMARY_COLUMNS))


# ---- delivered CSV files to one table --------------------------------------------------

# Records may span lines, and a quote within a field is written twice.
CSV_RECORDS = {"header": True, "multiLine": True, "quote": '"', "escape": '"'}


def csv_record_stream(spark: SparkSession, folder: str, table_path: str, checkpoint: str, max_files: int | None = None,
                      available_now: bool = True):
    """Append the records of CSV files to a table as the files arrive.

    Both the source and the sink keep a log of the files they are done with, so a stop neither
    skips nor repeats a file."""
    prepare(spark)
    reader = spark.readStream.schema(LANDING_SCHEMA).options(**CSV_RECORDS).option("pathGlobFilter", f"{PREFIX}*")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    records = reader.csv(folder).select(given_name(F.col("_metadata.file_name")).alias("file_name"), *LANDING_SCHEMA.names)
    return _run(records.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint), available_now)


def landing_csv_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records of all delivered landing files, values as they came; empty fields are null."""
    tag = source_tag(spark, source_dir)
    inbox, table = zone_path(spark, "landing", "csv", tag), zone_path(spark, "raw", "landing_csv", tag)
    place_files(read_table(spark, source_dir, "landing_csv_files"), inbox, "file_name", "content")
    csv_record_stream(spark, inbox, table, zone_path(spark, "state", "landing_csv", tag, "checkpoint"))
    return spark.read.schema(f"file_name string, {', '.join(f'{c} string' for c in LANDING_SCHEMA.names)}").parquet(table)


# ---- system A change feed to a log of distinct changes ---------------------------------

def change_log_stream(spark: SparkSession, folder: str, file_glob: str, schema, root: str, memory: str = "7 days",
                      max_files: int | None = None) -> DataFrame:
    """A log that holds every change of a feed once, though the feed redelivers.

    A stream with a state store recognises redeliveries among the changes of the last ``memory``
    and forgets older ones, so its state does not grow with the feed. What is older when it
    arrives passes it by. A second stream sets those changes aside; they join the log unless it
    has them. ``memory`` and restarts thus never alter the log."""
    prepare(spark)
    stream = _file_stream(spark, folder, file_glob, schema, max_files=max_files)
    recent = stream.withWatermark("commit_ts", memory).dropDuplicatesWithinWatermark(["seq"])
    _run(recent.writeStream.format("parquet").option("path", f"{root}/recent").option("checkpointLocation", f"{root}/checkpoint/recent"))
    span, marks = F.expr(f"interval {memory}"), f"{root}/marks"

    def set_aside(batch: DataFrame, batch_id: int) -> None:
        newest = batch.agg(F.max("commit_ts").cast("string")).first()[0]
        if newest is not None:
            C.store_mark(batch.sparkSession, marks, "newest", newest)
            newest = C.read_mark(batch.sparkSession, marks, "newest")
            late = batch.filter(F.col("commit_ts") <= F.lit(newest).cast("timestamp") - span)
            write_partitioned(late.withColumn("batch_id", F.lit(batch_id)), f"{root}/aside", "batch_id")

    _run(stream.writeStream.foreachBatch(set_aside).option("checkpointLocation", f"{root}/checkpoint/aside"))
    log = spark.read.schema(schema).parquet(f"{root}/recent")
    aside = read_if_there(spark, f"{root}/aside", schema)
    return log if aside is None else log.unionByName(aside.dropDuplicates(["seq"]).join(log.select("seq"), "seq", "left_anti").select(*log.columns))


def txn_a_change_log(spark: SparkSession, source_dir: str, memory: str = "7 days") -> DataFrame:
    """System A's change feed with each change once."""
    prepare(spark)
    schema = read_table(spark, source_dir, "txn_changes").schema
    root = zone_path(spark, "silver", "txn_a_change_log", source_tag(spark, source_dir))
    return change_log_stream(spark, *stream_location(spark, source_dir, "txn_changes"), schema, root, memory)


# ---- system A change feed to the current transaction table -----------------------------

CHANGE_COLUMNS = ["seq", "op", *I.TXN_COLUMNS]


def change_stream(spark: SparkSession, changes_dir: str, file_glob: str, schema, snapshot: DataFrame,
                  state_path: str, checkpoint: str, available_now: bool = True):
    """Apply a change feed to a keyed state table as it streams in.

    The state starts from the snapshot (older than any change) and keeps delete markers.
    Each micro-batch is merged by transaction_id with the newest seq winning, so a late, older change never overwrites newer state and
    a change delivered again, in the same or a later batch, changes nothing."""
    prepare(spark)
    columns = list(I.TXN_COLUMNS)
    table = KeyedTable(spark, state_path, ["transaction_id"], ["seq"])
    if table.read() is None:  # start from the snapshot
        table.merge(C.snapshot_as_changes(snapshot.select(*columns)).select(*CHANGE_COLUMNS))
    stream = _file_stream(spark, changes_dir, file_glob, schema)

    def process(batch: DataFrame, batch_id: int) -> None:
        KeyedTable(batch.sparkSession, state_path, ["transaction_id"], ["seq"]).merge(batch.select(*CHANGE_COLUMNS))

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def snapshot_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """System A's extract reduced to the latest version of each transaction."""
    a = read_table(spark, source_dir, "core_txn_a").select(*I.TXN_COLUMNS)
    return C.newest_per_key(a, ["transaction_id"], ["updated_at"])


def txn_a_change_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current system A transactions kept from the change feed read as a stream."""
    tag = source_tag(spark, source_dir)
    state_path = zone_path(spark, "silver", "txn_a_stream_state", tag)
    checkpoint = zone_path(spark, "state", "txn_a_change_stream", tag, "checkpoint")
    schema = read_table(spark, source_dir, "txn_changes").schema
    change_stream(spark, *stream_location(spark, source_dir, "txn_changes"), schema, snapshot_latest(spark, source_dir),
                  state_path, checkpoint)
    return C.current_rows(KeyedTable(spark, state_path, ["transaction_id"], ["seq"]).read(), list(I.TXN_COLUMNS))


# ---- hourly KPIs of the change feed ----------------------------------------------------

def hourly_change_kpis(changes: DataFrame) -> DataFrame:
    """Distinct changes per UTC hour of commit and operation, with their summed amount."""
    hour = F.window(F.col("commit_ts").cast("timestamp"), "1 hour").alias("w")
    return (changes.dropDuplicates(["seq"]).groupBy(hour, "op")
                   .agg(F.count(F.lit(1)).alias("changes"), F.sum("amount").cast("decimal(38,2)").alias("amount_sum"))
                   .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                           "op", "changes", "amount_sum"))


def stream_hourly_txn_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly change counts and amounts of system A, kept from the streaming feed.

    Every micro-batch stores its changes by day of commit and counts the days that it touched
    anew. A change delivered again has the same commit time, so it meets its first copy there;
    late changes count like any other, and no stream state grows with the feed."""
    prepare(spark)
    tag = source_tag(spark, source_dir)
    out_path = zone_path(spark, "gold", "hourly_txn_kpis", tag)
    seen_path = zone_path(spark, "state", "hourly_txn_kpis", tag, "changes")
    checkpoint = zone_path(spark, "state", "hourly_txn_kpis", tag, "checkpoint")
    schema = read_table(spark, source_dir, "txn_changes").schema

    def by_day(df: DataFrame, time: str, path: str, *within: str) -> None:
        (df.withColumn("day", F.to_date(F.col(time).cast("timestamp"))).write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic").partitionBy("day", *within).parquet(path))

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        changes = batch.select("seq", "op", "commit_ts", "amount").withColumn("batch_id", F.lit(batch_id))
        by_day(changes, "commit_ts", seen_path, "batch_id")
        days = [r[0] for r in changes.select(F.to_date(F.col("commit_ts").cast("timestamp"))).distinct().collect()]
        by_day(hourly_change_kpis(session.read.parquet(seen_path).filter(F.col("day").isin(days))), "window_start", out_path)

    stream = _file_stream(spark, *stream_location(spark, source_dir, "txn_changes"), schema)
    _run(stream.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint))
    return spark.read.parquet(out_path).drop("day")
