"""System A's change feed carried on into the tables built from it.

Only what a change touches is computed anew. A session with a feed name goes on from the tables
that the delivery before left; without one, every call starts from the extracts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.operators import changes as C
from caudal.operators import graph as G
from caudal.operators import integration as I
from caudal.operators import marts as M
from caudal.operators import positions as P
from caudal.plans.silver import _t, build_silver_transactions
from caudal.sources.keyed import KeyedTable, newest_per_key
from caudal.sources.lake import cut_lineage, feed_name, source_tag, zone_path
from caudal.sources.sinks import write_partitioned

TRANSACTION = ["source_system", "source_transaction_id"]
FACT_VALUES = ("date_key", "global_customer_id", "product_id", "channel", "status", "amount_mxn")


def _state(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """Where a derived table is kept: one place for a feed, a new one for every other run."""
    run = "feed" if feed_name(spark) else f"run={dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}"
    return zone_path(spark, *parts, f"source={source_tag(spark, source_dir)}", run)


def changed_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest change of every transaction in the feed as a Silver row, with its ``seq`` and
    whether it is a deletion (``removed``)."""
    newest = newest_per_key(_t(spark, source_dir, "txn_changes").select("seq", "op", *I.TXN_COLUMNS), ["transaction_id"], ["seq"])
    tagged = I.to_utc(newest, "A").withColumns({"source_system": F.lit("A"), "removed": F.col("op") == "D"})
    return I.silver_from_latest(tagged, *(_t(spark, source_dir, t) for t in ("code_map", "customer_xref", "fx_rates")), keep=("seq", "removed"))


def _as_extracted(df: DataFrame) -> DataFrame:
    return df.withColumns({"seq": F.lit(C.SNAPSHOT_SEQ).cast("long"), "removed": F.lit(False)})


def _there(side: str) -> Column:
    return F.col(side).isNotNull() & ~F.coalesce(F.col(f"{side}.removed"), F.lit(False))


def fact_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, TRANSACTION, ["seq"])


def gold_change_propagation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact row that the change feed adds, changes or removes.

    The fact table, system B's rows included, is refreshed on the way: changed rows are stored
    beside the others, deleted ones marked as ``removed``. The same feed again changes nothing."""
    table = fact_table(spark, _state(spark, source_dir, "gold", "current_fact_transactions"))
    if table.read() is None:
        table.add(_as_extracted(M.fact_transactions(build_silver_transactions(spark, source_dir))).select(F.struct("*").alias("new")))
    pairs = table.merge(M.fact_transactions(changed_silver(spark, source_dir), "seq", "removed"))
    before, after = _there("old"), _there("new")
    same = F.lit(True)
    for value in FACT_VALUES:
        same = same & F.col(f"old.{value}").eqNullSafe(F.col(f"new.{value}"))
    action = F.when(before & after & ~same, "changed").when(after & ~before, "added").when(before & ~after, "removed")
    sides = [F.when(there, F.col(f"{side}.{value}")).alias(f"{value}_{name}") for value in ("date_key", "status", "amount_mxn")
             for side, name, there in (("old", "before", before), ("new", "after", after))]
    return pairs.select(F.col("new.source_transaction_id"), action.alias("action"), *sides).filter("action is not null")


EDGE = ["src", "dst", "rel"]


def graph_change_propagation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every edge of the customer, product and transaction graph that the change feed adds,
    changes or removes; the stored edges and vertices are brought up to date.

    Edges and vertices of changed transactions are counted anew from all transactions that
    touch them. The transactions are stored last: after a failure, the same changes are carried
    on again, with the same result."""
    root = _state(spark, source_dir, "gold", "current_graph")
    table = fact_table(spark, f"{root}/transactions")
    edges = KeyedTable(spark, f"{root}/edges", EDGE, ["written"])
    vertices = KeyedTable(spark, f"{root}/vertices", ["vertex_id"], ["written"])
    columns = [*TRANSACTION, "global_customer_id", "product_id", "status"]
    now, one = F.lit(int(dt.datetime.now(dt.timezone.utc).timestamp() * 1e6)), F.lit(1).cast("long")
    if table.read() is None:
        silver = cut_lineage(_as_extracted(build_silver_transactions(spark, source_dir).select(*columns)))
        for to, rows in ((edges, G.edges(silver)), (vertices, G.vertices(silver).withColumn("weight", one))):
            to.add(rows.withColumn("written", now - 1).select(F.struct("*").alias("new")))
        table.add(silver.select(F.struct("*").alias("new")))
    pairs = table.compare(changed_silver(spark, source_dir).select(*columns, "seq", "removed"))
    old, new = (cut_lineage(pairs.filter(_there(side)).select(f"{side}.*")) for side in ("old", "new"))
    touched = old.unionByName(new)

    current = table.read().filter("not removed")
    rest = current.join(pairs.select(*[F.col(f"new.{c}").alias(c) for c in TRANSACTION]), TRANSACTION, "left_anti").select(*columns)
    # A holding is counted from all transactions of its customer and product, as they are now.
    same_holding = touched.select("global_customer_id", "product_id").distinct()
    holding = rest.join(same_holding, ["global_customer_id", "product_id"], "left_semi").unionByName(new.select(*columns))
    edges_now = G.edges(new).filter("rel <> 'holds'").unionByName(G.edges(holding).filter("rel = 'holds'"))
    vertices_now = G.vertices(rest).filter("kind <> 'transaction'").unionByName(G.vertices(new)).distinct().withColumn("weight", one)

    def refreshed(to: KeyedTable, keys: DataFrame, found: DataFrame) -> DataFrame:
        """Store the weights of what was touched, 0 where no transaction supports it any more."""
        now_there = keys.distinct().join(found, keys.columns, "left").fillna(0, ["weight"]).withColumn("written", now)
        changed = to.compare(now_there).filter(F.coalesce("old.weight", F.lit(0)) != F.col("new.weight"))
        to.add(changed)
        return changed

    report = refreshed(edges, G.edges(touched).select(*EDGE), edges_now)
    refreshed(vertices, G.vertices(touched), vertices_now)
    table.add(pairs)
    before, after = (F.nullif(F.col(f"{side}.weight"), F.lit(0)) for side in ("old", "new"))
    action = F.when(before.isNull(), "added").when(after.isNull(), "removed").otherwise("changed")
    return report.select("new.src", "new.dst", "new.rel", action.alias("action"), before.alias("weight_before"), after.alias("weight_after"))


def txn_a_daily_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions, approved ones and their amount per currency after each daily delivery of
    system A's change feed.

    Each delivery's winning changes are stored under their date: with the extract, those up to a
    day are the state after it. Positions are kept by adding what a change brings and taking
    away what it replaces. A day that is delivered again replaces its changes, and all positions
    from that day on."""
    root = _state(spark, source_dir, "gold", "txn_a_position")
    deliveries = P.by_delivery(_t(spark, source_dir, "txn_changes"))
    write_partitioned(deliveries, f"{root}/changes", "delivery_date")
    first = deliveries.agg(F.min("delivery_date")).first()[0]
    start = KeyedTable(spark, f"{root}/extract", ["transaction_id"], ["updated_at"])
    if start.read() is None:
        start.merge(_t(spark, source_dir, "core_txn_a").select("transaction_id", "updated_at", *P.VALUES))
    stored = spark.read.schema(deliveries.schema).parquet(f"{root}/changes")
    if first is not None:
        write_partitioned(P.positions(start.read(), stored, first), f"{root}/positions", "delivery_date")
    return spark.read.schema(P.POSITION).parquet(f"{root}/positions").select(*P.COLUMNS) if first else spark.createDataFrame([], P.POSITION)
