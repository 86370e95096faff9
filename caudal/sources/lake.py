"""Where jobs keep their outputs.

A lake root holds one folder per zone (raw, bronze, silver, gold, quarantine, audit,
state). The root comes from the session setting ``spark.caudal.lakeRoot``; when that is unset it
is a folder under the session's warehouse directory, which on a cluster is shared storage.

Lineage is cut with ``DataFrame.checkpoint()`` into the folder the cluster names in
``spark.checkpoint.dir``. Only when the session has none (a bare test session) does
:func:`ensure_checkpoint_dir` set one, inside the lake root.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "spark.caudal.lakeRoot"
# Name under which successive deliveries, each in a folder of its own, share their state.
FEED_CONF = "spark.caudal.feed"


def lake_root(spark: SparkSession) -> str:
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/caudal_lake"
    return root.rstrip("/")


def zone_path(spark: SparkSession, zone: str, *parts: str) -> str:
    return "/".join([lake_root(spark), zone, *parts])


def feed_name(spark: SparkSession) -> str | None:
    return spark.conf.get(FEED_CONF, None) or None


def source_tag(spark: SparkSession, path: str) -> str:
    """Under what name state is kept: the session's feed, so that each delivery goes on from
    the one before, or else a tag of the input location, so that sources never mix."""
    if feed_name(spark):
        return feed_name(spark)
    return hashlib.sha256(path.rstrip("/").encode("utf-8")).hexdigest()[:16]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    path = zone_path(spark, "_checkpoints")
    sc.setCheckpointDir(path)
    return path


def cut_lineage(df, eager: bool = True):
    """Materialise ``df`` in the reliable checkpoint folder and drop its lineage.

    Used by iterative jobs (graph search, connected components) so plans stay short and
    a lost executor does not force a recompute from the first iteration."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=eager)
