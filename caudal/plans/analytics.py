"""Data-science jobs: customer features and clusters, the customer-product graph and
searches over it, and identity resolution across CRM records."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.operators import churn as CH
from caudal.operators import customers as CU
from caudal.operators import features as FT
from caudal.operators import graph as G
from caudal.operators import history as H
from caudal.operators import integration as I
from caudal.operators.integration import clean_customers, clean_email, clean_phone
from caudal.plans.silver import _t, build_silver_transactions, silver_columns, tagged_transactions
from caudal.sources.lake import cut_lineage, source_tag, zone_path


def customer_features(spark: SparkSession, source_dir: str, as_of: str = FT.DEFAULT_AS_OF,
                      silver: DataFrame | None = None) -> DataFrame:
    """Per-customer recency, frequency, spend, product breadth and digital share, written
    with the as-of instant they were computed for."""
    features = FT.customer_features(build_silver_transactions(spark, source_dir) if silver is None else silver, as_of)
    path = zone_path(spark, "gold", "customer_features")
    features.withColumn("as_of", F.lit(as_of).cast("timestamp")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).drop("as_of")


# First days of the quarters that a training set looks back from.
CUTOFFS = [dt.datetime(y, m, 1) for y in (2024, 2025) for m in (1, 4, 7, 10)][1:]
# A customer without a transaction for this long has stopped.
CHURN_DAYS = 90


def _churn_examples(spark: SparkSession, source_dir: str, cutoffs: list[dt.datetime]) -> DataFrame:
    versions = H.with_end(I.distinct_versions(tagged_transactions(spark, source_dir)), ["source_system", "transaction_id"], "updated_at", "replaced_at")
    silver = I.silver_from_latest(versions, *(_t(spark, source_dir, t) for t in ("code_map", "customer_xref", "fx_rates")),
                                  keep=("updated_at", "replaced_at"))
    return H.churn_examples(silver, cutoffs, CHURN_DAYS)


def churn_training_set(spark: SparkSession, source_dir: str, cutoffs: list[dt.datetime] | None = None) -> DataFrame:
    """Customer features as they were known at each cutoff (UTC), labelled with whether the
    customer stopped transacting afterwards; written for model builders."""
    path = zone_path(spark, "gold", "churn_training_set", source_tag(spark, source_dir))
    (_churn_examples(spark, source_dir, cutoffs or CUTOFFS).write.mode("overwrite").option("partitionOverwriteMode", "static")
        .partitionBy("cutoff").parquet(path))
    return spark.read.parquet(path).select("cutoff", *H.FEATURES)


def churn_scores(spark: SparkSession, source_dir: str, as_of: dt.datetime = CUTOFFS[-1]) -> DataFrame:
    """The probability, for every customer active before ``as_of`` (UTC), that no transaction
    follows in the 90 days after it.

    Learned only from cutoffs whose 90 days had passed by then. The fitted model is stored for
    later scoring, and the scores are written with their ``as_of``; another run for the same
    moment replaces them."""
    past = [c for c in CUTOFFS if c + dt.timedelta(days=CHURN_DAYS) <= as_of]
    examples = cut_lineage(_churn_examples(spark, source_dir, [*past, as_of]))
    now = F.col("cutoff") == F.lit(as_of.date())
    model = CH.fit_churn(examples.filter(~now))
    root = zone_path(spark, "gold", "churn", source_tag(spark, source_dir), f"as_of={as_of:%Y-%m-%dT%H%M%S}")
    if model is not None:
        model.write().overwrite().save(f"{root}/model")
        # As stored, it holds the weights alone, without the training rows.
        model = LogisticRegressionModel.load(f"{root}/model")
    scores = CH.churn_probabilities(model, examples.filter(now)).withColumn("as_of", F.lit(as_of.isoformat(" ")).cast("timestamp"))
    scores.write.mode("overwrite").parquet(f"{root}/scores")
    return spark.read.parquet(f"{root}/scores").drop("as_of")


def customer_clusters(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Customers grouped by behaviour; the fitted model, its k, the cluster means and the
    feature standardization are stored next to the assignments."""
    features = FT.customer_features(build_silver_transactions(spark, source_dir))
    assigned, centers, stats, k_used, model = FT.cluster_customers(features, k)
    root = zone_path(spark, "gold", "customer_clusters")
    model.write().overwrite().save(f"{root}/kmeans_seed_model")
    rows = [(j, k_used, *centers[j]) for j in range(len(centers))]
    cols = "cluster int, k int, " + ", ".join(f"{n} double" for n in FT.FEATURE_NAMES)
    spark.createDataFrame(rows, cols).write.mode("overwrite").parquet(f"{root}/centers")
    spark.createDataFrame([(n, m, s) for n, (m, s) in stats.items()],
                          "feature string, mean double, std double").write.mode("overwrite").parquet(f"{root}/scaling")
    assigned.write.mode("overwrite").parquet(f"{root}/assignments")
    return spark.read.parquet(f"{root}/assignments")


GRAPH_COLUMNS = ("source_system", "source_transaction_id", "global_customer_id", "product_id", "status")


def graph_vertices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer, product and transaction vertices."""
    return G.vertices(silver_columns(spark, source_dir, *GRAPH_COLUMNS))


def graph_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """made, of and weighted holds edges."""
    return G.edges(silver_columns(spark, source_dir, *GRAPH_COLUMNS))


def shared_product_network(spark: SparkSession, source_dir: str, max_degree: int = 1000) -> DataFrame:
    """Customers linked through the non-hub products they both hold."""
    return G.shared_product_network(cut_lineage(G.holdings(build_silver_transactions(spark, source_dir))), max_degree)


def product_co_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products linked through the customers holding both."""
    return G.product_co_purchase(cut_lineage(G.holdings(build_silver_transactions(spark, source_dir))))


def graph_hops(spark: SparkSession, source_dir: str, seeds: list[int] | None = None,
               max_hops: int = 4) -> DataFrame:
    """Vertices reached from seed customers with their hop distance."""
    silver = silver_columns(spark, source_dir, "global_customer_id", "product_id", "status")
    if seeds is None:
        top = G.default_seed(silver)
        seeds = [] if top is None else [top]
    return G.hops(G.holdings(silver), seeds, max_hops)


def customer_identity_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM customer ids grouped into components that share a valid email or phone."""
    crm = _t(spark, source_dir, "crm_customers")
    keys = (crm.select("customer_id", F.concat(F.lit("e:"), clean_email("email")).alias("key"))
               .unionByName(crm.select("customer_id", F.concat(F.lit("p:"), clean_phone("phone")).alias("key")))
               .filter(F.col("key").isNotNull()).distinct())
    # Link every holder of a key to the key's smallest holder: a star per key, never all pairs.
    anchor = keys.groupBy("key").agg(F.min("customer_id").alias("v"))
    links = keys.join(anchor, "key").select(F.col("customer_id").alias("u"), "v")
    labels = G.connected_components(links)
    ids = crm.select("customer_id").distinct()
    out = (ids.join(labels, ids["customer_id"] == labels["vertex"], "left")
              .select("customer_id", F.coalesce("component", "customer_id").alias("component_id")))
    sizes = out.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return out.join(sizes, "component_id").select("customer_id", "component_id", "component_size")


def customer_master_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """One master record per person, merged from all CRM customers that share an email or phone,
    written for the systems that follow."""
    path = zone_path(spark, "gold", "customer_master_records")
    CU.master_records(clean_customers(_t(spark, source_dir, "crm_customers")), customer_identity_components(spark, source_dir),
                      _t(spark, source_dir, "customer_xref")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
