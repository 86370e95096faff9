"""Per-customer model variables and customer clustering.

Features are one aggregation over Silver. Clustering standardizes the features, seeds
k-means with MLlib's k-means|| and then runs Lloyd iterations as DataFrame aggregations
until the assignment is stable, so every customer ends nearest to the mean of its own
cluster. Only the k cluster means (k by 5 numbers) travel to the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.sources.lake import cut_lineage

APPROVED = "APPROVED"
DIGITAL_CHANNELS = ("ONLINE", "MOBILE")
DEFAULT_AS_OF = "2026-01-01 00:00:00"


def customer_features(silver: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency, peso spend, product breadth and digital share per customer,
    over approved transactions before ``as_of`` (a UTC instant)."""
    cutoff = F.lit(as_of).cast("timestamp")
    rows = silver.filter(F.col("global_customer_id").isNotNull() & (F.col("transaction_date") < cutoff))
    approved = F.col("status") == APPROVED
    freq = F.count_if(approved)
    return (rows.groupBy("global_customer_id")
                .agg(freq.alias("frequency"),
                     F.max(F.when(approved, F.to_date("transaction_date"))).alias("_last"),
                     F.coalesce(F.sum(F.when(approved, F.col("amount_mxn"))), F.lit(0))
                      .cast("decimal(38,2)").alias("monetary_mxn"),
                     F.count_distinct(F.when(approved, F.col("product_id"))).alias("products_distinct"),
                     F.count_if(approved & F.col("channel").isin(*DIGITAL_CHANNELS)).alias("_digital"))
                .select("global_customer_id",
                        F.datediff(F.to_date(cutoff), F.col("_last")).cast("int").alias("recency_days"),
                        "frequency", "monetary_mxn", "products_distinct",
                        F.when(F.col("frequency") > 0, F.col("_digital") / F.col("frequency"))
                         .alias("digital_share")))


FEATURE_NAMES = ("recency", "log_frequency", "log_monetary", "products", "digital")


def raw_feature_columns() -> dict[str, Column]:
    return {
        "recency": F.col("recency_days").cast("double"),
        "log_frequency": F.log1p(F.col("frequency").cast("double")),
        "log_monetary": F.log1p(F.greatest(F.col("monetary_mxn").cast("double"), F.lit(0.0))),
        "products": F.col("products_distinct").cast("double"),
        "digital": F.col("digital_share").cast("double"),
    }


def standardize(features: DataFrame) -> tuple[DataFrame, dict[str, tuple[float, float]]]:
    """Clustering inputs scaled to mean 0 and standard deviation 1 (population), a
    constant input becoming 0. Returns the scaled rows and each input's (mean, std)."""
    active = features.filter(F.col("frequency") > 0).withColumns(raw_feature_columns())
    stats_row = active.agg(*[F.avg(n).alias(f"{n}_mean") for n in FEATURE_NAMES],
                           *[F.stddev_pop(n).alias(f"{n}_std") for n in FEATURE_NAMES]).first()
    stats = {n: (stats_row[f"{n}_mean"] or 0.0, stats_row[f"{n}_std"] or 0.0) for n in FEATURE_NAMES}
    scaled = active.select("global_customer_id", *[
        (F.lit(0.0) if std == 0 else (F.col(n) - F.lit(mean)) / F.lit(std)).alias(n)
        for n, (mean, std) in stats.items()])
    return scaled, stats


def _assign(points: DataFrame, centers: list[list[float]]) -> DataFrame:
    dists = F.array(*[sum(((F.col(n) - F.lit(c[i])) ** 2 for i, n in enumerate(FEATURE_NAMES)), F.lit(0.0))
                      for c in centers])
    return points.withColumns({"_d": dists}).withColumns({
        "cluster": (F.array_position(F.col("_d"), F.array_min(F.col("_d"))) - 1).cast("int"),
        "_dist": F.array_min(F.col("_d"))}).drop("_d")


def lloyd(points: DataFrame, centers: list[list[float]], max_iter: int = 200,
          tol: float = 1e-9) -> tuple[DataFrame, list[list[float]]]:
    """Lloyd iterations until the cluster means stop moving. An empty cluster is reseeded
    with the point farthest from its own centre, so all k labels stay in use."""
    k = len(centers)
    for _ in range(max_iter):
        assigned = _assign(points, centers)
        means = {r["cluster"]: [r[n] for n in FEATURE_NAMES]
                 for r in assigned.groupBy("cluster").agg(*[F.avg(n).alias(n) for n in FEATURE_NAMES]).collect()}
        new = []
        for j in range(k):
            if j in means:
                new.append(means[j])
            else:
                far = assigned.orderBy(F.col("_dist").desc(), F.col("global_customer_id")).first()
                new.append([far[n] for n in FEATURE_NAMES])
        moved = max(abs(a - b) for c_old, c_new in zip(centers, new) for a, b in zip(c_old, c_new))
        if moved <= tol and len(means) == k:
            return assigned, new
        centers = new
    raise RuntimeError(f"cluster means still move after {max_iter} rounds")


def cluster_customers(features: DataFrame, k: int = 5, seed: int = 7):
    """Cluster customers with at least one approved transaction.

    Returns (assignments, centers, standardization stats, effective k)."""
    # Every iteration reads the features again: from storage, not through the plan over all
    # transactions. The first centres are drawn partition by partition, so customers keep theirs.
    partitions = int(features.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scaled, stats = standardize(cut_lineage(features.repartition(partitions, "global_customer_id")))
    n = scaled.count()
    k = max(1, min(k, n))
    vectors = VectorAssembler(inputCols=list(FEATURE_NAMES), outputCol="features").transform(scaled)
    model = KMeans(k=k, seed=seed, featuresCol="features", initMode="k-means||",
                   maxIter=200, tol=1e-9).fit(vectors)
    start = [list(map(float, c)) for c in model.clusterCenters()]
    while len(start) < k:  # fewer distinct points than k: pad with copies
        start.append(list(start[-1]))
    assigned, centers = lloyd(scaled, start)
    return assigned.select("global_customer_id", "cluster"), centers, stats, k, model
